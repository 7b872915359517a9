"""Weight of evidence (WoE) encoding and the points-based scorecard built on it."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.scorecard import (
    build_scorecard,
    explain_high_risk_decisions,
    fit_woe_encoding,
)
from riskloom.queries.dataset import LABELLED, load
from riskloom.sources.files import join_path
from riskloom.sources.scratch import new_scratch_path


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE of each feature bin and the information value of each feature."""
    return fit_woe_encoding(
        load(spark, data_dir, LABELLED), new_scratch_path(spark, "evidence")
    )


def monotone_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's bins, merged until their WoE is monotonic."""
    labelled_df = load(spark, data_dir, LABELLED)
    return fit_woe_encoding(
        labelled_df, new_scratch_path(spark, "evidence"), monotone=True
    )


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard on the training set and return every customer's probability and points."""
    return build_scorecard(
        load(spark, data_dir, LABELLED), new_scratch_path(spark, "scorecard")
    )


def scorecard_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four reasons, by points lost, per high-risk decision of the saved scorecard."""
    labelled_df = load(spark, data_dir, LABELLED)
    output = new_scratch_path(spark, "scorecard")
    build_scorecard(labelled_df, output)
    return explain_high_risk_decisions(
        labelled_df, join_path(output, "scorecard"), output
    )
