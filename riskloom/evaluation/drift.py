"""Feature and prediction drift between scoring requests and the training data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    least,
    lit,
    log,
    nvl,
    posexplode,
    try_element_at,
)

from riskloom.features.columns import feature_columns, expand_indicators
from riskloom.features.evidence import (
    BINS,
    Edges,
    bin_number,
    fit_edges,
    smoothed_share,
)
from riskloom.functions.times import utc_date
from riskloom.models.model import RiskModel, with_probabilities
from riskloom.models.requests import OK, decode_requests
from riskloom.operators.lookup import materialize_lookup
from riskloom.sources.files import join_path
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import replace_table


def report_drift(
    requests_df: DataFrame, labelled_df: DataFrame, model: RiskModel, output_dir: str
) -> DataFrame:
    """Write the population stability index (PSI) per UTC day and measure to the ``drift`` table.

    The measures are the features, binned by their deciles in the labelled data, and the predicted
    probability, in equal-width bins. Valid requests are deduplicated, and missing features default
    to 0. PSI is 0 for identical bin distributions; above 0.25 commonly indicates significant drift.
    """
    labelled_df = expand_indicators(labelled_df)
    bin_edges = fit_edges(labelled_df)
    expected_df = _bin_counts(
        labelled_df, feature_columns(labelled_df), bin_edges, model, "expected"
    )

    request_day = utc_date(col("received_at")).alias("request_day")
    valid_df = decode_requests(
        requests_df.select("request_id", request_day, "body").distinct()
    )
    feature_exprs = {
        name: nvl(try_element_at("features", lit(name)), lit(0.0))
        for name in (*bin_edges, *model.feature_names)
    }
    valid_df = valid_df.filter(col("outcome") == OK)
    actual_df = _bin_counts(
        valid_df, feature_exprs, bin_edges, model, "actual", "request_day"
    )

    psi_df = _compute_psi(materialize(actual_df), materialize_lookup(expected_df))
    measure_name = get(lit([*bin_edges, "probability"]), "measure").alias(
        "measure_name"
    )
    report_df = psi_df.select(
        "request_day", measure_name, "request_count", "bin_count", "psi"
    )
    return replace_table(report_df, join_path(output_dir, "drift"))


def _bin_counts(
    df: DataFrame,
    feature_exprs: Mapping[str, Column],
    bin_edges: Edges,
    model: RiskModel,
    count_col: str,
    *group_cols: str,
) -> DataFrame:
    probability_bin = least(floor(BINS * col("probability")), lit(BINS - 1)).cast("int")
    bins = array(
        *[
            bin_number(feature_exprs[feature], edges)
            for feature, edges in bin_edges.items()
        ],
        probability_bin,
    )
    return (
        with_probabilities(df, {"probability": model}, feature_exprs)
        .select(*group_cols, posexplode(bins).alias("measure", "bin_no"))
        .groupBy(*group_cols, "measure", "bin_no")
        .agg(count("*").alias(count_col))
    )


def _compute_psi(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    group_cols = ["request_day", "measure"]
    daily_expected_df = (
        actual_df.select(group_cols).distinct().join(expected_df, "measure")
    )
    bins_df = actual_df.join(daily_expected_df, [*group_cols, "bin_no"], "full").fillna(
        0, ["actual", "expected"]
    )
    actual_share, expected_share = (
        smoothed_share(count_col, Window.partitionBy(group_cols))
        for count_col in ("actual", "expected")
    )
    return (
        bins_df.withColumn(
            "term", (actual_share - expected_share) * log(actual_share / expected_share)
        )
        .groupBy(group_cols)
        .agg(
            F.sum("actual").alias("request_count"),
            count("*").cast("int").alias("bin_count"),
            F.sum("term").alias("psi"),
            F.sum("expected").alias("customers"),
        )
        .filter("customers > 0")
    )
