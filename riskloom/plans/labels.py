"""Labelling job: cluster customers and label the least engaged cluster as high risk.

The payment data has no loan default flag, so the classifiers are trained on this proxy label.

Output folder: ``labelled`` is the feature table plus ``is_high_risk``, ``quarantine`` holds the
customers with a null feature, ``segments`` each customer's unscaled measures and segment,
``centres`` the centroids from highest to lowest risk, and ``report`` the clustering features, the
cluster profile and the proportion of high-risk customers.
"""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from riskloom.errors import MissingInputError
from riskloom.features.columns import exact_names, is_complete
from riskloom.features.rfm import DEFAULT_SNAPSHOT, customer_measures, rfm_inputs
from riskloom.functions.names import column
from riskloom.models.kmeans import CLUSTER_FEATURES, Centres, fit_centres
from riskloom.models.segments import PROFILE_MEASURES, rank_clusters
from riskloom.profiling.labels import label_prevalence
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.session import run_concurrently
from riskloom.sources.documents import load_document, save_document, save_report
from riskloom.sources.feature_csv import (
    read_feature_csv,
    read_feature_table,
    write_feature_csv,
)
from riskloom.sources.files import join_path
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table, replace_table

NUM_SEGMENTS = 3

# Maps canonical clustering feature names to a feature table's column names, where they differ.
ColumnMapping = Mapping[str, str] | None


class LabelOutput(NamedTuple):
    """``segments`` holds each labelled customer's unscaled measures, segment and label."""

    labelled: DataFrame
    segments: DataFrame
    centres: Centres
    report: dict[str, Any]


def label_customers(
    spark: SparkSession,
    features_path: str,
    transactions_path: str,
    output: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    num_segments: int = NUM_SEGMENTS,
    key: str = CUSTOMER_ID,
) -> LabelOutput:
    """Label customers from a saved feature table and its source transactions.

    To avoid scanning the transactions, point ``transactions_path`` at the feature job's unscaled
    ``customers`` table instead.
    """
    features = read_feature_table(spark, features_path, key=key)
    customers = _load_unscaled_measures(spark, transactions_path, snapshot, key)
    return label_features(features, customers, output, num_segments, key)


def label_feature_file(
    spark: SparkSession,
    feature_csv: str,
    transactions_path: str,
    labelled_csv: str,
    output: str,
    key: str = CUSTOMER_ID,
    spellings: ColumnMapping = None,
    snapshot: datetime = DEFAULT_SNAPSHOT,
) -> LabelOutput:
    """Label an externally generated feature CSV and write the result to ``labelled_csv``.

    ``key`` is the file's customer ID column. Only the clustering features are parsed as numeric.
    All other columns pass through unchanged and never affect a label.
    """
    cluster_cols = _resolve_cluster_columns(spellings)
    features = materialize(
        read_feature_csv(spark, feature_csv, key=key, numbers=cluster_cols)
    )
    customers = _load_unscaled_measures(
        spark, transactions_path, snapshot, CUSTOMER_ID
    ).withColumnRenamed(CUSTOMER_ID, key)
    result = label_features(features, customers, output, key=key, spellings=spellings)
    write_feature_csv(result.labelled, labelled_csv, key=None)
    return result


def label_features(
    features: DataFrame,
    customers: DataFrame,
    output: str,
    num_segments: int = NUM_SEGMENTS,
    key: str = CUSTOMER_ID,
    spellings: ColumnMapping = None,
) -> LabelOutput:
    """Cluster on the scaled ``features`` and rank the clusters by the unscaled ``customers``.

    Uses whichever of the four clustering features are present in the table.
    """
    spark = features.sparkSession
    columns = dict(zip(exact_names(features), features.columns))
    cluster_cols = [
        columns[name] for name in _resolve_cluster_columns(spellings) if name in columns
    ]
    if not cluster_cols:
        raise MissingInputError(
            f"The feature table has none of {', '.join(_resolve_cluster_columns(spellings))}."
        )
    has_all_features = is_complete(features)
    complete = features.filter(has_all_features)
    incomplete = features.filter(~has_all_features)
    fitted_centres, _ = run_concurrently(
        spark,
        lambda: fit_centres(complete, [num_segments], axes=cluster_cols)[num_segments],
        lambda: replace_table(incomplete, join_path(output, "quarantine")),
    )
    assigned = fitted_centres.assign(complete, "_cluster").drop("squared_distance")
    clusters = assigned.select(column(key), col("_cluster").alias("cluster_no"))
    clustered = materialize(
        customers.select(column(key), *PROFILE_MEASURES).join(clusters, key)
    )
    profile = sorted(
        rank_clusters(clustered).collect(), key=lambda cluster: cluster.risk_rank
    )
    cluster_ids_by_risk = [cluster.cluster_no for cluster in profile]

    is_high_risk = col("_cluster").isin(cluster_ids_by_risk[:1])
    flagged = assigned.withColumn(LABEL, is_high_risk.cast("int")).drop("_cluster")
    segment = (
        array_position(lit(cluster_ids_by_risk), col("cluster_no")).cast("int") - 1
    )
    ranked = clustered.withColumns(
        {"segment": segment, LABEL: (segment == 0).cast("int")}
    )
    labelled, segmented = run_concurrently(
        spark,
        lambda: replace_table(flagged, join_path(output, "labelled")),
        lambda: replace_table(ranked.drop("cluster_no"), join_path(output, "segments")),
    )
    centres = fitted_centres.renumbered(cluster_ids_by_risk)
    save_centres(spark, output, centres)
    report = save_report(
        spark,
        output,
        clustered_on=cluster_cols,
        cluster_profile=[cluster.asDict() for cluster in profile],
        worst_cluster=next(iter(cluster_ids_by_risk), None),
        **label_prevalence(labelled).drop("group_name").first().asDict(),
    )
    return LabelOutput(labelled, segmented, centres, report)


def segment_customers(
    features: DataFrame, output: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster scaled features, save the centroids and assign segments without adding a label."""
    centres = fit_centres(features, [num_segments])[num_segments]
    save_centres(features.sparkSession, output, centres)
    return centres.assign(features, "segment").select(
        CUSTOMER_ID, "segment", "squared_distance"
    )


def save_centres(spark: SparkSession, output: str, centres: Centres) -> None:
    save_document(spark, join_path(output, "centres"), asdict(centres))


def load_centres(spark: SparkSession, output: str) -> Centres:
    return Centres.of(**load_document(spark, join_path(output, "centres")))


def _resolve_cluster_columns(spellings: ColumnMapping) -> list[str]:
    return [(spellings or {}).get(name, name) for name in CLUSTER_FEATURES]


def _load_unscaled_measures(
    spark: SparkSession, path: str, snapshot: datetime, key: str
) -> DataFrame:
    df = read_table(spark, path, [key])
    if set(PROFILE_MEASURES) <= set(df.columns):
        return df
    return customer_measures(read_table(spark, path, rfm_inputs(key)), snapshot, key)
