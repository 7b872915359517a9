"""Rank customer clusters by risk, using the least engaged cluster as a proxy for default."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from riskloom.features.preprocessor import Preprocessor, fit_scales
from riskloom.features.rfm import customer_measures
from riskloom.functions.numbers import all_not_null
from riskloom.models.kmeans import Centres, refine_centres
from riskloom.schemas import CUSTOMER_ID
from riskloom.sources.scratch import materialize

# Fixed initial centres for reproducible clustering: a lapsed, an average and an active customer.
AUDIT_CENTRES = Centres.of([(1, -1, -1, -1), (0, 0, 0, 0), (-1, 1, 1, 1)])
# Unscaled measures used to rank clusters.
PROFILE_MEASURES = ("recency", "frequency", "total_value")
UNRANKED = 0


def rank_clusters(clustered_df: DataFrame) -> DataFrame:
    """Compute the size, unscaled means and ``risk_rank`` (1 is riskiest) per ``cluster_no``.

    The longest mean time since the last payment ranks first. Ties break by lower frequency, then
    by lower total value.
    """
    # An unpartitioned window is safe here because there is only one row per cluster.
    risk_window = Window.orderBy(
        desc("mean_recency"), "mean_frequency", "mean_total_value", "cluster_no"
    )
    return (
        clustered_df.groupBy("cluster_no")
        .agg(
            count("*").alias("customer_count"),
            *[avg(name).alias(f"mean_{name}") for name in PROFILE_MEASURES],
        )
        .withColumn("risk_rank", row_number().over(risk_window))
        .withColumn("is_worst", col("risk_rank") == 1)
    )


@dataclass(frozen=True)
class Segmentation:
    """Fitted scaling and centres for assigning unscaled customer rows to clusters."""

    scaling: Preprocessor
    centres: Centres

    @classmethod
    def fit(
        cls, customers_df: DataFrame, initial_centres: Centres = AUDIT_CENTRES
    ) -> Self:
        """Cluster customers with no null features. The input should be materialized or cached."""
        scaler = Preprocessor(fit_scales(customers_df))
        centres, _ = refine_centres(
            scaler.transform(customers_df).dropna(), initial_centres
        )
        return cls(scaler, centres)

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add ``cluster_no``: the nearest centre, or null for a customer with a null feature."""
        features = self.scaling.scaled()
        assigned_df = self.centres.assign(customers_df, "cluster_no", features)
        cluster_no = when(all_not_null(features.values()), col("cluster_no"))
        return assigned_df.withColumn("cluster_no", cluster_no)

    def profile(self, customers_df: DataFrame) -> DataFrame:
        features = self.scaling.scaled()
        complete_df = customers_df.filter(all_not_null(features.values()))
        return rank_clusters(self.centres.assign(complete_df, "cluster_no", features))


@dataclass(frozen=True)
class RiskRanking:
    """The non-empty clusters of a segmentation and their risk ranks."""

    clusters: Segmentation
    ranks: tuple[int, ...]

    @classmethod
    def fit(cls, customers_df: DataFrame) -> Self:
        segmentation = Segmentation.fit(customers_df)
        ranks = dict(
            sorted(
                segmentation.profile(customers_df)
                .select("cluster_no", "risk_rank")
                .collect()
            )
        )
        return cls(
            replace(segmentation, centres=segmentation.centres.renumbered(ranks)),
            tuple(ranks.values()),
        )

    def assign(self, customers_df: DataFrame, output_col: str) -> DataFrame:
        """Add the nearest cluster's rank as ``output_col``; ``UNRANKED`` if a feature is null."""
        rank = coalesce(get(lit(list(self.ranks)), "cluster_no"), lit(UNRANKED))
        return self.clusters.assign(customers_df).select(
            *customers_df.columns, rank.alias(output_col)
        )


def fraud_by_risk_group(transactions_df: DataFrame) -> DataFrame:
    """Aggregate observed fraud by proxy label group: ``high``, ``low`` and ``unlabelled``.

    Fraud is counted in the same aggregation as the features, which avoids joining labels back to
    the transactions. Rows with a null customer ID are unlabelled.
    """
    count_exprs = {
        "row_count": count("*"),
        "reviewed_rows": count("fraud_result"),
        "fraud_rows": count_if(col("fraud_result") == 1),
    }
    customers_df = materialize(customer_measures(transactions_df, **count_exprs))
    ranked_df = RiskRanking.fit(customers_df).assign(customers_df, "rank")
    anonymous_df = (
        transactions_df.filter(isnull(CUSTOMER_ID))
        .groupBy(CUSTOMER_ID)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    rank = col("rank")
    risk_group = when(rank == 1, "high").when(rank > 1, "low").otherwise("unlabelled")
    return (
        ranked_df.unionByName(anonymous_df, allowMissingColumns=True)
        .groupBy(risk_group.alias("risk_group"))
        .agg(
            count(CUSTOMER_ID).alias("customer_count"),
            count_if(isnotnull(CUSTOMER_ID) & (col("fraud_rows") > 0)).alias(
                "fraud_customers"
            ),
            F.sum("row_count").alias("row_count"),
            F.sum("fraud_rows").alias("fraud_rows"),
            try_divide(F.sum("fraud_rows"), F.sum("reviewed_rows")).alias("fraud_rate"),
        )
    )


def compute_risk_migration(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count customers per (before, after) risk rank pair, fitting the ranking on ``before_df``."""
    before_df = materialize(before_df)
    ranking = RiskRanking.fit(before_df)
    combined_df = ranking.assign(before_df, "rank_before").unionByName(
        ranking.assign(after_df, "rank_after"), allowMissingColumns=True
    )
    rank_cols = ["rank_before", "rank_after"]
    return (
        combined_df.groupBy(CUSTOMER_ID)
        .agg(
            *[
                coalesce(F.max(rank_col), lit(UNRANKED)).alias(rank_col)
                for rank_col in rank_cols
            ]
        )
        .groupBy(rank_cols)
        .agg(count("*").alias("customer_count"))
    )
