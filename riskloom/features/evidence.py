"""Feature binning and weight of evidence (WoE) encoding. Positive WoE indicates low risk."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import log
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, inline, lit, struct

from riskloom.features.columns import feature_columns, name_columns
from riskloom.features.rfm import MODE_COLUMNS
from riskloom.operators.quantiles import compute_cut_points
from riskloom.schemas import LABEL
from riskloom.sources.documents import load_document, save_document

BINS = 10
# Additive smoothing for both class counts of a bin, so that WoE is always finite.
SMOOTHING = 0.5

Edges = Mapping[str, Sequence[float]]


def fit_edges(customers: DataFrame, bins: int = BINS, monotone: bool = False) -> Edges:
    """Compute bin edges from the distinct exact quantiles of each numeric feature.

    Indicator features get a single edge at 0. If ``monotone`` is set, the edges are pruned with
    ``monotone_edges``, which requires the label column.
    """
    features = feature_columns(customers)
    indicator_prefixes = tuple(f"{name}_" for name in MODE_COLUMNS)
    numeric_features = {
        name: value.cast("double")
        for name, value in features.items()
        if not name.startswith(indicator_prefixes)
    }
    edges = dict.fromkeys(features, [0.0]) | compute_cut_points(
        customers, numeric_features, bins
    )
    return monotone_edges(customers, edges) if monotone else edges


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index: the number of edges strictly below the value."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def smoothed_share(count_col: str, window: Window) -> Column:
    """Return a bin's smoothed count as a fraction of the smoothed total over the window."""
    smoothed_count = col(count_col) + SMOOTHING
    return smoothed_count / F.sum(smoothed_count).over(window)


def build_woe_table(labelled_df: DataFrame, edges: Edges) -> DataFrame:
    """Compute the min, max, class counts and ``woe`` of each non-empty bin.

    A feature's ``information_value`` measures how well its bins separate the classes.
    """
    features = feature_columns(labelled_df)
    bin_structs = [
        struct(
            lit(name).alias("feature"),
            bin_number(features[name], feature_edges).alias("bin_no"),
            features[name].cast("double").alias("value"),
        )
        for name, feature_edges in edges.items()
    ]
    counts_df = (
        labelled_df.select(LABEL, inline(array(*bin_structs)))
        .groupBy("feature", "bin_no")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(col(LABEL) == 0).alias("low_risk_count"),
            count_if(col(LABEL) == 1).alias("high_risk_count"),
        )
    )
    feature_window = Window.partitionBy("feature")
    low_share, high_share = (
        smoothed_share(f"{risk}_risk_count", feature_window) for risk in ("low", "high")
    )
    woe_df = counts_df.withColumns(
        {"woe": F.log(low_share / high_share), "gap": low_share - high_share}
    )
    information_value = F.sum(col("gap") * col("woe")).over(feature_window)
    return woe_df.withColumn("information_value", information_value).drop("gap")


class _Bin(NamedTuple):
    """One or more merged adjacent bins: the last bin's index and the combined class counts."""

    last: int
    low_risk: int
    high_risk: int

    @property
    def log_odds(self) -> float:
        return log((self.low_risk + SMOOTHING) / (self.high_risk + SMOOTHING))


def monotone_edges(labelled_df: DataFrame, edges: Edges) -> Edges:
    """Drop bin edges until each feature's WoE is strictly monotonic.

    Adjacent bins that violate monotonicity are merged. The direction with the higher information
    value is used, with ties going to increasing. Only bin counts are collected to the driver.
    """
    woe_df = build_woe_table(labelled_df, edges)
    bins = {name: [] for name in edges}
    counts_df = woe_df.select("feature", "bin_no", "low_risk_count", "high_risk_count")
    for feature, *bin_fields in sorted(counts_df.collect()):
        bins[feature].append(_Bin(*bin_fields))

    def select_edges(name: str) -> list[float]:
        best_bins = max(
            _pool_adjacent_violators(bins[name], 1),
            _pool_adjacent_violators(bins[name], -1),
            key=_information_value,
        )
        return [edges[name][bin_.last] for bin_ in best_bins[:-1]]

    return {name: select_edges(name) for name in edges}


def _pool_adjacent_violators(bins: Sequence[_Bin], direction: int) -> list[_Bin]:
    pooled = []
    for current in bins:
        while (
            pooled and direction * current.log_odds <= direction * pooled[-1].log_odds
        ):
            previous = pooled.pop()
            current = _Bin(
                current.last,
                previous.low_risk + current.low_risk,
                previous.high_risk + current.high_risk,
            )
        pooled.append(current)
    return pooled


def _information_value(bins: Sequence[_Bin]) -> float:
    low_counts = [bin_.low_risk + SMOOTHING for bin_ in bins]
    high_counts = [bin_.high_risk + SMOOTHING for bin_ in bins]
    share_diffs = (
        low / sum(low_counts) - high / sum(high_counts)
        for low, high in zip(low_counts, high_counts)
    )
    return sum(diff * bin_.log_odds for diff, bin_ in zip(share_diffs, bins))


@dataclass(frozen=True)
class WoeEncoding:
    """Fitted bin edges and per-bin WoE for each feature. Empty bins have a WoE of 0."""

    edges: Edges
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def of(cls, edges: Edges, table: DataFrame) -> Self:
        """Create an encoding from the ``build_woe_table`` output for these edges."""
        weights = {
            name: [0.0] * (len(feature_edges) + 1)
            for name, feature_edges in edges.items()
        }
        for feature, bin_no, woe in table.select("feature", "bin_no", "woe").collect():
            weights[feature][bin_no] = woe
        return cls(edges, weights)

    def encoded(self, customers: DataFrame) -> dict[str, Column]:
        """Return a WoE expression per feature. A missing feature is binned as the value 0."""
        features = feature_columns(customers)

        def encode_feature(name: str) -> Column:
            edges = self.edges[name]
            weights = self.weights[name]
            if name not in features:
                return lit(weights[bisect_left(edges, 0.0)])
            return get(lit(list(weights)), bin_number(features[name], edges))

        return {name: encode_feature(name) for name in self.edges}

    def transform(
        self, customers: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        return customers.select(
            *passthrough_cols, *name_columns(self.encoded(customers))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**load_document(spark, path))
