"""Histograms and kernel density estimates for distribution charts."""

from collections.abc import Mapping, Sequence
from itertools import product
from math import pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    rint,
    sequence,
    try_divide,
    when,
)

from riskloom.functions.numbers import finite, sample_deviation
from riskloom.operators.reshape import aggregate_to_rows, stack_by_position
from riskloom.sources.tables import from_records

LOG_SERIES = "log_value"
NUM_BINS = 50
GRID_POINTS = 200
MIN_DENSITY = 1e-30

# Beyond this many bandwidths, a kernel is below 1e-70 of its peak and can be ignored.
_KERNEL_CUTOFF = 18
# Bin width used to merge values for approximate densities, as a fraction of the bandwidth.
_MERGE_WIDTH = 1 / 40


def signed_series(column_name: str = "amount") -> dict[str, Column]:
    """Split finite values into ``debit`` (positive) and ``credit`` (negative) series."""
    value = finite(col(column_name).cast("double"))
    return {"debit": when(value > 0, value), "credit": when(value < 0, value)}


def log_series(column_name: str = "txn_value") -> dict[str, Column]:
    """Build the ``log_value`` series from the base-10 logarithms of finite positive values."""
    return {LOG_SERIES: log10(finite(column_name))}


def money_series() -> dict[str, Column]:
    return signed_series() | log_series()


class Distributions:
    """Histograms and density curves for named series of a DataFrame.

    A series is a column expression that is null for excluded rows. Each series' count, range and
    bandwidth are computed in a single scan and embedded as literals in later query plans.
    """

    def __init__(self, table: DataFrame, series: Mapping[str, Column]):
        def build_stats_aggs(name: str, value: Column) -> dict[str, Column]:
            return {
                "series_name": lit(name),
                "value_count": count(value),
                "low": F.min(value),
                "high": F.max(value),
                # Scott's rule.
                "bandwidth": sample_deviation(value) * F.pow(count(value), -0.2),
            }

        self._spark = table.sparkSession
        self._values = stack_by_position(table, series.values()).filter(
            isnotnull("value")
        )
        stats_df = aggregate_to_rows(
            table, map(build_stats_aggs, series, series.values())
        )
        self._extents = stats_df.fillna(0.0).toArrow().to_pydict()

    def histograms(
        self, bins: int = NUM_BINS, logged: Sequence[str] = (LOG_SERIES,)
    ) -> DataFrame:
        """Compute an equal-width histogram over each series' range, including empty bins.

        Bins include their lower edge; the last also includes its upper edge. The range of a
        constant series is padded by 0.5 on each side. Edges of ``logged`` series are converted
        back to the original scale.
        """
        padding = when(col("low") == col("high"), 0.5).otherwise(0.0)
        low = col("low") - padding
        high = col("high") + padding
        bin_position = try_divide(bins * (col("value") - low), high - low)
        bin_index = least(floor(bin_position), lit(bins - 1))
        binned_df = self._with_extent(self._values).withColumns(
            {"step": bin_index, "height": lit(1)}
        )

        def get_bin_edge(edge_index: Column) -> Column:
            edge = _interpolate(low, high, edge_index, bins)
            return when(
                col("series_name").isin([*logged]), F.pow(10.0, edge)
            ).otherwise(edge)

        return (
            self._sum_by_step(binned_df, bins)
            .filter(col("value_count") > 0)
            .select(
                "series_name",
                (col("step") + 1).cast("int").alias("bin_no"),
                get_bin_edge(col("step")).alias("bin_low"),
                get_bin_edge(col("step") + 1).alias("bin_high"),
                col("height").alias("row_count"),
            )
        )

    def density_curves(
        self, points: int = GRID_POINTS, bins: int = NUM_BINS
    ) -> DataFrame:
        """Compute each series' Gaussian kernel density on a uniform grid from its min to its max.

        ``scaled_density`` is scaled to match the counts of a histogram with ``bins`` bins.
        Constant series are omitted.
        """
        weighted_df = self._values.groupBy("place", "value").agg(
            count("*").alias("mass")
        )
        scale = col("value_count") * ((col("high") - col("low")) / bins)
        density = col("density")
        return self._curves(
            weighted_df, points, density=density, scaled_density=density * scale
        )

    def approx_density_curves(self, points: int = GRID_POINTS) -> DataFrame:
        """Approximate the kernel density without shuffling every distinct value.

        Nearby values are binned map-side and replaced by their mean. The resulting error is
        second-order and well within 1% of the peak density.
        """
        bin_width = col("bandwidth") * _MERGE_WIDTH
        bin_index = floor(try_divide(col("value") - col("low"), bin_width))
        weighted_df = (
            self._with_extent(self._values)
            .groupBy("place", bin_index)
            .agg(avg("value").alias("value"), count("*").alias("mass"))
        )
        return self._curves(weighted_df, points, density_estimate=col("density"))

    def _with_extent(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: get(lit(values), "place") for name, values in self._extents.items()}
        )

    def _sum_by_step(self, df: DataFrame, num_steps: int) -> DataFrame:
        """Sum ``height`` by series and ``step``, filling missing steps with 0."""
        grid = product(range(len(self._extents["series_name"])), range(num_steps))
        zeros = from_records(
            self._spark,
            (
                {"place": series_index, "step": step, "height": 0}
                for series_index, step in grid
            ),
            "place int, step int, height int",
        )
        heights = df.select(zeros.columns).union(zeros.coalesce(1))
        sums = heights.groupBy("place", "step").agg(F.sum("height").alias("height"))
        return self._with_extent(sums)

    def _curves(
        self, weighted_df: DataFrame, points: int, **output_cols: Column
    ) -> DataFrame:
        """Compute densities by summing weighted kernels at the grid points within their cutoff."""
        value, low, high, bandwidth = map(col, ("value", "low", "high", "bandwidth"))
        last_step = points - 1
        grid_x = _interpolate(low, high, col("step"), last_step)

        def snap_to_grid(num_bandwidths: int) -> Column:
            step = rint(
                (value + num_bandwidths * bandwidth - low) / (high - low) * last_step
            )
            return least(greatest(step, lit(0)), lit(last_step)).cast("int")

        kernel_support = sequence(
            snap_to_grid(-_KERNEL_CUTOFF), snap_to_grid(_KERNEL_CUTOFF)
        )
        distance = (grid_x - value) / bandwidth
        kernels = (
            self._with_extent(weighted_df)
            .filter(bandwidth > 0)
            .withColumn("step", explode(kernel_support))
            .withColumn("height", col("mass") * exp(distance * distance / -2))
        )
        density = col("height") / (col("value_count") * bandwidth * sqrt(2 * pi))
        return (
            self._sum_by_step(kernels, points)
            .filter(bandwidth > 0)
            .withColumn("density", when(density < MIN_DENSITY, 0.0).otherwise(density))
            .withColumns({"point_no": col("step") + 1, "grid_x": grid_x, **output_cols})
            .select("series_name", "point_no", "grid_x", "bandwidth", *output_cols)
        )


def _interpolate(low: Column, high: Column, step: Column, num_steps: int) -> Column:
    """Interpolate linearly from ``low`` to ``high``; the last step returns exactly ``high``."""
    return when(step == num_steps, high).otherwise(
        low + step * ((high - low) / num_steps)
    )
