"""Exact quartiles per group, without a full sort or shuffle of the values.

Spark's exact ``percentile`` holds all distinct values of a group in one task. Instead, a first scan
uses a quantile sketch per group to find a narrow band guaranteed to contain each quartile. A second
scan builds a histogram with one cell per distinct value inside the bands and one per gap outside
them. The quartiles are then derived from the cumulative counts.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    raise_error,
    when,
)

from riskloom.functions.numbers import sample_deviation
from riskloom.operators.lookup import aggregate_with_skew_handling, materialize_lookup
from riskloom.operators.reshape import stack_by_position
from riskloom.operators.running import exceeds_window_limit, with_running_totals
from riskloom.operators.sketches import coalesce_for_sketching

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
MOMENTS = ("value_count", "mean_value", "std_value", "min_value", "max_value")

# The sketch's relative rank error within a group is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Margin on either side of a quartile, as a multiple of that error.
_BAND_MARGIN_FACTOR = 3


def moment_aggregates(value: str = "value") -> list[Column]:
    """Return count, mean, sample stddev, min and max aggregates, named as in ``MOMENTS``."""
    agg_funcs = (count, avg, sample_deviation, F.min, F.max)
    return [agg_func(value).alias(name) for agg_func, name in zip(agg_funcs, MOMENTS)]


def describe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``value`` per group.

    Values must be finite doubles or null, and the ``by`` columns must be non-null. Quantile q is
    linearly interpolated at position q(n - 1) of the sorted values. An all-null group has a count
    of 0 and null statistics.
    """
    margin = _BAND_MARGIN_FACTOR / SKETCH_ACCURACY
    band_bounds = [
        probability + sign * margin
        for probability in QUARTILES.values()
        for sign in (-1, 1)
    ]
    sketch = percentile_approx("value", band_bounds, SKETCH_ACCURACY).alias("band_ends")
    group_stats_df = materialize_lookup(
        coalesce_for_sketching(df).groupBy(*by).agg(*moment_aggregates(), sketch)
    )

    # A band is two margins wide, and sketch error adds less than one more margin.
    max_cells = col("value_count") * (3 * margin * len(QUARTILES))
    any_large = not group_stats_df.filter(exceeds_window_limit(max_cells)).isEmpty()
    histogram_df = _count_cells(
        df.join(group_stats_df.select(*by, "band_ends"), list(by)), by
    )
    ranked_df = with_running_totals(
        aggregate_with_skew_handling(histogram_df, group_stats_df),
        by,
        "least",
        {"rows_through": "rows"},
        any_large,
    )

    quartiles = [
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    summary_df = (
        ranked_df.join(group_stats_df, list(by)).groupBy(*by, *MOMENTS).agg(*quartiles)
    )
    null_groups_df = group_stats_df.filter(col("value_count") == 0).drop("band_ends")
    return summary_df.unionByName(null_groups_df, allowMissingColumns=True).select(
        *by,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_columns(
    table: DataFrame, columns: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``describe`` to named expressions, returning one row per ``column_name`` and group."""
    stacked_df = stack_by_position(table, columns.values(), by)
    if not by:
        # Add one null per column so that an empty input still produces a row for each.
        indices_df = table.sparkSession.range(0, len(columns), 1, 1)
        stacked_df = stacked_df.union(
            indices_df.select(col("id").cast("int"), lit(None))
        )
    column_name = get(lit(list(columns)), "place").alias("column_name")
    return describe(stacked_df, ["place", *by]).select(column_name, "*").drop("place")


def compute_cut_points(
    table: DataFrame, columns: Mapping[str, Column], parts: int, first: int = 1
) -> dict[str, list[float]]:
    """Return each column's distinct values at ranks floor(j (n - 1) / parts), in ascending order.

    j ranges from ``first`` to ``parts - 1``. Values must be finite and non-null. Counts and ranks
    are exact, so the result does not depend on partitioning or row order.
    """
    names, row_count = list(columns), table.count()
    cut_points = {name: [] for name in names}
    if not names:
        return cut_points
    counts_df = (
        stack_by_position(table, columns.values()).groupBy("place", "value").count()
    )
    ranked_df = with_running_totals(
        counts_df,
        ["place"],
        "value",
        {"through": "count"},
        exceeds_window_limit(row_count),
    )
    # Find the smallest j whose rank is at or after the value's first occurrence.
    max_rank = max(row_count - 1, 1)
    j = greatest(
        expr(f"((through - count) * {parts} + {max_rank - 1}) div {max_rank}"),
        lit(first),
    )
    is_cut_point = (j < parts) & (j * (row_count - 1) < col("through") * parts)
    for index, value in sorted(
        ranked_df.filter(is_cut_point).select("place", "value").collect()
    ):
        cut_points[names[index]].append(value)
    return cut_points


def _count_cells(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a histogram with one cell per distinct in-band value and one per gap outside bands."""
    value = col("value")
    band_bounds = col("band_ends")
    in_band, bands_below = lit(False), lit(0)
    for band in range(len(QUARTILES)):
        low = band_bounds[2 * band]
        high = band_bounds[2 * band + 1]
        in_band |= value.between(low, high)
        bands_below += (value > high).cast("int")
    return (
        df.filter(value.isNotNull())
        .groupBy(*by, bands_below, when(in_band, value).otherwise(inf))
        .agg(
            count("*").alias("rows"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .select(*by, "rows", "least", "most")
    )


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate that finds the value at a 0-based rank in a group's histogram."""
    min_value = col("least")
    max_value = col("most")
    first_rank = col("rows_through") - col("rows")
    last_rank = col("rows_through") - 1
    return F.max(
        when(~rank.between(first_rank, last_rank), None)
        .when((rank == first_rank) | (min_value == max_value), min_value)
        .when(rank == last_rank, max_value)
        .otherwise(
            raise_error("A quartile lies outside the band promised by its sketch.")
        )
    )


def _quantile(probability: float) -> Column:
    position = (col("value_count") - 1) * probability
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
