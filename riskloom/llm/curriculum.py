"""Curriculum data mixing with source weights that vary over training.

A source's schedule lists its weight at evenly spaced points from the start (0) to the end (1) of
training, with linear interpolation between them. The schedule's integral determines the source's
word budget. Its running integral is the source's cumulative demand, and each document is
positioned where that demand reaches the document's midpoint.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    equal_null,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.text import hint_shuffle_hash, word_count
from riskloom.sources.scratch import Workspace, materialize

MAX_EPOCHS = 3


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources in ``docs``, in code point order, nulls last."""
    choices = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        schedules
    )
    return docs.select("source").distinct().withColumn("schedule", get(choices, index))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``docs`` (doc_id, text, source) is sampled in training.

    ``schedules`` has one row per ``source`` with its ``schedule``, an array of non-negative
    weights. The total budget is ``share`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and any shortfall is redistributed to the others by
    weight. Each source cycles through whole documents in a seeded shuffle order and stops within
    half a document of its target.

    The result is sorted by ``position``, from 0 to 1, and has one row per sample: ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, ``target``, ``epoch`` and ``position``. An
    unsampled document has one row with the last two null. Ties are broken by ascending id.

    A null source is treated as a regular source. Texts without words, sources without a schedule or
    weight, and rows with a null id are never sampled; null-id rows count as one empty document.
    Rows with the same id and source are sampled together, as one document of their total size.
    Other columns are ignored, and empty input returns no rows.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1."
        )
    size = when(col("doc_id").isNotNull(), word_count(col("text"))).otherwise(0)
    with Workspace(docs.sparkSession, "curriculum") as workspace:
        sizes = workspace.store(
            docs.groupBy("doc_id", "source").agg(F.sum(size).alias("size"))
        )
        targets = _with_targets(
            _integrate_schedules(sizes, schedules), share, max_epochs
        )
        samples = workspace.store(
            _explode_epochs(_with_offsets(sizes, targets, seed), max_epochs)
        )
        return materialize(
            samples.orderBy(asc_nulls_last("position"), "doc_id", "epoch")
        )


def sort_by_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the full rows of ``docs``, once per planned sample, range-sorted by position."""
    samples = plan.filter(col("position").isNotNull()).select(
        "doc_id", "source", "position"
    )
    join_condition = [
        col("row.doc_id") == col("doc_id"),
        equal_null("row.source", "source"),
    ]
    joined = docs.select(struct("*").alias("row")).join(
        hint_shuffle_hash(samples), join_condition
    )
    return joined.orderBy("position", "doc_id").select("row.*")


def _join_on_source(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``source`` and any extra join keys."""
    join_keys = ["source", *extra_keys]
    right = right.withColumnsRenamed({name: f"other_{name}" for name in join_keys})
    join_condition = [equal_null(name, f"other_{name}") for name in join_keys]
    return left.join(right, join_condition, how).drop(
        *[f"other_{name}" for name in join_keys]
    )


def _integrate_schedules(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, cumulative ``areas`` under its schedule, and mean ``weight``."""
    raw_schedule = when(F.size("schedule") > 0, col("schedule").cast("array<double>"))
    validated = transform(
        coalesce(raw_schedule, array(lit(0.0))),
        lambda weight: when((weight >= 0) & (weight < float("inf")), weight).otherwise(
            raise_error(lit("A schedule's weights must be finite and not negative."))
        ),
    )
    points = when(F.size(validated) == 1, concat(validated, validated)).otherwise(
        validated
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(
        source_sizes, schedules.select("source", "schedule"), how="left"
    )

    n_segments = F.size("schedule") - 1
    segment_areas = zip_with(
        F.slice("schedule", 1, n_segments),
        F.slice("schedule", 2, n_segments),
        lambda a, b: (a + b) / 2,
    )
    cumulative_areas = aggregate(
        segment_areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    sources = sources.withColumn("schedule", points).withColumn(
        "areas", cumulative_areas
    )
    return sources.withColumn("weight", element_at("areas", -1) / n_segments)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap (water-filling).

    Sources are exhausted in order of cap per unit of weight. Assuming all preceding sources are
    exhausted gives a candidate number of words per unit of weight, and the true level is the
    maximum candidate. The unpartitioned windows hold only one row per source.
    """
    weight = col("weight")
    cap = when(weight > 0, max_epochs * col("source_size")).otherwise(0).cast("double")
    window = Window.orderBy(try_divide(cap, weight), "source")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_frame = window.rowsBetween(Window.unboundedPreceding, -1)

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(full_frame) - coalesce(
            F.sum(used).over(prior_frame), lit(0.0)
        )

    level = try_divide(
        remaining(share * col("source_size"), cap), remaining(weight, weight)
    )
    target = least(cap, weight * F.max("level").over(full_frame))
    return sources.withColumn("level", level).withColumn("target", target)


def _with_offsets(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add each document's source target and its word ``offset`` in the shuffled source.

    The seeded order is split into about sqrt(row count) slices. Prefix sums are computed within
    and then across slices, which avoids skew when one source has most of the rows.
    """
    slice_width = (2**63 - 1) // (isqrt(sizes.count()) + 1)
    hashed = sizes.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1)
    )
    sliced = hashed.withColumn("slice", expr(f"draw div {slice_width}"))

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    slice_sizes = sliced.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    start = sum_preceding(Window.partitionBy("source").orderBy("slice"))
    starts = _join_on_source(
        slice_sizes.select("source", "slice", start.alias("start")), targets
    )
    local_offset = sum_preceding(
        Window.partitionBy("source", "slice").orderBy("draw", "doc_id")
    )
    return _join_on_source(sliced, starts, "slice").withColumn(
        "offset", col("start") + local_offset
    )


def _explode_epochs(docs: DataFrame, max_epochs: int) -> DataFrame:
    def midpoint(epoch: Column) -> Column:
        return epoch * col("source_size") + col("offset") + col("size") / 2

    epochs = F.filter(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: (col("size") > 0) & (midpoint(epoch) <= col("target")),
    )
    position = _invert_schedule(try_divide(midpoint(col("epoch")), "target"))
    return docs.withColumn("epoch", explode_outer(epochs)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "epoch",
        position.alias("position"),
    )


def _invert_schedule(fraction: Column) -> Column:
    """Solve a segment's quadratic for the position where demand hits ``fraction`` of the target."""
    area = fraction * element_at("areas", -1)
    segment = (
        F.size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1
    )
    remaining_area = area - get("areas", segment)
    w0 = get("schedule", segment)
    w1 = get("schedule", segment + 1)
    interpolated_weight = sqrt(
        greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, lit(0.0))
    )
    offset = try_divide(2 * remaining_area, w0 + interpolated_weight)
    return (segment + when(offset > 1, 1.0).otherwise(offset)) / (
        F.size("schedule") - 1
    )
