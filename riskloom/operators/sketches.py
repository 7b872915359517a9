"""Limit the cost of merging sketches on very large inputs."""

from pyspark.sql import DataFrame

MAX_SKETCHING_TASKS = 16_384


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each task emits one sketch per group, up to a few hundred kilobytes each, and a single task
    merges all sketches for a group. A million input splits would make that merge the bottleneck.
    """
    return df.coalesce(MAX_SKETCHING_TASKS)
