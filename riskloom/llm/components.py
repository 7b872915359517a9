"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom.sources.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` has the same two columns, with ``node`` greater than ``root``. Roots have no output
    row of their own. Each step is a per-node minimum and a join, so adjacency lists are never
    collected, and the number of iterations is logarithmic in the component size.
    """
    edges = workspace.store(edges.distinct())
    while not _has_converged(edges):
        edges = workspace.store(_small_star(_large_star(edges)).distinct())
    return edges


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour."""
    joined = edges.join(
        _parents(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("parent", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_node = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    return edges.join(_parents(edges), "node").select(
        new_node.alias("node"), col("parent").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root points to another node."""
    endpoints = edges.select(
        "node", lit(1).alias("roots"), lit(0).alias("is_root")
    ).union(edges.select("root", lit(0), lit(1)))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
