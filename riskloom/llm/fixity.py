"""Integrity checks for WARC file replicas using Merkle trees.

Each file is read once and hashed into a tree. Level 0 holds its records, level 1 groups records
that start in the same offset range, each higher level groups consecutive ranges, and the top level
is the root. Trees are much smaller than the files, so each site can build its own and transfer only
those. The audit compares the roots, then descends level by level into mismatched nodes only.
"""

import functools
import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    nvl,
    size,
    struct,
    try_element_at,
    when,
)

from riskloom.llm.tasks import map_rows
from riskloom.llm.warc import split_records
from riskloom.session import settings
from riskloom.sources.scratch import Workspace, materialize

_NODES_SCHEMA = (
    "replica string, archive string, node long, parent long, digest binary, "
    "length long, target_uri string, is_readable boolean, occurrence int, level int"
)
# Keep Arrow batches small: each row holds a whole file, and each batch is copied several times
# before it reaches the task.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: bytes per offset range, fanout of higher nodes, and root level."""

    range_bytes: int = 2**16
    fanout: int = 32
    root_level: int = 4

    def parent(self, level: int, node: int) -> int:
        """Return the parent id. Leaf ids are byte offsets; other ids are indexes within a level."""
        if level + 1 >= self.root_level:
            return 0
        return node // (self.fanout if level else self.range_bytes)


def audit_replicas(
    files: DataFrame, replicas: Sequence[str], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Build and compare the Merkle trees of ``files`` (replica, archive, content)."""
    spark = files.sparkSession
    with Workspace(spark, "trees") as workspace, settings(spark, _SMALL_BATCH_CONF):
        trees = workspace.store(build_trees(files, shape), partition_by=["level"])
        return compare_trees(trees, replicas, shape)


def build_trees(files: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Return each file's Merkle tree nodes. Partition by ``level`` to read levels independently.

    Every byte is hashed, including unreadable records. Rows with a null replica, archive or content
    are dropped. An empty file has only a root. Other columns are ignored.
    """
    valid_files = files.select("replica", "archive", "content").dropna()
    return map_rows(
        valid_files, functools.partial(_build_nodes, shape=shape), _NODES_SCHEMA
    )


def compare_trees(
    trees: DataFrame, replicas: Sequence[str], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Find the records where each of the given replicas differs from the majority.

    Each row has the ``archive``, the ``replica``, a ``finding``, and the record's ``offset``,
    ``length`` and ``target_uri`` from the majority, falling back to this replica. Findings are:

    * ``lost``: the majority has the record, but it is missing or modified in this replica.
    * ``moved``: the record is unchanged, but its offset differs from the majority's.
    * ``foreign``, ``unreadable``: a valid record or unparseable bytes that the majority lacks. A
      lost record that was modified rather than deleted also appears as one of these.
    * ``disputed``: exactly half of the replicas have the record, or no offset has a majority.
    * ``absent``: the file is missing from the replica. The record columns are null.
    * ``intact``: the only row for a file with no other findings.

    Duplicate files count once, and empty input returns no rows.
    """
    replicas = sorted(set(replicas))
    trees = trees.filter(col("replica").isin(replicas))
    with Workspace(trees.sparkSession, "audit") as workspace:
        candidates = roots = trees.filter(col("level") == shape.root_level)
        for level in reversed(range(shape.root_level)):
            mismatched = workspace.store(
                _find_mismatched_nodes(candidates, len(replicas))
            )
            children = trees.filter(col("level") == level)
            candidates = children.join(mismatched, ["archive", "parent"], "left_semi")

        archives = roots.groupBy("archive").agg(collect_set("replica").alias("holders"))
        files = archives.withColumn("replica", explode(lit(replicas))).select(
            "archive",
            "replica",
            array_contains("holders", col("replica")).alias("is_there"),
        )
        findings = _vote_on_records(candidates, replicas).withColumn(
            "is_there", lit(True)
        )
        finding = when(~col("is_there"), "absent").otherwise(
            nvl("finding", lit("intact"))
        )
        report = files.join(findings, files.columns, "left").withColumn(
            "finding", finding
        )
        return materialize(report.drop("is_there"))


def _build_nodes(files: Iterator[tuple], shape: TreeShape) -> Iterator[tuple]:
    for replica, archive, content in files:
        nodes = []
        digest_counts = Counter()
        view = memoryview(content)
        for offset, end, uri, is_readable in split_records(
            content, archive.endswith(".gz")
        ):
            digest = hashlib.sha256(view[offset:end]).digest()
            nodes.append((offset, digest))
            digest_counts[digest] += 1
            metadata = end - offset, uri, is_readable, digest_counts[digest]
            yield replica, archive, offset, shape.parent(
                0, offset
            ), digest, *metadata, 0
        for level in range(1, shape.root_level + 1):
            by_parent = itertools.groupby(
                nodes, lambda child: shape.parent(level - 1, child[0])
            )
            nodes = [(node, _hash_children(children)) for node, children in by_parent]
            if level == shape.root_level and not nodes:
                nodes = [(0, _hash_children(()))]
            for node, digest in nodes:
                yield replica, archive, node, shape.parent(level, node), digest, *[
                    None
                ] * 4, level


def _hash_children(children: Iterator[tuple[int, bytes]]) -> bytes:
    return hashlib.sha256(
        b"".join(node.to_bytes(8) + digest for node, digest in children)
    ).digest()


def _find_mismatched_nodes(nodes: DataFrame, replica_count: int) -> DataFrame:
    """Return nodes that are missing or differ in any replica, as the parents to descend into."""
    is_consistent = (size(collect_set("replica")) == replica_count) & (
        F.min("digest") == F.max("digest")
    )
    compared = nodes.groupBy("archive", "node").agg(is_consistent.alias("agreed"))
    return compared.filter(~col("agreed")).select(
        "archive", col("node").alias("parent")
    )


def _vote_on_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Match candidate records by digest and classify each by majority vote across replicas."""
    grouped = records.groupBy("archive", "digest", "occurrence").agg(
        map_from_entries(collect_set(struct("replica", "node"))).alias("offsets"),
        *[F.max(name).alias(name) for name in ("length", "target_uri", "is_readable")],
    )

    def has_majority(offset: Column) -> Column:
        return 2 * size(map_filter("offsets", lambda _, other: other == offset)) > len(
            replicas
        )

    majority_offset = get(F.filter(map_values("offsets"), has_majority), 0)
    replica_offset = try_element_at("offsets", "replica")
    vote_margin = 2 * size("offsets") - len(replicas)
    finding = (
        when(replica_offset.isNull(), when(vote_margin > 0, "lost"))
        .when(
            vote_margin < 0, when(col("is_readable"), "foreign").otherwise("unreadable")
        )
        .when(majority_offset.isNull(), "disputed")
        .when(replica_offset != majority_offset, "moved")
    )
    offset = coalesce(majority_offset, replica_offset, array_min(map_values("offsets")))
    return (
        grouped.withColumn("replica", explode(lit(replicas)))
        .withColumns({"finding": finding, "offset": offset})
        .filter(col("finding").isNotNull())
        .select("archive", "replica", "finding", "offset", "length", "target_uri")
    )
