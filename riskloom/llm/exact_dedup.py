"""Exact deduplication by Grace hashing.

Equality is always decided by an open-addressing hash table that compares full contents. Hashes only
select buckets and slots, so collisions affect performance but never the result.

1. Each scan task combines its duplicates map-side and writes the records to a spill table. A
   heavily duplicated text therefore produces one record per hash table flush, not one per copy.
2. The records are hash-partitioned, and each bucket streams through a memory-bounded hash table.
3. Records that overflow a full hash table go to the next spill table and are repartitioned with a
   different seed, until every bucket fits.

Spill tables are written to shared storage, so they survive executor loss.
"""

import functools
import hashlib
import itertools
from collections.abc import Iterator
from math import ceil

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    xxhash64,
)

from riskloom.llm.tasks import map_rows
from riskloom.sources.scratch import Workspace, materialize

TABLE_BYTES = 64 * 2**20

# Approximate Python memory overhead per entry or member, excluding the text itself.
_OVERHEAD_BYTES = 128
_RECORDS_SCHEMA = "first_id long, copies long, hash long, bytes long, content binary, members array<long>"
_OUTCOMES_SCHEMA = (
    "record long, first_id long, copies long, hash long, bytes long, content binary, "
    "holds_keeper boolean, text_sha256 string"
)


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that have identical text.

    Texts are compared after collapsing each run of ASCII whitespace to one space. The result has
    one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. ``table_bytes`` limits the memory used by
    each task's hash table.

    Null text is treated as empty. Exactly one row per group is kept, even with duplicate rows. Null
    ids sort last. A text larger than ``table_bytes`` is still compared in full. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"), _normalise_whitespace(col("text")).cast("binary")
    )
    with Workspace(docs.sparkSession, "exact-dedup") as work:
        combined = map_rows(
            texts,
            functools.partial(_combine_duplicates, limit=table_bytes),
            _RECORDS_SCHEMA,
        )
        records = work.store(
            combined.withColumn("record", monotonically_increasing_id())
        )
        groups = functools.reduce(DataFrame.union, _resolve(records, table_bytes, work))
        members = groups.join(records.select("record", "members"), "record").select(
            "*", posexplode("members").alias("place", "doc_id")
        )
        return materialize(
            members.select(
                "doc_id",
                col("first_id").alias("keep_id"),
                col("copies").alias("group_size"),
                (col("holds_keeper") & (col("place") == 0)).alias("kept"),
                "text_sha256",
            )
        )


def _normalise_whitespace(text: Column) -> Column:
    # Single spaces are already normalised; skipping them avoids one replacement per word.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _resolve(
    records: DataFrame, table_bytes: int, work: Workspace
) -> Iterator[DataFrame]:
    """Yield the records merged at each partitioning level, with their final group id and size."""
    min_buckets = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    merge = functools.partial(_merge_bucket, limit=table_bytes)
    for level in itertools.count():
        pending_bytes = records.agg(F.sum("bytes")).first()[0] or 0
        if level and not pending_bytes:
            return
        bucket_count = max(ceil(2 * pending_bytes / table_bytes), min_buckets)
        buckets = records.select(
            "record", "first_id", "copies", "hash", "content"
        ).repartition(bucket_count, xxhash64("hash", lit(level)))
        outcomes = work.store(map_rows(buckets, merge, _OUTCOMES_SCHEMA))
        yield outcomes.filter(col("bytes").isNull())
        records = outcomes.filter(col("bytes").isNotNull())


class ContentTable:
    """An open-addressing hash table with linear probing that maps full contents to members."""

    def __init__(self, limit: int):
        self._room = limit
        self._slots: list[tuple | None] = [None] * 64
        self.entries: list[tuple[int, bytes, list]] = []

    @property
    def is_full(self) -> bool:
        return self._room <= 0

    def add(self, content_hash: int, content: bytes, member) -> bool:
        """Add a member under ``content``. Return False if the key is new and the table is full."""
        slot = self._find(content_hash, content)
        entry = self._slots[slot]
        if entry is None:
            if self.is_full:
                return False
            entry = self._slots[slot] = (content_hash, content, [])
            self.entries.append(entry)
            self._room -= len(content) + _OVERHEAD_BYTES
            if 2 * len(self.entries) > len(self._slots):
                self._grow()
        entry[2].append(member)
        self._room -= _OVERHEAD_BYTES
        return True

    def _find(self, content_hash: int, content: bytes) -> int:
        """Return the slot holding ``content``, or the empty slot where it would be inserted."""
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) and entry[:2] != (content_hash, content):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (2 * len(self._slots))
        for entry in self.entries:
            self._slots[self._find(*entry[:2])] = entry


def _nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def _combine_duplicates(rows: Iterator[tuple], limit: int) -> Iterator[tuple]:
    """Combine rows into one record per distinct content, flushing whenever the hash table fills."""
    while True:
        table = ContentTable(limit)
        for doc_id, content in rows:
            table.add(xxhash.xxh3_64_intdigest(content) >> 1, content, doc_id)
            if table.is_full:
                break
        for content_hash, content, doc_ids in table.entries:
            doc_ids.sort(key=_nulls_last)
            yield doc_ids[0], len(doc_ids), content_hash, _estimate_bytes(
                content
            ), content, doc_ids
        if not table.is_full:
            return


def _merge_bucket(records: Iterator[tuple], limit: int) -> Iterator[tuple]:
    """Annotate each record with its group's smallest id and size, or spill it with its content.

    The hash table never evicts a key and rejects new keys once full, so the records for a given
    text are either all merged here or all spilled.
    """
    table = ContentTable(limit)
    for record_id, first_id, copies, content_hash, content in records:
        if not table.add(content_hash, content, (first_id, record_id, copies)):
            yield record_id, first_id, copies, content_hash, _estimate_bytes(
                content
            ), content, None, None
    for _, content, members in table.entries:
        keep_id, keep_record_id, _ = min(
            members, key=lambda member: (_nulls_last(member[0]), member[1])
        )
        size = sum(member[2] for member in members)
        digest = hashlib.sha256(content).hexdigest()
        for _, record_id, _ in members:
            yield record_id, keep_id, size, None, None, None, record_id == keep_record_id, digest


def _estimate_bytes(content: bytes) -> int:
    return len(content) + 2 * _OVERHEAD_BYTES
