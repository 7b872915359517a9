"""Parquet tables with atomic overwrite, append and upsert."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from math import ceil
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.sources.documents import load_document, save_document
from riskloom.sources.files import join_path, escape_glob
from riskloom.sources.versions import Kind, Version, VersionedFolder

ROWS_PER_BUCKET = 2_000_000

_BUCKET = "key_bucket"
_BUCKET_COUNT = "_BUCKETS"
_DELETED = "_deleted"
_LAYOUT = "_layout"
_REWRITE_SHARE = 0.25


def require_columns(
    table: DataFrame, required: Iterable[str], label: str = "The input"
) -> None:
    missing_cols = [name for name in required if name not in table.columns]
    if missing_cols:
        raise MissingInputError(
            f"{label} lacks the required columns {', '.join(missing_cols)}."
        )


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read plain Parquet, or the current state of any table written by this library."""
    layout_path = join_path(path, _LAYOUT)
    if VersionedFolder(spark, layout_path).exists():
        df = KeyedTable(spark, path, load_document(spark, layout_path)["key"]).read()
    else:
        df = Table(spark, path).read()
    require_columns(df, required, f"The table at {path}")
    return df


def fingerprint(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading them."""
    paths = [escape_glob(unquote(uri)) for uri in table.inputFiles()]
    files_df = table.sparkSession.read.format("binaryFile").load(paths)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted state, using Arrow to avoid a Python job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``rows`` and return them read back from storage."""
    version_path = VersionedFolder(rows.sparkSession, path).write(
        rows.write.format("parquet")
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(version_path)


class Table(VersionedFolder):
    """A Parquet table with atomic batch appends."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(*self.data_paths())
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                raise MissingInputError(
                    f"There are no Parquet files at {self.path}."
                ) from error
            raise

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append a batch, unless one with the same tag has already been committed."""
        if not self.has(tag):
            self.write(rows.write.format("parquet"), Kind.PART, tag)


class KeyedTable(VersionedFolder):
    """A merge-on-read table that supports upserts and deletes by key.

    An upsert writes only the changed rows, which reads merge with the latest full snapshot. To keep
    reads fast, every ``max_upserts`` upserts are compacted into one. The snapshot is rewritten only
    once the changes reach a quarter of its size. If ``sought_by`` is set, the snapshot is
    partitioned by a hash of that column, so that selective lookups scan only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_upserts: int = 32,
        sought_by: str | None = None,
        sole_writer: bool = False,
    ):
        super().__init__(spark, path, sole_writer)
        self.key = list(key)
        self.max_upserts = max_upserts
        self.sought_by = sought_by

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless the table exists. Keys may be null or duplicated."""
        if not self.exists():
            self._declare(rows.schema)
            self._write_full(rows)

    @functools.cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(
            load_document(self.spark, join_path(self.path, _LAYOUT))["schema"]
        )

    def upsert(
        self,
        rows: DataFrame,
        tag: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert rows, replacing all stored rows with the same key. Skip already applied tags.

        ``rows`` must have unique, non-null keys. Keys that appear in ``replacing`` but not in
        ``rows`` are deleted.
        """
        if self.has(tag):
            return
        self._declare(rows.schema)
        if self.exists():
            self._compact()
        changes_df = rows.withColumn(_DELETED, lit(False))
        if replacing is not None:
            tombstones_df = replacing.select(*self.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.write(changes_df.write.format("parquet"), Kind.PART, tag)

    def upserted(self, version: Version) -> DataFrame:
        """Return the rows inserted or updated by a single upsert."""
        return _drop_tombstones(self._changes(version))

    def read(
        self, matching: DataFrame | None = None, before: Version | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state just before a given version.

        If ``matching`` is given, rows are filtered by a semi join on all of its columns. The join
        runs before the upserts are merged, so the snapshot is not shuffled as long as ``matching``
        is small enough to broadcast.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        snapshot, upserts = self._layers(before)
        dfs = (
            [filter_matching(_drop_tombstones(self._net_changes(upserts)))]
            if upserts
            else []
        )
        if snapshot:
            snapshot_df = filter_matching(self._read_full(snapshot, matching))
            if upserts:
                snapshot_df = snapshot_df.join(
                    self._changes(*upserts), self.key, "left_anti"
                )
            dfs.append(snapshot_df)
        return functools.reduce(DataFrame.unionByName, dfs).select(self.schema.names)

    def _declare(self, schema: StructType) -> None:
        """Save the key and schema as table metadata, so that readers need not supply them."""
        layout_path = join_path(self.path, _LAYOUT)
        if not VersionedFolder(self.spark, layout_path).exists():
            save_document(
                self.spark, layout_path, {"key": self.key, "schema": schema.jsonValue()}
            )

    def _layers(
        self, before: Version | None = None
    ) -> tuple[Version | None, list[Version]]:
        """Return the full snapshot, if any, and the upserts committed after it."""
        first, *rest = self.current(before)
        return (first, rest) if first.kind is Kind.FULL else (None, [first, *rest])

    def _compact(self) -> None:
        snapshot, upserts = self._layers()
        if len(upserts) < self.max_upserts:
            return
        changed_bytes = sum(self._files.size(upsert.path) for upsert in upserts)
        if snapshot and changed_bytes < _REWRITE_SHARE * self._files.size(
            snapshot.path
        ):
            self.write(self._net_changes(upserts).write.format("parquet"), Kind.MERGED)
        else:
            self._write_full(self.read())

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.sought_by), lit(num_buckets))

    def _write_full(self, rows: DataFrame) -> None:
        num_buckets = ceil(rows.count() / ROWS_PER_BUCKET) if self.sought_by else 1
        with self.next_version() as path:
            writer = rows.write
            if num_buckets > 1:
                self._files.write_text(join_path(path, _BUCKET_COUNT), str(num_buckets))
                # Rebalance so that a bucket skewed by a hot key is split across several tasks.
                bucketed_df = rows.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
                    "rebalance", _BUCKET
                )
                writer = bucketed_df.write.partitionBy(_BUCKET)
            writer.mode("append").parquet(path)

    def _read_full(self, snapshot: Version, matching: DataFrame | None) -> DataFrame:
        """Read the snapshot, pruning to the buckets that may hold matching rows when possible."""
        df = self.spark.read.schema(self.schema).parquet(snapshot.path)
        marker_path = join_path(snapshot.path, _BUCKET_COUNT)
        has_lookup_col = matching is not None and self.sought_by in matching.columns
        if has_lookup_col and self._files.exists(marker_path):
            buckets_df = matching.select(
                self._bucket(int(self._files.read_text(marker_path)))
            ).distinct()
            # Literal filters always prune partitions; dynamic pruning applies only in some plans.
            df = df.where(
                col(_BUCKET).isin([bucket for (bucket,) in buckets_df.collect()])
            )
        return df.drop(_BUCKET)

    def _changes(self, *upserts: Version) -> DataFrame:
        schema = StructType(list(self.schema)).add(_DELETED, "boolean")
        return self.spark.read.schema(schema).parquet(
            *[upsert.path for upsert in upserts]
        )

    def _net_changes(self, upserts: Sequence[Version]) -> DataFrame:
        """Merge the upserts, keeping the latest change for each key."""
        if len(upserts) == 1:
            return self._changes(*upserts)
        versioned_dfs = [
            self._changes(v).withColumn("_number", lit(v.number)) for v in upserts
        ]
        # Within one upsert, a row takes precedence over a tombstone with the same key.
        precedence = struct("_number", ~col(_DELETED))
        latest = max_by(struct(*self.schema.names, _DELETED), precedence).alias(
            "latest"
        )
        changes_df = functools.reduce(DataFrame.union, versioned_dfs)
        return changes_df.groupBy(self.key).agg(latest).select("latest.*")


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~col(_DELETED)).drop(_DELETED)
