"""Intermediate tables in a scratch directory shared by all executors."""

import functools
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.session import settings
from riskloom.sources.files import FileSystem, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MissingInputError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return join_path(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    The result is computed only once, survives executor loss, and has size statistics that Spark
    can use to choose a join strategy.
    """
    path = new_scratch_path(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class Workspace:
    """Context manager for temporary intermediate tables.

    Tables are stored in a new scratch subdirectory, which is deleted on exit. Use ``materialize``
    for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        FileSystem(self.spark, self._folder).delete(self._folder)

    def store(
        self,
        table: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Write a DataFrame and read it back, cleaning up its shuffle files immediately."""
        path = join_path(self._folder, uuid.uuid4().hex)
        writer = table.write.partitionBy(*partition_by).options(**options or {})
        with settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            writer.parquet(path, compression="zstd")
        return self.spark.read.schema(schema or table.schema).parquet(path)
