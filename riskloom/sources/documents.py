"""Storage for small JSON documents: fitted state and job reports."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from riskloom.sources.files import FileSystem, join_path
from riskloom.sources.versions import VersionedFolder

_FILE_NAME = "document.json"

log = logging.getLogger(__name__)


def save_document(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically overwrite the document at ``path``."""
    with VersionedFolder(spark, path).next_version() as version_dir:
        text = json.dumps(content, indent=1)
        FileSystem(spark, version_dir).write_text(
            join_path(version_dir, _FILE_NAME), text
        )


def load_document(spark: SparkSession, path: str) -> Any:
    version_dir = VersionedFolder(spark, path).current()[-1].path
    return json.loads(
        FileSystem(spark, version_dir).read_text(join_path(version_dir, _FILE_NAME))
    )


def save_report(spark: SparkSession, output: str, **metrics: Any) -> dict[str, Any]:
    """Log a job's metrics and save them as the ``report`` document in its output directory."""
    log.info("%s: %s", output, json.dumps(metrics))
    save_document(spark, join_path(output, "report"), metrics)
    return metrics
