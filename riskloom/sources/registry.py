"""The model registry: an append-only table with one row per version of each named model."""

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from riskloom.errors import ModelNotFoundError
from riskloom.features.preprocessor import Preprocessor
from riskloom.models.kmeans import Centres
from riskloom.models.model import TreeNode, RiskModel
from riskloom.schemas import MODEL_VERSIONS_SCHEMA
from riskloom.sources.tables import Table, from_records

SERVED_MODEL = "customer_risk"


class ModelRegistry:
    """Versioned models stored at a path. Can also read a plain Parquet table of versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = Table(spark, path)

    def versions(self) -> DataFrame:
        return self._table.read(MODEL_VERSIONS_SCHEMA)

    def copy_from(self, source: "ModelRegistry") -> None:
        """Seed this registry with another registry's versions. Subsequent calls are no-ops."""
        self._table.append(source.versions(), tag="copy")

    def register(
        self, name: str, models: Sequence[RiskModel], tag: str | None = None
    ) -> list[RiskModel]:
        """Atomically register the models as the next versions of ``name`` and return them.

        If models were already registered under the same tag, those are returned instead.
        """
        if existing_models := self.registered_under(tag):
            return existing_models
        last_id, last_version = self._last_numbers(name)
        versioned_models = [
            replace(model, name=name, version=version)
            for version, model in enumerate(models, last_version + 1)
        ]
        records = [
            _to_record(model, model_id, self._table.path)
            for model_id, model in enumerate(versioned_models, last_id + 1)
        ]
        self._table.append(
            from_records(self.spark, records, MODEL_VERSIONS_SCHEMA), tag
        )
        return versioned_models

    def registered_under(self, tag: str | None) -> list[RiskModel]:
        """Return the models registered with a tag, in ascending version order."""
        if (batch := self._table.tagged().get(tag)) is None:
            return []
        batch_df = self.spark.read.schema(MODEL_VERSIONS_SCHEMA).parquet(batch.path)
        return sorted(_collect_models(batch_df), key=lambda model: model.version)

    def load(
        self,
        name: str = SERVED_MODEL,
        version: int | None = None,
        model_type: str | None = None,
    ) -> RiskModel:
        """Load a model version (the latest by default), optionally filtering by model type."""
        filters = {
            "model_name": name,
            "model_version": version,
            "model_type": model_type,
        }
        filters = {
            column: value for column, value in filters.items() if value is not None
        }
        models = self._newest(1, filters)
        if not models:
            raise ModelNotFoundError(
                f"The registry at {self._table.path} has no model {filters}."
            )
        return models[0]

    def load_newest(self, name: str, count: int) -> list[RiskModel]:
        """Load up to ``count`` versions of a model, latest first."""
        return self._newest(count, {"model_name": name})

    def previous_version(self, name: str = SERVED_MODEL) -> int:
        """Return the second-highest version number, which is the rollback target."""
        versions_df = self.versions().filter(col("model_name") == name)
        latest_rows = (
            versions_df.select("model_version").orderBy(desc("model_version")).take(2)
        )
        if len(latest_rows) < 2:
            raise ModelNotFoundError(f"The model {name} has no earlier version.")
        return latest_rows[1].model_version

    def load_all(self, name: str | None = None) -> list[RiskModel]:
        """Load all model versions, optionally filtering by model name."""
        versions_df = self.versions()
        models = _collect_models(
            versions_df.filter(col("model_name") == name) if name else versions_df
        )
        if not models:
            reason = f"has no model {name}" if name else "is empty"
            raise ModelNotFoundError(f"The registry at {self._table.path} {reason}.")
        return models

    def _newest(self, count: int, filters: dict[str, Any]) -> list[RiskModel]:
        versions_df = self.versions()
        for column, value in filters.items():
            versions_df = versions_df.filter(col(column) == value)
        return _collect_models(versions_df.orderBy(desc("model_version")).limit(count))

    def _last_numbers(self, name: str) -> tuple[int, int]:
        if not self._table.exists():
            return 0, 0
        version = when(col("model_name") == name, col("model_version"))
        last_id, last_version = (
            self.versions().agg(F.max("model_id"), F.max(version)).first()
        )
        return last_id or 0, last_version or 0


def serialize_params(model: RiskModel) -> list[dict[str, str | None]]:
    """Serialize a model's parameters as records for table storage."""
    return [{"param": name, "setting": value} for name, value in model.params.items()]


def _to_record(model: RiskModel, model_id: int, registry_path: str) -> dict[str, Any]:
    preprocessor = model.preprocessor and json.dumps(
        model.preprocessor.to_document(registry_path)
    )
    return {
        "model_id": model_id,
        "model_name": model.name,
        "model_version": model.version,
        "model_type": model.model_type,
        "registered_at": datetime.now(UTC),
        "feature_names": model.feature_names,
        "intercept": model.intercept,
        "weights": model.weights,
        "nodes": [node._asdict() for node in model.nodes],
        "params": serialize_params(model),
        "preprocessor": preprocessor,
        "centres": model.centres and model.centres.points,
    }


def _collect_models(df: DataFrame) -> list[RiskModel]:
    return [
        _from_record(df.sparkSession, record) for record in df.toArrow().to_pylist()
    ]


def _from_record(spark: SparkSession, record: dict[str, Any]) -> RiskModel:
    preprocessor = record["preprocessor"]
    centres = record["centres"]
    return RiskModel(
        model_type=record["model_type"],
        feature_names=tuple(record["feature_names"]),
        intercept=record["intercept"],
        weights=tuple(record["weights"]),
        nodes=tuple(TreeNode(**node) for node in record["nodes"]),
        params={entry["param"]: entry["setting"] for entry in record["params"] or ()},
        preprocessor=preprocessor
        and Preprocessor.from_document(spark, json.loads(preprocessor)),
        centres=None if centres is None else Centres.of(centres),
        name=record["model_name"],
        version=record["model_version"],
    )
