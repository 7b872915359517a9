"""End-to-end pipeline from raw transactions to a risk score per customer."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.errors import RiskloomError
from riskloom.features.preprocessor import Preprocessor
from riskloom.features.rfm import DEFAULT_SNAPSHOT
from riskloom.functions.times import epoch_micros
from riskloom.models.scoring import PREDICTION_COLUMNS, score_customers
from riskloom.models.segments import PROFILE_MEASURES
from riskloom.plans.features import build_features
from riskloom.plans.labels import label_features, load_centres
from riskloom.plans.training import TrainingSettings, train_models
from riskloom.schemas import LABEL
from riskloom.sources.documents import load_document, save_document
from riskloom.sources.files import join_path
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import fingerprint, read_table, replace_table
from riskloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """A named, resumable pipeline run over a transaction table.

    Each stage writes to its own subdirectory of ``output`` and reads only upstream outputs, so it
    can also run standalone. Reusing a name resumes that run, provided its input files are
    unchanged. A new name reruns all stages, overwriting the tables and adding model versions.
    ``settings.key`` identifies the entity to score, such as a customer or an account.
    """

    spark: SparkSession
    source: str
    output: str
    name: str = "first"
    snapshot: datetime = DEFAULT_SNAPSHOT
    settings: TrainingSettings = TrainingSettings()

    def run(self) -> DataFrame:
        """Run the pipeline from the first unfinished stage and return the scores.

        A stage is marked finished only after all its outputs have been written.
        """
        inputs = {
            "source": str(self.source),
            "files": fingerprint(read_table(self.spark, self.source)),
            "snapshot": epoch_micros(self.snapshot),
            "settings": repr(self.settings),
        }
        for stage in (self.build_features, self.label, self.train, self.score):
            marker_path = self._path("finished", self.name, stage.__name__)
            if not VersionedFolder(self.spark, marker_path).exists():
                stage()
                save_document(self.spark, marker_path, inputs)
            elif load_document(self.spark, marker_path) == inputs:
                log.info(
                    "Stage %s of run %s is already finished.", stage.__name__, self.name
                )
            else:
                raise RiskloomError(
                    f"The run {self.name} had other inputs; choose a new name."
                )
        return self._read("scoring", "scores")

    def build_features(self) -> None:
        output_dir = self._path("features")
        build_features(
            self.spark, self.source, output_dir, self.snapshot, self.settings.key
        )

    def label(self) -> None:
        features_df = self._read("features", "features")
        customers_df = self._read("features", "customers")
        label_features(
            features_df, customers_df, self._path("labels"), key=self.settings.key
        )

    def train(self) -> None:
        train_models(
            self.spark,
            self._path("labels", "labelled"),
            self._path("training"),
            self.settings,
            preprocessor=Preprocessor.load(
                self.spark, self._path("features", "preprocessor")
            ),
            centres=load_centres(self.spark, self._path("labels")),
            run_name=self.name,
        )

    def score(self) -> None:
        """Score labelled customers with the latest model and include quarantined ones unscored."""
        registry = ModelRegistry(self.spark, self._path("training", "registry"))
        model = registry.load(self.settings.model_name)
        labelled_df = self._read("labels", "labelled")
        split_df = self.settings.split(labelled_df).assign(labelled_df).drop("fold_no")
        scored_df = score_customers(split_df, model).select(
            self.settings.key,
            "is_scored",
            lit(model.version).alias("model_version"),
            LABEL,
            "split_name",
            *PREDICTION_COLUMNS,
        )
        quarantined_df = self._read("labels", "quarantine")
        unscored_df = quarantined_df.select(
            self.settings.key, lit(False).alias("is_scored")
        )
        output_df = scored_df.unionByName(unscored_df, allowMissingColumns=True)
        replace_table(output_df, self._path("scoring", "scores"))

    def described_scores(self) -> DataFrame:
        """Return a finished run's scores, enriched with each key's unscaled measures and segment."""
        key = self.settings.key
        measures_df = self._read("features", "customers").select(key, *PROFILE_MEASURES)
        segments_df = self._read("labels", "segments").select(key, "segment")
        joined_df = measures_df.join(self._read("scoring", "scores"), key).join(
            segments_df, key, "left"
        )
        metadata_cols = "is_scored", "segment", LABEL, "split_name", "model_version"
        return joined_df.select(
            *measures_df.columns, *metadata_cols, *PREDICTION_COLUMNS
        )

    def _path(self, *parts: str) -> str:
        return join_path(self.output, *parts)

    def _read(self, *parts: str) -> DataFrame:
        return read_table(self.spark, self._path(*parts))
