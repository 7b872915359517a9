"""Feature engineering steps as ``pyspark.ml`` stages, for use in MLlib pipelines.

model = Pipeline(stages=[CustomerRollup(), FeatureEncoder()]).fit(transactions)
model.save(path)
features = PipelineModel.load(path).transform(new_transactions)
"""

from datetime import datetime

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from riskloom.features.preprocessor import Preprocessor
from riskloom.features.rfm import DEFAULT_SNAPSHOT, customer_rfm
from riskloom.session import cached
from riskloom.sources.files import join_path


def _text_param(name: str, doc: str) -> Param[str]:
    return Param(Params._dummy(), name, doc, TypeConverters.toString)


class CustomerRollup(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Aggregates transactions into the unscaled customer table."""

    snapshot = _text_param(
        "snapshot", "the instant that recency is measured to, in ISO format"
    )

    def __init__(self, snapshot: datetime = DEFAULT_SNAPSHOT):
        super().__init__()
        self._set(snapshot=snapshot.isoformat())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return customer_rfm(
            dataset, datetime.fromisoformat(self.getOrDefault(self.snapshot))
        )


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.preprocessor.save(
            self.sparkSession, join_path(path, "preprocessor")
        )


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> "FeatureEncoderModel":
        model = super().load(path)
        model.preprocessor = Preprocessor.load(
            self.sparkSession, join_path(path, "preprocessor")
        )
        return model


class FeatureEncoderModel(Model, MLReadable, MLWritable):
    """Transforms the unscaled customer table into the feature table."""

    def __init__(self, preprocessor: Preprocessor = Preprocessor()):
        super().__init__()
        self.preprocessor = preprocessor

    def write(self) -> _EncoderWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> _EncoderReader:
        return _EncoderReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preprocessor.transform(dataset)


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits log transformation, standardisation and one-hot encoding on unscaled customer data."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        with cached(dataset):
            return FeatureEncoderModel(Preprocessor.fit(dataset))
