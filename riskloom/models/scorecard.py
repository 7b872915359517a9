"""An additive points scorecard based on logistic regression over weights of evidence (WoE)."""

from dataclasses import asdict, dataclass
from math import log, log2
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from riskloom.features.evidence import WoeEncoding, build_woe_table, fit_edges
from riskloom.models.logistic import fit_logistic
from riskloom.models.scoring import predicted_class
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.sources.documents import load_document, save_document
from riskloom.sources.tables import from_records

# A customer whose odds of low risk are BASE_ODDS to 1 scores BASE_POINTS.
BASE_POINTS = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE_ODDS = 20

_POINTS_PER_MARGIN = -POINTS_TO_DOUBLE_ODDS / log(2)
_SCORE_OFFSET = BASE_POINTS - POINTS_TO_DOUBLE_ODDS * log2(BASE_ODDS)


@dataclass(frozen=True)
class Scorecard:
    """A binned WoE encoding and the logistic coefficients fitted on the encoded features."""

    evidence: WoeEncoding
    intercept: float
    coefficients: dict[str, float]
    params: dict[str, str]

    @classmethod
    def fit(cls, labelled_df: DataFrame, monotone: bool = False) -> Self:
        edges = fit_edges(labelled_df, monotone=monotone)
        encoding = WoeEncoding.of(edges, build_woe_table(labelled_df, edges))
        ((model, _),) = fit_logistic(
            encoding.transform(labelled_df, [LABEL]), list(edges)
        )
        coefficients = dict(zip(model.feature_names, model.weights))
        return cls(encoding, model.intercept, coefficients, dict(model.params))

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of high risk, ``predicted_class`` and ``score_points``."""
        woe_cols = self.evidence.encoded(customers_df)
        terms = array(
            *[
                woe_cols[name] * coefficient
                for name, coefficient in self.coefficients.items()
            ]
        )
        margin = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return (
            customers_df.withColumn("_margin", margin)
            .withColumn("probability", 1 / (1 + exp(-col("_margin"))))
            .withColumn("predicted_class", predicted_class())
            .withColumn(
                "score_points", _SCORE_OFFSET + _POINTS_PER_MARGIN * col("_margin")
            )
            .drop("_margin")
        )

    def reasons(
        self, customers_df: DataFrame, max_reasons: int = 4, key_col: str = CUSTOMER_ID
    ) -> DataFrame:
        """Return the features with the highest ``points_lost`` for each high-risk customer.

        Points lost are relative to the feature's highest-scoring bin. Ties break by feature name.
        """
        woe_cols = self.evidence.encoded(customers_df)
        losses = []
        for name, coefficient in self.coefficients.items():
            points_per_woe = _POINTS_PER_MARGIN * coefficient
            max_points = max(
                points_per_woe * woe for woe in self.evidence.weights[name]
            )
            points_delta = woe_cols[name] * points_per_woe - max_points
            losses.append(
                struct(points_delta.alias("change"), lit(name).alias("feature"))
            )
        is_high_risk = col("predicted_class") == 1
        top_losses = when(
            is_high_risk, F.slice(sort_array(array(*losses)), 1, max_reasons)
        )
        return (
            self.score(customers_df)
            .select(key_col, posexplode(top_losses).alias("place", "loss"))
            .filter("loss.change < 0")
            .select(
                key_col,
                (col("place") + 1).alias("reason_no"),
                "loss.feature",
                (-col("loss.change")).alias("points_lost"),
            )
        )

    def points_table(self, spark: SparkSession) -> DataFrame:
        """Return the points for each feature bin, covering the interval (``above``, ``up_to``].

        The row with a null feature holds the base points added to every customer's score.
        """
        rows = [{"points": _SCORE_OFFSET + _POINTS_PER_MARGIN * self.intercept}]
        for feature, coefficient in self.coefficients.items():
            edges = [None, *self.evidence.edges[feature], None]
            rows += (
                {
                    "feature": feature,
                    "bin_no": bin_no,
                    "above": edges[bin_no],
                    "up_to": edges[bin_no + 1],
                    "woe": woe,
                    "points": _POINTS_PER_MARGIN * coefficient * woe,
                }
                for bin_no, woe in enumerate(self.evidence.weights[feature])
            )
        schema = "feature string, bin_no int, above double, up_to double, woe double, points double"
        return from_records(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        document = load_document(spark, path)
        return cls(**document | {"evidence": WoeEncoding(**document["evidence"])})
