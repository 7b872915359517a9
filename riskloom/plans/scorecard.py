"""Traditional credit scoring jobs: screen predictors and build a points-based scorecard."""

from pyspark.sql import DataFrame

from riskloom.errors import SingleClassError
from riskloom.evaluation.metrics import METRICS, evaluate
from riskloom.features.columns import expand_indicators
from riskloom.features.evidence import WoeEncoding, build_woe_table, fit_edges
from riskloom.models.scorecard import Scorecard
from riskloom.models.split import StratifiedSplit
from riskloom.schemas import CUSTOMER_ID, LABEL, PARAMS_TYPE
from riskloom.sources.files import join_path
from riskloom.sources.tables import Table, from_records, replace_table

_SCORES_SCHEMA = (
    f"{CUSTOMER_ID} string, split_name string, {LABEL} int, "
    "probability double, predicted_class int, score_points double"
)
_RUN_RECORD_SCHEMA = ", ".join(
    [
        f"params {PARAMS_TYPE.simpleString()}, train_rows bigint, test_rows bigint",
        *[f"{name} double" for name in METRICS],
    ]
)


def fit_woe_encoding(
    labelled: DataFrame, output: str, monotone: bool = False
) -> DataFrame:
    """Fit a weight of evidence (WoE) encoding and write each feature's ``bins``.

    The encoding is saved to ``evidence`` so that it can be applied to other customers. With
    ``monotone``, bins are merged until each feature's WoE is monotonic.
    """
    labelled = expand_indicators(labelled)
    edges = fit_edges(labelled, monotone=monotone)
    bins = replace_table(build_woe_table(labelled, edges), join_path(output, "bins"))
    WoeEncoding.of(edges, bins).save(
        labelled.sparkSession, join_path(output, "evidence")
    )
    return bins


def build_scorecard(
    labelled: DataFrame, output: str, monotone: bool = False
) -> DataFrame:
    """Fit a scorecard on the training set and score all customers.

    Writes the ``scorecard``, its ``points`` per bin and the ``scores``, and appends the test
    metrics to ``runs``. Single-class training data produces only an empty ``scores`` table.
    See ``fit_woe_encoding`` for ``monotone``.
    """
    spark = labelled.sparkSession
    labelled = expand_indicators(labelled)
    split = StratifiedSplit.fit(labelled)
    empty_scores = from_records(spark, [], _SCORES_SCHEMA)
    try:
        scorecard = Scorecard.fit(split.train(labelled).drop("fold_no"), monotone)
    except SingleClassError:
        return replace_table(empty_scores, join_path(output, "scores"))
    scorecard.save(spark, join_path(output, "scorecard"))
    replace_table(scorecard.points_table(spark), join_path(output, "points"))
    scores = scorecard.score(split.assign(labelled)).select(empty_scores.columns)
    scores = replace_table(scores, join_path(output, "scores"))

    test_metrics = evaluate(
        scores.filter("split_name = 'test'"), ["split_name"], split.test_rows
    ).first()
    run_record = test_metrics.asDict() | {
        "params": list(scorecard.params.items()),
        "train_rows": split.train_rows,
    }
    Table(spark, join_path(output, "runs")).append(
        from_records(spark, [run_record], _RUN_RECORD_SCHEMA)
    )
    return scores


def explain_high_risk_decisions(
    customers: DataFrame, scorecard_path: str, output: str
) -> DataFrame:
    """Write reason codes to ``reasons`` for customers that a saved scorecard rates as high risk."""
    scorecard = Scorecard.load(customers.sparkSession, scorecard_path)
    return replace_table(
        scorecard.reasons(expand_indicators(customers)), join_path(output, "reasons")
    )
