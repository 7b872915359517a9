"""Scoring with a fitted model. All transformations are row-wise, so they also support streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    create_map,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from riskloom.features.columns import (
    feature_columns,
    is_complete,
    with_indicator_values,
)
from riskloom.models.model import RiskModel, with_probabilities
from riskloom.models.requests import (
    OK,
    REJECTION_MESSAGES,
    decode_requests,
    get_request_inputs,
)
from riskloom.operators.reshape import stack
from riskloom.schemas import CUSTOMER_ID, LABEL

# A customer is high risk when the unrounded probability is strictly above this.
THRESHOLD = 0.5
PREDICTION_COLUMNS = ("predicted_class", "high_risk_probability", "risk_status")

_CONTRIBUTION_TYPE = "struct<contribution: double, precedence: int, feature: string, feature_value: double>"


def predicted_class(probability_col: str = "probability") -> Column:
    return (col(probability_col) > THRESHOLD).cast("int")


def _with_prediction_columns(scored_df: DataFrame, is_scored: Column) -> DataFrame:
    """Add ``PREDICTION_COLUMNS``, setting them and ``probability`` to null for unscored rows."""
    probability = when(is_scored, col("probability"))
    is_high_risk = probability > THRESHOLD
    return scored_df.withColumns(
        {
            "probability": probability,
            "predicted_class": is_high_risk.cast("int"),
            "high_risk_probability": bround(probability, 4),
            "risk_status": when(is_high_risk, "High Risk").when(
                ~is_high_risk, "Low Risk"
            ),
        }
    )


def score_customers(features_df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``is_scored``, ``probability`` and predictions. Rows with a null feature are unscored."""
    flagged_df = features_df.withColumn("is_scored", is_complete(features_df))
    return _with_prediction_columns(
        with_probabilities(flagged_df, {"probability": model}), col("is_scored")
    )


def score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Replace ``body`` with ``probability``, ``model_used`` and predictions, or ``error_text``."""
    decoded_df = decode_requests(requests).drop("body")
    is_valid = col("outcome") == OK
    error_messages = create_map(
        *[lit(text) for entry in REJECTION_MESSAGES.items() for text in entry]
    )
    annotated_df = decoded_df.withColumns(
        {
            "model_used": when(is_valid, lit(model.name).cast("string")),
            "error_text": try_element_at(error_messages, "outcome"),
        }
    )
    scored_df = with_probabilities(
        annotated_df, {"probability": model}, get_request_inputs(model)
    )
    return _with_prediction_columns(scored_df, is_valid).drop("outcome", "features")


def build_response() -> Column:
    """Build the response struct. As JSON with nulls omitted, it holds a prediction or an error."""
    return struct("model_used", *PREDICTION_COLUMNS, col("error_text").alias("error"))


def predict_with_models(
    customers_df: DataFrame,
    models: Mapping[str, RiskModel],
    passthrough_cols: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Return one row per customer and ``model``, with ``probability`` and ``predicted_class``."""
    aliases = {name: f"_probability_{index}" for index, name in enumerate(models)}
    scored_df = with_probabilities(
        customers_df, {aliases[name]: models[name] for name in models}
    )
    probabilities = {name: col(alias) for name, alias in aliases.items()}
    return (
        stack(scored_df, probabilities, "probability", passthrough_cols)
        .withColumnRenamed("column_name", "model")
        .withColumn("predicted_class", predicted_class())
    )


def get_top_risk_reasons(
    customers_df: DataFrame, model: RiskModel, max_reasons: int = 3
) -> DataFrame:
    """Return the top contributing features for each customer a logistic model rates high risk.

    A contribution is weight times value, and only positive ones count. Ties break by feature order.
    """
    numeric_cols = feature_columns(customers_df)
    terms = []
    indicator_terms = {}
    for index, (name, weight) in enumerate(zip(model.feature_names, model.weights)):
        if name in numeric_cols:
            value = numeric_cols[name].cast("double")
            terms.append(struct(value * weight, lit(-index), lit(name), value))
        else:
            indicator_terms[name] = (weight, -index, name, 1.0)
    customers_df = with_indicator_values(
        customers_df, "_terms", indicator_terms, _CONTRIBUTION_TYPE
    )
    all_terms = concat(
        array(*[term.cast(_CONTRIBUTION_TYPE) for term in terms]), "_terms"
    )
    top_terms = F.slice(sort_array(all_terms, asc=False), 1, max_reasons)
    # Avoid a filter here: with this many columns, constraint propagation could become very costly.
    top_terms = when(col("probability") > THRESHOLD, top_terms)
    return (
        with_probabilities(customers_df, {"probability": model})
        .select(CUSTOMER_ID, posexplode(top_terms).alias("place", "term"))
        .filter(col("term.contribution") > 0)
        .select(
            CUSTOMER_ID,
            (col("place") + 1).alias("reason_no"),
            "term.feature",
            "term.feature_value",
            "term.contribution",
        )
    )
