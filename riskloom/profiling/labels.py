"""Label prevalence and per-class feature statistics for labelled customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, try_divide

from riskloom.features.columns import feature_columns, expand_indicators
from riskloom.functions.numbers import finite
from riskloom.operators.quantiles import describe_columns
from riskloom.operators.reshape import aggregate_to_rows
from riskloom.schemas import LABEL


def label_prevalence(labelled: DataFrame, indicators: Sequence[str] = ()) -> DataFrame:
    """Compute the high-risk count and percentage for ``all`` customers and each indicator group."""
    labelled = expand_indicators(labelled) if indicators else labelled
    features = feature_columns(labelled)
    is_high_risk = col(LABEL) == 1

    def build_prevalence_aggs(name: str, in_group: Column) -> dict[str, Column]:
        customer_count = count_if(in_group)
        high_risk_count = count_if(in_group & is_high_risk)
        return {
            "group_name": lit(name),
            "customer_count": customer_count,
            "high_risk_count": high_risk_count,
            "high_risk_percent": try_divide(100.0 * high_risk_count, customer_count),
        }

    groups = {"all": lit(True)} | {name: features[name] == 1 for name in indicators}
    return aggregate_to_rows(
        labelled, map(build_prevalence_aggs, groups, groups.values())
    )


def describe_features_by_label(labelled: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, stddev, min, max and exact quartiles per class."""
    labelled = expand_indicators(labelled)
    features = {
        name: finite(v.cast("double")) for name, v in feature_columns(labelled).items()
    }
    return describe_columns(labelled, features, by=[LABEL])
