"""A fitted classifier and its conversion to a Spark SQL expression."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nvl

from riskloom.features.columns import (
    category_columns,
    feature_columns,
    indicator,
    with_indicator_values,
)
from riskloom.features.preprocessor import Preprocessor
from riskloom.models.kmeans import Centres

LOGISTIC = "logistic"
BOOSTED = "boosted"


class TreeNode(NamedTuple):
    """A leaf, or a split that routes values strictly below the threshold to ``yes_node``."""

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class RiskModel:
    """A logistic model or a tree ensemble.

    The high-risk probability is 1 / (1 + exp(-margin)), where the margin is the sum of the
    intercept, the weighted features and each tree's leaf value. A model may include the
    preprocessor and segment centres used to derive its features and labels. The name and version
    are set on registration.
    """

    model_type: str
    feature_names: tuple[str, ...]
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    nodes: tuple[TreeNode, ...] = field(default=(), repr=False)
    params: Mapping[str, str | None] = field(default_factory=dict)
    preprocessor: Preprocessor | None = field(default=None, repr=False)
    centres: Centres | None = None
    name: str | None = None
    version: int | None = None


def with_probabilities(
    df: DataFrame,
    models: Mapping[str, RiskModel],
    features: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a probability column per model, named by its key, without a shuffle or Python UDF.

    ``features`` maps names to numeric inputs and defaults to the feature columns of ``df``.
    Indicators come from the categorical columns: only those used in tree splits are built, and the
    weights of the rest are looked up. Missing or null inputs are treated as 0.
    """
    numeric_cols = feature_columns(df) if features is None else features
    category_cols = category_columns(df)
    split_features = {node.feature for model in models.values() for node in model.nodes}
    model_features = dict.fromkeys(
        name for model in models.values() for name in model.feature_names
    )
    projected_features = [
        name
        for name in model_features
        if name in numeric_cols or name in split_features
    ]
    aliases = {name: f"_input_{index}" for index, name in enumerate(projected_features)}
    inputs = {
        alias: (
            nvl(numeric_cols[name], lit(0.0))
            if name in numeric_cols
            else indicator(category_cols, name)
        )
        for name, alias in aliases.items()
    }
    margins = {name: _margin_sql(model, aliases) for name, model in models.items()}

    indicator_weights = defaultdict(lambda: [0.0] * len(models))
    for index, model in enumerate(models.values()):
        for name, weight in zip(model.feature_names, model.weights):
            if category_cols and name not in aliases:
                indicator_weights[name][index] = weight
    if indicator_weights:
        df = with_indicator_values(df, "_weights", indicator_weights, "array<double>")
        for index, name in enumerate(models):
            margins[
                name
            ] += f" + aggregate(_weights, 0D, (total, each) -> total + each[{index}])"

    probabilities = {
        name: expr(f"1 / (1 + exp(-({margin})))") for name, margin in margins.items()
    }
    return df.withColumns(inputs).withColumns(probabilities).drop("_weights", *inputs)


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def _margin_sql(model: RiskModel, aliases: Mapping[str, str]) -> str:
    """Build the margin as SQL, since thousands of nodes would take seconds to build as Columns."""
    # Whole-stage code generation would put the whole model into one method, too large for the JVM
    # to compile. The lambda in this zero term makes Spark generate many small methods instead.
    any_input = next(iter(aliases.values()), "0")
    zero_term = f"aggregate(array({any_input}), 0D, (zero, input) -> zero)"
    return _sum_sql(
        [_linear_sql(model, aliases), *_trees_sql(model, aliases), zero_term]
    )


def _linear_sql(model: RiskModel, aliases: Mapping[str, str]) -> str:
    # Scaling by a power of two is lossless and stops large inputs from overflowing to inf - inf.
    scale = 2.0 ** ceil(log2(2 + sum(map(abs, model.weights))))
    terms = [
        f"{_double_literal(weight / scale)} * {aliases[name]}"
        for name, weight in zip(model.feature_names, model.weights)
        if name in aliases
    ]
    return f"{_double_literal(scale)} * {_sum_sql([_double_literal(model.intercept / scale), *terms])}"


def _trees_sql(model: RiskModel, aliases: Mapping[str, str]) -> list[str]:
    trees: dict[int, dict[int, TreeNode]] = defaultdict(dict)
    for node in model.nodes:
        trees[node.tree_no][node.node_no] = node

    def subtree_sql(nodes: Mapping[int, TreeNode], node_no: int) -> str:
        node = nodes[node_no]
        if node.feature is None:
            return _double_literal(node.leaf_value)
        yes_sql = subtree_sql(nodes, node.yes_node)
        no_sql = subtree_sql(nodes, node.no_node)
        return f"if({aliases[node.feature]} < {_double_literal(node.threshold)}, {yes_sql}, {no_sql})"

    return [subtree_sql(trees[tree_no], 0) for tree_no in sorted(trees)]


def _sum_sql(terms: list[str], chunk_size: int = 32) -> str:
    """Sum the terms in chunks, since one long chain would nest too deeply for the planner."""
    if len(terms) <= chunk_size:
        return f"({' + '.join(terms)})"
    return _sum_sql(
        [
            _sum_sql(terms[start : start + chunk_size])
            for start in range(0, len(terms), chunk_size)
        ]
    )
