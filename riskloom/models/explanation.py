"""Exact Shapley values of a tree ensemble's margin, relative to an all-zero baseline.

A mix of customer and baseline values reaches a leaf only if some a features come from the customer,
some b come from the baseline, and all others on the path satisfy their splits either way. Each of
the a features then gains the leaf value times (a - 1)! b! / (a + b)!, and each of the b features
loses it times a! (b - 1)! / (a + b)!. One traversal per tree therefore replaces the sum over all
feature permutations.
"""

from collections.abc import Iterator
from math import comb, inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    nvl,
    pandas_udf,
    posexplode,
    when,
)

from riskloom.features.columns import category_columns, feature_columns, indicator
from riskloom.models.model import RiskModel
from riskloom.schemas import CUSTOMER_ID

# Smaller contributions are floating-point noise.
MIN_CONTRIBUTION = 1e-12

# A leaf's value, and the (index, lower bound, upper bound) of each feature on its path.
_Leaf = tuple[float, list[tuple[int, float, float]]]


def explain_margins(
    customers: DataFrame, model: RiskModel, key: str = CUSTOMER_ID
) -> DataFrame:
    """Return one row per customer and model feature, with its ``contribution`` to the margin.

    ``base_margin`` and a customer's contributions sum to ``customer_margin``. Missing or null
    features are treated as 0. No shuffle is required.
    """
    leaves = list(_iter_leaves(model))
    names = list(model.feature_names)
    baseline_leaves = (
        value for value, path in leaves if all(low <= 0 < high for _, low, high in path)
    )
    base_margin = lit(model.intercept + sum(baseline_leaves))

    numeric_cols = feature_columns(customers)
    category_cols = category_columns(customers)
    inputs = [
        numeric_cols[name] if name in numeric_cols else indicator(category_cols, name)
        for name in names
    ]
    values = array(*[nvl(value, lit(0.0)) for value in inputs]).cast("array<double>")
    shap_df = customers.select(key, values.alias("values")).withColumn(
        "shares", _contributions_udf(leaves)("values")
    )
    margin = aggregate("shares", base_margin, lambda acc, x: acc + x)
    shap_value = col("share")
    return (
        shap_df.withColumn("customer_margin", margin)
        .select(
            key,
            "values",
            "customer_margin",
            posexplode("shares").alias("place", "share"),
        )
        .select(
            key,
            get(lit(names).cast("array<string>"), "place").alias("feature"),
            get("values", "place").alias("feature_value"),
            when(F.abs(shap_value) < MIN_CONTRIBUTION, 0.0)
            .otherwise(shap_value)
            .alias("contribution"),
            base_margin.alias("base_margin"),
            "customer_margin",
        )
    )


def _iter_leaves(model: RiskModel) -> Iterator[_Leaf]:
    feature_indices = {name: index for index, name in enumerate(model.feature_names)}
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    stack = [(nodes[root], {}) for root in sorted(nodes) if root[1] == 0]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            yield node.leaf_value, [
                (index, *interval) for index, interval in path.items()
            ]
            continue
        index, threshold = feature_indices[node.feature], node.threshold
        low, high = path.get(index, (-inf, inf))
        branches = (node.yes_node, (low, min(high, threshold))), (
            node.no_node,
            (max(low, threshold), high),
        )
        stack += [
            (nodes[node.tree_no, child], path | {index: interval})
            for child, interval in branches
        ]


def _contributions_udf(leaves: list[_Leaf]):
    """Build a pandas UDF that maps an array of feature values to an array of Shapley values."""
    sizes = range(max((len(path) for _, path in leaves), default=0) + 1)
    weights = np.array(
        [[1 / (a * comb(a + b, a)) if a else 0.0 for b in sizes] for a in sizes]
    )

    @pandas_udf("array<double>")
    def contributions(rows: pd.Series) -> pd.Series:
        columns = np.array(rows.tolist()).T.copy()
        shap_values = np.zeros_like(columns)
        for value, path in leaves:
            # Conditions that the zero baseline fails must be satisfied by the customer's values.
            required = [
                condition for condition in path if not condition[1] <= 0 < condition[2]
            ]
            optional = [condition for condition in path if condition not in required]
            satisfied = [
                (columns[i] >= low) & (columns[i] < high) for i, low, high in required
            ]
            row_idx = (
                np.flatnonzero(np.all(satisfied, axis=0)) if required else slice(None)
            )
            violated = [
                (columns[i, row_idx] < lo) | (columns[i, row_idx] >= hi)
                for i, lo, hi in optional
            ]
            num_violated = sum(violated)
            for i, _, _ in required:
                shap_values[i, row_idx] += value * weights[len(required), num_violated]
            for (i, _, _), is_violated in zip(optional, violated):
                shap_values[i, row_idx] -= (
                    is_violated * value * weights[num_violated, len(required)]
                )
        return pd.Series(list(shap_values.T))

    # Otherwise Spark would re-evaluate the UDF for the filter it infers from the explode.
    return contributions.asNondeterministic()
