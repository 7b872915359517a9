"""Tests for curriculum planning against Python references for allocation and integration."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.curriculum import (
    sort_by_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.llm.corpora import create_df, with_conflicting_columns, tokenize
from tests.support import assert_same_rows, collect_records

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES = {"hot": [3, 0], "rising": [0, 1, 6], "tiny": [5], None: [2, 0, 0, 2]}


def build_plan(spark, rows, schedules=SCHEDULES, parts=3, **options):
    schedules_df = create_df(
        spark, schedules.items(), "source string, schedule array<double>"
    )
    return plan_curriculum(
        create_df(spark, rows, DOCS_SCHEMA, parts), schedules_df, **options
    )


def integrate_schedule(schedule, end_time):
    """Integrate a schedule from 0 to `end_time` using the trapezoidal rule."""
    times = np.linspace(0, end_time, 6_001)
    weights = np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
    return float(np.sum((weights[1:] + weights[:-1]) * np.diff(times)) / 2)


def allocate_capped_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(list(SCHEDULES), [60, 22, 2, 16], k=900)
    return [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return build_plan(spark, rows)


def test_source_totals_are_within_half_a_document_of_target(rows, plan):
    sizes, scheduled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    targets = allocate_capped_targets(
        sizes,
        {
            source: integrate_schedule(schedule, 1)
            for source, schedule in SCHEDULES.items()
        },
    )
    assert targets["tiny"] == 3 * sizes["tiny"]
    plan_rows = collect_records(plan)
    for row in plan_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        scheduled_sizes[row["source"]] += 0 if row["epoch"] is None else row["size"]
    assert all(
        abs(scheduled_sizes[source] - targets[source]) <= 20 for source in targets
    )
    rows_per_doc = Counter(row["doc_id"] for row in plan_rows)
    assert len(rows_per_doc) == len(rows) and max(rows_per_doc.values()) == 3


def test_cumulative_demand_at_position_equals_document_midpoint(plan):
    cumulative_sizes = defaultdict(int)
    for row in collect_records(plan.filter("position is not null").orderBy("position")):
        schedule = SCHEDULES[row["source"]]
        demand = (
            row["target"]
            * integrate_schedule(schedule, row["position"])
            / integrate_schedule(schedule, 1)
        )
        assert demand == pytest.approx(
            cumulative_sizes[row["source"]] + row["size"] / 2, abs=0.01
        )
        cumulative_sizes[row["source"]] += row["size"]


def test_plan_is_independent_of_row_order_and_partitioning(spark, rows, plan):
    assert_same_rows(build_plan(spark, rows[::-1], parts=1), plan)


def test_sorts_by_training_order_and_preserves_columns(spark, rows, plan):
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "position", "size"
    )
    sorted_df = sort_by_training_order(docs, plan)
    plan_rows = collect_records(
        plan.filter("position is not null").orderBy("position", "doc_id")
    )
    assert sorted_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_records(sorted_df)] == [
        row["doc_id"] for row in plan_rows
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (None, "x", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    rows += [
        (4, "x " * 300_000, "b"),
        (5, "x", "unlisted"),
        (6, "x", "idle"),
        (7, "", "hollow"),
    ]
    plan_rows = collect_records(
        build_plan(
            spark, rows, {"a": [1.0], "b": [1.0], "idle": [0.0], "hollow": [1.0]}
        )
    )
    scheduled_counts = Counter(
        (row["doc_id"], row["size"]) for row in plan_rows if row["position"] is not None
    )
    assert scheduled_counts == {(3, 4): 3, (4, 300_000): 1}
    assert {row["doc_id"] for row in plan_rows if row["epoch"] is None} == {
        1,
        2,
        None,
        5,
        6,
        7,
    }


def test_position_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(2, "x", "a"), (1, "y", "b")]
    plan = build_plan(spark, rows, {"a": [1.0], "b": [1.0]})
    sorted_df = sort_by_training_order(create_df(spark, rows, DOCS_SCHEMA), plan)
    assert [row.doc_id for row in sorted_df.collect()] == [1, 2]


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="finite and not negative"):
        build_plan(spark, [(1, "x", "a")], {"a": [1.0, -1.0]})


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs = create_df(
        spark,
        [(0, "", source) for source in ("b", None, "Z", "é", "a10", "a2")],
        DOCS_SCHEMA,
    )
    assignments = dict(assign_schedules_round_robin(docs, [[1], [2], [3]]).collect())
    assert assignments == {
        "Z": [1],
        "a10": [2],
        "a2": [3],
        "b": [1],
        "é": [2],
        None: [3],
    }


def test_empty_input(spark):
    assert collect_records(build_plan(spark, [])) == []
