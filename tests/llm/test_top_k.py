"""Compare block-max top-k search with a brute-force reference."""

import re

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, collect_set, udf

from riskloom.llm import top_k
from riskloom.llm.tasks import map_cogroups
from riskloom.llm.top_k import BlockIndex, quantise, top_inner_products
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_records

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k, skip_own=True):
    def get_valid_vectors(pairs):
        return {
            n: v for n, v in pairs if n is not None and v is not None and None not in v
        }.items()

    for query_id, query in get_valid_vectors(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in get_valid_vectors(rows)
            if not (skip_own and vec_id == query_id)
        )
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


@pytest.fixture
def waves(monkeypatch):
    """Record the physical plan, vector ids per shard and hit count for each search wave."""
    wave_stats = []

    def spy_map_cogroups(queries_df, vectors_df, *args):
        hits_df = map_cogroups(queries_df, vectors_df, *args)
        shards = dict(vectors_df.groupBy("shard").agg(collect_set("vec_id")).collect())
        wave_stats.append(
            {
                "plan": get_physical_plan(hits_df),
                "shards": shards,
                "hits": hits_df.count(),
            }
        )
        return hits_df

    monkeypatch.setattr(top_k, "map_cogroups", spy_map_cogroups)
    return wave_stats


@pytest.mark.parametrize(
    "spread, skip_own, shard_size", [(2, True, 30), (200, False, 150)]
)
def test_matches_brute_force_across_shards_batches_and_ties(
    spark, waves, spread, skip_own, shard_size
):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (600, 4)).tolist()
    rows = [
        (n, vectors[0] if n % 3 == 0 else vector) for n, vector in enumerate(vectors)
    ]
    queries = rows[::20]
    sizes = {"block_size": 7, "shard_size": shard_size, "batch_size": 12}
    result_df = top_inner_products(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        5,
        skip_own,
        **sizes,
    )
    assert "Join" not in waves[0]["plan"]
    assert not any(re.search("NestedLoop|Cartesian", wave["plan"]) for wave in waves)
    assert_same_rows(result_df, list(brute_force_top_k(queries, rows, 5, skip_own)))


def test_shards_are_id_ranges_and_later_waves_return_few_hits(spark, waves):
    # The ids are sparse, and scores increase with id.
    rows = [(1_000 * n - 50_000, [n, 1]) for n in range(1_000)]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(
        create_df(spark, rows[1:2], VECTORS_SCHEMA), vectors_df, 3, shard_size=10
    )
    assert_same_rows(result_df, list(brute_force_top_k(rows[1:2], rows, 3)))
    shards = sorted(sorted(ids) for wave in waves for ids in wave["shards"].values())
    assert [vec_id for ids in shards for vec_id in ids] == [
        vec_id for vec_id, _ in rows
    ]
    assert len(waves) == 3
    assert sum(wave["hits"] for wave in waves) < len(shards)


def test_query_with_fewer_than_k_hits_has_no_score_floor(spark):
    rows = [(n, [-n]) for n in range(1, 13)]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(vectors_df, vectors_df, 10, shard_size=1)
    assert_same_rows(result_df, list(brute_force_top_k(rows, rows, 10)))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [2]),
        *[(5, [1, -3])] * 2,
    ]
    rows += [(6, [2**30 + 1, 2**30]), (7, [2**30 + 1, 1]), (-8, [1] * 5_000)]
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, VECTORS_SCHEMA),
        "shard",
        "batch",
        "score",
        "rank",
        "floor",
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 9),
        list(brute_force_top_k(rows, rows, 9)),
    )


def test_derived_vectors_are_computed_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("array<long>")
    def derive_vector(n):
        call_count.add(1)
        return [n, 1]

    vectors_df = (
        spark.range(0, 60, 1, 2)
        .select("id", derive_vector("id"))
        .toDF("vec_id", "vector")
    )
    queries = [(0, [1, 1])]
    rows = [(n, [n, 1]) for n in range(60)]
    result_df = top_inner_products(
        create_df(spark, queries, VECTORS_SCHEMA), vectors_df, 2, shard_size=6
    )
    assert_same_rows(result_df, list(brute_force_top_k(queries, rows, 2)))
    assert call_count.value == 60


@pytest.mark.parametrize("shard_size", [4, 100])
def test_duplicate_ids_keep_last_valid_row(spark, shard_size):
    rows = [(n, [dim - n] * dim) for dim in (1, 20, 300) for n in range(6)]
    rows += [(0, None), (1, [7, None]), (None, [9]), (6, [])]
    queries = [(-1, [1, 1])]
    result_df = top_inner_products(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        9,
        shard_size=shard_size,
    )
    assert_same_rows(result_df, list(brute_force_top_k(queries, rows, 9)))


@pytest.mark.parametrize(
    "ids", [[None] * 4, [7] * 4, [-(2**63), 0, 2**63 - 2, 2**63 - 1]]
)
def test_range_sharding_handles_null_duplicate_and_extreme_ids(spark, ids):
    queries = [(1, [2])]
    rows = [(vec_id, [3]) for vec_id in ids]
    result_df = top_inner_products(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        4,
        shard_size=1,
    )
    assert_same_rows(result_df, list(brute_force_top_k(queries, rows, 4)))


def test_score_overflow_raises(spark):
    vectors_df = create_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="too large"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_empty_tables(spark):
    one_row_df = create_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    for queries_df, vectors_df in (
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ):
        assert collect_records(top_inner_products(queries_df, vectors_df, 3)) == []


def test_prunes_blocks_with_low_upper_bound():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.integers(-100, 100, (200, 16)), 16, axis=0)
    vectors = centroids + rng.integers(-5, 5, centroids.shape)
    index = BlockIndex(np.arange(len(vectors)), vectors, block_size=16)
    expected_ids = np.argsort(-(vectors @ vectors[0]), kind="stable")[:5]
    assert [
        vec_id for vec_id, _ in index.search(vectors[0], 5)
    ] == expected_ids.tolist()
    assert index.blocks_scored < 10


def test_score_floor_prunes_blocks_but_keeps_ties():
    index = BlockIndex(np.arange(100), np.arange(100).reshape(-1, 1), block_size=8)
    assert index.search(np.array([2]), 3, floor=199) == []
    assert index.blocks_scored == 0
    assert index.search(np.array([2]), 3, floor=196) == [(99, 198), (98, 196)]


def test_search_terminates_early_on_identical_vectors():
    index = BlockIndex(np.arange(1_000), np.ones((1_000, 3), np.int64), block_size=8)
    assert index.search(np.ones(3, np.int64), 2, skip=0) == [(1, 3), (2, 3)]
    assert index.blocks_scored == 1


def test_batched_search_prunes_most_blocks():
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.integers(-100, 100, (400, 16)), 16, axis=0)
    vectors = centroids + rng.integers(-5, 5, centroids.shape)
    index = BlockIndex(np.arange(len(vectors)), vectors, block_size=16)
    queries = vectors[::320]
    expected_ids = np.argsort(-(queries @ vectors.T), kind="stable")[:, :5]
    assert [
        [vec_id for vec_id, _ in hits] for hits in index.search(queries, 5)
    ] == expected_ids.tolist()
    assert index.blocks_scored < 0.1 * 400 * len(queries)


def test_batched_search_applies_floor_and_skip_per_query():
    index = BlockIndex(np.arange(100), np.arange(100).reshape(-1, 1), block_size=8)
    queries = np.array([[2], [2], [-1], [0]])
    floors = np.array([199, 196, -50, 0])
    hits = index.search(queries, 2, skip=np.array([0, 99, 0, 1]), floor=floors)
    assert hits == [[], [(98, 196)], [(1, -1), (2, -2)], [(0, 0), (2, 0)]]


def test_multiple_query_groups_with_edge_cases_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).integers(-9, 9, (300, 3)).tolist()
    rows = [
        (n, vectors[0] if n % 5 == 0 else vector) for n, vector in enumerate(vectors)
    ]
    rows += [
        *rows[:9],
        (None, [9]),
        (300, None),
        (301, [None]),
        (302, []),
        (2**63 - 1, [30, 30]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(vectors_df, vectors_df, 4, block_size=2)
    assert_same_rows(result_df, list(brute_force_top_k(rows, rows, 4)))


@pytest.mark.parametrize("large", [2**24 - 4, 2**24, 2**53 - 4, 2**53])
def test_large_scores_do_not_lose_precision(spark, large):
    queries = [(8, [1, 1]), (9, [-1, -1])]
    rows = [(n, [large, n]) for n in range(4)]
    result_df = top_inner_products(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        3,
    )
    assert_same_rows(result_df, list(brute_force_top_k(queries, rows, 3)))


def test_quantise_rounds_down_and_nulls_non_finite_values(spark):
    vectors_df = create_df(
        spark, [([0.999, -0.001, np.nan, -np.inf, None],)], "v array<float>"
    )
    assert vectors_df.select(quantise(col("v"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]
