"""Tests for near-duplicate components against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import near_dedup
from riskloom.llm.components import connected_components
from riskloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from riskloom.llm.sketches import SimilarityRule, estimate_jaccard
from riskloom.sources.scratch import Workspace
from tests.llm.corpora import (
    create_documents_df,
    folded,
    random_words,
    create_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_records


def shingles(text):
    words = folded(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_dedup(rows, percent):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= percent * len(
            shingle_sets[left_id] | shingle_sets[right_id]
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles(text)),
            "component_id": roots[doc_id],
            "kept": roots[doc_id] == doc_id,
        }
        for doc_id, text in rows
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1)[0]
    return words


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(1)
    base = random_words(rng, 24)
    long_doc = random_words(rng, 60_000)
    other = random_words(rng, 104)
    texts = [None, "", " \n", "", "one", "ONE", "Été x", "été x"]
    texts += ["a b c d", "a\tb c  d", "a b c d e"]
    # 17 of 20 shingles is exactly 85%, and 84 of 100 is just below.
    texts += map(
        " ".join,
        [
            base,
            base[:21],
            other,
            other[:88],
            long_doc,
            apply_random_edits(rng, long_doc, 50),
        ],
    )
    texts += [
        " ".join(long_doc[:30_000] + random_words(rng, 30_000)),
        "x " * 50,
        "x " * 9,
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "one"), (-3, "a b c d")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "sketch", "leader", "root", "kept"
    )
    result_df = find_near_duplicates(docs, SimilarityRule(percent=85))
    assert_same_rows(result_df, brute_force_near_dedup(rows, 85))
    components = {
        row["doc_id"]: row["component_id"] for row in collect_records(result_df)
    }
    assert (components[12], components[14], components[16], components[17]) == (
        11,
        14,
        15,
        17,
    )


@pytest.mark.parametrize("percent, tile_documents", [(85, 4), (80, 128)])
def test_skewed_groups_transitive_matches_and_shared_passages(
    spark, percent, tile_documents
):
    rng = random.Random(percent)
    base, passage, chain_words = (random_words(rng, count) for count in (120, 90, 400))
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]]
    texts += [passage + random_words(rng, rng.randrange(40)) for _ in range(80)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    rows = assign_random_ids(rng, texts + [random_words(rng, 50) for _ in range(30)])
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityRule(percent), tile_documents
    )
    assert_same_rows(result_df, brute_force_near_dedup(rows, percent))


def test_candidate_rows_scale_linearly_for_skewed_group(spark, monkeypatch):
    rng = random.Random(2)
    base = random_words(rng, 120)
    rows = assign_random_ids(
        rng, [apply_random_edits(rng, base, n % 5) for n in range(3_000)]
    )
    candidate_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, rule: candidate_counts.append(df.count())
        or original_links(df, rule),
    )
    results_by_id = collect_by_key(
        find_near_duplicates(create_documents_df(spark, rows), tile_documents=32),
        "doc_id",
    )
    assert len({results_by_id[doc_id]["component_id"] for doc_id, _ in rows[1::5]}) == 1
    assert sum(candidate_counts) < 8 * len(rows)


def test_avoids_all_pairs_comparison_of_excerpts_below_threshold(spark, monkeypatch):
    rng = random.Random(4)
    paragraphs = [random_words(rng, 36) for _ in range(5)]

    def random_excerpt():
        sampled = sorted(rng.sample(paragraphs, rng.randint(3, 5)))
        return [
            word
            for paragraph in sampled
            for word in apply_random_edits(rng, paragraph, 1)
        ]

    texts = [random_excerpt() for _ in range(400)]
    rows = assign_random_ids(
        rng, texts + [apply_random_edits(rng, text, 2) for text in texts[:40]]
    )
    candidate_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, rule: candidate_counts.append(df.count())
        or original_links(df, rule),
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), tile_documents=16
    )
    assert_same_rows(result_df, brute_force_near_dedup(rows, 80))
    assert candidate_counts[1] < len(rows)


def test_shingles_are_counted_once_for_documents_in_multiple_cells(spark):
    rng = random.Random(5)
    base = random_words(rng, 60)
    rows = assign_random_ids(rng, [apply_random_edits(rng, base, 3) for _ in range(20)])
    members = [
        (leader, 1, doc_id, doc_id, text) for leader, _ in rows for doc_id, text in rows
    ]
    schema = "leader long, blocks long, doc_id long, label long, text string"
    docs = near_dedup._assign_primary_tile(create_df(spark, members, schema))
    with Workspace(spark, "test") as workspace:
        actual = collect_records(
            near_dedup._tile_shingles(docs, SimilarityRule(), workspace)
        )
    expected = Counter(shingle for _, text in rows for shingle in shingles(text))
    assert sorted(row["count"] for row in actual) == sorted(expected.values())


def test_drop_keeps_lowest_id_per_component_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(2, "a b"), (1, "A b"), (3, None), (4, None)]),
        "kept",
    )
    assert_same_rows(drop_near_duplicates(docs), docs.filter("doc_id != 2"))


def test_empty_input(spark):
    assert collect_records(find_near_duplicates(create_documents_df(spark, []))) == []


def test_jaccard_estimate_uses_only_bottom_k_of_union():
    sketches = np.array([[1, 2, 5, 7], [1, 3, 5, 7], [2, 4, 6, 8]])
    assert estimate_jaccard(np.array([1, 3, 5, 7]), sketches).tolist() == [
        0.5,
        1.0,
        0.0,
    ]


def test_rejects_sketch_size_too_small_for_error_bound():
    with pytest.raises(ValueError, match="too small"):
        SimilarityRule(sketch_size=4)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100, 300), 200)
    pairs = [*itertools.pairwise(path), *((1_000, leaf) for leaf in range(500, 550))]
    edges_df = create_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    with Workspace(spark, "test") as workspace:
        roots = sorted(map(tuple, connected_components(edges_df, workspace).collect()))
    star = [(node, 500) for node in [*range(501, 550), 1_000]]
    assert roots == [(node, 100) for node in range(101, 300)] + star
