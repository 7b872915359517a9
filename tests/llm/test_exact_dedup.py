"""Tests for exact deduplication against a pure-Python group-by reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from riskloom.llm import exact_dedup
from riskloom.llm.exact_dedup import ContentTable, find_exact_duplicates
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_records


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield {
                "doc_id": doc_id,
                "keep_id": ids[0],
                "group_size": len(ids),
                "kept": rank == 0,
                "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }


def test_edge_case_rows(spark):
    long_text = "word " * 400_000
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a\x0b\x0c\rb",
        " a b",
        "A b",
        "a\xa0b",
        "é",
        "e\u0301",
    ]
    rows = [
        *enumerate([*texts, long_text + "x", long_text + "y", long_text + " x"]),
        (4, "a b"),
        (None, "a b"),
    ]
    rows += [(-7, "é"), (None, "only without an id")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "hash", "content", "kept", "record"
    )
    assert_same_rows(find_exact_duplicates(docs), list(brute_force_exact_dedup(rows)))


def test_small_hash_tables_spill_across_levels_without_data_loss(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (n, "hot" if n % 3 == 0 else f"text {rng.randrange(60)}") for n in range(150)
    ]
    levels = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(exact_dedup, "ceil", lambda _: 1)
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: levels.extend(original_resolve(*args)) or levels,
    )
    result_df = find_exact_duplicates(create_documents_df(spark, rows), table_bytes=800)
    assert len(levels) > 2
    assert_same_rows(result_df, list(brute_force_exact_dedup(rows)))


def test_hash_collisions_do_not_merge_distinct_content():
    table = ContentTable(10**6)
    for member in range(400):
        assert table.add(7, b"content %d" % (member % 200), member)
    assert [members for _, _, members in table.entries] == [
        [n, n + 200] for n in range(200)
    ]


def test_full_hash_table_accepts_duplicates_of_existing_entries():
    table = ContentTable(1)
    assert [table.add(1, content, 0) for content in (b"a", b"b", b"a")] == [
        True,
        False,
        True,
    ]


def test_map_side_combine_merges_duplicates_into_one_record():
    rows = ((n, b"the same") for n in range(10_000))
    assert [
        record[:2] for record in exact_dedup._combine_duplicates(rows, 2**24)
    ] == [(0, 10_000)]


@pytest.mark.parametrize("parts", [1, 3])
def test_empty_input(spark, parts):
    assert (
        collect_records(find_exact_duplicates(create_documents_df(spark, [], parts)))
        == []
    )
