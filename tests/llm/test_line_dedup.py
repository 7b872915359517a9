"""Tests for winnowing-based line deduplication against a brute-force search of all line runs."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from riskloom.llm.line_dedup import drop_repeated_runs, remove_repeated_runs
from riskloom.sources.scratch import Workspace
from tests.llm.corpora import (
    create_documents_df,
    random_words,
    with_conflicting_columns,
    tokenize,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_records,
)


def find_line_spans(text):
    """Yield each span of non-blank lines with its left and right context words, nearest first."""
    padded_lines = [
        "",
        *(line.strip(" \t\r") for line in text.split("\n") if tokenize(line)),
        "",
    ]
    for start in range(len(padded_lines) - 2):
        for stop in range(start + 1, len(padded_lines) - 1):
            context = tokenize(padded_lines[start])[::-1], tokenize(
                padded_lines[stop + 1]
            )
            yield range(start, stop), tuple(padded_lines[start + 1 : stop + 1]), context


def brute_force_line_dedup(rows, min_lines, min_words, min_documents):
    """Return texts by ID, removing repeats of earlier runs that meet any of the thresholds."""
    doc_ids_by_run = defaultdict(set)
    seen_contexts = defaultdict(list)
    cleaned = {}
    for doc_id, text in rows:
        for _, run, _ in find_line_spans(text):
            doc_ids_by_run[run].add(doc_id)
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if tokenize(line)]
        covered = set()
        for positions, run, context in find_line_spans(text):
            for prior_context in seen_contexts[run]:
                n_context_words = sum(
                    len(commonprefix(pair)) for pair in zip(context, prior_context)
                )
                n_words = len(tokenize(" ".join(run))) + n_context_words
                is_long = len(run) >= min_lines or n_words >= min_words
                if is_long or len(doc_ids_by_run[run]) >= min_documents:
                    covered.update(positions)
            seen_contexts[run].append(context)
        removed_indices = {non_blank_indices[pos] for pos in covered}
        for pos in covered & {pos + 1 for pos in covered}:
            removed_indices.update(
                range(non_blank_indices[pos - 1], non_blank_indices[pos])
            )
        cleaned[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return cleaned


def collect_texts_by_id(df):
    return {doc_id: row["text"] for doc_id, row in collect_by_key(df, "doc_id").items()}


@pytest.mark.parametrize("min_documents", [50, 121], ids=["some common", "none common"])
@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 9), (1, 50)])
def test_random_corpora_match_reference(spark, min_lines, min_words, min_documents):
    rng = random.Random(min_lines)
    pool = [
        " ".join(random_words(rng, count)) for count in (1, 1, 2, 3, 4, 6, 10, 30, 55)
    ]
    pool += ["", " \t", f"  {pool[0]}\r"]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randrange(14)))) for n in range(120)]
    rng.shuffle(rows)
    cleaned_df = remove_repeated_runs(
        create_documents_df(spark, rows), min_lines, min_words, min_documents
    )
    assert collect_texts_by_id(cleaned_df) == brute_force_line_dedup(
        rows, min_lines, min_words, min_documents
    )


def test_lines_with_shared_prefixes_and_suffixes_match_reference(spark):
    rng = random.Random(0)

    def random_line():
        return " ".join(random_words(rng, rng.randrange(8), vocabulary=2))

    rows = [
        (n, "\n".join(random_line() for _ in range(rng.randrange(9))))
        for n in range(150)
    ]
    cleaned_df = remove_repeated_runs(create_documents_df(spark, rows), 3, 8, 25)
    assert collect_texts_by_id(cleaned_df) == brute_force_line_dedup(rows, 3, 8, 25)


def test_removes_short_lines_shared_by_five_documents(spark):
    rows = [(n, f"home\nown {n}\nabout us\ncontact") for n in range(5)]
    rare_rows = [(n, f"rare\nown {n}\nrare") for n in range(5, 9)]
    cleaned_df = remove_repeated_runs(
        create_documents_df(spark, rows + rare_rows + rare_rows)
    ).distinct()
    assert collect_texts_by_id(cleaned_df) == dict(rows + rare_rows) | {
        n: f"own {n}" for n in range(1, 5)
    }


@pytest.mark.parametrize("middle", ["a {0} b {0}", "a {0}\nb {0}"])
def test_removes_short_lines_inside_repeated_fifty_word_passage(spark, middle):
    # Each case has one pair per document: the number of shared words before and after `middle`.
    removed_cases = [
        [(23, 23)] * 2,
        [(46, 0)] * 2,
        [(0, 46)] * 2,
        [(0, 0), (40, 40), (6, 40)],
    ]
    retained_cases = [[(22, 23)] * 2, [(46, 0), (0, 46), (40, 40)]]
    rows, expected = [], {}
    for case_index, case in enumerate(removed_cases + retained_cases):
        for left, right in case:
            n = len(rows)
            before = " ".join([f"own{n}", *(f"l{i}" for i in reversed(range(left)))])
            after = " ".join([*(f"r{i}" for i in range(right)), f"own{n}"])
            expected[n] = f"{before}\n{middle.format(case_index)}\n{after}"
            rows.append((n, expected[n]))
        if case in removed_cases:
            expected[n] = f"{before}\n{after}"
    assert (
        collect_texts_by_id(remove_repeated_runs(create_documents_df(spark, rows)))
        == expected
    )


def test_detects_repeated_run_whose_lines_first_occur_separately(spark):
    rows = [
        (1, "a\nx\nb\ny\nc"),
        (2, "a\nb\nc"),
        (3, "top\na\n\nb\nc\nend"),
        (4, "a\nb\nz"),
    ]
    cleaned = collect_by_key(
        remove_repeated_runs(create_documents_df(spark, rows)), "doc_id"
    )
    assert {n: row["text"] for n, row in cleaned.items()} == dict(rows) | {
        3: "top\nend"
    }
    assert cleaned[3]["removed_runs"] == [{"first_line": 1, "last_line": 4}]
    assert [cleaned[n]["removed_lines"] for n in (2, 3)] == [0, 4]


def test_edge_case_rows(spark):
    run = "a\nb\nc"
    rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, run),
        (4, run),
        (5, run),
        (5, run),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "lines", "runs", "removed_lines"
    )
    cleaned_df = remove_repeated_runs(docs)
    assert cleaned_df.columns == [*docs.columns, "removed_runs"]
    expected = [(doc_id, "" if doc_id == 5 else text, "runs") for doc_id, text in rows]
    actual = [
        (row["doc_id"], row["text"], row["runs"]) for row in collect_records(cleaned_df)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_same_rows(drop_repeated_runs(docs), docs.filter("doc_id is distinct from 5"))


def test_very_long_texts_with_many_runs(spark):
    lines = [f"line {n}" for n in range(60_000)]
    edited_lines = [f"own {n}" if n % 4 == 3 else line for n, line in enumerate(lines)]
    cleaned_df = remove_repeated_runs(
        create_documents_df(
            spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
        )
    )
    assert collect_texts_by_id(cleaned_df) == {
        1: "\n".join(lines),
        2: "\n".join(edited_lines[3::4]),
    }


def test_empty_input_and_no_python_udfs_in_plans(spark, monkeypatch):
    plans, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda self, df: plans.append(get_physical_plan(df))
        or original_store(self, df),
    )
    plans.append(
        get_physical_plan(
            remove_repeated_runs(create_documents_df(spark, [(1, "a\na\na\na")]))
        )
    )
    assert not [plan for plan in plans if "Python" in plan or "Arrow" in plan]
    assert collect_records(remove_repeated_runs(create_documents_df(spark, []))) == []
