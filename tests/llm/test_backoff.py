"""Tests for stupid backoff scoring against a dictionary-based n-gram reference."""

import math
import random
from collections import Counter

import pytest

from riskloom.llm.backoff import score_documents
from tests.llm.corpora import (
    create_documents_df,
    folded,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_records


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(folded, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*[words[offset:] for offset in range(n)]))
    return counts


def brute_force_scores(rows, corpus=None, order=3):
    corpus_counts = count_ngrams([text for _, text in corpus or rows], order)
    for doc_id, text in rows:
        counts = (
            corpus_counts if corpus else corpus_counts - count_ngrams([text], order)
        )
        words = folded(text)
        log_score = 0.0
        n_backoffs = 0
        n_unseen = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while len(ngram) > 1 and not counts[ngram]:
                ngram = ngram[1:]
                log_score = log_score + math.log(0.4)
                n_backoffs = n_backoffs + 1
            n_unseen += not counts[ngram]
            context_count = counts[ngram[:-1]] if counts[ngram] else counts[()] + 1
            log_score += math.log(max(counts[ngram], 1) / context_count)
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "log_score": log_score,
            "n_backoffs": n_backoffs,
            "n_unseen": n_unseen,
            "perplexity": math.exp(-log_score / len(words)) if words else None,
        }


def random_rows(seed, count=60):
    rng = random.Random(seed)
    sizes = [rng.randrange(40) for _ in range(count)]
    return [
        (n, " ".join(random_words(rng, size, 10 + n))) for n, size in enumerate(sizes)
    ]


def test_score_matches_hand_computed_example(spark):
    corpus = create_documents_df(spark, [(1, "a b c a b d"), (2, "b c")])
    docs = create_documents_df(spark, [(9, "A b c b z")])
    scores_by_id = collect_by_key(score_documents(docs, corpus, passes=1), "doc_id")
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 3 / 8, 0.4**2 / 9]
    assert scores_by_id[9]["log_score"] == pytest.approx(
        math.log(math.prod(word_scores))
    )
    assert (scores_by_id[9]["n_backoffs"], scores_by_id[9]["n_unseen"]) == (4, 1)


@pytest.mark.parametrize("order, passes, fan_out", [(3, 2, 9), (5, 1, 3), (1, 1, 512)])
def test_matches_reference_with_multiple_blocks_and_shard_levels(
    spark, order, passes, fan_out
):
    rows = random_rows(order)
    options = {
        "block_words": 150,
        "shard_grams": 100,
        "fan_out": fan_out,
        "passes": passes,
    }
    scored_df = score_documents(
        create_documents_df(spark, rows), order=order, **options
    )
    assert_same_rows(scored_df, list(brute_force_scores(rows, order=order)))


def test_uses_ngram_counts_from_separate_corpus(spark):
    rows, corpus = random_rows(1, 20), random_rows(2)
    scored_df = score_documents(
        create_documents_df(spark, rows), create_documents_df(spark, corpus), passes=2
    )
    assert_same_rows(scored_df, list(brute_force_scores(rows, corpus)))


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 150_000, 300))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a"),
        (5, "a B"),
        (5, "a B"),
        (None, "É a b"),
    ]
    rows += [(2**62 + 1, long_text), (7, long_text[-600:])]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "block", "words", "n", "log_score"
    )
    assert_same_rows(
        score_documents(docs, block_words=1_000), list(brute_force_scores(rows))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_empty_leave_one_out_counts(spark, rows):
    assert collect_records(
        score_documents(create_documents_df(spark, rows), passes=1)
    ) == [pytest.approx(row) for row in brute_force_scores(rows)]
