"""Tests for rank-order language identification against a Python reference and held-out data."""

import itertools
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.language import identify_languages, keep_known_languages, fit_profiles
from riskloom.queries.dataset import load
from tests.llm.corpora import create_documents_df, create_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_records

SIZE = 40
TRAINING_SAMPLES = [
    (
        "en",
        "The weather is rather wet, and then the three of them think of other things.",
    ),
    (
        "de",
        "Über die schöne Straße gehen die Schüler schließlich zur Schule, nicht ich.",
    ),
    ("de", "Ich spreche nicht schlecht."),
    ("ru", "Это просто простое слово, и оно стоит на столе."),
    (None, "zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def profile(texts):
    counts = Counter()
    for is_word, letters in itertools.groupby(" ".join(texts).lower(), str.isalpha):
        if is_word:
            word = f" {''.join(letters)} "
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:SIZE]


def nearest(text):
    doc_profile, distances = profile([text or ""]), {}
    if not doc_profile:
        return "und", 0.0
    for language in ("de", "en", "ru"):
        lang_profile = profile(
            [sample for label, sample in TRAINING_SAMPLES if label == language]
        )
        rank_diffs = (
            abs(lang_profile.index(g) - rank) if g in lang_profile else SIZE
            for rank, g in enumerate(doc_profile)
        )
        distances[language] = sum(rank_diffs)
    best_language = min(distances, key=distances.get)
    return best_language, 1 - distances[best_language] / (SIZE * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(
        create_df(spark, TRAINING_SAMPLES, "lang string, text string"), SIZE
    )


def test_edge_case_rows_match_reference(spark, profiles):
    texts = [
        None,
        "",
        " 12 ?! ²",
        "the",
        "THE OTHER",
        "schön",
        "слово",
        "中文",
        "a1b_c",
        "the",
    ]
    texts += ["the " * 100 + "ich nicht schlecht " * 100_000]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "score", "found"
    )
    predictions_df = identify_languages(docs, profiles)
    assert predictions_df.columns == [*docs.columns, "lang_pred"]
    for row in collect_records(predictions_df):
        language, score = nearest(row["text"])
        assert (row["lang_pred"], row["score"]) == (language, pytest.approx(score))
        assert row["found"] == "found"
    # None of the Chinese text's n-grams appear in any profile, so all languages tie.
    assert nearest("中文") == ("de", 0.0) and nearest(texts[-1])[0] == "de"


def test_filter_keeps_known_languages_and_evaluates_udf_once(spark, profiles):
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(["the other", None, "42", "中文"])),
        "score",
    )
    filtered_df = keep_known_languages(docs, profiles)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, docs.filter("doc_id = 0"))


def test_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = fit_profiles(create_df(spark, [], "lang string, text string"))
    (row,) = collect_records(
        identify_languages(create_documents_df(spark, [(1, "text")]), empty_profiles)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert (
        collect_records(identify_languages(create_documents_df(spark, []), profiles))
        == []
    )


def test_accuracy_on_held_out_documents(spark, sample_data):
    predictions_df = queries.document_languages(spark, sample_data)
    docs = load(spark, sample_data, "documents")
    rows = collect_records(predictions_df.join(docs, "doc_id").filter("held_out"))
    assert len(rows) > 250 and all(0 <= row["score"] <= 1 for row in rows)
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.97 * len(rows)


def test_filter_rejects_language_missing_from_training_set(spark, sample_data):
    docs = load(spark, sample_data, "documents")
    filtered_df = keep_known_languages(docs, fit_profiles(docs.filter("lang != 'es'")))
    before, after = (
        Counter(dict(df.groupBy("lang").count().collect()))
        for df in (docs, filtered_df)
    )
    assert after["es"] < 0.1 * before.pop("es")
    assert all(after[language] > 0.99 * count for language, count in before.items())
