"""Tests for the corpus pipeline on sample documents with injected synthetic cases."""

import random

import pytest

import corpus_pipeline
from riskloom.llm.pieces import decode_pieces
from riskloom.llm.queries import load_standard_piece_model
from riskloom.queries.dataset import load, get_table_path
from riskloom.session import settings
from riskloom.sources.scratch import materialize
from tests.llm.corpora import create_df, with_conflicting_columns, tokenize
from tests.support import collect_records

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL, COPY, NEAR_COPY, QUOTING, LONG, UNLABELLED = range(9_000, 9_006)
NULL, EMPTY, DIGITS, FOREIGN = range(9_006, 9_010)


@pytest.fixture(scope="module")
def planted(spark, small_data):
    sample = collect_records(load(spark, small_data, "documents").filter("lang = 'en'"))
    english_words = [word for row in sample for word in tokenize(row["text"])]
    rng = random.Random(1)

    def random_text(n_words):
        return " ".join(rng.choices(english_words, k=n_words))

    passage = random_text(200)
    return {
        ORIGINAL: passage,
        COPY: passage,
        NEAR_COPY: f"{passage} indeed",
        QUOTING: f"{random_text(40)}\n{passage}",
        LONG: random_text(50_000),
        UNLABELLED: random_text(80),
        NULL: None,
        EMPTY: "",
        DIGITS: "12 34 56",
        FOREIGN: "これは別の言語です",
    }


@pytest.fixture(scope="module")
def corpus(spark, small_data, planted, tmp_path_factory):
    rows = [
        (doc_id, text, None if doc_id == UNLABELLED else "en", None, None)
        for doc_id, text in planted.items()
    ]
    docs = load(spark, small_data, "documents").union(
        create_df(spark, rows + rows[:1], DOCS_SCHEMA)
    )
    data_dir = str(tmp_path_factory.mktemp("pipeline"))
    conflicting_df = with_conflicting_columns(docs, "score", "runs", "kept", "position")
    conflicting_df.write.parquet(get_table_path(data_dir, "documents"))
    return data_dir


@pytest.fixture(scope="module")
def after(spark, corpus):
    """Return each stage's materialized output, keyed by stage name."""
    docs = load(spark, corpus, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(stage(spark, docs, corpus))
    return outputs


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(spark, corpus, after):
    *intermediate_dfs, _ = after.values()
    assert all(
        docs.dtypes == load(spark, corpus, "documents").dtypes
        for docs in intermediate_dfs
    )


def test_language_filter_rejects_only_unknown_languages(spark, corpus, after):
    rejected_ids = collect_texts_by_id(
        load(spark, corpus, "documents")
    ).keys() - collect_texts_by_id(after["language_id"])
    assert {doc_id for doc_id in rejected_ids if doc_id >= ORIGINAL} == {
        NULL,
        EMPTY,
        DIGITS,
        FOREIGN,
    }
    assert len(rejected_ids) < 8


def test_removes_repeated_passages_then_near_duplicates(after, planted):
    line_deduped = collect_texts_by_id(after["line_dedup"])
    near_deduped = collect_texts_by_id(after["near_dedup"])
    assert line_deduped[QUOTING] == planted[QUOTING].split("\n")[0]
    assert (
        COPY not in line_deduped
        and NEAR_COPY in line_deduped
        and NEAR_COPY not in near_deduped
    )
    assert all(
        near_deduped[doc_id] == planted[doc_id]
        for doc_id in (ORIGINAL, LONG, UNLABELLED)
    )


def test_source_mix_upsamples_some_documents_and_drops_others(after):
    mixed_texts = collect_texts_by_id(after["source_mix"])
    assert mixed_texts.items() < collect_texts_by_id(after["near_dedup"]).items()
    assert after["source_mix"].count() > len(mixed_texts)


def test_end_to_end_run_encodes_source_mix_losslessly_in_order(spark, corpus, after):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    ):
        encoded_df = corpus_pipeline.run(spark, corpus)
    assert encoded_df.select("order.part").distinct().count() > 1
    assert encoded_df.filter("not is_lossless").isEmpty()
    decoded_df = decode_pieces(encoded_df, load_standard_piece_model()).orderBy("order")
    mixed_df = corpus_pipeline.mix_sources(spark, after["near_dedup"], corpus)
    assert (
        decoded_df.select("doc_id", "decoded").collect()
        == mixed_df.select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_nulls_in_any_column(spark, name, stage):
    rows = [(None,) * 5, (1, None, "en", "a", 0), (None, "the end", "en", "a", 7)]
    docs = create_df(spark, [*rows, (2, "the other", None, None, None)], DOCS_SCHEMA)
    expected_count = {"language_id": 2, "source_mix": 1}.get(name, 4)
    assert len(collect_records(stage(spark, docs, ""))) == expected_count


def test_empty_input(spark, tmp_path):
    create_df(spark, [], DOCS_SCHEMA).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
