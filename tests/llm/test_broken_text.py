"""Tests for handling invalid UTF-8, using synthetically corrupted text."""

import pytest
from pyspark.sql.functions import col, is_valid_utf8

from riskloom.llm.backoff import score_documents
from riskloom.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.language import identify_languages, fit_profiles
from riskloom.llm.line_dedup import find_repeated_runs
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.pieces import encode_pieces, round_trip_pieces
from riskloom.llm.queries import load_standard_piece_model
from riskloom.sources.scratch import materialize
from tests.llm.corpora import create_df
from tests.support import assert_same_rows, collect_records

TEXTS = [b"caf\xe9 au lait\nsans sucre\ncut \xe2\x82"] * 2 + [
    b"\xff",
    b"sound words au lait",
]

OPERATORS = {
    "backoff": score_documents,
    "curriculum": lambda docs: plan_curriculum(
        docs, assign_schedules_round_robin(docs, [[1]])
    ),
    "encoding": lambda docs: encode_pieces(docs, load_standard_piece_model()),
    "exact_dedup": find_exact_duplicates,
    "language": lambda docs: identify_languages(docs, fit_profiles(docs)),
    "line_dedup": find_repeated_runs,
    "near_dedup": find_near_duplicates,
    "round_trip": lambda docs: round_trip_pieces(docs, load_standard_piece_model()),
}


def create_materialized_docs(spark, texts):
    rows = [(doc_id, text, "fr", "web") for doc_id, text in enumerate(texts)]
    docs = create_df(
        spark, rows, "doc_id long, text binary, lang string, source string"
    )
    return materialize(docs.withColumn("text", col("text").cast("string")).coalesce(1))


@pytest.fixture(scope="module")
def broken(spark):
    docs = create_materialized_docs(spark, TEXTS)
    assert docs.filter(~is_valid_utf8("text")).count() == 3
    return docs


@pytest.fixture(scope="module")
def mended(spark):
    return create_materialized_docs(
        spark, [text.decode(errors="replace").encode() for text in TEXTS]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_treated_as_replacement_characters(broken, mended, name):
    result_df = OPERATORS[name](broken).drop("text")
    assert_same_rows(result_df, collect_records(OPERATORS[name](mended).drop("text")))
