"""Tests for the prefix-table encoder and the decoder against the sentencepiece library."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.piece_model import NORMAL, PieceModel, load_piece_model
from riskloom.llm.pieces import (
    PieceDecoder,
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from riskloom.queries.dataset import load
from tests.llm.corpora import create_documents_df, create_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_records


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def encoder(model):
    return PrefixTableEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@settings(max_examples=1_500, deadline=None)
@given(
    texts=st.lists(st.text() | st.text("the aiorn") | st.text(" ▁\n\r-=*a"), max_size=5)
)
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert list(map(list, encoder.encode_all(texts))) == list(
        map(library.encode, texts)
    )


def test_encoder_matches_sentencepiece_on_vocabulary_and_repeated_spaces(
    encoder, library, model
):
    texts = [*model.pieces, *(f"a{' ' * count}b" for count in range(70))]
    texts += map("".join, np.random.default_rng(1).choice(model.pieces, (3_000, 4)))
    assert list(map(list, encoder.encode_all(texts))) == library.encode(texts)


@settings(max_examples=1_500, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=12
    )
)
def test_decoder_matches_sentencepiece_on_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encoder_skips_pieces_unreachable_by_bpe_merges():
    pieces = ("a", "b", "c", "d", "bc", "ab", "cd", "abcd")
    scores = (0, 0, 0, 0, -1, -2, -3, -4)
    model = PieceModel(pieces, scores, (NORMAL,) * 8, adds_leading_space=False)
    encoder = PrefixTableEncoder(model)
    assert [pieces[token_id] for token_id in next(encoder.encode_all(["abcd"]))] == [
        "a",
        "bc",
        "d",
    ]


def test_edge_case_rows(spark, model, library):
    texts = [None, "", " ", "a▁b", "<s>", "\x00 🙂 中文", "same", "same"]
    texts += ["ab" * 100_000, "é " * 100_000]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "ids", "decoded"
    )
    round_trip_df = decode_pieces(encode_pieces(docs, model), model)
    assert round_trip_df.columns == docs.columns
    rows = collect_records(round_trip_df)
    assert_same_rows(round_trip_pieces(docs, model), rows)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert (
            row["decoded"]
            == library.decode(row["ids"])
            == (row["text"] or "").replace("▁", " ")
        )


def test_invalid_ids_decode_to_null(spark, model):
    rows = [(None,), ([264, None],), ([32_000],), ([-1],), ([264],)]
    decoded_df = decode_pieces(create_df(spark, rows, "ids array<int>", parts=1), model)
    assert [row["decoded"] for row in collect_records(decoded_df)] == [
        None,
        None,
        None,
        None,
        "a",
    ]


def test_empty_input(spark, model):
    assert (
        collect_records(
            decode_pieces(encode_pieces(create_documents_df(spark, []), model), model)
        )
        == []
    )


def test_rejects_model_with_normalization_map(model_file, tmp_path):
    # Synthetic model: the real one with an appended normalizer that has a one-byte character map.
    path = tmp_path / "other.model"
    path.write_bytes(Path(model_file).read_bytes() + b"\x1a\x03\x12\x01x")
    with pytest.raises(ValueError, match="no character map"):
        load_piece_model(str(path))


def test_sample_document_digests_match_sentencepiece(spark, sample_data, library):
    def build_expected_row(row):
        ids = library.encode(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        }

    digests_df = queries.piece_round_trip(spark, sample_data)
    plan = get_physical_plan(digests_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(
        digests_df,
        list(
            map(
                build_expected_row,
                collect_records(load(spark, sample_data, "documents")),
            )
        ),
    )
