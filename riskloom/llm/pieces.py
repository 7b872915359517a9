"""SentencePiece prefix-table encoder and decoder.

A sequence of pieces is a text's BPE encoding if and only if every adjacent pair is compatible,
meaning that BPE on their concatenation returns the same two pieces. Every prefix of a text
therefore has a unique last piece: of the pieces ending there, the one compatible with the last
piece before it. An Aho-Corasick automaton lists the candidates, a single pass fills the table of
last pieces, and backtracking recovers the encoding. Unlike iterative merging, this takes linear
time on any text.

The distinct words in a batch are encoded in sorted order, so each reuses the table entries for the
prefix it shares with the previous word.
"""

import functools
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from riskloom.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from riskloom.llm.text import to_valid_utf8

_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_NO_MERGE_SCORE = float("-inf")
_MAX_CACHE_SIZE = 250_000
# Token ids use more memory than their text, so output batches are smaller than input batches.
_TEXTS_PER_BATCH = 256


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without BOS or EOS tokens.

    A null or empty text gives an empty array. Out-of-vocabulary characters fall back to byte
    pieces, and merges with equal scores are applied leftmost first. An existing ``ids`` column is
    replaced and all others pass through. Duplicate rows get the same ids, and empty input returns
    no rows.
    """

    @pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _encode_batches(batches, model)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    return docs.withColumn("ids", encode.asNondeterministic()(to_valid_utf8("text")))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``ids``.

    Control pieces are skipped, and each invalid UTF-8 byte becomes U+FFFD. The result is null if
    ``ids`` is null or contains a null or out-of-vocabulary id. An existing ``decoded`` column is
    replaced and all others pass through.
    """

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = PieceDecoder(model)
        return (ids.map(decoder.decode) for ids in batches)

    return encoded.withColumn("decoded", decode("ids"))


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run the equivalent of ``encode_pieces`` followed by ``decode_pieces`` in a single UDF."""

    @pandas_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        decoder = PieceDecoder(model)
        for ids in _encode_batches(batches, model):
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(decoder.decode)})

    with_result = docs.withColumn(
        "ids", round_trip.asNondeterministic()(to_valid_utf8("text"))
    )
    return with_result.withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )


def _encode_batches(
    batches: Iterator[pd.Series], model: PieceModel
) -> Iterator[pd.Series]:
    encoder = PrefixTableEncoder(model)
    for texts in batches:
        yield from map(pd.Series, batched(encoder.encode_all(texts), _TEXTS_PER_BATCH))


class _Automaton:
    """An Aho-Corasick automaton over the pieces, with lazily computed transitions.

    A state is the longest suffix of the input so far that is a prefix of some piece.
    """

    def __init__(self, pieces: Iterable[str]):
        self._pieces = set(pieces)
        self._states = {
            piece[:end] for piece in self._pieces for end in range(len(piece) + 1)
        }
        self.step = functools.lru_cache(_MAX_CACHE_SIZE)(self._step)

    def _step(self, state_and_character: str) -> tuple[str, tuple[str, ...]]:
        """Return the next state and the pieces ending at this position, longest first."""
        suffixes = [
            state_and_character[start:] for start in range(len(state_and_character) + 1)
        ]
        state = next(suffix for suffix in suffixes if suffix in self._states)
        return state, tuple(
            sys.intern(suffix) for suffix in suffixes if suffix in self._pieces
        )


class PrefixTableEncoder:
    """Encodes batches of texts within a single Spark task."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        self._ids = {
            piece: token_id for token_id, (piece, kind) in entries if kind == NORMAL
        }
        self._bytes = {
            _parse_byte_piece(piece): token_id
            for token_id, (piece, kind) in entries
            if kind == BYTE
        }
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in self._ids.items()
        }
        self._lead = _SPACE if model.adds_leading_space else ""
        self._automaton = _Automaton(self._ids)
        self._spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in self._ids)
        self._is_compatible = functools.lru_cache(_MAX_CACHE_SIZE)(self._stay_apart)
        self._history = functools.cache(self._merge_steps)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Words are stored only in dictionary-encoded form."""
        chunks, chunk_offsets = [], []
        for batch in batched(texts, _TEXTS_PER_BATCH):
            word_lists = pc.split_pattern(
                pa.array(map(self._spaced, batch), pa.large_string()), " "
            )
            chunks.append(word_lists.flatten().dictionary_encode())
            chunk_offsets.append(word_lists.offsets.to_numpy())
        if not chunks:
            return
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        order = pc.sort_indices(words := chunks[0].dictionary).to_numpy()
        ids = np.empty(len(words), object)
        ids[order] = np.fromiter(
            self._encode_words(map(str, words.take(order))), object
        )
        for chunk, offsets in zip(chunks, chunk_offsets):
            encoded_words = ids[chunk.indices.to_numpy()]
            for start, stop in pairwise(offsets):
                yield np.frombuffer(b"".join(encoded_words[start:stop]), np.intc)

    def _spaced(self, text: str | None) -> str:
        """Escape the text for the model and insert plain spaces at boundaries no piece can span."""
        escaped = self._lead + text.replace(" ", _SPACE) if text else ""
        if self._spans_words:
            return escaped
        return escaped.replace(_SPACE, f" {_SPACE}").replace(f"{_SPACE} ", _SPACE)

    def _encode_words(self, words: Iterable[str]) -> Iterator[bytes]:
        # last_pieces[n] is the last piece of the first n characters. It is empty at the start and
        # after an unknown character, where the next piece has no left neighbour to check against.
        last_pieces, states, prefix = [""], [""], ""
        step = self._automaton.step
        is_compatible = self._is_compatible
        for word in words:
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del last_pieces[len(prefix) + 1 :], states[len(prefix) + 1 :]
            for character in word[len(prefix) :]:
                state, matches = step(states[-1] + character)
                for piece in matches:
                    if is_compatible(last_pieces[-len(piece)], piece):
                        break
                else:
                    piece = ""
                last_pieces.append(piece)
                states.append(state)
            prefix = word
            yield self._read_backwards(word, last_pieces)

    def _read_backwards(self, word: str, last_pieces: Sequence[str]) -> bytes:
        ids, end = array("i"), len(word)
        while end:
            if piece := last_pieces[end]:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._bytes[byte] for byte in reversed(word[end - 1].encode())
                )
            end -= len(piece) or 1
        ids.reverse()
        return ids.tobytes()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` produces exactly those two pieces.

        Replays both pieces' merges, interleaved by highest score, to check whether a merge across
        the boundary ever takes priority.
        """
        if self._history(right)[-1][0] != right:
            return False
        if not left:
            return True
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while (
            not left_score
            < self._scores.get(tail + head, _NO_MERGE_SCORE)
            >= right_score
        ):
            if right_score > left_score:
                head, _, right_score = next(right_steps)
            elif left_score > _NO_MERGE_SCORE:
                _, tail, left_score = next(left_steps)
            else:
                return True
        return False

    def _merge_steps(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step on a piece."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                (
                    symbols[0],
                    symbols[-1],
                    best_score := max(scores, default=_NO_MERGE_SCORE),
                )
            )
            if best_score == _NO_MERGE_SCORE:
                return steps
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)


class PieceDecoder:
    """Decodes token ids within a single Spark task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._spellings = np.array(
            list(map(_piece_to_bytes, model.pieces, model.kinds)), object
        )
        self._stray_bytes = dict.fromkeys(range(0xDC80, 0xDD00), "�")
        self._is_control = np.array(model.kinds) == CONTROL

    def decode(self, ids: np.ndarray | None) -> str | None:
        if ids is None or not ((ids >= 0) & (ids < len(self._spellings))).all():
            return None
        ids = ids.astype(np.intp)
        is_control = self._is_control[ids]
        # Split at control pieces so that bytes on either side never combine into one character.
        text = "".join(map(self._spell, np.split(ids, np.flatnonzero(is_control))))
        first_id = next(iter(ids[~is_control]), None)
        has_leading_space = first_id is not None and self._model.pieces[
            first_id
        ].startswith(_SPACE)
        return (
            text[1:] if has_leading_space and self._model.adds_leading_space else text
        )

    def _spell(self, ids: np.ndarray) -> str:
        raw_bytes = b"".join(self._spellings[ids].tolist())
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return raw_bytes.decode(errors="surrogateescape").translate(
                self._stray_bytes
            )


def _parse_byte_piece(piece: str) -> int:
    """Parse a byte piece such as ``<0x0A>`` into its integer value."""
    return int(piece[1:-1], 16)


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([_parse_byte_piece(piece)])
    return (
        {UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}
        .get(kind, piece.replace(_SPACE, " "))
        .encode()
    )
