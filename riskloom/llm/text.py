"""Text tokenization and hashing helpers. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

WORD = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Python rejects, with U+FFFD."""
    return make_valid_utf8(text)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame that will be joined to the texts.

    The DataFrame grows with the corpus, so it is never broadcast. Hashing it per partition avoids
    sorting the texts.
    """
    return df.hint("shuffle_hash")


def lowercase_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words with A-Z lowercased. Null gives an empty list."""
    return text.encode().lower().split() if text else []


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each n-gram of ``ngram_size`` words, in text order."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes.view(np.int64)


def tally(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with the count or total weight of each."""
    if weights is None:
        return np.unique(values, return_counts=True)
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    totals = np.zeros(len(unique_values), np.int64)
    np.add.at(totals, inverse_indices, weights)
    return unique_values, totals
