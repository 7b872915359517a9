"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, extracted from
lower-cased, space-padded runs of letters. Each document is assigned the language with the nearest
profile by out-of-place distance: the sum of the rank differences of the document's n-grams.
"""

import itertools
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    pandas_udf,
    row_number,
    sort_array,
    struct,
)

from riskloom.llm.tasks import map_rows
from riskloom.llm.text import to_valid_utf8, tally

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Texts in a trained language usually score above 0.55, and others in the same script below 0.35.
MIN_SCORE = 0.4

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_DOCUMENTS_PER_BATCH = 2_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, most frequent first, encoded as packed code points."""

    grams: Mapping[str, list[int]]
    size: int = PROFILE_SIZE


def fit_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Fit an n-gram frequency profile for each language in ``docs`` (text, lang).

    Rows with a null text or language are ignored, and duplicate rows all count. Frequency ties are
    broken by length, then by code point. Only ``size`` n-grams per language are collected.
    """
    labelled = (
        docs.select("lang", "text")
        .dropna()
        .select(to_valid_utf8("lang"), to_valid_utf8("text"))
    )
    counts = map_rows(
        labelled, _count_partition_ngrams, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked = totals.withColumn("rank", rank).where(col("rank") <= size)
    sorted_ngrams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    return LanguageProfiles(
        dict(sorted(ranked.groupBy("lang").agg(sorted_ngrams).collect())), size
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, based only on its full ``text``.

    The score is 1 for identical profiles and 0 for profiles with no n-gram in common. Ties go to
    the first language by code point. Text that is null or has no letters gets ``und`` and 0, as
    does any text if there are no profiles. Existing columns with these names are overwritten and
    all others pass through. Duplicate rows get the same result, and empty input returns no rows.
    """

    @pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = _ProfileMatcher(profiles)
        for texts in batches:
            yield pd.DataFrame(
                map(matcher.nearest, texts), columns=["lang_pred", "score"]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    prediction = identify.asNondeterministic()(to_valid_utf8("text")).alias("found")
    row = col("row").withField("lang_pred", col("found.lang_pred"))
    row = row.withField("score", col("found.score"))
    return (
        docs.select(struct("*").alias("row"), prediction)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows that match a language profile with at least ``min_score``."""
    scored = identify_languages(
        docs.select(struct("*").alias("original"), "text"), profiles
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored.where(is_known).select("original.*")


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, _SPACE
    ).astype(np.int64)


def _count_text_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    code_points = letter_table[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ]
    is_letter = code_points != _SPACE
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = (
        code_points[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    )
    return tally(np.concatenate(ngrams))


def _count_partition_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield counts per language and n-gram, pre-aggregated in batches before the shuffle."""
    letter_table = _letter_table()
    while True:
        counts_by_language = defaultdict(list)
        for language, text in itertools.islice(rows, _DOCUMENTS_PER_BATCH):
            counts_by_language[language].append(_count_text_ngrams(text, letter_table))
        if not counts_by_language:
            return
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = tally(*map(np.concatenate, zip(*partial_counts)))
            yield from zip(itertools.repeat(language), ngrams.tolist(), counts.tolist())


class _ProfileMatcher:
    """Matches texts against a rank matrix with one row per n-gram and one column per language."""

    def __init__(self, profiles: LanguageProfiles):
        self.size = profiles.size
        self.languages = sorted(profiles.grams)
        self.letters = _letter_table()
        self.grams = np.array(sorted(set().union(*profiles.grams.values())), np.int64)
        # Missing n-grams get a sentinel rank large enough to always incur the maximum penalty.
        self.ranks = np.full(
            (len(self.grams), len(self.languages)), 2 * self.size, np.int32
        )
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self.grams, profiles.grams[language])
            self.ranks[rows, column] = np.arange(len(rows))

    def nearest(self, text: str | None) -> tuple[str, float]:
        ngrams, counts = _count_text_ngrams(text or "", self.letters)
        if not (ngrams.size and self.grams.size):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        rank_diffs = np.abs(self.ranks[rows] - np.arange(len(profile))[:, None])
        rank_diffs[self.grams[rows] != profile] = self.size
        distances = np.minimum(rank_diffs, self.size).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], float(
            1 - distances[best] / (len(profile) * self.size)
        )
