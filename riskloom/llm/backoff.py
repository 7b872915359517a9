"""Distributed document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

    documents -> exploded n-grams -+-> count table -+
                                   +----------------+-> join -> sum per document

The model is never collected on a single node. Its counts are range-partitioned by n-gram hash
into shards, and each shard is joined to the matching document n-grams.

One row per n-gram would make the shuffles many times larger than the corpus. Documents are instead
packed into blocks, and each row holds all distinct n-grams of one block in one shard. This also
avoids hot keys, since even the most frequent word appears only once per block.

A very large corpus has so many shards that each row would again hold a single n-gram. In that case
partitioning is hierarchical: blocks are split into a few coarse shards, merged into groups of
blocks (bundles), and then split into finer shards. Counts are joined back through the same levels.
"""

import functools
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from riskloom.llm.tasks import map_cogroups, map_groups, map_rows
from riskloom.llm.text import (
    lowercase_words,
    hash_ngrams,
    hash_words,
    to_valid_utf8,
    tally,
)
from riskloom.session import settings
from riskloom.sources.scratch import Workspace, materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 500_000
SHARD_GRAMS = 2_000_000
FAN_OUT = 512
PASSES = 3

_SHARD_KEY = ("n", "shard", "bundle")
_BLOCKS_SCHEMA = "doc_ids array<string>, lengths array<long>, vocabulary binary, tokens binary, words long"
_GRAMS_SCHEMA = "n int, shard int, block long, grams binary, counts binary"
_COUNTS_SCHEMA = "n int, shard int, bundle long, grams array<long>, counts array<long>"
_JOINED_SCHEMA = "block long, n int, shard int, counts binary"
_SCORES_SCHEMA = (
    "doc_id string, n_words long, log_score double, n_backoffs long, n_unseen long"
)

# Rows can be several megabytes, so keep Parquet row groups and Parquet/Arrow batches small.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_WIDE_ROW_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 2**20),
}


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with a byte shuffle and zstd, which suits small or sorted values."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(*buffers: bytes) -> np.ndarray:
    byte_planes = [
        np.frombuffer(zstandard.decompress(buffer), np.uint8).reshape(8, -1)
        for buffer in buffers
    ]
    return np.stack(np.hstack(byte_planes), axis=1).view("<i8").ravel()


class _Block(NamedTuple):
    """A batch of whole documents, dictionary-encoded with a per-block vocabulary of word hashes."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    vocabulary: bytes
    tokens: bytes
    words: int
    block: int
    is_counted: bool

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its document."""
        return np.arange(self.words) - np.repeat(
            self.lengths.cumsum() - self.lengths, self.lengths
        )

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes for each n from 1, excluding n-grams that span documents."""
        word_hashes = _decompress_ints(self.vocabulary).view(np.uint64)[
            _decompress_ints(self.tokens)
        ]
        positions = self.places()
        for n in range(1, min(order, self.lengths.max()) + 1):
            yield hash_ngrams(word_hashes, n)[positions[n - 1 :] >= n - 1]


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_words: int = BLOCK_WORDS,
    shard_grams: int = SHARD_GRAMS,
    fan_out: int = FAN_OUT,
    passes: int = PASSES,
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) using n-gram counts from ``corpus`` (text).

    Without a corpus, scoring is leave-one-out over ``docs``. A row's own counts are excluded,
    since otherwise every n-gram would match and junk text would score best.

    A word's score is the count of its longest matching n-gram divided by the count of its context,
    multiplied by ``backoff`` for each context word dropped. An unseen word has frequency
    1 / (N + 1) in a corpus of N words. N-grams never span documents, and A-Z are lowercased.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_score`` (the sum of natural
    logarithms), ``n_backoffs``, ``n_unseen`` and ``perplexity``. Texts are not truncated. A text
    that is null or has no words scores 0, with a null perplexity. IDs may be null. Duplicate rows
    are kept and contribute to each other's counts. Other columns are ignored, and empty input
    returns no rows.

    The last four arguments tune execution and do not affect the result. Shards are joined over
    ``passes`` passes, so only one pass's n-grams are on executor disks at a time.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be at least 1, and backoff above 0 and at most 1."
        )
    spark = docs.sparkSession
    leave_out = corpus is None
    with Workspace(spark, "backoff") as workspace, settings(
        spark, _WIDE_ROW_BATCH_CONF
    ):
        blocks, word_counts = _build_blocks(docs, corpus, block_words, workspace)
        min_shards = passes * spark.sparkContext.defaultParallelism
        num_shards = max(ceil(sum(word_counts.values()) / shard_grams), min_shards)
        num_levels = max(ceil(log(num_shards, fan_out)), 1)
        num_splits = ceil(num_shards ** (1 / num_levels))

        is_scored, pass_dfs = col("block") >= 0, []
        for pass_index in range(passes):
            explode_fn = functools.partial(
                _explode_ngrams,
                order=order,
                shards=range(pass_index, num_splits, passes),
            )
            # With leave-one-out, an n-gram that occurs once matches no other row, so prune it.
            counts_df = _corpus_counts(
                map_rows(blocks, explode_fn, _GRAMS_SCHEMA),
                num_splits,
                num_levels,
                1 + leave_out,
            )
            pass_dfs.append(
                workspace.store(
                    counts_df.filter(is_scored), options=_WIDE_ROW_WRITE_OPTIONS
                )
            )

        score_fn = functools.partial(
            _sum_scores,
            order=order,
            backoff=backoff,
            words=word_counts[True],
            leave_out=leave_out,
        )
        blocks_to_score, counts_df = blocks.filter(is_scored), functools.reduce(
            DataFrame.union, pass_dfs
        )
        scores_df = materialize(
            map_cogroups(
                blocks_to_score, counts_df, ["block"], score_fn, _SCORES_SCHEMA
            )
        )
    perplexity = exp(try_divide(-col("log_score"), "n_words"))
    doc_id = col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
    return scores_df.withColumns({"doc_id": doc_id, "perplexity": perplexity})


def _build_blocks(
    docs: DataFrame, corpus: DataFrame | None, block_words: int, workspace: Workspace
) -> tuple[DataFrame, Counter]:
    """Return stored blocks and word counts by ``is_counted``. Corpus blocks have negative IDs."""

    def to_blocks(
        rows: DataFrame, doc_id: Column, block_id: Column, is_counted: bool
    ) -> DataFrame:
        texts_df = rows.select(doc_id.cast("string"), to_valid_utf8("text"))
        blocks = map_rows(
            texts_df, functools.partial(_pack_blocks, limit=block_words), _BLOCKS_SCHEMA
        )
        return blocks.withColumns({"block": block_id, "is_counted": lit(is_counted)})

    block_id = monotonically_increasing_id()
    blocks = to_blocks(docs, col("doc_id"), block_id, corpus is None)
    if corpus is not None:
        blocks = blocks.union(to_blocks(corpus, lit(None), -1 - block_id, True))
    stored_df = workspace.store(blocks, options=_WIDE_ROW_WRITE_OPTIONS)
    return stored_df, Counter(
        dict(stored_df.groupBy("is_counted").sum("words").collect())
    )


def _corpus_counts(
    exploded: DataFrame, cuts: int, num_levels: int, least: int, level: int = 1
) -> DataFrame:
    """Look up corpus counts for rows of n-grams partitioned into ``cuts ** level`` shards."""
    bundle_id = pmod(xxhash64("block"), lit(cuts ** (num_levels - level)))
    exploded = exploded.withColumn("bundle", bundle_id)
    if level == num_levels:
        counts_df = map_groups(
            exploded,
            _SHARD_KEY,
            functools.partial(_count_shard, least=least),
            _COUNTS_SCHEMA,
        )
        return map_cogroups(
            exploded, counts_df, _SHARD_KEY, _join_counts, _JOINED_SCHEMA
        )

    merge_fn = functools.partial(
        _merge_bundle, cuts=cuts, finer_shards=cuts ** (level + 1)
    )
    resharded_df = map_groups(exploded, _SHARD_KEY, merge_fn, _GRAMS_SCHEMA)
    bundle_counts_df = _corpus_counts(
        resharded_df, cuts, num_levels, least, level + 1
    ).selectExpr(
        "n",
        f"int(shard div {cuts}) AS shard",
        "shard AS finer_shard",
        "counts",
        "block AS bundle",
    )
    return map_cogroups(
        exploded, bundle_counts_df, _SHARD_KEY, _join_bundle, _JOINED_SCHEMA
    )


def _pack_blocks(rows: Iterator[tuple], limit: int) -> Iterator[tuple]:
    while True:
        doc_ids, lengths, words = [], [], []
        for doc_id, text in rows:
            doc_words = lowercase_words(text)
            doc_ids.append(doc_id)
            lengths.append(len(doc_words))
            words += doc_words
            if len(words) + len(doc_ids) >= limit:
                break
        if not doc_ids:
            return
        encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        vocabulary = _compress_ints(hash_words(encoded.dictionary.to_pylist()))
        yield doc_ids, lengths, vocabulary, _compress_ints(
            encoded.indices.to_numpy()
        ), len(words)


def _explode_ngrams(
    blocks: Iterator[tuple], order: int, shards: range
) -> Iterator[tuple]:
    """Yield each block's distinct n-grams and counts in ``shards``, of ``shards.stop`` in total."""
    for block in itertools.starmap(_Block, blocks):
        for n, (ngrams, counts) in enumerate(map(tally, block.grams(order)), 1):
            yield from _split_into_shards(
                n, block.block, ngrams, counts * block.is_counted, shards, shards.stop
            )


def _split_into_shards(
    n: int,
    block_id: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
    shards: range,
    num_shards: int,
) -> Iterator[tuple]:
    """Range-partition sorted n-gram hashes, yielding a row per non-empty shard in ``shards``."""
    for shard in shards:
        low, high = (
            (shard + offset) * 2**64 // num_shards - 2**63 for offset in (0, 1)
        )
        shard_slice = slice(
            ngrams.searchsorted(low), ngrams.searchsorted(high - 1, "right")
        )
        if shard_slice.stop > shard_slice.start:
            yield n, shard, block_id, _compress_ints(
                ngrams[shard_slice]
            ), _compress_ints(counts[shard_slice])


def _sum_counts(exploded: Sequence[tuple]) -> tuple:
    """Return a group's key (n, shard, bundle), its distinct n-grams and their summed counts."""
    n, shard, _, ngrams, counts, bundle = zip(*exploded)
    return (
        n[0],
        shard[0],
        bundle[0],
        *tally(_decompress_ints(*ngrams), _decompress_ints(*counts)),
    )


def _count_shard(exploded: Sequence[tuple], least: int) -> Iterator[tuple]:
    """Build one shard of the count table, sorted by hash, dropping counts below ``least``."""
    *key, ngrams, counts = _sum_counts(exploded)
    if (meets_min_count := counts >= least).any():
        yield *key, ngrams[meets_min_count], counts[meets_min_count]


def _join_counts(exploded: Sequence[tuple], table: Sequence[tuple]) -> Iterator[tuple]:
    """Look up the corpus count of each n-gram in one shard, defaulting to 0 if unmatched."""
    known_ngrams, counts = table[0][-2:] if table else np.zeros((2, 1), np.int64)
    for n, shard, block_id, compressed_ngrams, *_ in exploded:
        ngrams = _decompress_ints(compressed_ngrams)
        indices = np.searchsorted(known_ngrams, ngrams).clip(max=len(known_ngrams) - 1)
        yield block_id, n, shard, _compress_ints(
            np.where(known_ngrams[indices] == ngrams, counts[indices], 0)
        )


def _merge_bundle(
    exploded: Sequence[tuple], cuts: int, finer_shards: int
) -> Iterator[tuple]:
    """Merge a bundle's rows for one shard into a single block and split it into finer shards."""
    n, shard, bundle_id, ngrams, counts = _sum_counts(exploded)
    return _split_into_shards(
        n,
        bundle_id,
        ngrams,
        counts,
        range(shard * cuts, (shard + 1) * cuts),
        finer_shards,
    )


def _join_bundle(exploded: Sequence[tuple], joined: Sequence[tuple]) -> Iterator[tuple]:
    """Join a bundle's corpus counts back to the rows it was merged from."""
    *_, ngrams, _ = _sum_counts(exploded)
    return _join_counts(exploded, [(ngrams, _counts_in_hash_order(joined))])


def _counts_in_hash_order(joined: Iterable[tuple]) -> np.ndarray:
    """Concatenate one block's counts (``row[3]``), ordered by shard (``row[2]``)."""
    return _decompress_ints(
        *[counts for _, counts in sorted(row[2:4] for row in joined)]
    )


def _sum_scores(
    blocks: Sequence[tuple],
    joined: Sequence[tuple],
    order: int,
    backoff: float,
    words: int,
    leave_out: bool,
) -> Iterator[tuple]:
    """Score each word in a block by its longest matching n-gram and sum log scores by document."""
    block = _Block(*blocks[0])
    positions = block.places()
    doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    context_counts = words - leave_out * block.lengths[doc_indices]
    ratios = 1 / (context_counts + 1)
    matched_order = np.zeros(block.words, np.int64)
    for n, ngrams in enumerate(block.grams(order), 1):
        is_ngram_end = positions >= n - 1
        _, ngram_indices = np.unique(ngrams, return_inverse=True)
        counts = np.zeros(block.words, np.int64)
        counts[is_ngram_end] = _counts_in_hash_order(
            row for row in joined if row[1] == n
        )[ngram_indices]
        if leave_out:
            doc_ngram_keys = doc_indices[is_ngram_end] * block.words + ngram_indices
            _, key_indices, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[is_ngram_end] -= in_doc_counts[key_indices]
        np.divide(counts, context_counts, out=ratios, where=counts > 0)
        matched_order[counts > 0] = n
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(positions + 1, order) - np.maximum(matched_order, 1)
    word_metrics = (
        np.log(ratios) + backoffs * log(backoff),
        backoffs,
        matched_order == 0,
    )
    doc_totals = [
        np.bincount(doc_indices, values, len(block.lengths)) for values in word_metrics
    ]
    for doc_id, n_words, log_score, n_backoffs, n_unseen in zip(
        block.doc_ids, block.lengths, *doc_totals
    ):
        yield doc_id, int(n_words), float(log_score), int(n_backoffs), int(n_unseen)
