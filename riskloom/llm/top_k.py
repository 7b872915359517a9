"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024).

Each vector component is treated as a term. Vectors with consecutive ids form a block, which stores
each term's maximum and minimum. Their sum, weighted by the query and using the minimum for negative
weights, is an upper bound on every score in the block. A query group visits blocks in descending
bound order, a few at a time, and scores them against the forward index in one matrix product.
Queries and blocks whose bounds fall below the k-th score are pruned.

Neither side is broadcast. Vectors are range-partitioned by id into shards and queries are
hash-partitioned into batches, both of bounded size. Each (batch, shard) pair runs in one task.
Shards are searched in waves of increasing size, and a query's current k-th score is the threshold
for the next wave. Most shards then return nothing, so the rows to merge per query grow only
logarithmically with the shard count.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence
from math import ceil, gcd, inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from riskloom.llm.tasks import map_cogroups
from riskloom.sources.scratch import Workspace, materialize

BLOCK_SIZE = 16
SHARD_SIZE = 16_384
BATCH_SIZE = 16_384

# Each wave multiplies the total number of shards searched by this factor.
_WAVE_GROWTH = 8
_GOLDEN_SECTION = 0.618
# These two limit a task's in-memory bounds and scores to about a megabyte.
_QUERIES_PER_GROUP = 128
_BLOCKS_PER_STEP = 32
_NO_THRESHOLD = -(2**63)
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to floor(scale * x). Null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), F.floor(value * scale))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    block_size: int = BLOCK_SIZE,
    shard_size: int = SHARD_SIZE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. ``skip_own`` excludes the vector with
    the same id as the query. Ties go to the smaller id. The three size parameters affect
    performance only, not the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, so an
    empty one scores 0. Duplicate rows count once. Components large enough to risk overflowing a
    64-bit score raise an error. Other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    search = functools.partial(
        _search_shard, k=k, skip_own=skip_own, block_size=block_size
    )
    queries, vectors = _cast_to_long(queries), _cast_to_long(vectors)
    num_batches = _partition_count(queries, batch_size)
    num_shards = _partition_count(vectors, shard_size)
    with Workspace(vectors.sparkSession, "top-k") as workspace:
        queries = _filter_valid_vectors(queries).withColumn(
            "batch", pmod(F.hash("vec_id"), lit(num_batches))
        )
        vectors = _shard_by_id_range(vectors, num_shards, shard_size, workspace)

        def search_wave(queries_df: DataFrame, wave: range) -> DataFrame:
            queries_df = queries_df.withColumn("shard", _explode_range(wave))
            # Filtering nulls before materializing would compute derived vectors twice.
            vectors_df = _filter_valid_vectors(
                vectors.filter(col("shard").between(wave[0], wave[-1]))
            )
            vectors_df = vectors_df.withColumn(
                "batch", _explode_range(range(num_batches))
            )
            return map_cogroups(
                queries_df, vectors_df, ["batch", "shard"], search, _HITS_SCHEMA
            )

        first_wave, *later_waves = _waves(num_shards)
        best = _rank_top_k(
            search_wave(queries.withColumn("floor", lit(_NO_THRESHOLD)), first_wave), k
        )
        for wave in later_waves:
            best = workspace.store(best)
            best = _rank_top_k(
                best.drop("rank").union(
                    search_wave(_with_thresholds(queries, best, k), wave)
                ),
                k,
            )
        return materialize(best)


def _partition_count(table: DataFrame, size: int) -> int:
    return max(ceil(table.count() / size), 1)


def _cast_to_long(table: DataFrame) -> DataFrame:
    return table.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    return table.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _shard_by_id_range(
    vectors: DataFrame, shards: int, shard_size: int, workspace: Workspace
) -> DataFrame:
    """Range-partition vectors by id into similarly sized shards, materialized once for all waves.

    Adjacent ranges get distant shard numbers, so thresholds rise early even if scores grow with id.
    """
    strides = itertools.count(ceil(_GOLDEN_SECTION * shards))
    stride = next(stride for stride in strides if gcd(stride, shards) == 1)
    sharded_df = _with_range(vectors.filter(col("vec_id").isNotNull()), shards).select(
        "vec_id",
        "vector",
        monotonically_increasing_id().alias("position"),
        (col("range").cast("long") * stride % shards).cast("int").alias("shard"),
    )
    # Small files limit a writer's buffer to one shard's rows and let a wave skip other shards.
    return workspace.store(sharded_df, options={"maxRecordsPerFile": str(shard_size)})


def _with_range(vectors: DataFrame, num_ranges: int) -> DataFrame:
    """Add each id's ``range`` index. Boundaries use only ids, so no vector is computed or shuffled."""
    if num_ranges == 1:
        return vectors.withColumn("range", lit(0))
    ids_df = vectors.select("vec_id").repartitionByRange(num_ranges, "vec_id")
    starts = ids_df.groupBy(spark_partition_id()).agg(F.min("vec_id")).collect()
    boundaries = sorted({float(start) for _, start in starts})[1:] or [0.0]
    splits = [-inf, *boundaries, inf]
    return Bucketizer(splits=splits, inputCol="vec_id", outputCol="range").transform(
        vectors
    )


def _waves(shards: int) -> Iterator[range]:
    start, stop = 0, _WAVE_GROWTH
    while start < shards:
        yield range(start, min(stop, shards))
        start, stop = stop, stop * _WAVE_GROWTH


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _with_thresholds(queries: DataFrame, best: DataFrame, k: int) -> DataFrame:
    thresholds_df = (
        best.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    joined_df = queries.join(thresholds_df, "vec_id", "left")
    return joined_df.withColumn("floor", nvl("floor", lit(_NO_THRESHOLD)))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _TopKHits:
    """The running top ``k`` hits for each query in a group, ordered by query and then by rank."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self._k = k
        self._queries = self._ids = self._scores = np.empty(0, np.int64)
        # Until a query has k hits, its threshold acts as the k-th score and ties are accepted.
        self.kth_scores = thresholds
        self._kth_ids = np.full(len(thresholds), np.iinfo(np.int64).max)

    def admits(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits that outrank their query's k-th. Ties go to the smaller id."""
        kth_scores = self.kth_scores[queries]
        return (scores > kth_scores) | (scores == kth_scores) & (
            ids <= self._kth_ids[queries]
        )

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        queries = np.append(self._queries, queries)
        ids = np.append(self._ids, ids)
        scores = np.append(self._scores, scores.astype(np.int64))
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            queries[order], queries[order]
        )
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._queries, self._ids, self._scores = (
            queries[top_k],
            ids[top_k],
            scores[top_k],
        )
        self.kth_scores[queries[kth]], self._kth_ids[queries[kth]] = (
            scores[kth],
            ids[kth],
        )

    def by_query(self) -> list[list[tuple[int, int]]]:
        pairs = list(zip(self._ids.tolist(), self._scores.tolist()))
        offsets = np.searchsorted(self._queries, np.arange(len(self.kth_scores) + 1))
        return [pairs[start:stop] for start, stop in itertools.pairwise(offsets)]


class BlockIndex:
    """A block-max index of one shard: blocks of consecutive ids with per-term minima and maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        indices = np.arange(ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        # Pad the last block with its final vector, which leaves its minima and maxima unchanged.
        self._is_real = indices < len(ids)
        self._ids = ids.take(indices, mode="clip")
        self._forward = vectors.take(indices, axis=0, mode="clip")
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        skip: int | np.ndarray | None = None,
        floor: int | np.ndarray = _NO_THRESHOLD,
    ) -> list:
        """Return the top ``k`` (id, score) pairs that score at least ``floor``.

        A 2-D ``query`` is a group of queries and returns one such list per row. ``skip`` and
        ``floor`` may then be given per row.
        """
        weights = np.atleast_2d(query)
        group = np.arange(len(weights))
        skip = np.full(len(weights), skip)
        # Rounding is safe: a threshold this dtype cannot hold exactly is outside the score range.
        top_hits = _TopKHits(np.full(len(weights), floor, weights.dtype), k)
        bounds = (
            self._maxima @ weights.clip(min=0).T + self._minima @ weights.clip(max=0).T
        )
        for blocks in _blocks_by_upper_bound(bounds):
            needs_scoring = top_hits.admits(
                group, self._ids[blocks, :1], bounds[blocks]
            )
            if not needs_scoring.any():
                continue
            blocks = blocks[needs_scoring.any(axis=1)]
            active_queries = group[needs_scoring.any(axis=0)]
            self.blocks_scored += len(blocks) * len(active_queries)
            products = np.tensordot(
                weights[active_queries], self._forward[blocks], axes=(1, 2)
            )
            candidates = np.flatnonzero(
                products >= top_hits.kth_scores[active_queries, None, None]
            )
            row, block, offset = np.unravel_index(candidates, products.shape)
            queries = active_queries[row]
            ids = self._ids[blocks[block], offset]
            scores = products.take(candidates)
            is_hit = self._is_real[blocks[block], offset] & (ids != skip[queries])
            is_hit &= top_hits.admits(queries, ids, scores)
            top_hits.add(queries[is_hit], ids[is_hit], scores[is_hit])
        results = top_hits.by_query()
        return results if query.ndim > 1 else results[0]


def _blocks_by_upper_bound(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks in growing chunks: each query's top block, then the rest by descending bound."""
    is_deferred = np.isin(np.arange(len(bounds)), bounds.argmax(axis=0), invert=True)
    remaining = np.lexsort((-bounds.max(axis=1), is_deferred))
    step = 1
    while remaining.size:
        yield remaining[:step]
        remaining = remaining[step:]
        step = min(2 * step, _BLOCKS_PER_STEP)


def _search_shard(
    queries: Sequence[tuple],
    shard: Sequence[tuple],
    k: int,
    skip_own: bool,
    block_size: int,
) -> Iterator[tuple]:
    if not (queries and shard):
        return
    # File read order is arbitrary, so sort by position to keep the last row for a duplicate id.
    shard = sorted(shard, key=lambda row: row[2])
    num_dims = max(1, *(len(row[1]) for row in (*queries, *shard)))
    (query_ids, weights), (ids, vectors) = _to_padded_matrix(
        queries, num_dims
    ), _to_padded_matrix(shard, num_dims)
    score_dtype = _lossless_dtype(weights, vectors)
    vectors = vectors.astype(score_dtype, copy=False)
    index = BlockIndex(ids, vectors, block_size)
    del vectors  # The index has its own copy.
    threshold_by_id = {query_id: threshold for query_id, _, _, threshold, _ in queries}
    thresholds = np.array(
        [threshold_by_id[query_id] for query_id in query_ids.tolist()]
    )
    for start in range(0, len(query_ids), _QUERIES_PER_GROUP):
        group = slice(start, start + _QUERIES_PER_GROUP)
        skip_ids = query_ids[group] if skip_own else None
        results = index.search(
            weights[group].astype(score_dtype), k, skip_ids, thresholds[group]
        )
        for query_id, hits in zip(query_ids[group].tolist(), results):
            for vec_id, score in hits:
                yield query_id, vec_id, score


def _lossless_dtype(weights: np.ndarray, vectors: np.ndarray) -> type:
    """Return the cheapest dtype that exactly represents all partial sums of scores and bounds.

    NumPy multiplies float matrices many times faster than integer matrices.
    """
    max_abs = np.abs(vectors, dtype=float).max(axis=0)
    score_bound = (np.abs(weights, dtype=float) @ max_abs).max()
    for score_dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if score_bound < 2**bits:
            return score_dtype
    raise OverflowError(
        "The vectors are too large for 64-bit scores. Quantise them coarser."
    )


def _to_padded_matrix(
    rows: Sequence[tuple], num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of their zero-padded vectors."""
    vector_by_id = {row[0]: row[1] for row in rows}
    ids = sorted(vector_by_id)
    matrix = np.zeros((len(ids), num_dims), np.int64)
    for row, vec_id in zip(matrix, ids):
        row[: len(vector_by_id[vec_id])] = vector_by_id[vec_id]
    return np.array(ids), matrix
