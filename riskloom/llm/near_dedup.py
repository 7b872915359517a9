"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each document as its k smallest shingle hashes under a single hash function. Deduplicate
   documents with identical shingle sets, using the smallest id as the representative.
2. Build an inverted index over each document's rarest sketch values. Similar documents share most
   of their sketches, so they co-occur in a posting list, while common passages are not indexed.
3. Merge posting lists with the same leader (their most representative member) into a cell. Split
   each cell into bounded tiles, replicating the leader to all of them. Within a tile, estimate a
   pair's similarity from the union sketch and verify it with exact Jaccard on the full sets.
4. Compute connected components over the resulting edges. This resolves a large cluster of near
   duplicates in linear time.
5. Re-index the unresolved documents of multi-tile cells by the rarest shingles of their full sets,
   once per document regardless of how many cells contain it. Candidates that survive pruning by
   exact bounds are compared in a second set of tiles, so no posting list is truncated.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.components import connected_components
from riskloom.llm.sketches import SimilarityRule, link_texts
from riskloom.llm.tasks import map_cogroups, map_groups, map_rows
from riskloom.llm.text import hint_shuffle_hash, to_valid_utf8
from riskloom.operators.lookup import force_skew_join
from riskloom.sources.scratch import Workspace, materialize

TILE_DOCUMENTS = 64

# A document occupies one tile slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 4096
_SKETCHES_SCHEMA = "doc_id long, n_shingles long, set_hash binary, sketch array<long>"
_TILE_KEY = ("leader", "tile")


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Cluster the rows of ``docs`` (doc_id, text) into connected components of near duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component) and ``kept`` (whether the two ids are equal). A-Z are lowercased, and the
    similarity threshold is inclusive. ``tile_documents`` sets the tile size and does not affect
    the result.

    Texts are never truncated. A null or blank text has no shingles and matches nothing. A row with
    a null id matches nothing, has a null component and is kept. Duplicate rows count as one
    document and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
    with Workspace(spark, "near-dedup") as workspace, force_skew_join(spark):
        sketches = workspace.store(
            map_rows(
                texts, functools.partial(_compute_sketches, rule=rule), _SKETCHES_SCHEMA
            )
        )
        distinct_sets = workspace.store(_distinct_sets(sketches))
        cells = _build_cells(
            _build_postings(distinct_sets, rule, workspace), col("overlaps"), workspace
        )
        members = workspace.store(hint_shuffle_hash(cells).join(texts, "doc_id"))
        roots = _find_components(members, rule, tile_documents, workspace)

        representatives = distinct_sets.select("set_hash", col("doc_id").alias("node"))
        set_roots = representatives.join(roots, "node", "left").select(
            "set_hash", coalesce("root", "node").alias("root")
        )
        component_id = coalesce("root", "doc_id")
        return materialize(
            sketches.join(set_roots, "set_hash", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns unchanged."""
    duplicates = find_near_duplicates(docs, rule).filter(~col("kept")).select("doc_id")
    return docs.join(
        hint_shuffle_hash(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _compute_sketches(rows: Iterator[tuple], rule: SimilarityRule) -> Iterator[tuple]:
    for doc_id, text in rows:
        shingles = rule.shingles(text)
        is_matchable = doc_id is not None and len(shingles)
        set_hash = xxhash.xxh3_128_digest(shingles) if is_matchable else None
        yield doc_id, len(shingles), set_hash, shingles[: rule.sketch_size].copy()


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "sketch")]
    matchable = sketches.filter(col("set_hash").isNotNull())
    return matchable.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )


def _build_postings(
    distinct_sets: DataFrame, rule: SimilarityRule, workspace: Workspace
) -> DataFrame:
    """Build the inverted index, with one row per sketch ``value`` and document.

    Uses prefix filtering: if a pair must share n sketch values to pass the estimate, the rarest of
    them cannot be among either sketch's n - 1 most frequent values, so those are not indexed.
    """
    sketch_values = distinct_sets.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    shared_values = workspace.store(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    values_by_frequency = sort_array(collect_list(struct("count", "value")))["value"]
    overlapping_docs = (
        sketch_values.join(shared_values, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(values_by_frequency.alias("values"), F.sum("count").alias("overlaps"))
    )
    sketch_size = least("n_shingles", lit(rule.sketch_size))
    min_overlap = ceil(sketch_size * rule.least_overlap / rule.sketch_size).cast("int")
    prefix = F.slice("values", 1, greatest(F.size("values") - min_overlap + 1, lit(0)))
    return workspace.store(
        overlapping_docs.select(
            "doc_id", "n_shingles", "overlaps", explode(prefix).alias("value")
        )
    )


def _build_cells(postings: DataFrame, rank: Column, workspace: Workspace) -> DataFrame:
    """Merge posting lists into cells by ``leader``, the highest-ranked document in each list."""
    leader = max_by("doc_id", struct(rank, "doc_id")).alias("leader")
    list_stats = postings.groupBy("value").agg(leader, F.count("*").alias("length"))
    with_leader = postings.join(
        workspace.store(list_stats.filter("length > 1")), "value"
    )
    return with_leader.select("leader", "doc_id", "n_shingles").distinct()


def _find_components(
    members: DataFrame, rule: SimilarityRule, tile_documents: int, workspace: Workspace
) -> DataFrame:
    """Compare the members of each cell and return connected components as (node, root) rows."""
    num_blocks = ceil(F.sum(_slot_count()) / tile_documents).alias("blocks")
    members = members.join(
        workspace.store(members.groupBy("leader").agg(num_blocks)), "leader"
    )
    tiles = _assign_tiles(members).select("leader", "tile", "doc_id", "text")
    roots = connected_components(_links(tiles, rule), workspace)

    labelled = members.filter("blocks > 1").join(
        roots, col("doc_id") == col("node"), "left"
    )
    labelled = labelled.select(
        *members.columns, coalesce("root", "doc_id").alias("label")
    )
    unresolved = _unresolved_members(workspace.store(labelled), workspace)
    if unresolved.isEmpty():
        return roots
    docs = workspace.store(_assign_primary_tile(unresolved))
    postings = _filter_postings_by_size(
        _rarest_shingles(docs, rule, workspace), workspace
    )
    cells = _build_cells(postings, col("reach") / col("n_shingles"), workspace)
    members = workspace.store(
        hint_shuffle_hash(cells).join(docs.drop(*_TILE_KEY), "doc_id")
    )
    tiles = _remaining_tiles(
        _unresolved_members(members, workspace), tile_documents, workspace
    )
    edges = workspace.store(_links(tiles, rule))
    return (
        roots
        if edges.isEmpty()
        else connected_components(roots.union(edges), workspace)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one ``tile`` of its cell and replicate the leader to every tile."""
    num_blocks = col("blocks")
    is_leader = col("doc_id") == col("leader")
    tiles = when(is_leader, _index_range(num_blocks)).otherwise(
        array(_hash_block(num_blocks))
    )
    return members.withColumn("tile", explode(tiles))


def _unresolved_members(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return members of multi-component cells, marking those outside the largest ``is_stray``."""
    largest_component = max_by("label", struct("count", "label")).alias("largest")
    sizes = members.groupBy("leader", "label").count()
    cells = (
        sizes.groupBy("leader")
        .agg(largest_component, F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    is_outlier = col("label") != col("largest")
    return workspace.store(
        members.join(workspace.store(cells), "leader").withColumn(
            "is_stray", is_outlier
        )
    )


def _assign_primary_tile(members: DataFrame) -> DataFrame:
    """Return one (leader, tile, doc_id, label, text) row per document, from its largest cell."""
    largest_cell = F.max(struct("blocks", "leader")).alias("cell")
    tile = _hash_block(col("cell.blocks")).alias("tile")
    docs = members.groupBy("doc_id", "label", "text").agg(largest_cell)
    return docs.select("cell.leader", tile, "doc_id", "label", "text")


def _tile_shingles(
    docs: DataFrame, rule: SimilarityRule, workspace: Workspace
) -> DataFrame:
    """Return each tile's distinct shingles with their ``count`` and minimum and maximum label.

    Documents in a tile are similar, so pre-aggregating collapses each shared shingle to one row.
    """

    def count_shingles(rows: list[tuple]) -> Iterator[tuple]:
        leaders, tiles, _, labels, texts = zip(*rows)
        shingle_sets = list(map(rule.shingles, texts))
        shingles = np.concatenate(shingle_sets)
        labels = np.repeat(labels, list(map(len, shingle_sets)))
        order = np.lexsort((labels, shingles))
        values, starts, counts = np.unique(
            shingles[order], return_index=True, return_counts=True
        )
        min_labels = labels[order[starts]]
        max_labels = labels[order[starts + counts - 1]]
        yield leaders[0], tiles[0], values, counts, min_labels, max_labels

    array_cols = ("value", "count", "low", "high")
    schema = "leader long, tile long, " + ", ".join(
        f"{name} array<long>" for name in array_cols
    )
    shingle_counts = workspace.store(
        map_groups(docs, _TILE_KEY, count_shingles, schema)
    )
    return shingle_counts.select(*_TILE_KEY, inline(arrays_zip(*array_cols)))


def _rarest_shingles(
    docs: DataFrame, rule: SimilarityRule, workspace: Workspace
) -> DataFrame:
    """Build an inverted index in which every similar cross-component pair shares a posting list.

    A document's shingles that also occur in another component are sorted by ascending frequency.
    A pair shares nothing before its rarest common shingle, so the number remaining from that
    position bounds its intersection size. This gives ``reach``, the maximum size of a matching
    document. Positions with too few shingles remaining to meet the threshold are not indexed.
    """

    def emit_postings(rows: list[tuple], shared_rows: list[tuple]) -> Iterator[tuple]:
        counts = {value: count for _, _, value, count in shared_rows}
        for _, _, doc_id, label, text in rows:
            shingles = rule.shingles(text).tolist()
            size = len(shingles)
            shared = sorted(
                (counts[value], value) for value in shingles if value in counts
            )
            for position, (_, value) in enumerate(shared):
                remaining = len(shared) - position
                if 100 * remaining < rule.percent * size:
                    break
                yield value, doc_id, label, size, remaining * (
                    100 + rule.percent
                ) // rule.percent - size

    shingles = _tile_shingles(docs, rule, workspace)
    spans_components = (F.min("low") != F.max("high")).alias("crosses")
    totals = shingles.groupBy("value").agg(
        F.sum("count").alias("total"), spans_components
    )
    shared_shingles = shingles.join(workspace.store(totals.filter("crosses")), "value")
    shared_shingles = shared_shingles.select(*_TILE_KEY, "value", "total")
    schema = "value long, doc_id long, label long, n_shingles long, reach long"
    return workspace.store(
        map_cogroups(docs, shared_shingles, _TILE_KEY, emit_postings, schema)
    )


def _filter_postings_by_size(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep postings whose list may contain a size-compatible match from another component.

    Each document's size must be within the other's ``reach``. Posting lists are aggregated to one
    row per size, which avoids a pairwise join of their documents.
    """
    size_stats = postings.groupBy(
        col("value").alias("list"), col("n_shingles").alias("size")
    ).agg(
        F.max("reach").alias("widest"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
    )
    has_candidate = [
        col("value") == col("list"),
        col("size") <= col("reach"),
        col("n_shingles") <= col("widest"),
        (col("label") != col("low")) | (col("label") != col("high")),
    ]
    return workspace.store(
        postings.join(workspace.store(size_stats), has_candidate, "left_semi")
    )


def _remaining_tiles(
    members: DataFrame, tile_documents: int, workspace: Workspace
) -> DataFrame:
    """Build tiles that pair each block of outliers (``is_stray``) with every block in its cell."""
    is_outlier = col("is_stray")
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum(is_outlier.cast("long") * _slot_count()) / tile_documents).alias(
            "strays"
        ),
        ceil(F.sum((~is_outlier).cast("long") * _slot_count()) / tile_documents).alias(
            "others"
        ),
    )
    outlier_blocks = col("strays")
    main_blocks = col("others")
    doc_block = when(is_outlier, _hash_block(outlier_blocks)).otherwise(
        outlier_blocks + _hash_block(main_blocks)
    )
    paired_blocks = _index_range(
        when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks)
    )
    tiles = transform(
        paired_blocks,
        lambda block: least(doc_block, block)
        + greatest(doc_block, block) * outlier_blocks,
    )
    return members.join(workspace.store(block_counts), "leader").select(
        "leader", explode(tiles).alias("tile"), "label", "text"
    )


def _links(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Find edges within each tile of (leader, tile, label, text) rows. Most tiles are tiny."""

    def find_partition_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in itertools.groupby(rows, key=lambda row: row[:2]):
            _, _, labels, texts = zip(*tile_rows)
            yield from link_texts(labels, texts, rule)

    partitioned = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return map_rows(partitioned, find_partition_edges, "node long, root long")


def _slot_count() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_SLOT)


def _hash_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)
