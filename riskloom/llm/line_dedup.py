"""Line-level deduplication by winnowing (Schleimer et al., 2003), using Spark built-in functions.

1. Each sliding window of 1 to ``min_lines`` lines selects its minimum line hash as a fingerprint,
   so identical windows always select the same line.
2. Positions are joined on their fingerprint. Most have no match and are filtered out.
3. Each match is expanded to every window that selected it. Identical windows are grouped rather
   than joined pairwise, so a line that occurs a million times costs a million rows, and a run is
   found even if its fingerprint first occurs in a different context.
4. A duplicate window below both the length and document frequency thresholds is extended to
   ``min_words`` with words from the adjacent lines. These extensions are grouped in the same way.
5. Runs with an earlier occurrence in the corpus are merged into maximal runs and removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    arrays_zip,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    nvl,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.text import WORD, hint_shuffle_hash, word_count
from riskloom.operators.lookup import force_skew_join
from riskloom.sources.scratch import Workspace, materialize

MIN_LINES = 3
MIN_WORDS = 50
MIN_DOCUMENTS = 5

_WHITE_SPACE = " \t\x0b\x0c\r"


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the repeated ``runs`` per affected document, as zero-based (first_line, last_line).

    A sequence of consecutive lines is a repeated run if the same lines also start at an earlier
    position, ordered by doc_id and line, and one of these conditions holds:

    - It has at least ``min_lines`` lines.
    - It has at least ``min_words`` words, including words that both occurrences share at the end
      of the previous line and the start of the next line.
    - It occurs in at least ``min_documents`` documents.

    Runs consist of whole lines, so a partially matching line is never truncated. Lines are split on
    line feeds, trimmed, and compared using 96 bits of hash. Blank lines are skipped: they neither
    count towards nor interrupt a run.
    """
    if min(min_lines, min_words, min_documents) < 1:
        raise ValueError("min_lines, min_words and min_documents must be at least 1.")
    spark = docs.sparkSession
    with Workspace(spark, "line-dedup") as workspace, force_skew_join(spark):
        valid_docs = docs.filter(col("doc_id").isNotNull())
        hashed = workspace.store(
            valid_docs.select("doc_id", _hash_lines(col("text")).alias("lines"))
        )
        hashed = hashed.filter(size("lines") > 0)
        windows = _windows(col("lines"), min_lines, min_words)
        matches = _matching_positions(hashed, workspace)
        duplicates = _find_duplicate_windows(
            _expand_matches(hashed.join(matches, "doc_id"), windows), workspace
        )
        is_run = (col("lacking") == 0) | (col("documents") >= min_documents)
        extended = _find_duplicate_windows(
            _extend_to_min_words(duplicates.filter(~is_run), valid_docs), workspace
        )
        runs = duplicates.filter(is_run).select(extended.columns).union(extended)
        return materialize(_merge_into_runs(runs.filter("is_later")))


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``docs`` (doc_id, text).

    All rows are retained, with ``text`` cleaned and ``removed_runs`` and ``removed_lines`` added.
    Existing columns with those two names are overwritten, and all others pass through.

    Texts are processed in full, and the first occurrence of each line is kept. Null or empty text
    is unchanged, and fully duplicated text becomes empty. Rows with a null id are excluded from
    matching. Duplicate rows count as one document and are cleaned identically. Empty input returns
    no rows.
    """
    runs = coalesce("runs", array())
    line_count = aggregate(
        runs, lit(0), lambda acc, run: acc + run.last_line - run.first_line + 1
    )
    row = col("row").withField("text", col("text"))
    row = row.withField("removed_runs", runs).withField("removed_lines", line_count)
    cleaned = _clean_documents(docs, min_lines, min_words, min_documents)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Like ``remove_repeated_runs``, but add no columns and drop rows that lose all their words."""
    should_keep = col("runs").isNull() | col("text").rlike(WORD)
    cleaned = _clean_documents(docs, min_lines, min_words, min_documents).filter(
        should_keep
    )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _clean_documents(
    docs: DataFrame, min_lines: int, min_words: int, min_documents: int
) -> DataFrame:
    """Return each input ``row``, its repeated ``runs`` (null if none), and its cleaned ``text``."""
    runs = hint_shuffle_hash(
        find_repeated_runs(docs, min_lines, min_words, min_documents)
    )
    joined = docs.select(struct("*").alias("row"), "doc_id").join(
        runs, "doc_id", "left"
    )
    has_runs = col("runs").isNotNull()
    with_lines = joined.withColumn("lines", when(has_runs, split("row.text", "\n")))
    text = when(has_runs, _text_without_runs(col("lines"), col("runs"))).otherwise(
        col("row.text")
    )
    return with_lines.select("row", "runs", text.alias("text"))


def _hash_lines(text: Column) -> Column:
    """Return the line number, two hashes and word count of each non-blank line."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(_WHITE_SPACE)))
    hashed_lines = transform(
        trimmed,
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            F.hash(line).alias("check"),
            word_count(line).alias("words"),
        ),
    )
    return F.filter(hashed_lines, lambda line: line.words > 0)


def _windows(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return all sliding windows of at most ``min_lines`` lines.

    Each has the ``position`` of its minimum hash and, in ``lacking``, the number of additional
    words it needs to qualify as a run.
    """

    def build_window(start: Column, length: int) -> Column:
        window_lines = [get(lines, start + offset) for offset in range(length)]
        hashes = array(*[line.hash for line in window_lines])
        position = start + array_position(hashes, array_min(hashes)).cast("int") - 1
        n_words = sum(line.words for line in window_lines)
        words_needed = (
            greatest(min_words - n_words, lit(0)) if length < min_lines else lit(0)
        )
        fields = (
            start.alias("start"),
            lit(length).alias("length"),
            position.alias("position"),
        )
        window = struct(*fields, words_needed.cast("int").alias("lacking"))
        return when(window_lines[-1].isNotNull(), window)

    lengths = range(1, min_lines + 1)
    by_start = transform(
        lines, lambda _, start: array(*[build_window(start, n) for n in lengths])
    )
    return array_compact(flatten(by_start))


def _matching_positions(hashed: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a boolean mask of positions with a duplicate fingerprint, per document with any."""
    fingerprints = posexplode(col("lines")["hash"]).alias("position", "fingerprint")
    positions = hashed.select("doc_id", fingerprints)
    duplicates = workspace.store(
        positions.groupBy("fingerprint").count().filter("count > 1")
    )
    matches = positions.join(duplicates, "fingerprint", "left_semi").groupBy("doc_id")

    def build_mask_segment(position: Column, index: Column) -> Column:
        gap = position - nvl(get("positions", index - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(False), gap), True)

    positions_by_doc = matches.agg(
        sort_array(collect_set("position")).alias("positions")
    )
    mask = flatten(transform("positions", build_mask_segment))
    return positions_by_doc.select("doc_id", mask.alias("is_match"))


def _expand_matches(hashed: DataFrame, windows: Column) -> DataFrame:
    """Return the content hash and line numbers of each window whose fingerprint has a match."""

    def expand_window(window: Column) -> Column:
        lines = F.slice("lines", window.start + 1, window.length)
        return struct(
            get("lines", window.position).hash.alias("fingerprint"),
            window.start.alias("start"),
            xxhash64(lines["hash"], lines["check"]).alias("content"),
            lines["number"].alias("numbers"),
            window.lacking.alias("lacking"),
            get("lines", window.start - 1).number.alias("before"),
            get("lines", window.start + window.length).number.alias("after"),
        )

    matched_windows = F.filter(windows, lambda window: get("is_match", window.position))
    return hashed.select("doc_id", inline(transform(matched_windows, expand_window)))


def _find_duplicate_windows(windows: DataFrame, workspace: Workspace) -> DataFrame:
    """Return duplicate windows with a ``documents`` count, flagging repeats as ``is_later``."""
    windows = workspace.store(windows)
    location = struct("doc_id", "start")
    group_keys = ["fingerprint", "content"]
    doc_stats = windows.groupBy(*group_keys, "doc_id").agg(
        F.min("start").alias("start"), (F.min("start") < F.max("start")).alias("recurs")
    )
    corpus_stats = doc_stats.groupBy(group_keys).agg(
        F.min(location).alias("first"),
        count("*").alias("documents"),
        bool_or("recurs").alias("recurs"),
    )
    duplicates = workspace.store(
        corpus_stats.filter("documents > 1 or recurs").drop("recurs")
    )
    return windows.join(duplicates, group_keys).withColumn(
        "is_later", location > col("first")
    )


def _extend_to_min_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Emit one row per way of splitting a window's missing words between its adjacent lines."""

    def add_context_words(window: Column) -> Column:
        def extract_words(side: str) -> Column:
            line = nvl(get("lines", window[side]), lit(""))
            return regexp_extract_all(line, lit(WORD), 0)

        return window.withField("before", extract_words("before")).withField(
            "after", extract_words("after")
        )

    def hash_extension(n_before: Column) -> Column:
        prefix = F.slice("before", size("before") - n_before + 1, n_before)
        return xxhash64(
            "content", n_before, prefix, F.slice("after", 1, col("lacking") - n_before)
        )

    window = struct(
        "fingerprint", "start", "content", "numbers", "lacking", "before", "after"
    )
    windows_by_doc = windows.groupBy("doc_id").agg(collect_set(window).alias("windows"))
    texts = docs.select("doc_id", "text").join(
        hint_shuffle_hash(windows_by_doc), "doc_id"
    )
    with_lines = texts.withColumn("lines", split("text", "\n"))
    with_context = with_lines.select(
        "doc_id", inline(transform("windows", add_context_words))
    )
    min_before = greatest(col("lacking") - size("after"), lit(0))
    max_before = least("lacking", size("before"))
    hashes = explode(
        transform(
            when(min_before <= max_before, sequence(min_before, max_before)),
            hash_extension,
        )
    )
    return with_context.select(
        "doc_id", "fingerprint", "start", "numbers", hashes.alias("content")
    )


def _merge_into_runs(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal runs of lines."""
    lines = windows.select(
        "doc_id", "start", posexplode("numbers").alias("step", "number")
    )
    line = struct((col("start") + col("step")).alias("position"), "number")
    covered = lines.groupBy("doc_id").agg(
        sort_array(collect_set(line)).alias("covered")
    )

    def find_boundaries(direction: int) -> Column:
        def is_boundary(line: Column, index: Column) -> Column:
            return ~get("covered", index + direction).position.eqNullSafe(
                line.position + direction
            )

        return F.filter("covered", is_boundary)["number"]

    runs = arrays_zip(
        find_boundaries(-1).alias("first_line"), find_boundaries(1).alias("last_line")
    )
    return covered.select("doc_id", runs.alias("runs"))


def _text_without_runs(lines: Column, runs: Column) -> Column:
    """Rebuild the text from the lines outside ``runs``."""
    starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
    stops = array_append(runs["first_line"], size(lines))
    segments = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(segments), "\n")
