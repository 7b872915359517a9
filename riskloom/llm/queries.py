"""Queries that run the corpus operators on ``documents``, ``pages`` and ``embeddings``.

Each query takes a SparkSession and the directory containing those tables. Where a query can be
expressed in plain SQL, a DuckDB reference query precedes it. The SQL is not written to scale.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, crc32, lit, sha2, size, stack

from riskloom.llm.backoff import score_documents
from riskloom.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.language import identify_languages, fit_profiles
from riskloom.llm.line_dedup import remove_repeated_runs
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.piece_model import PieceModel, load_piece_model
from riskloom.llm.pieces import round_trip_pieces
from riskloom.llm.sketches import SimilarityRule
from riskloom.llm.top_k import quantise, top_inner_products
from riskloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from riskloom.queries.dataset import load

PIECE_MODEL = "piece_bpe_32k.model"

# Weight schedules averaging 1, 2 and 3. They start close together and diverge during training.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)


def load_standard_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reached(doc_id, id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON id = one
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(id) AS component_id,
    doc_id = min(id) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have at least 85% Jaccard similarity."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityRule(percent=85)
    )


TEXTS_WITHOUT_REPEATED_RUNS_SQL = r"""
WITH
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
ahead AS (
    SELECT doc_id, place, list(line) OVER three AS texts, list(words) OVER three AS words,
        coalesce(lag(words) OVER (PARTITION BY doc_id ORDER BY place), []) AS above
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
stretches AS (
    SELECT doc_id, place, n, texts[:n] AS texts, above, coalesce(words[n + 1], []) AS below,
        if(n = 3, 0, greatest(50 - len(flatten(words[:n])), 0)) AS lacking,
        count(DISTINCT doc_id) OVER (PARTITION BY texts[:n]) >= 5 AS is_common
    FROM ahead, range(1, 4) AS lengths(n) WHERE n <= len(texts)
),
later AS (
    SELECT doc_id, place, n FROM stretches WHERE is_common
    QUALIFY row_number() OVER (PARTITION BY texts ORDER BY doc_id, place) > 1
    UNION
    SELECT doc_id, place, n FROM stretches, range(50) AS shares(k)
    WHERE k <= least(lacking, len(above)) AND lacking - k <= len(below)
    QUALIFY row_number() OVER (
        PARTITION BY texts, above[len(above) - k + 1:], below[:lacking - k] ORDER BY doc_id, place
    ) > 1
),
covered AS (
    SELECT doc_id, number, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM (SELECT DISTINCT doc_id, unnest(range(place, place + n)) AS place FROM later)
    JOIN filled USING (doc_id, place)
),
removed AS (
    SELECT doc_id, unnest(range(min(number), max(number) + 1)) AS number, true AS gone
    FROM covered GROUP BY doc_id, run
),
cleaned AS (
    SELECT doc_id, count(gone) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed_lines, 0) AS removed_lines,
    (SELECT count(DISTINCT run) FROM covered c WHERE c.doc_id = documents.doc_id) AS removed_runs
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines in a 3-line or 50-word match, or in 5+ documents, keeping the first."""
    cleaned = remove_repeated_runs(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", "removed_lines", size("removed_runs").alias("removed_runs")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by curriculum and return each document's sampled size and position range."""
    docs = load(spark, data_dir, "documents")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    return plan.groupBy("doc_id", "size", "source_size", "target").agg(
        (count("position") * col("size")).alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on two thirds of the documents and predict the language of all."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~col("held_out"))))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff trigram model."""
    return score_documents(load(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    decoded = round_trip_pieces(
        load(spark, data_dir, "documents"), load_standard_piece_model()
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


URL_VERDICTS_SQL = f"""
WITH
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules AS (
    SELECT *, split_part(rule, '/', 1) AS domain, rule[strpos(rule, '/'):] AS start
    FROM (VALUES {", ".join(map(repr, URL_RULES))}) AS given(rule, verdict)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    stacked_rules = stack(
        lit(len(URL_RULES)), *[lit(value) for rule in URL_RULES for value in rule]
    )
    rules = spark.range(1, numPartitions=1).select(
        stacked_rules.alias("rule", "verdict")
    )
    verdicts = apply_url_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.drop("url")


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
    FROM documents
)
WINDOW equal AS (PARTITION BY plain)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and mark the first of each group as kept."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


NEAREST_EMBEDDINGS_SQL = """
WITH
vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by inner product."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
