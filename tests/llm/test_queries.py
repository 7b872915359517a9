"""Compare the built-in corpus queries with their SQL on sample tables plus edge-case rows."""

from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries
from riskloom.queries.dataset import load, get_table_path
from tests.llm.corpora import tokenize
from tests.support import assert_same_rows, collect_records

# Synthetic rows. Their ids are divisible by 50, so each vector is also used as a query.
EDGE_CASE_ROWS = {
    "documents": (
        "doc_id",
        "text",
        [None, "", " \n", "Two  words", "two words", "two\twords"],
    ),
    "pages": (
        "page_id",
        "url",
        [None, "org/", "x://ORG", "x://A.Example.org/en/19#f", "x://xcom/de/"],
    ),
    "embeddings": (
        "vec_id",
        "embedding",
        [None, [], [0.5, None], [float("nan")] * 64, [0.0] * 64],
    ),
}


@pytest.fixture(scope="module")
def data_dir(sample_data, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, (key, column, values) in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(get_table_path(sample_data, name))
        edge_rows = [
            {key: 10**6 + 50 * n, column: value} for n, value in enumerate(values)
        ]
        combined = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(edge_rows, sample_table.schema)]
        )
        pq.write_table(combined, get_table_path(corpus_dir, name))
    return corpus_dir


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.texts_without_repeated_runs, queries.TEXTS_WITHOUT_REPEATED_RUNS_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, data_dir), expected)


def test_source_mix_matches_target_weights(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    rows_by_source = defaultdict(list)
    for row in collect_records(
        queries.source_mix(spark, data_dir).join(docs_df, "doc_id", "full")
    ):
        assert row["size"] == len(tokenize(row["text"]))
        assert row["taken"] in {copies * row["size"] for copies in range(4)}
        rows_by_source[row["source"]].append(row)
    assert sum(map(len, rows_by_source.values())) == docs_df.count()

    # The null source is small enough to hit the 3x upsampling cap.
    total_words = sum(rows[0]["source_size"] for rows in rows_by_source.values())
    capped_rows = rows_by_source.pop(None)
    assert capped_rows[0]["target"] == sum(row["taken"] for row in capped_rows) == 18
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(rows_by_source))}
    for source, rows in rows_by_source.items():
        target = (total_words - 18) * weights[source] / sum(weights.values())
        assert rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
