"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sources.tables import from_records


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    col_names = [field.split()[0] for field in schema.split(", ")]
    df = from_records(spark, (dict(zip(col_names, row)) for row in rows), schema)
    return df.coalesce(parts)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], parts: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string", parts)


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one that needs quoting."""
    return df.withColumns(
        {name: lit(name) for name in (*col_names, "row", "count", "odd.name")}
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> list[str]:
    return tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]
