"""Preprocess raw documents into token ids in training order.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Handling of nulls, duplicate rows and column name
collisions is defined by each stage's underlying operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    size,
    struct,
)

from riskloom.llm.curriculum import (
    sort_by_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from riskloom.llm.language import keep_known_languages, fit_profiles
from riskloom.llm.line_dedup import drop_repeated_runs
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.pieces import round_trip_pieces
from riskloom.llm.queries import SCHEDULES, load_standard_piece_model
from riskloom.queries.dataset import load
from riskloom.session import get_session
from riskloom.sources.scratch import Workspace, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labelled languages.

    Documents with null text or no letters are dropped. A null label does not exclude a document,
    unless all labels are null.
    """
    return keep_known_languages(docs, fit_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents left with no words."""
    return drop_repeated_runs(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with at least 80% five-word shingle similarity.

    Documents with no words or a null id are passed through.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and sort them in training order.

    Documents with no words or a null id are dropped. A null source is weighted like any other.
    """
    return sort_by_training_order(
        docs, plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids`` and ``n_tokens``. Null text yields no tokens.

    ``is_lossless`` indicates whether the ids decode to the original text. Spark does not guarantee
    file read order, so ``order`` records each row's input position. Sort by it to restore the
    training order.
    """
    part_index = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "int"
    )
    position_cols = input_file_block_start().alias(
        "block"
    ), monotonically_increasing_id().alias("row")
    indexed_df = docs.withColumn(
        "order", struct(part_index.alias("part"), *position_cols)
    )
    token_stats = {
        "n_tokens": size("ids").cast("long"),
        "is_lossless": col("decoded") == nvl("text", lit("")),
    }
    encoded_df = round_trip_pieces(indexed_df, load_standard_piece_model())
    return encoded_df.withColumns(token_stats).drop("text", "decoded")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark, "corpus") as workspace:
        for stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
