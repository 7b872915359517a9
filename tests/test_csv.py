"""Tests for CSV exports and CSV feature tables. All malformed lines are synthetic."""

import csv
import gzip
import itertools
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds

from riskloom.errors import MissingInputError, RiskloomError
from riskloom.features.columns import exact_names, name_columns
from riskloom.functions.csv_fields import parse_decimal, parse_integer, split_fields
from riskloom.plans.features import build_feature_file
from riskloom.plans.ingest import audit_export_lines, ingest_folder
from riskloom.plans.profile import profile_csv_files
from riskloom.session import settings
from riskloom.sources import exports
from riskloom.sources.feature_csv import read_feature_csv, write_feature_csv
from riskloom.sources.tables import from_records, read_table
from tests.support import assert_same_rows, collect_by_key, collect_records

HEADER = "amount,customer_id,transaction_start_time,pricing_strategy,memo,amount"
LINES = [
    (HEADER, "header"),
    ("1.5,plain,2018-12-01T10:00:00Z,+2,stray\rreturn,ignored", "accepted"),
    ('-2e3," a, ""b"" ",NA,"None",,', "accepted"),
    ('.5,5" disk,,,,', "accepted"),
    ("", "skipped"),
    (HEADER, "skipped"),
    ('1,"open,,,,', "bad_shape"),
    ("1,few", "bad_shape"),
    ("1,many,,,,,", "bad_shape"),
    (" 1,padded,,,,", "bad_number"),
    ("1e999,overflow,never,,,", "bad_number"),
    ("1,wide,,2147483648,,", "bad_number"),
    ("1,late,2018-11-31T00:00:00Z,,,", "bad_time"),
]


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "north").mkdir(parents=True)
    (landing_dir / "a+b é.csv").write_text(
        "".join(f"{line}\n" for line, _ in LINES), encoding="utf-8"
    )
    (landing_dir / "north" / "b.csv").write_bytes(
        b"customer_id,amount\r\nswapped,7\r\n"
    )
    return str(landing_dir)


def create_text_df(spark, values):
    return from_records(spark, ({"text": value} for value in values), "text string")


def test_split_fields_matches_csv_module_on_short_lines(spark):
    char_sequences = (
        itertools.product('a", ', repeat=length) for length in range(1, 8)
    )
    lines = map("".join, itertools.chain(*char_sequences))
    for row in collect_records(
        create_text_df(spark, lines).withColumn("fields", split_fields(col("text")))
    ):
        fields, *next_record = csv.reader([row["text"], "next"])
        assert row["fields"] == (fields if next_record else None), row["text"]


def test_split_fields_handles_long_quoted_field(spark):
    line = '"' + 'x"",' * 100_000 + '",end'
    (fields,) = create_text_df(spark, [line]).select(split_fields(col("text"))).first()
    assert fields == ['x",' * 100_000, "end"]


def test_numbers_are_parsed_strictly(spark):
    expected = {
        "+007": (7, 7.0),
        "-2147483648": (-2147483648, -2147483648.0),
        "2147483648": (None, 2147483648.0),
        "1.": (None, 1.0),
        "-.5E+1": (None, -5.0),
        **dict.fromkeys(
            ["1d", "0x10", "1_0", " 1", "1\n", "inf", "1e999", ".", "٣"], (None, None)
        ),
    }
    text = col("text")
    parsed_df = create_text_df(spark, expected).select(
        text, parse_integer(text), parse_decimal(text)
    )
    assert {
        text: (integer, decimal) for text, integer, decimal in parsed_df.collect()
    } == expected


def test_ingest_uses_per_file_headers(spark, landing, output):
    for _ in range(2):
        ingest_folder(spark, landing, output)
    rows = collect_by_key(read_table(spark, f"{output}/transactions"), "customer_id")
    assert {key: (row["file_name"], row["amount"]) for key, row in rows.items()} == {
        "plain": ("a+b é.csv", 1.5),
        ' a, "b" ': ("a+b é.csv", -2000.0),
        '5" disk': ("a+b é.csv", 0.5),
        "swapped": ("north/b.csv", 7.0),
    }
    assert (rows["plain"]["pricing_strategy"], rows["plain"]["channel_id"]) == (2, None)
    rejected = (
        read_table(spark, f"{output}/quarantine")
        .select("line_text", "outcome")
        .collect()
    )
    assert sorted(rejected) == sorted(
        line for line in LINES if line[1].startswith("bad")
    )


def test_lines_are_numbered_across_file_splits(spark, landing, output):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        lines_df = exports.read_numbered_csv_lines(spark, landing)
        assert ingest_folder(spark, landing, f"{output}/load").count() == 4
    parsed_df = (
        exports.parse_lines(lines_df)
        .filter("file_name = 'a+b é.csv'")
        .orderBy("line_no")
    )
    actual = parsed_df.select("line_no", "line_text", "outcome").collect()
    assert actual == [(line_no, *line) for line_no, line in enumerate(LINES, 1)]

    report = collect_by_key(
        audit_export_lines(lines_df, f"{output}/audit"), "file_name", "outcome"
    )
    assert sum(row["line_count"] for row in report.values()) == len(LINES) + 2
    assert report["a+b é.csv", "bad_number"]["first_line_no"] == 10
    quarantine_df = read_table(spark, f"{output}/audit/quarantine")
    assert sorted(collect_by_key(quarantine_df, "line_no")) == [*range(7, 14)]


def test_types_are_inferred_from_all_records(spark, landing):
    lines_df = exports.read_csv_lines(spark, landing)
    types = collect_by_key(exports.infer_column_types(lines_df), "column_name")
    assert list(types["amount"].values()) == ["amount", 2, 0, 3, 3, 2, "string"]
    assert list(types["pricing_strategy"].values()) == [
        "pricing_strategy",
        1,
        5,
        2,
        0,
        0,
        "bigint",
    ]


def test_ingests_single_file_with_camel_case_headers(spark, tmp_path, output):
    csv_path = tmp_path / "data.csv"
    csv_path.write_text(
        "CustomerId,Value,TransactionStartTime\nC1,5,2018-11-15T02:18:49Z\n"
    )
    (row,) = ingest_folder(
        spark, str(csv_path), output, exports.CAMEL_CASE_HEADERS
    ).collect()
    assert (row.file_name, row.customer_id, row.txn_value) == ("data.csv", "C1", 5.0)


def test_missing_exports_raise_clear_error(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="no CSV files"):
        ingest_folder(spark, str(tmp_path), output)
    with pytest.raises(MissingInputError, match="no input"):
        build_feature_file(spark, str(tmp_path / "nothing"), output)


def test_build_feature_file_end_to_end(spark, landing, output):
    features = collect_by_key(build_feature_file(spark, landing, output), "customer_id")
    assert set(features) == {"plain", ' a, "b" ', '5" disk', "swapped"}
    assert features["plain"]["most_used_pricing_2"] == 1
    assert features["swapped"]["recency"] is None


def test_feature_table_round_trips_through_csv(spark, output):
    ids = ["", " a ", "A", "NA", "null", 'q"uo,te', "#hash", "back\\slash", "é"]
    ids += ["two\nlines", "cr\rlf\r\n"]
    names = [
        "x_web",
        "x_web ",
        "x_Web",
        "x_",
        'x_toys, "large"',
        "x_a.b`c",
        "x_雑貨",
        "x_two\nlines",
    ]
    numbers = [
        0.1 + 0.2,
        -1e-320,
        1.7976931348623157e308,
        None,
        -0.0,
        1 / 3,
        5e-324,
        1e22,
    ]
    feature_cols = {
        name: lit(number).cast("double") for name, number in zip(names, numbers)
    }
    features_df = create_text_df(spark, ids).select(
        col("text").alias("customer_id"),
        *name_columns(feature_cols),
        lit(1).alias("is_high_risk"),
    )
    for _ in range(2):
        write_feature_csv(features_df, output)
    reloaded_df = read_feature_csv(spark, output, required=["is_high_risk"])
    assert exact_names(reloaded_df) == ["customer_id", *names, "is_high_risk"]
    assert_same_rows(reloaded_df, features_df, tolerance=0)
    with next(Path(output).glob("*.csv")).open(encoding="utf-8", newline="") as file:
        assert next(csv.reader(file)) == exact_names(reloaded_df)


def test_spark_csv_reader_sees_only_latest_write(spark, output):
    for row_count in (300, 200):
        write_feature_csv(
            spark.range(row_count).selectExpr("string(id) AS customer_id"), output
        )
    assert spark.read.csv(output, header=True).count() == 200
    assert spark.read.csv(output, header=True, recursiveFileLookup=True).count() == 200
    assert spark.read.csv(f"{output}.versions/until-*", header=True).count() == 300


def test_refuses_to_overwrite_files_from_another_tool(spark, tmp_path):
    (tmp_path / "theirs.csv").write_text("a\n")
    with pytest.raises(RiskloomError, match="another tool"):
        write_feature_csv(spark.range(1).toDF("customer_id"), str(tmp_path))
    assert (tmp_path / "theirs.csv").exists()


def test_read_feature_csv_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text("customer_id,recency,x_app,x_App\nC1,7,1,0\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"x_App,recency,customer_id\n1,8,C2\n")
    )
    (tmp_path / "empty.csv").touch()
    features_df = read_feature_csv(spark, str(tmp_path))
    assert exact_names(features_df) == ["customer_id", "recency", "x_app", "x_App"]
    assert sorted(features_df.collect()) == [("C1", 7, 1, 0), ("C2", 8, None, 1)]


def test_iso_times_accepts_other_timestamp_formats(spark, tmp_path, output):
    csv_path = tmp_path / "data.csv"
    csv_path.write_text("customer_id,transaction_start_time\nC1,2018-11-15 05:18+03\n")
    assert ingest_folder(spark, str(csv_path), output).isEmpty()
    loaded_df = ingest_folder(spark, str(csv_path), output, iso_times=True)
    assert (
        loaded_df.select(unix_seconds("transaction_start_time")).first()[0]
        == 1_542_248_280
    )
    assert read_table(spark, f"{output}/transactions").columns == loaded_df.columns
    assert sorted(entry.name for entry in Path(output).iterdir()) == [
        "quarantine",
        "transactions",
    ]


def test_ingest_does_not_persist_lines(spark, landing, output, monkeypatch):
    df_class = type(spark.range(0))
    persisted_cols = []
    persist = df_class.persist
    monkeypatch.setattr(
        df_class, "persist", lambda df: persisted_cols.extend(df.columns) or persist(df)
    )
    ingest_folder(spark, landing, output)
    assert not {"line_text", "customer_id"} & set(persisted_cols)


def test_profiles_csv_files_with_arbitrary_headers(spark, tmp_path, output):
    (input_dir := tmp_path / "any").mkdir()
    lines = [
        "value,Value,a.b,log_value",
        "1,x,0.5,1",
        "+1,y,NA,2",
        "2,x,1e1,3",
        "1,short",
    ]
    (input_dir / "a.csv").write_text("\n".join(lines))
    (input_dir / "b.csv").write_text("value,column_name\n1,z\n100,z\n")
    profiles = collect_by_key(
        profile_csv_files(spark, str(input_dir), output), "column_name"
    )
    metrics = "inferred_type missing_rows median_value outlier_rows top_value top_rows".split()
    assert {name: tuple(map(row.get, metrics)) for name, row in profiles.items()} == {
        "value": ("bigint", 0, 1, 1, "1", 3),
        "Value": ("string", 2, None, None, "nan", 2),
        "a.b": ("double", 3, 5.25, 0, None, None),
        "log_value": ("bigint", 2, 2, 0, "nan", 2),
        "column_name": ("string", 3, None, None, "nan", 3),
    }
    histograms_df = read_table(spark, f"{output}/histograms")
    assert tuple(histograms_df.agg(count("*"), F.max("bin_high")).first()) == (150, 100)
    assert read_table(spark, f"{output}/correlations").count() == 9


def test_invalid_feature_file_raises_clear_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no CSV files"):
        read_feature_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("recency\n1.0\n")
    with pytest.raises(MissingInputError, match="lacks customer_id, is_high_risk"):
        read_feature_csv(spark, str(tmp_path), required=["is_high_risk"])
    (tmp_path / "a.csv").write_text("recency,customer_id\nsoon,C1\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_feature_csv(spark, str(tmp_path)).collect()
