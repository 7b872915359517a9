"""Tests for timestamp parsing and date arithmetic."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col, unix_micros

from riskloom.functions import times
from riskloom.plans.ingest import normalize_times
from riskloom.sources.documents import load_document
from tests.support import collect_by_key, collect_records

VALID_TIMESTAMPS = {
    "2018-12-01T10:20:30Z": datetime(2018, 12, 1, 10, 20, 30, tzinfo=UTC),
    "2016-02-29T23:59:59Z": datetime(2016, 2, 29, 23, 59, 59, tzinfo=UTC),
    "1969-12-31T23:00:00Z": datetime(1969, 12, 31, 23, tzinfo=UTC),
    "1582-10-10T05:00:00Z": datetime(1582, 10, 10, 5, tzinfo=UTC),
    "0001-01-02T00:00:00Z": datetime(1, 1, 2, tzinfo=UTC),
    "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
}
MALFORMED = (
    "",
    "2018-02-29T00:00:00Z",
    "2018-11-31T00:00:00Z",
    "2018-13-01T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2018-12-01T24:00:00Z",
    "2018-12-01T10:00:60Z",
    "2018-12-01T10:00:00",
    "2018-12-01 10:00:00Z",
    "2018-12-01T10:00:00.5Z",
    "2018-12-01T10:00:00+00:00",
    "2018-12-01T10:00:00Z\n",
    " 2018-12-01T10:00:00Z",
    "２０１８-12-01T10:00:00Z",
)


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_parses_only_valid_timestamps_in_strict_format(spark):
    micros = unix_micros(times.parse_instant(col("text")))
    parsed = dict(
        create_text_df(spark, [*VALID_TIMESTAMPS, *MALFORMED])
        .withColumn("micros", micros)
        .collect()
    )
    expected = {
        text: times.epoch_micros(timestamp)
        for text, timestamp in VALID_TIMESTAMPS.items()
    }
    assert parsed == expected | dict.fromkeys(MALFORMED)


def test_time_parts_are_extracted_in_utc(spark):
    timestamp_col = times.parse_instant(col("text"))
    parts = times.utc_parts(timestamp_col) | {"date": times.utc_date(timestamp_col)}
    rows = collect_by_key(
        create_text_df(spark, VALID_TIMESTAMPS).withColumns(parts), "text"
    )
    for text, timestamp in VALID_TIMESTAMPS.items():
        actual = [rows[text][name] for name in parts]
        assert actual == [
            timestamp.hour,
            timestamp.day,
            timestamp.month,
            timestamp.date(),
        ]


def test_whole_days_between_rounds_down(spark):
    expected = {
        "2018-12-19T00:00:00Z": 1,
        "2018-12-19T23:00:00Z": 0,
        "2018-12-20T00:00:00Z": 0,
        "2018-12-20T01:00:00Z": -1,
    }
    snapshot = times.timestamp_literal(datetime(2018, 12, 20))
    days = times.whole_days_between(times.parse_instant(col("text")), snapshot)
    assert (
        dict(create_text_df(spark, expected).withColumn("days", days).collect())
        == expected
    )


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2018-12-01 23:30:00' AS paid")
    assert collect_records(
        df.select(times.utc_date(times.as_timestamp(df, "paid")).alias("day"))
    ) == [{"day": date(2018, 12, 1)}]


def test_normalizes_iso_8601_variants(spark, output):
    expected = {
        "2018-12-01": "2018-12-01T00:00:00",
        "2018-12-01 10:20": "2018-12-01T10:20:00",
        "2018-12-01T10:20Z": "2018-12-01T10:20:00",
        "2018-12-01T10:20-18": "2018-12-02T04:20:00",
        "2018-12-01T10:20:30.25-0530": "2018-12-01T15:50:30.25",
        "2018-12-01T01:20:30.999999999+03:00": "2018-11-30T22:20:30.999999",
        "0001-01-01T00:00": "0001-01-01T00:00:00",
        "1582-10-10": "1582-10-10T00:00:00",
        "9999-12-31T23:59:59.9999999": "9999-12-31T23:59:59.999999",
    }
    malformed = ["", "2018-02-29", "2018-12-01Z", "2018-12-01T10", "2018-12-01T24:00"]
    invalid_suffixes = ".5", ":60", ":30.", "+18:01", "+3", "+03:60", "\n"
    malformed += [
        " 2018-12-01",
        *[f"2018-12-01T10:20{suffix}" for suffix in invalid_suffixes],
    ]
    malformed += [
        "0001-01-01T00:00+00:01",
        "9999-12-31T23:59-00:01",
        "0000-12-31T23:59-01",
    ]
    text_df = spark.createDataFrame(
        list(zip([*expected, *malformed, None])), "text string"
    )
    rows = collect_records(normalize_times(text_df, output, "text"))
    actual = {row["text"]: row["start_time"] for row in rows}
    timestamps = {
        text: datetime.fromisoformat(f"{utc_text}Z")
        for text, utc_text in expected.items()
    }
    assert actual == timestamps | dict.fromkeys([*malformed, None])
    expected_report = {"read": len(expected), "missing": 1, "malformed": len(malformed)}
    assert load_document(spark, f"{output}/report") == expected_report
