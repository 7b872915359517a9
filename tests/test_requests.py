"""Tests comparing request decoding with Python's JSON parser. All request bodies are synthetic."""

import json
import math
import random
import re

import pytest

from riskloom.models import requests
from riskloom.models.requests import decode_requests
from riskloom.sources.tables import from_records
from tests.support import get_physical_plan, collect_records

DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
VALUES = (
    *(
        "0",
        "-0",
        "1.5",
        "-2e-3",
        "1E+2",
        "1e308",
        "1e999",
        "1e-999",
        "9" * 30,
        "9" * 400,
    ),
    *(
        "0.1234567890123456789012",
        "01",
        "1.",
        ".5",
        "+1",
        "NaN",
        "Infinity",
        "-Infinity",
        "0x1",
    ),
    *("true", "false", "null", "True", "[]", "[1]", "{}", '{"a": 1, "a": 2}', "'1'"),
    *(
        '"1.5"',
        '" -1e2 "',
        '"+.5"',
        '"\\u0031"',
        '"true"',
        '"tru\\u0065"',
        '"null"',
        '""',
        '" "',
    ),
    *('"NaN"', '"Infinity"', '"inf"', '"1e999"', '"1d"', '"1,5"', '"1\\n"', '"\'1"'),
    *('"a\\"b"', '"\\\\"'),
)
NAMES = ("a", "b", "A", "a ", "", "\\u0061", "é", "e\\u0301", 'q\\":', "a.b", "😀")
BODIES = (
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"text"',
        "[]",
        "{}",
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        "﻿{}",
    ),
    *(f'{{"features": {value}}}' for value in VALUES),
    *(f'{{"features": {{"a": {value}}}}}' for value in VALUES),
    *(f'{{"features": {{"a": {value}, "a": 2}}}}' for value in VALUES),
    *(f'{{"features": {{"a": 1}}, "other": {value}}}' for value in VALUES),
    *(f'{{"features": {{"a": 1}}, "features": {value}}}' for value in VALUES),
    *(f'{{"features": {value}, "features": {{"a": 1}}}}' for value in VALUES),
    '\n\t{ "features" :\r\n{ "a" : 1 } }\n',
    '{"feature\\u0073": {"a": 1}}',
    '{"Features": {"a": 1}}',
    '{"outer": {"features": {"a": 1}}}',
    '[{"features": {"a": 1}}]',
    '{"features": "{\\"a\\": 1}"}',
    '"{\\"features\\": {}}"',
    '{"features": {"a": 1,}}',
    '{"features": {"a": 1}} trailing',
    '{"features": {"a": 1}} // comment',
    '{"features": {"a": 1}}], "seal": 0}',
    '{"features": {"tab\t": 1}}',
    "{'features': {'a': 1}}",
    '{features: {"a": 1}}',
    json.dumps({"features": {f"name {i}": str(i) for i in range(50_000)}}),
    json.dumps({"features": {"a": "1"}, "note": '\\"' * 100_000}),
)


def decode_in_python(body: str | None) -> tuple[str, dict | None]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def to_float(value) -> float:
        is_decimal_string = isinstance(value, str) and DECIMAL.fullmatch(value)
        return (
            float(value)
            if is_decimal_string or isinstance(value, (bool, float))
            else math.nan
        )

    try:
        payload = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return "bad_json", None
    if not isinstance(payload, dict) or not isinstance(payload.get("features"), dict):
        return "no_features", None
    features = {name: to_float(value) for name, value in payload["features"].items()}
    return (
        ("ok", features)
        if all(map(math.isfinite, features.values()))
        else ("bad_value", None)
    )


def random_bodies(count: int) -> list[str]:
    rng, bodies = random.Random(5), []
    for _ in range(count):
        values = rng.choice([VALUES, VALUES[:5], (*VALUES[:5], "true", '"1.5"')])
        field_count = rng.randrange(5)
        fields = [
            f'"{rng.choice(NAMES)}": {rng.choice(values)}' for _ in range(field_count)
        ]
        body = f'{{"features": {{{", ".join(fields)}}}}}'
        if rng.random() < 0.4:
            position = rng.randrange(len(body) + 1)
            mutation = rng.choice([*'"\\{}[],: 1', ""])
            body = body[:position] + mutation + body[position + rng.randrange(2) :]
        bodies.append(body)
    return bodies


def create_requests_df(spark, bodies):
    return from_records(
        spark, ({"body": body} for body in bodies), "body string"
    ).repartition(4)


@pytest.mark.parametrize("safe_depth", [requests._SAFE_DEPTH, 0])
def test_decoding_matches_python_json_parser(spark, monkeypatch, safe_depth):
    monkeypatch.setattr(requests, "_SAFE_DEPTH", safe_depth)
    outcomes = set()
    for row in collect_records(
        decode_requests(create_requests_df(spark, [*BODIES, *random_bodies(8_000)]))
    ):
        outcome, features = decode_in_python(row["body"])
        assert row["outcome"] == outcome, row["body"]
        assert (row["features"] is None) == (features is None), row["body"]
        assert sorted(row["features"] or []) == sorted((features or {}).items()), row[
            "body"
        ]
        outcomes.add(outcome)
    assert len(outcomes) == 4


def test_pathological_bodies_have_expected_outcomes(spark):
    def build_body(other_value: str, features: str = '"a": 1') -> str:
        return f'{{"other": {other_value}, "features": {{{features}}}}}'

    nested_json = "[" * 1_100 + '{"]": 1}' + "]" * 1_100
    long_name = "n" * 60_000
    expected = {
        build_body("0", '"a": 0.5' + "0" * 1_200): ("ok", [("a", 0.5)]),
        build_body("0", '"a": ' + "9" * 1_200): ("bad_value", None),
        build_body("0", '"a": ' + "9" * 100_000): ("bad_value", None),
        build_body("9" * 1_200, f'"{long_name}": 2'): ("ok", [(long_name, 2)]),
        build_body(nested_json): ("ok", [("a", 1)]),
        build_body(nested_json.replace("1}", "1,}")): ("bad_json", None),
        build_body(nested_json.replace("1}]", "1]}")): ("bad_json", None),
        build_body(nested_json + "]"): ("bad_json", None),
        build_body(nested_json) + '"': ("bad_json", None),
        build_body("0", f'"a": {nested_json}'): ("bad_value", None),
        nested_json: ("no_features", None),
        '{"features": ' * 5_000 + "1" + "}" * 5_000: ("bad_value", None),
        "[" * 200_000: ("bad_json", None),
        '"' * 200_001: ("bad_json", None),
        "\x00\x00{}": ("bad_json", None),
    }
    for row in collect_records(decode_requests(create_requests_df(spark, expected))):
        assert (row["outcome"], row["features"]) == expected[row["body"]], row["body"][
            -60:
        ]
    lone_surrogates = '{"features": {"\\ud800": 1, "\\ud801": "2"}}'
    assert (
        decode_requests(create_requests_df(spark, [lone_surrogates])).first().outcome
        == "ok"
    )


def test_filtering_on_outcome_does_not_reparse_json(spark):
    decoded_df = decode_requests(create_requests_df(spark, BODIES))
    filtered_df = decoded_df.filter("outcome = 'ok'")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        decoded_df
    ).count("from_json")
