"""Decoding scoring requests such as ``{"features": {"recency": 0.4}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    trim,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.csv_fields import parse_decimal
from riskloom.functions.numbers import is_finite
from riskloom.models.model import RiskModel
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import from_records

OK = "ok"
# Error messages for rejected requests, keyed by outcome.
REJECTION_MESSAGES = {
    "bad_json": "The body is not one strict JSON value.",
    "no_features": "The body has no object named features.",
    "bad_value": "A feature is not a finite number, decimal text or boolean.",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+)"({_STRING_REST})'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_REST})*+)({_NUMBER})(?=\s*+(?:[,\]}}]|\z))'
_NEXT_NAME = rf'\G((?:[^"]++|"{_STRING_REST}(?!\s*+:))*+)("{_STRING_REST}\s*+):'
_BRACKET_OR_CONTENT = rf'(?s)[\[\]{{}}]|(?:[^\[\]{{}}"]++|"{_STRING_REST})++|".*+'
_STRING_MARKER = "'"
# Spark's parser has a nesting limit of 1,000, which a body with this many brackets cannot reach.
_SAFE_DEPTH = 900


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` and ``features`` map, which is null for rejected requests.

    Values may be finite numbers, decimal strings, true (1) or false (0). Duplicate keys keep their
    last value. Most bodies contain only numbers with unique keys and take a single-parse fast path;
    the rest fall back to the slower, general path.
    """
    fast_envelope = col("_plain")
    fast_features = _get_envelope_content(fast_envelope)["features"]
    keys = map_keys(fast_features)
    use_fast_path = _is_valid_envelope(fast_envelope) & (
        array_size(array_distinct(keys)) == array_size(keys)
    )
    parsed_df = requests.withColumn(
        "_plain",
        _parse_with_checksum(col("body"), "struct<features: map<string, double>>"),
    ).withColumn("_numbers", when(use_fast_path, fast_features))

    body, document = col("body"), col("_document")
    may_exceed_depth = length(body) - length(translate(body, "[{", "")) > _SAFE_DEPTH
    pruned_body = when(may_exceed_depth, _prune_nested_values(body)).otherwise(body)
    fallback_body = when(isnull("_numbers"), _stringify_tokens(pruned_body))
    features_members = F.filter(
        _members(col("_top")), lambda member: member["name"] == "features"
    )
    features_json = try_element_at(features_members, lit(-1))["token"]
    decoded_df = (
        parsed_df.withColumn("_document", _parse_with_checksum(fallback_body, "string"))
        .withColumn("_top", _parse_object_members(_get_envelope_content(document)))
        .withColumn("_inner", _parse_object_members(features_json))
        .withColumn("_members", sort_array(_members(col("_inner"))))
        .withColumn("_features", coalesce("_numbers", _to_numbers(col("_members"))))
    )

    def build_result(outcome: str) -> Column:
        features = col("_features") if outcome == OK else lit(None)
        return struct(lit(outcome).alias("outcome"), features.alias("features"))

    result = (
        when(
            isnull("_numbers") & ~_is_valid_envelope(document), build_result("bad_json")
        )
        .when(isnull("_features"), build_result("no_features"))
        .when(
            forall(map_values("_features"), lambda value: is_finite(value)),
            build_result(OK),
        )
        .otherwise(build_result("bad_value"))
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the bodies.
    return decoded_df.select(*requests.columns, inline(array(result)))


def _parse_with_checksum(text: Column, content_type: str) -> Column:
    """Parse a body wrapped in an envelope that ends with the body's checksum.

    Spark's parser stops after the first value and would ignore trailing text. The checksum is read
    only if the entire body is valid; to forge it, a body would have to contain its own hash.
    """
    envelope = concat(
        lit('{"content": ['), text, lit('], "seal": '), xxhash64("body"), lit("}")
    )
    schema = f"content array<{content_type}>, seal bigint, unparsed string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_valid_envelope(envelope: Column) -> Column:
    is_fully_parsed = envelope["unparsed"].isNull() & envelope["seal"].eqNullSafe(
        xxhash64("body")
    )
    return is_fully_parsed & array_size(envelope["content"]).eqNullSafe(1)


def _get_envelope_content(envelope: Column) -> Column:
    return get(envelope["content"], 0)


def _prune_nested_values(body: Column) -> Column:
    """Replace arrays and objects beyond depth 2 with null, or with an invalid token if malformed.

    These values only need a syntax check. Each is validated at its closing bracket, after its
    nested arrays and objects have been replaced, so the parser never sees deep nesting.
    """

    def consume_token(stack: Column, token: Column) -> Column:
        depth = size(stack)
        innermost = concat(element_at(stack, -1), token)
        placeholder = when(
            _is_valid_envelope(
                _parse_with_checksum(_stringify_tokens(innermost), "string")
            ),
            " null ",
        )
        closed_value = when(depth > 3, placeholder.otherwise("?")).otherwise(innermost)

        def replace_top(count: int, text: Column) -> Column:
            return array_append(F.slice(stack, 1, depth - count), text)

        return (
            when(token.isin("[", "{"), array_append(stack, token))
            .when(~token.isin("]", "}") | (depth == 1), replace_top(1, innermost))
            .otherwise(replace_top(2, concat(element_at(stack, -2), closed_value)))
        )

    tokens = regexp_extract_all(body, lit(_BRACKET_OR_CONTENT), 0)

    def count_brackets(*brackets: str) -> Column:
        return size(F.filter(tokens, lambda token: token.isin(*brackets)))

    pruned_body = array_join(aggregate(tokens, array(lit("")), consume_token), "")
    return when(count_brackets("[", "{") == count_brackets("]", "}"), pruned_body)


def _stringify_tokens(body: Column) -> Column:
    """Rewrite JSON keys and numbers as string values, which may be of any length.

    ``{"a": 1, "b": "1"}`` becomes ``{"k": "a", "v": "1", "k": "b", "v": "'1"}``. The marker prefix
    identifies values that were already strings. The output is valid if and only if the input is.
    """
    marked = regexp_replace(body, _NEXT_STRING_VALUE, f'$1"{_STRING_MARKER}$2')
    quoted = regexp_replace(marked, _NEXT_NUMBER, '$1"$2"')
    return regexp_replace(quoted, _NEXT_NAME, '$1"k":$2,"v":')


def _parse_object_members(token: Column) -> Column:
    """Parse a rewritten object into alternating keys and values; return null for non-objects."""
    members = from_json(
        when(token.startswith("{"), token), "map<string, string>", _STRICT_JSON_OPTIONS
    )
    return map_values(members)


def _members(keys_and_values: Column) -> Column:
    """Build a (``name``, index, ``token``) struct per member, sortable by name then position."""

    def build_member(name: Column, index: Column) -> Column:
        token = get(keys_and_values, index + 1).alias("token")
        return when(index % 2 == 0, struct(name.alias("name"), index, token))

    return array_compact(transform(keys_and_values, build_member))


def _to_numbers(members: Column) -> Column:
    """Map each key to its last value parsed as a double, or to null if that value is invalid."""

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~member["name"].eqNullSafe(get(members, index + 1)["name"])

    def to_entry(member: Column) -> Column:
        token = member["token"]
        text = trim(substr(token, lit(len(_STRING_MARKER) + 1)))
        number = (
            when(token.startswith(_STRING_MARKER), parse_decimal(text))
            .when(token.isin("true", "false"), token.cast("boolean").cast("double"))
            .otherwise(token.try_cast("double"))
        )
        return struct(member["name"], number)

    return map_from_entries(transform(F.filter(members, is_last_occurrence), to_entry))


def get_request_inputs(model: RiskModel) -> dict[str, Column]:
    """Return a column per model feature from a decoded request, null if the feature is missing."""
    return {name: try_element_at("features", lit(name)) for name in model.feature_names}


def align_features(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Return one row per distinct valid request and model feature, with 0 for missing values."""
    feature_values = array(*get_request_inputs(model).values()).cast("array<double>")
    valid_df = decode_requests(requests).filter(col("outcome") == OK)
    return (
        valid_df.select("request_id", feature_values.alias("given"))
        .distinct()
        .select("request_id", posexplode("given").alias("place", "value"))
        .select(
            "request_id",
            (col("place") + 1).alias("feature_no"),
            get(lit(list(model.feature_names)).cast("array<string>"), "place").alias(
                "feature"
            ),
            isnotnull("value").alias("was_given"),
            coalesce("value", lit(0.0)).alias("feature_value"),
        )
    )


def compute_feature_coverage(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Compute the frequency and value range of each feature callers send or the model expects."""
    deduplicated_df = requests.select("request_id", "body").distinct()
    valid_df = decode_requests(deduplicated_df).filter(col("outcome") == OK)
    # Append a null sentinel entry per request to count the valid requests in the same pass.
    entries = array_append(map_entries("features"), lit(None))
    sent_df = valid_df.select(
        inline(entries).alias("feature", "value"), lit(True).alias("is_sent")
    )
    expected_df = from_records(
        requests.sparkSession,
        ({"feature": name, "is_sent": False} for name in model.feature_names),
        "feature string, value double, is_sent boolean",
    )
    stats_df = materialize(
        sent_df.union(expected_df)
        .groupBy("feature")
        .agg(
            bool_or(~col("is_sent")).alias("in_model"),
            count_if("is_sent").alias("request_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    valid_count = stats_df.filter(isnull("feature")).select("request_count").scalar()
    request_share = try_divide("request_count", valid_count)
    return stats_df.filter(isnotnull("feature")).select(
        "feature",
        "in_model",
        "request_count",
        request_share.alias("request_share"),
        "min_value",
        "max_value",
    )
