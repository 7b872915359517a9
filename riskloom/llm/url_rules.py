"""Match URLs against a large set of pattern rules using only built-in Spark functions.

Each rule is indexed by one token, an alphanumeric run that every matching URL must contain as a
whole token. Of a rule's tokens, the one found in the fewest URLs is used. An equi-join on token
then finds each URL's candidate rules, and only those are evaluated as regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from riskloom.llm.text import hint_shuffle_hash
from riskloom.operators.lookup import force_skew_join
from riskloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN = "[A-Za-z0-9]+"
# In a rule, a token is whole only between literal separators: not beside a wildcard or at the end.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL as the fallback join key for rules with no whole token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best-matching ``rule`` and its ``verdict``.

    ``rules`` has ``rule`` and ``verdict`` columns. A rule is a host and a path prefix, such as
    ``example.org/ads/``, and matches that host and its subdomains. ``*`` matches any characters
    within the host or within the path. The longest matching rule takes precedence. Ties go to a
    block verdict, then to the first rule in code point order. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, and neither is
    truncated. Rules that are empty or contain a null are skipped. Existing columns with the four
    output names are overwritten and all others pass through. Duplicate rows are preserved, and an
    empty input returns no rows.
    """
    parsed_df = pages.select(struct("*").alias("row"), *_host_and_path(col("url")))
    addresses_df = parsed_df.select(concat("host", "path").alias("address"))
    url_tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN), 0))
    tokens_df = addresses_df.withColumn(
        "token", explode(array_append(url_tokens, _MATCH_ALL_TOKEN))
    )

    candidates_df = tokens_df.join(index_rules(rules, tokens_df), "token")
    precedence = struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")
    best_matches_df = (
        candidates_df.filter(regexp_like("address", "pattern"))
        .groupBy("address")
        .agg(F.min(precedence).alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )
    with force_skew_join(pages.sparkSession):
        best_matches_df = materialize(best_matches_df)
    join_condition = concat("host", "path") == col("address")
    joined_df = parsed_df.join(
        hint_shuffle_hash(best_matches_df), join_condition, "left"
    )
    row = col("row").withField("host", col("host")).withField("path", col("path"))
    row = row.withField("rule", col("rule"))
    row = row.withField("verdict", nvl("verdict", lit(default)))
    return joined_df.select(row.alias("row")).select("row.*")


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex ``pattern`` and its least frequent ``token`` in ``tokens``.

    The index is materialized, so Spark broadcasts it only if its actual size allows. Token counts
    are partially aggregated before the shuffle, so a hot token does not cause skew.
    """
    valid_rules_df = rules.select("rule", "verdict").dropna().filter(col("rule") != "")
    host = _lower(regexp_extract("rule", "^[^/]*", 0))
    path = regexp_extract("rule", "(?s)/.*", 0)
    normalised_rule = concat(host, when(path == "", "/").otherwise(path))
    rule_tokens = regexp_extract_all(normalised_rule, lit(_WHOLE_TOKEN), 0)
    candidates_df = materialize(
        valid_rules_df.withColumn("token", explode_outer(rule_tokens)).fillna(
            _MATCH_ALL_TOKEN
        )
    )

    counts_df = (
        tokens.groupBy("token").count().join(candidates_df, "token", "left_semi")
    )
    rarest_token = min_by("token", struct(nvl("count", lit(0)), "token")).alias("token")
    index_df = (
        candidates_df.join(counts_df, "token", "left")
        .groupBy("rule", "verdict")
        .agg(rarest_token)
    )
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, "."),
    )
    return materialize(index_df.withColumn("pattern", pattern))


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(nvl(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower(host).alias("host"), path.alias("path")


def _lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _wildcard_to_regex(pattern: Column, char_class: str) -> Column:
    """Convert a pattern to a regex in which each wildcard matches zero or more of ``char_class``.

    Text between two wildcards matches at its first occurrence, in an atomic group. This loses no
    matches and avoids backtracking that would multiply the cost by the URL length per wildcard.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    lazy_wildcard = char_class + "{0,}?"
    atomic_pattern = regexp_replace(
        escaped, r"\*+([^*]++)(?=\*)", f"(?>{lazy_wildcard}$1)"
    )
    return regexp_replace(atomic_pattern, r"\*+", lazy_wildcard)
