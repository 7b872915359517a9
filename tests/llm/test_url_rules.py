"""Compare token-indexed rule matching with a brute-force reference. All URLs are synthetic."""

import random
import re

from riskloom.llm import url_rules
from riskloom.llm.url_rules import index_rules, apply_url_rules
from riskloom.session import settings
from riskloom.sources.scratch import materialize
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_records

PAGES = "page_id long, url string"
RULES = "rule string, verdict string"


def matches_rule(rule, host, path):
    def wildcard_to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    domain, slash, path_prefix = rule.partition("/")
    domain_match = re.fullmatch(
        rf"(?s)(.*\.)?{wildcard_to_regex(domain.lower())}", host
    )
    return domain_match and re.match(
        f"(?s){wildcard_to_regex(slash + path_prefix)}", path
    )


def brute_force_rule_matches(pages, rules):
    for page_id, url in pages:
        address = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = address.partition("/")
        host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + rest
        matching_rules = [
            entry
            for entry in rules
            if all(entry) and matches_rule(entry[0], host, path)
        ]
        matching_rules.sort(
            key=lambda entry: (-len(entry[0]), entry[1] != "block", entry)
        )
        rule, verdict = matching_rules[0] if matching_rules else (None, "allow")
        yield dict(
            page_id=page_id, url=url, host=host, path=path, rule=rule, verdict=verdict
        )


def test_matches_brute_force_on_random_rules_and_urls(spark):
    rng = random.Random(1)

    def join_random(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    labels = ["a", "ab", "b", "a-b", "B"]
    segments = ["x", "xy", "1", "12", "", "X", "x.y", "(x+"]
    urls = [
        f"http://{join_random(labels, '.', 4)}/{join_random(segments, '/', 3)}"
        for _ in range(1_500)
    ]
    pages = list(enumerate(urls))
    rules = [
        (
            join_random([*labels, "*", "a*"], ".", 3)
            + "/"
            + join_random([*segments, "*", "*y"], "/", 2),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    verdicts_df = apply_url_rules(
        create_df(spark, pages, PAGES), create_df(spark, rules, RULES)
    )
    assert_same_rows(verdicts_df, list(brute_force_rule_matches(pages, rules)))


def test_handles_edge_case_rows(spark):
    block_patterns = ["example.org/en/1", "Example.net", "*/*z", "tie.com/", None, ""]
    rules = [("org/", "allow"), ("tie.com/", "allow"), ("com", None)]
    rules += [(rule, "block") for rule in block_patterns]
    urls = [
        None,
        "",
        "example.org/en/1",
        "://",
        "x://ORG/",
        "x://org",
        "x://org?/",
        "x://borg/",
    ]
    urls += [
        "x://M.Example.ORG/en/17?q#f",
        "x://example.org/EN/1",
        "x://example.org:80/en/1",
    ]
    urls += [
        "x://example.net",
        "x://example.network/",
        "x://É.org/a\nb",
        "x://tie.com/",
    ]
    urls += [
        "x://com/",
        "x://other.com/?u=y://example.org/en/1",
        "x://other.com/a.org/",
    ]
    urls += ["x://a/" + "b/" * 50_000 + "z"]
    pages = [*enumerate(urls), (4, urls[4]), (None, urls[8])]
    verdicts_df = apply_url_rules(
        create_df(spark, pages, PAGES), create_df(spark, rules, RULES)
    )
    assert_same_rows(verdicts_df, list(brute_force_rule_matches(pages, rules)))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_many_wildcards_on_a_long_url(spark):
    long_text = "a" * 50_000
    urls = [
        f"x://h/{long_text}",
        f"x://h/{long_text}z",
        f"x://{long_text}/",
        f"x://{long_text}z/",
    ]
    rules_df = create_df(
        spark, [("h/*a*a*a*a*a*z", "block"), ("*a*a*a*a*a*z", "block")], RULES
    )
    verdicts_df = apply_url_rules(
        create_df(spark, list(enumerate(urls)), PAGES), rules_df
    ).orderBy("page_id")
    assert [row.verdict for row in verdicts_df.collect()] == [
        "allow",
        "block",
        "allow",
        "block",
    ]


def test_tokens_are_aggregated_before_shuffle_without_broadcast(spark, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(url_rules, "materialize", spy_materialize)
    pages = [(n, f"x://site{n}.org/{n % 3}") for n in range(300)]
    rules = [("org/1", "block"), ("site7.org/", "allow"), ("*/2", "block")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts_df = apply_url_rules(
            create_df(spark, pages, PAGES), create_df(spark, rules, RULES)
        )
        assert_same_rows(verdicts_df, list(brute_force_rule_matches(pages, rules)))
    (index_plan,) = [plan for plan in plans if "partial_count" in plan]
    assert re.search(r"Exchange hashpartitioning\(token.*\n.*partial_count", index_plan)


def test_other_columns_pass_through(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, [(1, "x://a.org/")], PAGES), "host", "token", "address"
    )
    (row,) = collect_records(
        apply_url_rules(pages_df, create_df(spark, [("org", "block")], RULES))
    )
    assert list(row) == [*pages_df.columns, "path", "rule", "verdict"]
    assert (row["host"], row["token"], row["verdict"]) == ("a.org", "token", "block")


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark, [("org",)] * 9 + [("example",)] * 5 + [("en",)] * 2, "token string"
    )
    rules = ["example.org/en/1", "example.org/", "org", "ads*.org/x", "*/ad"]
    index_df = index_rules(
        create_df(spark, [(rule, "block") for rule in rules], RULES), tokens_df
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert [token_by_rule[rule] for rule in rules] == [
        "en",
        "example",
        "org",
        "org",
        "",
    ]


def test_empty_tables(spark):
    pages_df = create_df(spark, [(1, "x://a/")], PAGES)
    rules_df = create_df(spark, [("a", "allow")], RULES)
    assert collect_records(apply_url_rules(pages_df.limit(0), rules_df)) == []
    assert (
        apply_url_rules(pages_df, rules_df.limit(0), default="block").first().verdict
        == "block"
    )
