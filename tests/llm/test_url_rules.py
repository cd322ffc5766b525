"""Tests for URL rule matching, checked against a linear scan of the rules."""

from random import Random

from pyspark.sql import functions as F

from panelscore.llm import jobs, jobs_sql
from panelscore.llm.url_rules import apply_url_rules
from tests.llm.corpus import query_sample_table
from tests.support import assert_same_rows, to_multiset, make_df, sample_folder

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def find_best_rule(host, path, rules):
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_url_verdicts_match_reference_sql(spark):
    verdicts_df = jobs.url_verdicts(spark, sample_folder("sf0.01"))
    assert_same_rows(
        verdicts_df, query_sample_table("pages", jobs_sql.URL_VERDICTS_SQL)
    )


def test_nested_rules_apply_across_range_partitions(spark, as_if_large):
    rng = Random(1)

    def random_host_path():
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", "😀", "ｚ"], k=rng.randint(1, 4))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy", "/!"], k=rng.randint(0, 3)))

    rules = [(*random_host_path(), rng.choice(["allow", "block"])) for _ in range(150)]
    host_paths = [random_host_path() for _ in range(1000)]
    host_paths += host_paths[:1] * 500
    pages = [
        (n, f"https://{host}{path}?q=/x") for n, (host, path) in enumerate(host_paths)
    ]
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES, pages), make_df(spark, RULES, rules)
    )
    expected = [
        (*page, *host_path, *find_best_rule(*host_path, rules))
        for page, host_path in zip(pages, host_paths)
    ]
    assert to_multiset(verdicts_df) == to_multiset(expected)


def test_edge_case_urls_and_rules(spark):
    long_path = "/es/" + "a" * 200_000
    cases = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        ("http://example.org", "example.org", "", None, "block"),
        ("http://example.org#/es/", "example.org", "", None, "block"),
        (
            "HTTP://É.Example.ORG/ES/?u=ftp://x/",
            "É.example.org",
            "/ES/",
            "org/",
            "allow",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "block"),
        ("http://x.net", "x.net", "", "net", "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ] * 2
    rules = [
        *jobs.URL_RULES,
        ("NET", None, "allow"),
        (None, "/", "allow"),
        ("org", "", None),
    ]
    pages_df = make_df(spark, PAGES, [(None, case[0]) for case in cases])
    pages_df = pages_df.withColumns(
        {name: F.lit(7) for name in ("key", "page", "host", "verdict")}
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES, rules), default="block"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (None, url, 7, 7, *rest) for url, *rest in cases
    )


def test_empty_tables(spark):
    assert apply_url_rules(
        make_df(spark, PAGES, []), make_df(spark, RULES, jobs.URL_RULES)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "a://b/c")]), make_df(spark, RULES, [])
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [(1, "a://b/c", "b", "/c", None, "allow")]
    )
