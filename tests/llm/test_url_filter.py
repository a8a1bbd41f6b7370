"""Test the range join of URLs and rules against brute-force matching. All URLs are synthetic."""

from __future__ import annotations

import random

from tests.conftest import get_test_data_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_df,
    load_sample_rows,
    with_conflicting_columns,
)
from tillbook.llm.queries import URL_RULES, url_verdicts
from tillbook.llm.url_filter import classify_urls, filter_allowed_pages

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
COLUMNS = ("host", "path", "rule", "verdict")

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/x#y",
    "http://wwww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://É.net/fr/é\n/x?u=http://example.com/en/",
    "http://net/es/" + "long/" * 20_000,
]


def test_longest_match_wins_with_nested_rules_and_skewed_host(spark, as_if_huge):
    rng = random.Random(4)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("/xy", k=3)][: rng.randint(0, 4)])

    rules = [
        *URL_RULES,
        *[
            (*generate_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(150)
        ],
    ]
    urls = [
        *EDGE_CASE_URLS,
        *["http://{}{}".format(*generate_host_and_path()) for _ in range(1000)],
        *["http://ab.a/x"] * 500,
    ]
    result_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)),
        create_df(spark, RULES_SCHEMA, rules),
    )
    assert collect_by_id(result_df, *COLUMNS) == {
        page_id: brute_force.classify_url(url, rules)
        for page_id, url in enumerate(urls)
    }


def test_filter_handles_edge_case_rules_and_rows(spark):
    rules = [
        ("A.org", None, "block"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
        (None, "/", "block"),
    ]
    rules += [("", "", "block"), ("c.org", "/", None), ("c.org", "/", "maybe")]
    rows = [
        (1, "x://a.org"),
        (2, "x://b.org/"),
        (3, "x://c.org/"),
        (3, "x://c.org/"),
        (3, "x://a.org/"),
        (4, None),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [*rows, (None, "x://c.org/")])
    )
    allowed_df = filter_allowed_pages(pages, create_df(spark, RULES_SCHEMA, rules))
    assert allowed_df.columns == pages.columns
    assert collect_by_id(allowed_df, "url", "verdict") == {
        3: ("x://c.org/", "own verdict"),
        4: (None, "own verdict"),
    }


def test_sample_pages_match_brute_force(spark):
    pages = load_sample_rows("pages", "sf0.01")
    expected = {
        row["page_id"]: brute_force.classify_url(row["url"], URL_RULES) for row in pages
    }
    assert (
        collect_by_id(url_verdicts(spark, get_test_data_dir("sf0.01")), *COLUMNS)
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            create_df(spark, PAGES_SCHEMA, []),
            create_df(spark, RULES_SCHEMA, URL_RULES),
        ).collect()
        == []
    )
    result_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "x://a/b")]),
        create_df(spark, RULES_SCHEMA, []),
        default="block",
    )
    assert collect_by_id(result_df, *COLUMNS) == {1: ("a", "/b", None, "block")}
