import pytest
from pyspark.sql import functions as F

from premium_ledger.llm import queries
from premium_ledger.llm.url_filter import TreeSettings, classify_urls
from tests.llm.corpus import assert_equals_sql, table, with_clashing_columns


def run_url_filter(
    spark, labelled_urls: list[tuple], rules=None, settings=TreeSettings()
) -> list:
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    pages_df = with_clashing_columns(
        table(spark, rows, page_id="int64", url="string", spam="bool")
    )
    return (
        classify_urls(pages_df, rules or {}, F.col("spam"), settings)
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(scattered):
    cases = {
        "https://WWW.Example.ORG/es/A?x=/y#z": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/?u=http://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://É.org?/es/": ("É.org", "", None, "allow"),
        "http://a.com:80/de/\n": ("a.com:80", "/de/\n", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(
        scattered, [(url, None) for url in cases] * 2, queries.URL_RULES
    )
    assert [row[1:5] for row in actual] == list(cases.values()) * 2


def test_templates_merge_only_similar_branches(scattered):
    cases = {
        "http://a.test/tag/never-seen/7": ("/tag/*/*", "block"),
        "http://a.test/news/2030/a-story-not-seen-before.html": (
            "/news/*/*.html",
            "allow",
        ),
        "http://a.test/about": ("/*", "allow"),
        "http://b.test/tag/red/7": ("/*/*/*", "allow"),
        "http://c.test/nl/print": ("/*/print", "block"),
        "http://c.test/en/read": ("/*/read", "allow"),
        "http://d.test/few": ("/*", "allow"),
    }
    labelled_urls = [
        *((f"http://a.test/tag/{'x' * i}/{i}", True) for i in range(1, 21)),
        *((f"http://a.test/news/{2000 + i}/{i}.html", False) for i in range(20)),
        *(
            (f"http://c.test/{language}/{view}", view == "print")
            for language in ("en", "de", "fr")
            for view in ("read", "print")
            for _ in range(6)
        ),
        *[("http://d.test/few", True)] * 4,
    ]
    actual = run_url_filter(scattered, [(url, None) for url in cases] + labelled_urls)
    assert [(row.template, row.verdict) for row in actual[: len(cases)]] == list(
        cases.values()
    )
    assert actual[0].purity == pytest.approx((20 + 2 * (0 + 2 * 0.5) / 22) / 22)


def test_last_tree_level_holds_remainder_of_long_path(spark):
    urls = [
        ("http://a.test" + "/x" * 5000 + f"/{suffix}", suffix == "bad")
        for suffix in ["bad"] * 12 + ["good"] * 12
    ]
    actual = run_url_filter(spark, urls, settings=TreeSettings(levels=2))
    assert [row.verdict for row in actual] == ["block"] * 12 + ["allow"] * 12


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []


def test_query_matches_reference_sql_and_applies_rules(spark, medium_dir):
    actual_df = queries.url_verdicts(spark, medium_dir)
    assert_equals_sql(actual_df, medium_dir, "url_rules")
    assert all(
        row.verdict == queries.URL_RULES[row.rule]
        for row in actual_df.collect()
        if row.rule
    )
