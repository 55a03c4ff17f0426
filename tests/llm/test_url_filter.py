"""URL filter tests. All URLs are synthetic."""

import pytest

from pricetide.llm.url_filter import (
    ADDED_COLUMNS,
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
)
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns
from tests.support.rows import collect_sorted, create_df

RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
)
LISTED_URLS = [
    "http://bad.test/a?y=2&x=1",
    "https://example.net/en/x",
    "https://bad.test/a?x=1&y=2",
    None,
    "x",
]
CASES = [
    ("https://A.Example.NET/fr/X?q#f", "a.example.net", "/fr/X", "net/", BLOCK),
    ("https://example.net/en/x", "example.net", "/en/x", "example.net/en/", ALLOW),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("https://example.net?/en/", "example.net", "", None, ALLOW),
    ("https://magnet/", "magnet", "/", None, ALLOW),
    ("https://example.com/DE/", "example.com", "/DE/", None, ALLOW),
    ("a?b://ÉXAMPLE.com/de/http://c", "Éxample.com", "/de/http://c", None, ALLOW),
    (
        "ftp://me@WWW.bad.test.:80/a/?utm_x=1&x=1&y=2#top",
        "me@www.bad.test.:80",
        "/a/",
        None,
        BLOCK,
    ),
    ("http://bad.test/a/index.html?y=2&x=1", "bad.test", "/a/index.html", None, BLOCK),
    ("http://bad.test/A?x=1&y=2", "bad.test", "/A", None, ALLOW),
    (
        "http://long.test/" + "x\n" * 200_000,
        "long.test",
        "/" + "x\n" * 200_000,
        None,
        ALLOW,
    ),
    ("example.net/fr/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_urls_df(spark, urls):
    return create_df(spark, "page_id long, url string", enumerate(urls))


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    classified_df = classify_urls(
        make_urls_df(spark, [case[0] for case in CASES]),
        make_urls_df(spark, LISTED_URLS),
        RULES,
    )
    actual = collect_sorted(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == CASES


@pytest.mark.usefixtures("hot_keys")
def test_exact_join_removes_saturated_filter_false_positives_with_skewed_urls(spark):
    urls = [f"http://a.test/{max(n, 1000)}" for n in range(3000)]
    blocklist = urls[1000::2]
    classified_df = classify_urls(
        make_urls_df(spark, urls), make_urls_df(spark, blocklist), max_filter_bytes=64
    )
    assert [
        is_listed for _, is_listed in collect_sorted(classified_df, "page_id", "listed")
    ] == [url in blocklist for url in urls]


def test_preserves_duplicate_rows_null_ids_and_clashing_columns(spark):
    pages_df = create_df(
        spark, "page_id long, url string", [(None, LISTED_URLS[0])] * 2
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df, *ADDED_COLUMNS),
        make_urls_df(spark, LISTED_URLS),
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (None, BLOCK)
    ] * 2 and preserves_clashing_columns(classified_df)


def test_handles_empty_inputs(spark):
    assert classify_urls(
        make_urls_df(spark, []), make_urls_df(spark, LISTED_URLS), RULES
    ).isEmpty()
    assert collect_sorted(
        classify_urls(make_urls_df(spark, LISTED_URLS[:1]), make_urls_df(spark, [])),
        "verdict",
    ) == [(ALLOW,)]
