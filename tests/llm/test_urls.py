"""Test URL rule matching and block propagation to aliases on synthetic pages."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted
from wattmill.llm.queries import ALLOWED_URLS, BLOCKED_URLS
from wattmill.llm.urls import classify_urls, resolve, build_url_rules


def make_pages_df(spark, pages):
    return spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Shop.Example.COM/en/a?x=/1": (
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        f"http://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, [(url, None) for url in cases]).selectExpr(
        "*", "1 rule", "2 HOST", "3 __salt", "4 page"
    )
    rows = collect_sorted(
        classify_urls(
            pages_df.union(pages_df), build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
        ),
        "page_id",
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows[::2]] == list(
        cases.values()
    )
    assert rows[::2] == rows[1::2]
    assert {(row["__salt"], row.page) for row in rows} == {(3, 4)}


def test_blocks_propagate_to_aliases_unless_allowlisted(spark):
    blocked_link = (
        '<link rel="canonical" href="https://a.example.net/es/1?x=1&amp;y=2">'
    )
    cases = [
        ("http://one.example.org/", blocked_link, "block"),
        (
            "http://two.example.org/a/b",
            "<META content='0; URL=//one.example.org' http-equiv=Refresh>",
            "block",
        ),
        ("https://two.example.org/a/c/d#x", "<link href=../b rel=canonical>", "block"),
        ("http://ok.example.com/", blocked_link, "allow"),
        ("http://short.example.org/x", None, "block"),
        (
            "http://hidden.example.org/",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script>",
            "allow",
        ),
        (
            "http://styled.example.org/",
            blocked_link.replace("canonical", "stylesheet"),
            "allow",
        ),
        ("http://loop.example.org/1", '<link rel="canonical" href="2">', "allow"),
        ("http://loop.example.org/2", '<link rel="canonical" href="/1">', "allow"),
        ("http://long.example.org/", "<p>text " * 200_000 + blocked_link, "block"),
        (None, blocked_link, "allow"),
    ]
    redirect_rows = [
        (cases[4][0], "http://gone.example.org"),
        ("http://gone.example.org/", cases[2][0]),
        (None, None),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, target string")
    rules_df = build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    rows = collect_sorted(
        classify_urls(
            make_pages_df(spark, [case[:2] for case in cases]), rules_df, redirects_df
        ),
        "page_id",
    )
    assert [row.verdict for row in rows] == [case[2] for case in cases]
    assert {(row.rule, row.blocked_by) for row in rows if row.verdict == "block"} == {
        (None, "net/es/")
    }


def test_url_resolution_matches_urljoin(spark):
    base = "http://example.org/a/b/c?q=1"
    targets = [
        "d",
        "./d/",
        "../d?x=../y",
        "../../../../d",
        "/d/../e",
        "..",
        ".",
        "?p=2",
        "//a.example/x",
        "ftp://x/y",
    ]
    resolved = (
        spark.range(1)
        .select(*(resolve(F.lit(base), F.lit(target)) for target in targets))
        .first()
    )
    assert list(resolved) == [urljoin(base, target) for target in targets]


def test_conflicting_rules_empty_inputs_and_invalid_action(spark):
    pages_df = make_pages_df(spark, [("http://example.org/x", "")])
    conflicting_rules_df = build_url_rules(spark, allow=("org/",), block=("org/",))
    assert (
        classify_urls(pages_df, conflicting_rules_df).first().verdict
        == classify_urls(pages_df, build_url_rules(spark)).first().verdict
        == "allow"
    )
    assert classify_urls(pages_df.limit(0), conflicting_rules_df).collect() == []
    with pytest.raises(ValueError, match="action"):
        classify_urls(
            pages_df, conflicting_rules_df.withColumn("action", F.lit("deny"))
        )
