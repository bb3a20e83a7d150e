"""Tests for URL filtering rules. All URLs and pages are synthetic."""

from daybook.llm import queries
from daybook.llm.urls import Rule, apply_url_rules, rule_table
from daybook.operators.frames import local_frame
from daybook.sql_checks import load_statement
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, bag

PAGES_SCHEMA = "page_id bigint, url string, html string"


def collect_url_verdicts(spark, pages, rules=queries.URL_RULES, redirects=None):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = with_conflicting_columns(local_frame(spark, rows, PAGES_SCHEMA))
    return sorted(
        apply_url_rules(pages_df, rule_table(spark, rules), redirects).collect()
    )


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.url_verdicts(spark, sample), sample, load_statement("url_rule_verdicts")
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    expected = {
        "x://WWW.Example.com/en/?x#y": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/\n://x": ("É.net", "/fr/\n://x", "net/fr/", "block"),
        "http://internet/fr/": ("internet", "/fr/", None, "allow"),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(spark, [(url, None) for url in expected])
    assert [row[1:5] for row in actual] == list(expected.values())


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    def make_canonical_link(href: str) -> str:
        return f'<head><LINK href="{href}" rel="Canonical"></head>'

    blocked = "https://shop.net/es/offer?a=1&b=2"
    meta_refresh = "<meta content='0; URL=//mirror.org/deep/2' http-equiv=refresh>"
    pages = {
        (
            "http://mirror.org/1",
            make_canonical_link(blocked.replace("&", "&amp;")),
        ): "block",
        ("http://mirror.org/deep/2", make_canonical_link("../1#top")): "block",
        ("http://old.org/", meta_refresh): "block",
        (
            "http://based.org/",
            '<base href="http://mirror.org/deep/">' + make_canonical_link("2"),
        ): "block",
        ("http://short.org/x", None): "block",
        ("http://trusted.com/copy", make_canonical_link(blocked)): "allow",
        ("http://behind.org/", make_canonical_link("http://trusted.com/copy")): "block",
        (
            "http://talk.org/",
            f"<!-- {make_canonical_link(blocked)} --><script>{make_canonical_link(blocked)}",
        ): "allow",
        (
            "http://other.org/",
            make_canonical_link("https://shop.net/de/offer"),
        ): "allow",
        (
            "http://broken.org/",
            make_canonical_link("http://[no-address") + make_canonical_link(""),
        ): "allow",
        (None, make_canonical_link(blocked)): "allow",
    }
    hops = [
        ("http://short.org/x", "http://uncrawled.org/"),
        ("http://uncrawled.org", "http://old.org"),
    ]
    redirects = local_frame(
        spark, [*hops, (None, blocked)], "source string, target string"
    )
    actual = collect_url_verdicts(spark, pages, redirects=redirects)
    assert [row.verdict for row in actual] == list(pages.values())
    assert {row.blocked_alias for row in actual} == {None, "shop.net/es/offer?a=1&b=2"}


def test_handles_edge_case_rules_and_rows(spark):
    rules = [
        Rule("block", "A.org", "/"),
        Rule("allow", "a.org", "/"),
        Rule("block", None, "/"),
    ]
    rows = [(1, "http://a.org/x", "")] * 2 + [
        (None, "http://b.org/", "<link " * 100_000)
    ]
    pages_df = local_frame(spark, rows, PAGES_SCHEMA)
    result = apply_url_rules(pages_df, rule_table(spark, rules))
    assert bag(result, "page_id", "rule", "verdict") == {
        (1, "a.org/", "allow"): 2,
        (None, None, "allow"): 1,
    }
    assert apply_url_rules(pages_df, rule_table(spark, [])).count() == 3
    assert collect_url_verdicts(spark, []) == []
