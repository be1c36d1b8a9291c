"""Tests for URL allow and block rules. All URLs are synthetic."""

import re

import pytest

from tests.llm.corpora import stored
from tests.support import data_dir, make_df, get_physical_plan, collect_sorted_rows
from tidings.llm import url_rules
from tidings.llm.queries import CRAWL_RULES, url_verdicts

PAGES_SCHEMA = "page_id bigint, url string"


def get_url_verdicts(spark, urls, rules=CRAWL_RULES, **options):
    pages_df = make_df(spark, enumerate(urls), PAGES_SCHEMA)
    result_df = url_rules.apply_url_rules(
        pages_df, make_df(spark, rules, url_rules.RULES_SCHEMA), **options
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_longest_matching_rule_takes_precedence(spark, broadcast_rows):
    cases = {
        "http://a.example.com/en/1?q=/x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://M.WWW.Example.COM/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/x://y": ("net", "/fr/x://y", "net/fr/", "block"),
        "http://É.example.org/es/": ("É.example.org", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert get_url_verdicts(spark, cases, broadcast_rows=broadcast_rows) == list(
        cases.values()
    )


def test_obfuscated_urls_are_matched_in_canonical_form(spark):
    urls = ["http://me@example.com:8080/en/", "http://a.net.//es/1", "http://a.org:80/"]
    assert [row[2:] for row in get_url_verdicts(spark, urls)] == [
        (None, "block"),
        (None, "block"),
        (None, "allow"),
    ]


def test_block_rules_win_ties_and_prefixes_match_partial_path_segments(spark):
    rules = [
        ("allow", "b.a", "/"),
        ("block", "a", "/xy"),
        ("block", "a", "/xy"),
        (None, "a", "/xyz"),
        ("block", None, "/"),
    ]
    assert [
        row[2:] for row in get_url_verdicts(spark, ["x://b.a/xyz", "x://b.a/x"], rules)
    ] == [("a/xy", "block"), ("b.a/", "allow")]


def test_hash_prefix_collision_is_not_a_match(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "_prefix", lambda digest: digest.substr(1, 0))
    assert [
        row[2]
        for row in get_url_verdicts(spark, ["http://a.org/es/", "http://a.net/es/"])
    ] == [None, "net/es/"]


def test_verdicts_match_reference_on_shared_dataset(spark):
    def get_expected_verdict(page):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (domain + path_prefix, verdict)
            for verdict, domain, path_prefix in CRAWL_RULES
            if f".{host.lower()}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        return page["page_id"], host.lower(), path, *longest_match

    assert collect_sorted_rows(url_verdicts(spark, data_dir("sf0.1"))) == sorted(
        map(get_expected_verdict, stored("sf0.1", "pages"))
    )


def test_handles_edge_cases_and_empty_input(spark):
    rules_df = url_rules.create_rule_table(spark, CRAWL_RULES)
    url = "http://" + "a." * 20_000 + "net/es/" + "b" * 50_000
    pages_df = make_df(
        spark,
        [(None, url, 1, 2, 3)] * 2,
        f"{PAGES_SCHEMA}, _address int, digest int, verdict int",
    )
    result_df = url_rules.apply_url_rules(pages_df, rules_df)
    assert (
        collect_sorted_rows(result_df, "_address", "digest", "verdict")
        == [(1, 2, "block")] * 2
    )
    assert "Python" not in get_physical_plan(result_df)
    assert url_rules.apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert get_url_verdicts(spark, ["http://a.com/"], [], default="block") == [
        ("a.com", "/", None, "block")
    ]
