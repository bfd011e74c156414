"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from floorwright.llm.queries import SITE_RULES, read_table, url_verdicts
from floorwright.llm.url_filter import UrlPolicy, judge_urls
from tests.compare import collect_sorted_rows


def run_url_filter(spark, urls, policy, *columns):
    result = judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), policy
    )
    return [row[1:] for row in collect_sorted_rows(result, "page_id", "url", *columns)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/Casino?x=/y#z",
            "a.example.net",
            "/en/Casino",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "x://a.b.c.example.com/de/://y",
            "a.b.c.example.com",
            "/de/://y",
            "example.com/de/",
            "block",
        ),
        ("://Ä.org/fr/\n#", "Ä.org", "/fr/\n", "org/fr/", "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert (
        run_url_filter(
            spark,
            [case[0] for case in cases],
            UrlPolicy(SITE_RULES),
            "host",
            "path",
            "rule",
            "verdict",
        )
        == cases
    )


def test_longer_host_breaks_rule_length_ties(spark):
    policy = UrlPolicy(
        {"b.org/x/": "block", "a.b.org/": "allow"}, strict_terms=(), soft_terms={}
    )
    assert run_url_filter(spark, ["http://a.b.org/x/"], policy, "rule") == [
        ("http://a.b.org/x/", "a.b.org/")
    ]


def test_blocks_on_strict_term_or_high_soft_term_score(spark):
    cases = [
        ("http://CASINO777.test/", ["casino"], [], "block"),
        ("http://a.test/?q=c%61sino", ["casino"], [], "block"),
        ("http://link--farm.test/", ["link farm"], [], "block"),
        ("http://essex.test/specialist/alphabet", [], [], "allow"),
        ("http://pills.test/pills/pills", [], ["pills"], "allow"),
        ("http://cheap-pills.test/", [], ["cheap", "pills"], "block"),
        ("http://free.test/hot/win", [], ["free", "hot", "win"], "allow"),
        (f"http://{'a.' * 200_000}test/xxx", ["xxx"], [], "block"),
    ]
    assert (
        run_url_filter(
            spark,
            [case[0] for case in cases],
            UrlPolicy(),
            "strict_hits",
            "soft_hits",
            "verdict",
        )
        == cases
    )


def test_rejects_rule_without_path():
    with pytest.raises(ValueError, match="host/path"):
        UrlPolicy({"example.net": "block"})


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir)
    assert collect_sorted_rows(verdicts, "page_id") == collect_sorted_rows(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    assert set(collect_sorted_rows(verdicts, "verdict")) == {("allow",), ("block",)}
