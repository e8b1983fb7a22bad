"""Test URL filter rules and reputation scoring on synthetic URLs."""

import pytest

from playlytics.llm.queries import URL_RULES
from playlytics.llm.url_filter import Rule, classify_urls
from tests.llm.corpora import with_conflicting_columns


def evaluate_urls(spark, urls, outcomes, rules=()):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )
    return classify_urls(
        pages_df,
        with_conflicting_columns(
            spark.createDataFrame(outcomes, "url string, bad boolean")
        ),
        rules,
    )


def make_host_outcomes(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


def test_longest_matching_rule_takes_precedence(spark, assert_native):
    expected = {
        "https://WWW.Example.com/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://net/es/": ("example.com", "", None, "allow"),
        "://net/es/\nx": ("net", "/es/\nx", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://É.NET/fr/"
        + "x" * 100_000: ("É.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = sorted(
        assert_native(evaluate_urls(spark, expected, [], URL_RULES)).collect()
    )
    assert [row[1:5] for row in results] == list(expected.values())


def test_hosts_with_few_outcomes_shrink_toward_domain_reputation(spark, as_if_large):
    outcomes = [(None, True), ("junk", True), ("http://a.farm.co.uk/", None)]
    for i in range(6):
        outcomes += make_host_outcomes(f"h{i}.farm.co.uk", 19, 1) + make_host_outcomes(
            f"h{i}.news.co.uk", 1, 19
        )
    outcomes += make_host_outcomes("unlucky.news.co.uk", 1, 0) + make_host_outcomes(
        "hacked.news.co.uk", 90, 10
    )
    expected = {
        "http://new.farm.co.uk/": "block",
        "http://user@h1.farm.co.uk.:8080/": "block",
        "http://h1.farm.co.uk/ok/": "allow",
        "http://new.news.co.uk/": "allow",
        "http://unlucky.news.co.uk/": "allow",
        "http://hacked.news.co.uk/": "block",
        "http://stranger.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    results = sorted(
        evaluate_urls(
            spark, expected, outcomes, [Rule("allow", "farm.co.uk", "/ok/")]
        ).collect()
    )
    assert [row.verdict for row in results] == list(expected.values())
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in results)


def test_unseen_host_inherits_domain_reputation_under_any_public_suffix(
    spark, assert_native
):
    suffixes = (
        "gov.uk",
        "com.mx",
        "co.kr",
        "github.io",
        "k12.ca.us",
        "any.ck",
        "公司.cn",
        "xn--55qx5d.cn",
        "unlisted",
    )
    bad_domains = [*(f"farm.{suffix}" for suffix in suffixes), "city.kobe.jp"]
    good_domains = [f"news.{suffix}" for suffix in suffixes]
    outcomes = []
    for i in range(3):
        outcomes += [
            page
            for domain in bad_domains
            for page in make_host_outcomes(f"h{i}.{domain}", 19, 1)
        ]
        outcomes += [
            page
            for domain in good_domains
            for page in make_host_outcomes(f"h{i}.{domain}", 1, 19)
        ]
    result_df = assert_native(
        evaluate_urls(
            spark,
            [f"http://new.{domain}/" for domain in bad_domains + good_domains],
            outcomes,
        )
    )
    assert [row.verdict for row in sorted(result_df.collect())] == ["block"] * len(
        bad_domains
    ) + ["allow"] * len(good_domains)


def test_single_bad_page_has_one_third_weight_at_each_hierarchy_level(spark):
    urls = [
        "http://other.invalid/",
        "http://other.test/",
        "http://b.site.test/",
        "http://a.site.test/",
    ]
    results = sorted(
        evaluate_urls(spark, urls, make_host_outcomes("a.site.test", 1, 0)).collect()
    )
    assert [row.bad_share for row in results] == pytest.approx(
        [2 / 3, 7 / 9, 23 / 27, 73 / 81]
    )
