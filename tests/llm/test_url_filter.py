"""URL parts and listed rules by example, and rules learnt from planted combinations."""

import pytest

from wattlake.llm.url_filter import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "shop.example.org/ads/": "block"}


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = {
        1: "HTTP://WWW.Example.NET/en/A?b=/x#c", 2: "http://example.net/english", 3: "http://net", 4: "http://net/",
        5: "https://a.shop.example.org/ads/1", 6: "http://myexample.org?x=/ads/", 7: None, 8: "", 9: "no scheme/en/",
        10: "://", 11: "http://É.net/ü", 12: "http://notnet/", 13: "http://x.org/" + "a/" * 50_000}
    rows = list(urls.items())
    rows += [(100 + i, f"http://h{i}.example.net/en/{i}?safe=1") for i in range(100)]
    rows += [(200 + i, f"http://h{i}.net/promo/{i}") for i in range(100)]
    rows += [(300, "http://new.org/promo/1"), (301, "http://new.org/other/1?safe=2"), (302, "http://new.org/other/1"), (302, "http://new.org/other/1")]
    pages = spark.createDataFrame([(i, u, 0) for i, u in rows], "page_id long, url string, host int")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(rows)
    return {r.page_id: r for r in got}


def test_listed_rules(verdicts):
    parts = {i: (r.host, r.path, r.rule) for i, r in verdicts.items() if i < 13}
    assert parts == {
        1: ("www.example.net", "/en/A", "example.net/en/"), 2: ("example.net", "/english", "net/"), 3: ("net", "", None),
        4: ("net", "/", "net/"), 5: ("a.shop.example.org", "/ads/1", "shop.example.org/ads/"), 6: ("myexample.org", "", None),
        7: ("", "", None), 8: ("", "", None), 9: ("", "", None), 10: ("", "", None), 11: ("É.net", "/ü", "net/"),
        12: ("notnet", "/", None)}
    assert verdicts[1].verdict == "allow" and verdicts[2].verdict == "block"


def test_learnt_combinations(verdicts):
    assert verdicts[300].verdict == "block" and verdicts[300].confidence >= 0.8
    assert verdicts[301].verdict == "allow" and verdicts[301].confidence >= 0.8


def test_tokens_far_along_the_url_count(spark):
    deep = "/".join(f"d{k}" for k in range(30))
    urls = [f"http://h{i}.net/{i}/b/c/d/promo/{i}" for i in range(50)]
    urls += [f"http://h{i}.example.net/en/{deep}/{i}?a{i}=1&b{i}=1&c{i}=1&safe=1" for i in range(50)]
    expected = {"http://x.org/a/b1/c1/promo/1": "block", "http://x.org/a/b1/c1/e?p=1&q=1&r=1&safe=2": "allow",
                "http://x.org/a/b1/c1/d29/1": "allow", "http://x.org/a/b1/c1/1": "block"}
    pages = spark.createDataFrame(list(enumerate([*urls, *expected])), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, RULES, default="block").collect()}
    assert {u: got[100 + k].verdict for k, u in enumerate(expected)} == expected
    assert [got[100 + k].confidence for k in range(4)] == [1.0, 1.0, 1.0, None]


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, RULES).collect()] == ["allow"]
    assert judge_urls(pages.where("false"), RULES).collect() == []
