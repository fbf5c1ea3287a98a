import math
from collections import Counter

from pyspark.sql import functions as F

from readsmith.llm.url_filter import _entropy, judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_parts(spark):
    cases = {
        "http://Shop.COM/a?b=1": ("shop.com", "/a", "com/", "allow"), "https://example.com/en/x#y": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"), "http://a.com?x=/": ("a.com", "", None, None), "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "x://É.Net/ES/": ("É.net", "/ES/", None, None), "no url": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "a://b://c.com/": ("b:", "//c.com/", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.url: r for r in judge_urls(pages, RULES).collect()}
    assert len(got) == len(cases)
    for url, (host, path, rule, verdict) in cases.items():
        r = got[url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trees_learn_from_the_rules_urls(spark):
    bad = [f"http://win-{i}{i * 7}.net/es/{i}?a={i}&b=2&c=3&d=4" for i in range(300)]
    good = [f"http://library.com/books/{'abcdefgh'[i % 8]}" for i in range(300)]
    new = [f"http://win-{i}99.org/es/{i}?a=1&b={i}&c=3&d=4" for i in range(40)] + [f"http://library.org/books/{c}" for c in "abcd"]
    pages = spark.createDataFrame([(u,) for u in bad + good + new], "url string")
    verdicts = {r.url: r.verdict for r in judge_urls(pages, RULES).collect()}
    wrong = sum(verdicts[u] != ("block" if "win" in u else "allow") for u in new)
    assert wrong <= 2


def test_copies_of_a_url_and_domains_of_rules(spark):
    """Many copies of one URL do not fill the sample, and a domain with blocked paths is not blocked as a whole."""
    bad = [f"http://shop{i % 30}.net/es/{i}" for i in range(200)] + ["http://shop1.net/es/1"] * 3000
    good = [f"http://shop{i % 30}.com/es/{i}" for i in range(200)]
    new = [f"http://shop{i % 30}.net/en/{i}" for i in range(200)]
    pages = spark.createDataFrame([(u, "x", 1) for u in bad + good + new], "url string, score string, _id int")
    rows = judge_urls(pages, RULES, sample=300).collect()
    assert len(rows) == 3600 and rows[0].asDict().keys() == {"url", "_id", "host", "path", "rule", "verdict", "score"}
    assert sum(r.verdict == "block" for r in rows if r.rule is None) < 20


def test_without_examples(spark):
    pages = spark.createDataFrame([("http://a.org/",), (None,)], "url string")
    assert {r.verdict for r in judge_urls(pages, RULES).collect()} == {"allow"}
    assert {r.verdict for r in judge_urls(pages, {}).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_entropy(spark):
    for text in ("aab", "http://x.org", "a"):
        want = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        assert abs(spark.range(1).select(_entropy(F.lit(text))).first()[0] - want) < 1e-9
