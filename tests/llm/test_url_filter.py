"""URL rules against regular expressions and a plain search for the longest rule."""

import random
import re

import pyarrow as pa

from revgraph.llm.url_filter import (
    BLOCKED_PATTERNS, SITE_RULES, PatternSet, SiteRule, judge, page_url_verdicts)


def as_regex(pattern):
    parts = re.split(r"(\*\*?)", pattern)
    wild = {"*": "[^/]*", "**": ".*"}
    return re.compile("".join(wild.get(p) or re.escape(p) for p in parts), re.S)


def test_packed_patterns_equal_regular_expressions():
    rng = random.Random(1)
    patterns = ["".join(rng.choice(["a", "b", "/", "é", "*", "**", "ab"]) for _ in range(
        rng.randrange(1, 9))).replace("***", "**").replace("***", "**") for _ in range(80)]
    patterns += ["", "*", "x" * 200 + "*", "**" + "ab" * 70]
    texts = ["".join(rng.choice("aab/é") for _ in range(rng.randrange(12))) for _ in range(400)]
    texts += ["x" * 200, "x" * 199, "x" * 300 + "/", "ab" * 90]
    found = PatternSet(patterns).last_fitting(pa.array(["cut off"] + texts).slice(1))
    compiled = [as_regex(p) for p in patterns]
    assert list(found) == [max([k for k, r in enumerate(compiled) if r.fullmatch(t)], default=-1)
                           for t in texts]


def plain_verdict(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in SITE_RULES if path.startswith(r.path)
               and (host == r.host or host.endswith("." + r.host))]
    if fitting:
        best = max(fitting, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    blocked = any(as_regex(p).fullmatch(host + path) for p in BLOCKED_PATTERNS)
    return host, path, None, "block" if blocked else "allow"


def test_pages_equal_a_plain_search(spark, scratch):
    # Invented addresses, some of them malformed.
    urls = [None, "", "no scheme", "://", "http://", "HTTP://WWW.Example.COM/en/a?b#c",
            "http://example.com/en/1", "http://blog.example.com/en/1", "http://example.com/EN/1",
            "http://www.example.com/en/x", "http://a.www.example.com/en/", "http://com/", "http://com",
            "http://telecom/", "http://x.com?u=/en/", "https://x.net/es/1", "https://x.net/es",
            "https://x.net/fr/#t", "https://x.org/x.net/fr/", "http://a//b://c.net/es/",
            "https://casino-win.org", "https://casino-win.org/a/b", "https://x.org/a/b.jpg?c",
            "https://ÀÉ.net/fr/é", "https://x.com:80/en/", "x\n://y.com/\n", "http://x.org/" + "a/" * 9000]
    rows = [(k, u, 1) for k, u in enumerate(urls * 2)]
    spark.createDataFrame(rows, "page_id bigint, url string, rule int").write.parquet(
        f"{scratch}/pages.parquet")
    found = sorted(map(tuple, page_url_verdicts(spark, scratch).collect()))
    assert found == [(k, *plain_verdict(u)) for k, u, _ in rows]


def test_no_pages_and_own_rules(spark, scratch):
    empty = spark.createDataFrame([], "page_id bigint, url string")
    empty.write.parquet(f"{scratch}/pages.parquet")
    assert page_url_verdicts(spark, scratch).count() == 0
    urls = spark.createDataFrame([("a.b/c/d",), ("a.b/c",), (None,)], "url string")
    rules = [SiteRule("block", "b", "/c/"), SiteRule("allow", "a.b", "/")]
    found = urls.select(judge(urls["url"], rules, ()).alias("j")).select("j.*").collect()
    assert [tuple(r) for r in found] == [("a.b/", "allow"), ("a.b/", "allow"), (None, "allow")]
