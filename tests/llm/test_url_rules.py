"""URL rules against trying every rule on every URL."""

from __future__ import annotations

from gridrisk.llm.url_rules import judge_urls

#: Made-up rules: nested hosts and paths, one listed both ways, one that ends inside a word, one with capitals.
RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b.org", "/", "allow"),
    ("b.org", "/x", "block"), ("both.com", "/", "allow"), ("both.com", "/", "block"), ("Upper.com", "/A", "block"), (None, "/", "block"), ("c.com", "", "block"),
]
URLS = [
    None, "", "no scheme/at.net/", "http://", "http://net", "http://net/", "https://WWW.Example.NET/en/x?y#z", "http://example.net/EN/", "http://xexample.com/de/",
    "http://m.example.com/de/1", "http://example.com?/de/", "http://example.org#/fr/", "ftp://u.org/fr/a://b.net/", "http://a.b.org/xyz", "http://b.org/xyz",
    "http://both.com/", "http://upper.com/A/b", "http://c.com", "http://d.c.com?q", "http://.net/", "http://a.net./", "http://net//", "http://é.net/ü",
    "http://" + "a." * 3000 + "net/" + "p/" * 3000, "http://line\n.net/\n?", "http://example.net/en/1", "http://example.net/en/1",
]


def judged(url) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    for mark in "?#":
        rest = rest.split(mark, 1)[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path
    hits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in RULES if h and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return (host, path, *(max(hits)[2:] if hits else (None, "allow")))


def test_verdicts_match_trying_every_rule(spark):
    # Extra columns with the names of ones that are added.
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(URLS)], "page_id long, url string, path string, key string").repartition(3)
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert sorted(r.page_id for r in rows) == list(range(len(URLS)))
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url), r.url


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none, default="block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, none.schema)).count() == 0
