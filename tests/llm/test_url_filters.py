"""URL rules against a plain search through the rules, and block decisions over chains of links."""

import itertools

from rentscope.llm import url_filters as filters


def plain_rule(url, rules):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = rest[:min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))]
    path = rest[len(host):]
    path = path[:min((path.find(c) for c in "?#" if c in path), default=len(path))]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h + p), v == "allow", h + p) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, max(fitting)[2] if fitting else None


def test_the_longest_fitting_rule_decides(spark):
    hosts = ["example.com", "www.example.com", "EXAMPLE.com", "notexample.com", "a.b.net", "net", "net:80", "x.org", "É.net", ""]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/es/", "/es/x#y", "/fr/", "?q=1", "#/fr/", "/fr/a\nb"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.com/en/", "a://b://net/es/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    links = spark.createDataFrame([], "url string, target string")
    rules = [*filters.RULES, ("com", "/en/", "block"), ("com", "/en/", "allow")]
    found = {r.page_id: r for r in filters.judge_urls(pages, filters.rule_table(spark, rules), links).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = plain_rule(url, rules)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        if rule is None:
            assert found[i].verdict == "allow"


def test_aliases_of_blocked_pages_are_blocked(spark):
    # Made-up addresses: a chain of links that ends at a blocked one, and another that doesn't.
    chain = [f"http://a{i}.org/{i}" for i in range(9)]
    links = [*zip(chain, chain[1:]), (chain[-1], "http://bad.net/es/1"), ("http://good.com/x", chain[3]),
             ("http://free.org/1", "http://free.org/2"), (None, chain[0]), ("http://free.org/1", None), ("http://free.org/1", "")]
    urls = [*chain, chain[0], "http://good.com/x", "http://free.org/1", "http://bad.net/es/1", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = filters.judge_urls(pages, filters.rule_table(spark, filters.RULES), spark.createDataFrame(links, "url string, target string"))
    found = sorted((r.url or "", r.verdict) for r in judged.collect())
    blocked = {*chain, "http://bad.net/es/1"}
    assert found == sorted((u or "", "block" if u in blocked else "allow") for u in urls)


def test_links_stated_by_pages(spark):
    page = "https://Site.org/a/b.html?x=1"
    cases = {
        '<head><link rel="canonical" href="https://site.org/c?a=1&amp;b=2"></head>': "https://site.org/c?a=1&b=2",
        "<LINK HREF='/c' REL='canonical'>": "https://Site.org/c",
        "<link rel=canonical href=c.html>": "https://Site.org/a/c.html",
        '<link href="//other.org/" rel="canonical" />': "https://other.org/",
        '<meta http-equiv="refresh" content="0; url=http://new.org/">': "http://new.org/",
        '<link rel="stylesheet" href="/canonical.css"><meta name="refresh" content="url=/x">': None,
        '<link rel="canonical">': None, "": None, None: None,
    }
    pages = spark.createDataFrame([(page, html) for html in cases], "url string, html string")
    assert sorted(r.target for r in filters.page_links(pages).collect()) == sorted(t for t in cases.values() if t)


def test_variants_of_an_address_share_their_standard_one(spark):
    variants = ["http://www.site.org/a/", "https://site.org/a#top", "https://M.site.org/a?utm_source=feed", "https://site.org/a"]
    others = ["https://site.org/b", "https://site.org/a?id=1", "https://site.org/a?utm_source=x&id=1#y"]
    frame = spark.createDataFrame([(u,) for u in variants + others], "url string")
    found = [r[0] for r in frame.select(filters.standard_address(frame.url)).collect()]
    assert found == ["https://site.org/a"] * 4 + ["https://site.org/b"] + ["https://site.org/a?id=1"] * 2
