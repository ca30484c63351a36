"""URL filters: allow and block rules, whose block decisions also hold for a page's other addresses.

Addresses are linked where one redirects to the other or names it as the
page's canonical address.  All addresses that such links connect, over any
number of steps, are taken for one page.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.components import connected_components
from rentscope.llm.corpus import read_table, written

ALLOW, BLOCK = "allow", "block"
# Host, path and decision.
RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
         ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host as written, port included, with A-Z lowered; empty for null and for text without '://'."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path as written; empty for null and for text without '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as host, path and decision."""
    rows = [F.struct(*[F.lit(value).alias(name) for value, name in zip(rule, ("host", "path", "verdict"))]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule of every url that has one: its ``key``, ``rule`` (host and path) and ``decision``.

    ``urls`` has key, host and path.  A rule fits its host and all subdomains if the path starts with its path.  The
    longest wins; of rules equally long, one that allows.  Every url looks up its host's endings and, for each length
    that rules' paths have, the start of its path, so rules can be a large table too.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths]).cast("array<string>"))
    asked = (urls.select("key", "path", F.explode(endings).alias("rule_host"))
             .select("key", "rule_host", F.explode(starts).alias("rule_path")))
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("decision"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.col("decision") == ALLOW, rule.alias("rule"), "decision"))
    return (asked.join(known, ["rule_host", "rule_path"]).groupBy("key").agg(best.alias("best"))
            .select("key", "best.rule", "best.decision"))


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of the canonical links and redirects (by refresh) that the pages' ``html`` states."""
    tag = F.explode(F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), 0)).alias("tag")
    canonical = F.when(F.col("tag").rlike(r"""(?is)\brel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract("tag", r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", 0))
    refresh = F.when(F.col("tag").rlike(r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b"""),
                     F.regexp_extract("tag", r"""(?is)\burl\s*=\s*["']?[^"'>\s]+""", 0))
    stated = F.regexp_replace(F.coalesce(canonical, refresh), r"""(?is)^\w+\s*=\s*["']?\s*|\s*["']$""", "")
    return (pages.filter(F.col("html").rlike(r"(?i)canonical|refresh")).select("url", tag)
            .select("url", F.replace(stated, F.lit("&amp;"), F.lit("&")).alias("stated")).filter("stated != ''")
            .select("url", _absolute(F.col("stated"), F.col("url")).alias("target")))


def _absolute(address: Column, page: Column) -> Column:
    """An address found on a page, with the parts that it leaves out."""
    origin = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(page), r"[^/]*$", "")
    return (F.when(address.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), address)
            .when(address.startswith("//"), F.concat(F.substring_index(page, "//", 1), address))
            .when(address.startswith("/"), F.concat(origin, address))
            .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), address)))


def standard_address(url: Column) -> Column:
    """The address that sites commonly redirect variants to, and name as canonical.

    Without fragment, campaign parameters (utm_...), 'www.' or 'm.', and slash at the end, and with the scheme https.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.concat(F.lit("https://"), F.regexp_replace(host_of(url), r"^(www|m)\.", ""), F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to the pages; columns of these names are replaced.

    An address's own rule decides, so what a rule allows stays allowed.  One without a rule is blocked if a rule blocks
    any address that ``links`` (url, target) connect it to, and else allowed.  Null and empty urls have no links and
    no rule.  Repeated urls are judged alike.
    """
    key = lambda url: F.unhex(F.md5(url))
    links = written(links.filter("url != '' AND target != '' AND url != target").distinct(), "url-links")
    urls = (pages.select("url").union(links.select("target")).filter("url != ''").distinct()
            .select(key("url").alias("key"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    roots = connected_components(links.select(key("url").alias("a"), key("target").alias("b")))
    ruled = written(urls.join(fitting_rules(urls, rules), "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
                    .select("key", "rule", "decision", F.coalesce("root", "key").alias("root")), "url-rules")
    blocked = ruled.filter(F.col("decision") == BLOCK).select("root").distinct().withColumn("alias_blocked", F.lit(True))
    judged = ruled.join(blocked, "root", "left").select(
        "key", "rule", F.coalesce("decision", F.when(F.col("alias_blocked"), BLOCK)).alias("verdict"))
    return (pages.drop("host", "path", "rule", "verdict").withColumn("key", key("url")).join(judged, "key", "left").drop("key")
            .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")),
                          "verdict": F.coalesce("verdict", F.lit(ALLOW))}))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url, with the links that the pages state and those to their standard addresses."""
    pages = read_table(spark, folder, "pages")
    links = page_links(pages).union(pages.select("url", standard_address(F.col("url"))))
    return judge_urls(pages.select("page_id", "url"), rule_table(spark, RULES), links).select(
        "page_id", "host", "path", "rule", "verdict")
