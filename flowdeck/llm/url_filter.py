"""URL filters whose blocks reach every address of the same page.

A rule names a host and a path prefix, and allows or blocks. It fits its
host and all subdomains. The longest fitting rule decides; of rules of equal
length, one that allows comes first.

Pages that no rule fits can still be aliases of blocked ones. Two addresses
name the same page when one redirects to the other or declares it as its
canonical link. Connected components over those links form the classes of
aliases. Addresses that differ in anything but the fragment stay apart. A class with a blocked address
blocks all its addresses that no rule fits, unless a rule explicitly allows
one of the class. The targets of redirects and canonical links count as
addresses of the class even if they are no pages of the table. Rules always
stand for the addresses that they fit.

Defined results: a null url, or one without ``://``, has an empty host and
path, fits no rule and has no aliases, so it is allowed. Repeated rows get
the same verdict. Very long pages are searched whole for their links. An empty
table gives an empty result. Other columns are kept, whatever their names; those
called like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.text import set_aside
from flowdeck.operators.graph import component_roots
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the rule that decides for ``host`` and ``path``; null if none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow", r.host)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) \
            & F.col("path").startswith(rule.path)
        found = F.coalesce(found, F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                                        F.lit(rule.verdict).alias("verdict"))))
    return found


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments resolved."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array().cast("array<string>"), lambda before, part: (
        F.when(part == ".", before).when(part == "..", F.slice(before, F.lit(1), F.greatest(F.size(before) - 1, F.lit(0))))
        .otherwise(F.concat(before, F.array(part)))))
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def address_key(url: Column) -> Column:
    """The address without its fragment, with scheme and host in lower case; null without a host."""
    scheme = F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    path = without_dots(path_of(url))
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(scheme, F.lit("://"), host_of(url), F.when(path == "", "/").otherwise(path), query))


def resolved(target: Column, base: Column) -> Column:
    """The full address that ``target`` names on a page at ``base``."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(base), r"(?s)^(.*/)", 1)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike("^(?:[?#]|$)"), F.concat(site, path_of(base), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def linked_addresses(pages: DataFrame) -> DataFrame:
    """``node, to, host, path``: each page's key, and key, host and path of what it redirects to or declares canonical."""
    tags = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?is)<(?:link|meta|base)\b[^>]*>"), F.lit(0))
    bases = F.filter(tags, lambda tag: tag.rlike(r"(?is)^<base\b.*\bhref\s*="))
    canonical = F.filter(tags, lambda tag: tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    refresh = F.filter(tags, lambda tag: tag.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    targets = F.concat(
        F.transform(canonical, lambda tag: F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refresh, lambda tag: F.regexp_extract(tag, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    base = F.regexp_extract(F.coalesce(F.get(bases, F.lit(0)), F.lit("")), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = (pages.where("url IS NOT NULL").select("url", base.alias("_base"), F.explode_outer(targets).alias("_to"))
             .where("_to <> ''").withColumn("_base", resolved(F.col("_base"), F.col("url")))
             .withColumn("_to", resolved(F.col("_to"), F.col("_base"))))
    return found.select(address_key(F.col("url")).alias("node"), address_key(F.col("_to")).alias("to"),
                        host_of(F.col("_to")).alias("host"), without_dots(path_of(F.col("_to"))).alias("path")) \
        .where("node IS NOT NULL AND to IS NOT NULL")


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; ``rules`` is a list small enough for one expression."""
    pages, own = set_aside(pages.drop("host", "path", "rule", "verdict"), "url", "html")
    judged = (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "_key": address_key(F.col("url"))})
              .withColumn("_fit", fitting_rule(rules)))
    links = stage(linked_addresses(pages), "alias_links")
    roots = stage(component_roots(links.select("node", "to")), "alias_roots")
    targets = links.select(F.col("to").alias("_key"), fitting_rule(rules).alias("_fit"))
    decided = (judged.select("_key", "_fit").unionByName(targets)
               .where("_fit IS NOT NULL AND _key IS NOT NULL").groupBy("_key")
               .agg(F.bool_or(F.col("_fit.verdict") == "block").alias("_blocked"),
                    F.bool_or(F.col("_fit.verdict") == "allow").alias("_allowed")))
    classes = (decided.join(roots, decided["_key"] == roots["node"], "left")
               .groupBy(F.coalesce("root", "_key").alias("_class"))
               .agg((F.bool_or("_blocked") & ~F.bool_or("_allowed")).alias("_blocked")).where("_blocked"))
    classes = stage(classes, "blocked_classes")
    labelled = judged.join(roots, judged["_key"] == roots["node"], "left").withColumn("_class", F.coalesce("root", "_key"))
    blocked = F.when(F.col("_blocked"), F.lit("block")).otherwise("allow")
    return labelled.join(classes, "_class", "left").select(
        *own, "host", "path", F.col("_fit.rule").alias("rule"), F.coalesce("_fit.verdict", blocked).alias("verdict"))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page of ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
