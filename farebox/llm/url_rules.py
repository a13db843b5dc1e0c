"""Allow and block verdicts for URLs from a list of host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import KeyFilter

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``rules(host, path, verdict)`` cover their host with all subdomains where
    the URL's path starts with theirs; the longest host wins, then the longest
    path. ``rule`` is its host and path, null with the verdict ``default`` where
    none fits.

    A URL has one candidate for each shape (labels in the host, length of the
    path) among the rules, so the candidates don't grow with the list. A
    blocked Bloom filter of the listed host-and-path strings passes possible
    hits, and an exact join removes its false positives. Rules and pages
    without an id or host are never joined; repeated rules count once, with the
    alphabetically last verdict.
    """
    listed = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_size"), F.length("path").alias("path_size"), "verdict",
        F.size(F.split("host", "[.]")).alias("labels"),
    )
    listed = listed.groupBy("rule", "host_size", "path_size", "labels").agg(F.max("verdict").alias("verdict"))
    shapes = [(r.labels, r.path_size) for r in listed.select("labels", "path_size").distinct().collect()]
    filter_ = KeyFilter(listed.select(F.xxhash64("rule").alias("key")), "key", cells=1 << 16)

    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    candidates = F.array_compact(
        F.array(
            F.lit(None).cast("string"),
            *[F.when((dots >= labels - 1) & (F.length("path") >= size), F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size))) for labels, size in shapes],
        )
    )
    possible = parsed.where("host <> ''").select("page_id", F.explode(candidates).alias("rule")).withColumn("key", F.xxhash64("rule"))
    hits = possible.where(filter_.test("key")).join(listed, "rule")
    best = hits.groupBy("page_id").agg(F.max(F.struct("host_size", "path_size", "rule", "verdict")).alias("best"))
    return parsed.join(best, "page_id", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
