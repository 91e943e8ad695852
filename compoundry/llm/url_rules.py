"""Allow and block rules for web addresses, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import picked, table

PREFIX_HEX = 8
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def host_and_path(url) -> tuple:
    """The host (A-Z lower-cased) and the path of an address; both empty without ``://``."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judged(pages: DataFrame, id_col: str, url_col: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages`` under ``rules`` (host, path, verdict).

    A rule fits its host and every subdomain if the path begins with the rule's path. The
    longest rule text wins; at equal length the longer host, then ``block``. Every distinct
    address is expanded into its host suffixes joined with its path prefixes; these meet the
    rules on the first digits of their SHA-256, and the full digests confirm. Only path
    lengths and numbers of host labels that some rule has are expanded. Without a rule the verdict is ``default``. A null
    address, or one without ``://``, has empty host and path and meets no rule with a
    host; repeated rows and null ids come back as given; other columns are ignored.
    """
    src = picked(pages, id=id_col, url=url_col)
    known = picked(rules, host="host", path="path", verdict="verdict").where("host is not null and path is not null")
    known = known.select(
        F.concat("host", "path").alias("rule"),
        F.struct(F.length(F.concat("host", "path")), F.length("host"), (F.col("verdict") == "block"), F.concat("host", "path"), "verdict").alias("rank"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        F.length("path").alias("size"),
        F.size(F.split("host", r"\.")).alias("labels"),
    )
    host, path = host_and_path(F.col("url"))
    urls = src.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    sizes = known.agg(F.array_sort(F.collect_set("size")).alias("sizes"), F.array_sort(F.collect_set("labels")).alias("labels"))
    own_labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    suffixes = F.transform(F.filter("labels", lambda n: n <= own_labels), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.filter("sizes", lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    expressions = (
        urls.join(F.broadcast(sizes))
        .select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("url", "suffix", F.explode("prefixes").alias("prefix"))
        .select("url", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("full"))
    )
    fits = expressions.join(known, F.substring("full", 1, PREFIX_HEX) == F.substring("digest", 1, PREFIX_HEX)).where("full = digest")
    best = fits.groupBy("url").agg(F.max_by("rule", "rank").alias("rule"), F.max("rank").alias("rank"))
    found = urls.join(best, "url", "left").select("url", "host", "path", "rule", F.coalesce("rank.verdict", F.lit(default)).alias("verdict"))
    return src.join(found, src["url"].eqNullSafe(found["url"])).select("id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every page's address under ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged(table(spark, root, "pages"), "page_id", "url", rules).withColumnRenamed("id", "page_id")
