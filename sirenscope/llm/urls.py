"""URL filtering: hashed host-suffix and path-prefix expressions joined with a rule table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of a digest that the join compares; the full digest is confirmed afterwards.
PREFIX_DIGITS = 8
# Rules for crawled pages.
PAGE_RULES = """
SELECT * FROM VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def folder(path: Column) -> Column:
    """The path up to and including its last ``/``; empty if it has none."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def filter_urls(urls: DataFrame, rules: DataFrame, key: str, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest
    ``host + path`` wins; of two equal rules, the one whose verdict sorts
    first. Where none fits, ``rule`` is null and ``verdict`` is ``default``.

    A URL is expanded into each suffix of its host with each folder of its
    path, as deep as rules go. The expressions meet the rules on a short hash
    prefix; then the full digest and the path's beginning are confirmed.
    Returns ``key``, host, path, rule and verdict, one row per row of ``urls``;
    null URLs have an empty host and path. Rules with a null host,
    path or verdict are ignored, and other columns do not matter.
    """
    rules = rules.select("host", "path", "verdict").dropna().select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    rules = rules.withColumn("digest", _digest(F.col("rule_host"), folder(F.col("rule_path"))))
    depth = rules.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("host_depth"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(0)).alias("path_depth"),
    ).first()

    parts = urls.select(F.col(key).alias("url_key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, depth.host_depth)))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(folders) - 1, F.lit(depth.path_depth))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(folders, F.lit(1), n), "/"), F.lit("/"))),
    )
    expressions = parts.select("host", "path").distinct().withColumn("url_host", F.explode(hosts)).withColumn("url_folder", F.explode(paths))
    expressions = expressions.withColumn("url_digest", _digest(F.col("url_host"), F.col("url_folder")))
    fits = (
        (F.substring("url_digest", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS))
        & (F.col("url_digest") == F.col("digest"))
        & F.col("path").startswith(F.col("rule_path"))
    )
    found = expressions.join(rules, fits, "left")
    rule = F.concat("rule_host", "rule_path")
    best = F.min(F.when(rule.isNotNull(), F.struct((-F.length(rule)).alias("order"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))))
    judged = found.groupBy("host", "path").agg(best.alias("best"))
    # Host and path are never null, so every row finds its verdict.
    return parts.join(judged, ["host", "path"]).select(
        F.col("url_key").alias(key), "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(table(spark, data_dir, "pages"), spark.sql(PAGE_RULES), key="page_id")
