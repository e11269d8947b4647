"""Allow and block lists for URLs, matched by hashed host and path expressions.

Every distinct URL is expanded into all suffixes of its host, cut at dots, and the beginnings of
its path that are as long as some rule's path. Expressions and rules meet in an equi-join on a
short hash prefix; the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
ALLOW, BLOCK = "allow", "block"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From after the first '://' up to '/', '?', '#' or the end, A-Z lower-cased; empty without '://'."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From after the host up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Give every row of `pages(page_id, url)` the verdict of the longest rule that fits.

    `rules(host, path, verdict)` fit their host and its subdomains where the URL's path starts
    with the rule's path. Of rules of equal length the longer host wins, then a block. URLs that
    no rule fits, malformed and null ones among them, get `default`. Returns one row per input row:
    page_id, host, path, rule (host and path of the rule, or null) and verdict.
    """
    rules = rules.select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict").where("rule_host <> ''")
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path").cast("binary"), 256))
    lengths = [row[0] for row in rules.select(F.length("rule_path")).distinct().collect()]  # no more than the longest path has characters
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        judged.select("host", "path").where("host <> ''").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), fitting.alias("fitting"))
        .select("host", "path", "suffix", F.explode("fitting").alias("length"))
        .withColumn("digest", F.sha2(F.concat("suffix", F.lit("\n"), F.expr("left(path, length)")).cast("binary"), 256))
    )
    prefix = F.substring("digest", 1, PREFIX_DIGITS).alias("prefix")
    listed = rules.select(prefix, F.col("digest").alias("full"), "rule_host", "rule_path", "verdict")
    hits = expressions.select("host", "path", "digest", prefix).join(listed, "prefix").where("digest = full")
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == BLOCK, rule.alias("rule"), "verdict")
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
