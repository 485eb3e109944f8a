"""URL filters: allow and block rules for hosts and paths, matched by joins alone.

A rule names a host and the beginning of a path.  Each URL is expanded into every pair of a host
suffix and a path prefix that a rule could have; pairs and rules meet in an equi-join on a short
prefix of their digests, and the full digests confirm the match.  Any number of rules works: Spark
broadcasts them while they are small and shuffles both sides by the short prefix beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_DIGITS = 8


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or a text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: F.Column, path: F.Column) -> F.Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, keys: list[str], url: str = "url", default: str = "allow") -> DataFrame:
    """One row of ``keys``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule holds for its host and all subdomains where
    the URL's path starts with the rule's.  The longest host and path together win; of equally long
    ones the longer host, and of the same rule with both verdicts ``block``.  URLs that no rule fits,
    null ones included, have a null ``rule`` and the ``default`` verdict.  Repeated pages come back as
    often as they stand in the table; other columns are left out.
    """
    rules = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).where("rule_host is not null and rule_path is not null")
    rules = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    # only path prefixes as long as some rule's path can match; paths have few distinct lengths, however many rules there are
    lengths = F.array(*[F.lit(r[0]) for r in rules.select(F.length("rule_path")).distinct().collect()]).cast("array<int>")

    host, path = url_parts(F.col(url))
    rows = pages.groupBy(*keys, url).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("host", host).withColumn("path", path)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    tried = rows.select(*keys, url, "copies", "host", "path", F.explode_outer(pairs).alias("tried")).withColumn("short", F.substring("tried", 1, SHORT_DIGITS))

    met = tried.join(rules, "short", "left")
    rule = F.concat("rule_host", "rule_path")
    best = F.when(F.col("tried") == F.col("digest"), F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), (F.col("rule_verdict") == "block").alias("blocks"), rule.alias("rule"), F.col("rule_verdict").alias("verdict")))
    judged = met.groupBy(*keys, url, "copies", "host", "path").agg(F.max(best).alias("best"))
    each = judged.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.select(*keys, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
