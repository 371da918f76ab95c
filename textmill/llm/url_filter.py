"""Allow and block lists for URLs, matched as an equi-join.

A rule names a host and the start of a path, and holds for the host's
subdomains too.  Each URL is expanded into expressions: suffixes of its host
with directories its path runs through, as long as those of some rule, so that
a path's depth doesn't add any.  Expressions meet rules on a
short prefix of their digests; the full digests and the rule's whole path then
confirm the match.  The longest rule wins.  For rules of equal length the longer
host wins, then ``block``.

Without a rule a URL is allowed.  A URL that is null or has no ``://`` has an
empty host and path.  Repeated pages stay repeated; only distinct addresses
are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns

#: Host, path and verdict of the rules that crawls are filtered with.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Hexadecimal digits of a digest that the join uses.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of their ``url``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", host).withColumn("path", path)


def _digest(host: str, directory: str):
    return F.sha2(F.concat_ws("\n", host, directory), 256)


def _shapes(rules: DataFrame) -> Column:
    """How many labels the rules' hosts have together with how many directories, each combination once."""
    labels, depth = F.size(F.split("host", r"\.")), F.size(F.split("path", "/")) - 1
    found = rules.where("host is not null and path is not null").select(labels.alias("labels"), depth.alias("depth")).distinct().collect()
    shapes = [(r["labels"], r["depth"]) for r in found] or [(1, 0)]
    return F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(d).alias("depth")) for n, d in sorted(shapes)])


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct ``(host, path)`` that has one: ``rule`` and ``verdict``."""
    keyed = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
        F.regexp_extract("path", r"(?s)^.*/", 0).alias("directory"),
    )
    keyed = keyed.select("rule_host", "rule_path", "verdict", _digest("rule_host", "directory").alias("rule_digest"))
    keyed = keyed.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    labels, depth = F.size(F.split("host", r"\.")), F.size(F.split("path", "/")) - 1
    expressions = (
        addresses.select("host", "path").distinct()
        .select("host", "path", labels.alias("host_labels"), depth.alias("path_depth"), F.inline(_shapes(rules)))
        .where("labels <= host_labels and depth <= path_depth")
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .withColumn("directory", F.expr("if(depth = 0, '', concat(substring_index(path, '/', depth), '/'))"))
        .select("host", "path", _digest("suffix", "directory").alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    confirmed = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    order = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("verdict") == "block",
        F.concat("rule_host", "rule_path").alias("rule"), "verdict",
    )
    best = expressions.join(keyed, "prefix").where(confirmed).groupBy("host", "path").agg(F.max(order).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and the ``verdict``.

    Columns of those names that ``pages`` already has are replaced.
    """
    placed = with_address(pages.drop("host", "path", "rule", "verdict"))
    found = placed.join(match_rules(placed, rules), ["host", "path"], "left")
    return found.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address under the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = read_columns(spark, data_dir, "pages", ["page_id", "url"])
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
