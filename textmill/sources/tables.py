"""Reading the corpus and lexicon tables.

Every table is one Parquet dataset under a folder; jobs take that folder.
Lexicons are small, fixed-size reference tables: they are checked against a
size bound before they are broadcast or turned into literals, so a wrong
argument fails loudly instead of shipping a huge table to every task.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Upper bound on rows of a lexicon that may be broadcast or inlined.
LEXICON_ROW_LIMIT = 200_000

POST_COLUMNS = [
    "tweet_id", "author_id", "link", "content", "posted_at", "retweets",
    "favorites", "mentions", "hashtags", "geo", "collected_at",
]

# The posts table as the scraper lands it (streaming sources need it up front).
POSTS_SCHEMA = StructType([
    StructField("tweet_id", LongType()),
    StructField("author_id", LongType()),
    StructField("link", StringType()),
    StructField("content", StringType()),
    StructField("posted_at", TimestampType()),
    StructField("retweets", LongType()),
    StructField("favorites", LongType()),
    StructField("mentions", StringType()),
    StructField("hashtags", StringType()),
    StructField("geo", StringType()),
    StructField("collected_at", TimestampType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


LEXICONS = ("stop_terms", "contraction_forms", "char_folds", "term_lemmas", "term_tags")


_FILE = re.compile(r"path=([^;]*); isDirectory=(true|false); length=(\d+);.*?modification_time=(\d+)")


def _files(spark: SparkSession, path: str) -> list[tuple]:
    """Path, size and time of every file under a path, asked of the file system folder by folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    found = []
    # One text for the whole folder: asking each of its files would take a call per file.
    for name, is_folder, size, changed in _FILE.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(listed)):
        found += _files(spark, name) if is_folder == "true" else [(name, size, changed)]
    return found


def snapshot(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("posts", *LEXICONS)) -> tuple:
    """What identifies the present files of some tables: results derived from them
    can be kept under it, and are not found any more once a file is added or replaced."""
    return tuple(hash(tuple(sorted(_files(spark, os.path.join(data_dir, f"{name}.parquet"))))) for name in names)


def latest_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``tweet_id``: the observation with the latest ``collected_at``.

    Rows equal in ``(tweet_id, collected_at)`` are copies, so the pick is
    deterministic.  ``max_by`` aggregates partially on the map side, so the
    shuffle moves at most one row per post and partition; the result is
    hash-partitioned by ``tweet_id``, which later per-document steps reuse.
    Only ``columns`` (plus the key) are carried, so the scan stays pruned.
    """
    wanted = [c for c in (columns or [c for c in posts.columns]) if c not in ("tweet_id",)]
    payload = [c for c in wanted if c != "collected_at"]
    agg = [F.max("collected_at").alias("collected_at")] if "collected_at" in wanted else []
    if payload:
        agg.append(F.max_by(F.struct(*payload), "collected_at").alias("_row"))
    else:
        agg.append(F.max("collected_at").alias("_latest"))
    out = posts.groupBy("tweet_id").agg(*agg)
    sel = ["tweet_id"] + [F.col(f"_row.{c}").alias(c) if c != "collected_at" else F.col(c) for c in wanted]
    return out.select(*sel)


def corpus(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The deduplicated post corpus with ``doc_id`` (= ``tweet_id``) and ``text``.

    ``columns`` are extra posts columns to carry along.
    """
    extra = [c for c in (columns or []) if c not in ("tweet_id", "content")]
    posts = read_table(spark, data_dir, "posts")
    df = latest_posts(posts, ["content"] + extra)
    return df.select(F.col("tweet_id").alias("doc_id"), F.col("content").alias("text"), *extra)


def _checked(df: DataFrame, what: str) -> DataFrame:
    n = df.count()
    if n > LEXICON_ROW_LIMIT:
        raise ValueError(f"{what} has {n} rows, above the lexicon limit {LEXICON_ROW_LIMIT}")
    return df


def stop_terms(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    """The terms of one stop list, as a sorted Python list (a bounded lexicon)."""
    df = read_table(spark, data_dir, "stop_terms").where(F.col("list_name") == list_name)
    rows = _checked(df.select("term").distinct(), f"stop list {list_name}").collect()
    return sorted(r.term for r in rows if r.term is not None)


def lexicon_pairs(spark: SparkSession, data_dir: str, name: str, key: str, value: str) -> dict[str, str]:
    """A key-to-value lexicon as a dict; a repeated key keeps its smallest value."""
    df = read_table(spark, data_dir, name).where(F.col(key).isNotNull() & F.col(value).isNotNull())
    df = df.groupBy(key).agg(F.min(value).alias(value))
    return {r[0]: r[1] for r in _checked(df, name).collect()}


def lexicon_frame(spark: SparkSession, data_dir: str, name: str, key: str, value: str) -> DataFrame:
    """A key-to-value lexicon as a broadcast-ready DataFrame with unique keys."""
    df = read_table(spark, data_dir, name).where(F.col(key).isNotNull() & F.col(value).isNotNull())
    df = df.groupBy(key).agg(F.min(value).alias(value))
    return F.broadcast(_checked(df, name))
