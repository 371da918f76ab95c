"""Who writes, who is heard and who copies: author profiles, influence, copy campaigns and the growth of posts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import patterns as P
from textmill.operators import cleaning as C
from textmill.operators import engagement, network
from textmill.operators import entities as E
from textmill.operators import vectors as V
from textmill.operators.near_duplicates import near_duplicate_groups
from textmill.plans.entity_jobs import RETWEETS_SQL
from textmill.session import run_dir, stored
from textmill.sources import exports as X
from textmill.sources import tables


def author_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, share of retweets and median engagement of every author who posted."""
    posts = tables.corpus(spark, data_dir, ["author_id", "retweets", "favorites"])
    is_retweet = F.coalesce(F.regexp_extract("text", P.RETWEET, 1) != "", F.lit(False))
    profile = engagement.author_activity(posts.withColumn("is_retweet", is_retweet))
    accounts = tables.read_table(spark, data_dir, "accounts").select("author_id", "handle")
    return profile.join(accounts, "author_id", "left").select(
        "author_id", "handle", "posts", "retweet_share", "median_retweets", "median_favorites")


def account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, target, weight)``: how often each account retweets or mentions another one.

    Handles that several accounts share mean the one with the smallest id.
    """
    named = E.tagged_entities(tables.corpus(spark, data_dir, ["author_id"]), extra=["author_id"], kinds=["retweet", "mention"])
    handle = F.regexp_replace("entity", f"^@{P.WS}*", "")
    counted = named.groupBy("author_id", handle.alias("handle")).agg(F.count("*").alias("weight"))
    accounts = tables.read_table(spark, data_dir, "accounts")
    owners = accounts.groupBy("handle").agg(F.min("author_id").alias("target"))
    return (
        counted.join(owners, "handle").where("author_id <> target")
        .join(accounts.select("author_id"), "author_id", "left_semi")
        .select(F.col("author_id").alias("source"), "target", "weight")
    )


def account_influence_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every account's received links and its influence in the network of retweets and mentions.

    Writes the links with their counts to ``output_dir``.
    """
    out = os.path.join(output_dir or run_dir(spark, "account_influence"), "links")
    account_links(spark, data_dir).write.mode("overwrite").parquet(out)
    links = spark.read.parquet(out)
    accounts = tables.read_table(spark, data_dir, "accounts").select("author_id", "handle")
    received = links.groupBy(F.col("target").alias("author_id")).agg(F.sum("weight").alias("received"))
    scores = network.influence(accounts.select(F.col("author_id").alias("account")), links)
    return (
        accounts.join(received, "author_id", "left").join(scores.withColumnRenamed("account", "author_id"), "author_id")
        .select("author_id", "handle", F.coalesce("received", F.lit(0)).alias("received"), "influence")
    )


def near_duplicate_posts(spark: SparkSession, data_dir: str, similarity: float = 0.8) -> DataFrame:
    """Copy campaigns: posts whose cleaned texts have nearly the same words, with their group's size and authors.

    Posts found by keyword search count too, unless the posts table has them.
    """
    posts = tables.corpus(spark, data_dir, ["author_id"])
    found = tables.read_table(spark, data_dir, "keyword_posts").select(F.col("post_id").alias("doc_id"), F.col("content").alias("text"), "author_id")
    known = tables.read_table(spark, data_dir, "posts").select(F.col("tweet_id").alias("doc_id"))
    lex = C.Lexicons.load(spark, data_dir)
    clean = C.clean_for_kmeans(F.col("text"), spark, lex)
    docs = posts.unionByName(found.join(known, "doc_id", "left_anti")).select("doc_id", "author_id", clean.alias("clean_text"))
    tokens = V.tfidf_tokens(F.col("clean_text"), lex.stop_extended)
    grouped = stored(near_duplicate_groups(docs.select("doc_id", "author_id", tokens.alias("tokens")), similarity), "near-duplicates")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"), F.count_distinct("author_id").alias("authors"))
    return grouped.join(sizes.where("group_size > 1"), "group_id").select("doc_id", "group_id", "group_size", "authors")


def engagement_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet and like counts of every post at each time it was observed, with the growth in between."""
    records = X.validated(tables.read_table(spark, data_dir, "post_exports"), ["exported_at"]).where("outcome = 'valid'")
    return engagement.engagement_history(tables.read_table(spark, data_dir, "posts"), records)


# What the author profile returns, in DuckDB's dialect over views of the tables.
AUTHOR_ACTIVITY_SQL = f"""
WITH latest AS (
  SELECT tweet_id, author_id, retweets, favorites FROM posts
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1
), retweeting AS ({RETWEETS_SQL}
), profile AS (
  SELECT author_id, count(*) AS posts, count(doc_id) / count(*) AS retweet_share,
         median(retweets) AS median_retweets, median(favorites) AS median_favorites
  FROM latest LEFT JOIN retweeting ON doc_id = tweet_id GROUP BY author_id
)
SELECT author_id, handle, posts, retweet_share, median_retweets, median_favorites
FROM profile LEFT JOIN accounts USING (author_id)"""
