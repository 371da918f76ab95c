"""How posts are received: profiles of their authors and the history of their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def author_activity(posts: DataFrame) -> DataFrame:
    """``(author_id, posts, retweet_share, median_retweets, median_favorites)``.

    ``posts`` has ``author_id``, ``is_retweet``, ``retweets`` and ``favorites``.
    Equal values are counted before the shuffle, and the medians are read off
    running totals of these counts, so an author with very many posts brings no
    more rows than they have different counts.  Null counts are left out of the
    medians; an author without any has null.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("retweets", "favorites")])
    counted = (
        posts.select("author_id", F.col("is_retweet").cast("long").alias("is_retweet"), F.explode(values).alias("v"))
        .groupBy("author_id", "v.measure", "v.value")
        .agg(F.count("*").alias("n"), F.sum("is_retweet").alias("n_retweets"))
    )
    group = Window.partitionBy("author_id", "measure")
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    total, reached = F.sum(known).over(group), F.sum(known).over(group.orderBy("value"))
    counted = counted.select("*", total.alias("total"), reached.alias("reached"))

    def holds(position: str):
        return F.expr(f"cast(value is not null and reached >= {position} and reached - n < {position} as int)")

    middles = holds("(total + 1) div 2") + holds("total div 2 + 1")
    half = F.when(middles > 0, F.col("value") * middles / 2)
    first = F.col("measure") == "retweets"
    return counted.withColumn("half", half).groupBy("author_id").agg(
        F.sum(F.when(first, F.col("n"))).alias("posts"),
        (F.sum(F.when(first, F.col("n_retweets"))) / F.sum(F.when(first, F.col("n")))).alias("retweet_share"),
        F.sum(F.when(first, F.col("half"))).alias("median_retweets"),
        F.sum(F.when(~first, F.col("half"))).alias("median_favorites"),
    )


def engagement_history(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Every observation of every post in order of time, with what its counts gained.

    ``posts`` rows are observed at ``collected_at``, export ``records`` at
    ``exported_at``.  Of several at the same time the posts row counts, then the
    record of the highest file and number.  A gain is the difference to the
    latest earlier count that is known.
    """
    counts = ["retweets", "favorites"]
    seen = posts.select("tweet_id", F.col("collected_at").alias("observed_at"), F.lit("posts").alias("source"), *counts).unionByName(
        records.select("tweet_id", F.col("exported_at").alias("observed_at"), F.lit("export").alias("source"), *counts, "export_id", "record_no"),
        allowMissingColumns=True)
    first = F.struct(F.col("source") == "posts", "export_id", "record_no")
    seen = seen.groupBy("tweet_id", "observed_at").agg(F.max_by(F.struct("source", *counts), first).alias("row"))
    in_time = Window.partitionBy("tweet_id").orderBy("observed_at")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    return seen.select("tweet_id", "observed_at", "row.*").select(
        "tweet_id", F.row_number().over(in_time).alias("observation"), "observed_at", "source", *counts,
        *[(F.col(c) - F.last(c, ignorenulls=True).over(earlier)).alias(f"{c}_gain") for c in counts])
