"""Entity extraction and counting: retweet sources, mentions, hashtags, links, pictures.

Extraction is one projection of ``regexp_extract_all`` arrays per document;
counting explodes them once and aggregates with a map-side partial count, so
a hot entity costs one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import patterns as P
from textmill.functions import text as T

KINDS = ["retweet", "mention", "hashtag", "link", "picture"]


def _all(col, pattern):
    return F.regexp_extract_all(col, F.lit(pattern), 1)


def entity_arrays(corpus: DataFrame, text: str = "text", extra: list[str] | None = None) -> DataFrame:
    """Per document, the matched entities of each kind as arrays, in text order.

    Mentions and hashtags are matched on link-free text so URL fragments do
    not count; links and pictures on the raw text.  Only the first retweeted
    handle counts.  Null text gives null arrays.  ``extra`` columns pass through.
    """
    extra = extra or []
    raw = F.col(text)
    unlinked = T.strip_links(raw)
    first_rt = F.regexp_extract(raw, P.RETWEET, 1)
    return corpus.select(
        "doc_id", *extra,
        F.when(first_rt != "", F.array(first_rt))
        .when(raw.isNotNull(), F.array().cast("array<string>")).alias("retweet"),
        _all(unlinked, P.MENTION).alias("mention"),
        _all(unlinked, P.HASHTAG).alias("hashtag"),
        F.concat(_all(raw, P.WEB_LINK), _all(raw, P.SHORT_LINK)).alias("link"),
        _all(raw, P.PICTURE).alias("picture"),
    )


def extract_kind(corpus: DataFrame, kind: str, text: str = "text") -> DataFrame:
    """``(doc_id, ordinal, entity)``: one row per match of ``kind``, numbered from 1."""
    arrays = entity_arrays(corpus, text).select("doc_id", kind)
    return arrays.select("doc_id", F.posexplode(kind).alias("pos", "entity")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "entity"
    )


def extract_retweets(corpus: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, entity)``: the first retweeted handle of each document that has one."""
    first = F.regexp_extract(F.col(text), P.RETWEET, 1)
    return corpus.select("doc_id", first.alias("entity")).where(F.col("entity") != "")


def tagged_entities(corpus: DataFrame, text: str = "text", extra: list[str] | None = None,
                    kinds: list[str] | None = None) -> DataFrame:
    """``(doc_id, *extra, kind, entity)``: every entity occurrence of the given kinds."""
    extra = extra or []
    kinds = kinds or KINDS
    arrays = entity_arrays(corpus, text, extra)
    empty = F.array().cast("array<string>")
    def tag(kind):
        return F.transform(F.coalesce(F.col(kind), empty),
                           lambda e: F.struct(F.lit(kind).alias("kind"), e.alias("entity")))

    tagged = F.concat(*[tag(k) for k in kinds])
    return arrays.select("doc_id", *extra, F.explode(tagged).alias("e")).select(
        "doc_id", *extra, "e.kind", "e.entity")


def entity_frequencies(corpus: DataFrame, text: str = "text") -> DataFrame:
    """``(kind, entity, frequency)``: occurrences, not documents, per entity."""
    return tagged_entities(corpus, text).groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("frequency"))


def kind_totals(frequencies: DataFrame) -> DataFrame:
    """``(kind, total)`` for all five kinds; 0 where a kind has no entity."""
    spark = frequencies.sparkSession
    kinds = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    sums = frequencies.groupBy("kind").agg(F.sum("frequency").alias("total"))
    return kinds.join(F.broadcast(sums), "kind", "left").select(
        "kind", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")
    )


def top_per_group(df: DataFrame, group: list[str], order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``, numbered 1..n.

    ``row_number() <= n`` is planned as a partial per-partition group limit
    before the shuffle, so a group with many rows never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_entities(frequencies: DataFrame, n: int = 20) -> DataFrame:
    """``(kind, rank, entity, frequency)``: frequency descending, then entity ascending."""
    top = top_per_group(frequencies, ["kind"], [F.desc("frequency"), F.asc("entity")], n)
    return top.select("kind", F.col("rank").cast("int"), "entity", "frequency")
