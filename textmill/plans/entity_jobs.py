"""Entity jobs: extraction per document, frequency reports, per-month and per-author rankings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import patterns as P
from textmill.functions.times import utc_month
from textmill.operators import entities as E
from textmill.session import run_dir
from textmill.sources import tables


def extract_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first retweeted handle of each post that has one."""
    return E.extract_retweets(tables.corpus(spark, data_dir))


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-retweet handle of each post, matched after links are removed."""
    return E.extract_kind(tables.corpus(spark, data_dir), "mention")


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of each post, matched after links are removed."""
    return E.extract_kind(tables.corpus(spark, data_dir), "hashtag")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web links, then short links, of each post's raw text."""
    return E.extract_kind(tables.corpus(spark, data_dir), "link")


def extract_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picture links of each post's raw text."""
    return E.extract_kind(tables.corpus(spark, data_dir), "picture")


def entity_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count every entity occurrence and publish the full table, kind totals and
    the top 20 per kind.

    Writes ``frequencies``, ``totals`` and ``top`` under ``output_dir`` (a new
    folder under the shared work folder by default).  The full table is written
    once and the two reports read it back, so the corpus is scanned once.
    Returns ``(kind, rank, entity, frequency, kind_total)``.
    """
    out = output_dir or run_dir(spark, "entity_report")
    freq = E.entity_frequencies(tables.corpus(spark, data_dir))
    freq.write.mode("overwrite").parquet(os.path.join(out, "frequencies"))
    freq = spark.read.parquet(os.path.join(out, "frequencies"))
    totals = E.kind_totals(freq)
    totals.write.mode("overwrite").parquet(os.path.join(out, "totals"))
    top = E.top_entities(freq, 20).join(
        F.broadcast(spark.read.parquet(os.path.join(out, "totals"))).withColumnRenamed("total", "kind_total"),
        "kind")
    top = top.select("kind", "rank", "entity", "frequency", "kind_total")
    top.write.mode("overwrite").parquet(os.path.join(out, "top"))
    return spark.read.parquet(os.path.join(out, "top"))


def entity_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(kind, entity, frequency)`` over the whole corpus."""
    return E.entity_frequencies(tables.corpus(spark, data_dir))


def entity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every retweet source, mention, hashtag, link and picture."""
    return entity_frequency_table(spark, data_dir)


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences per entity kind, 0 for a kind without entities."""
    return E.kind_totals(entity_frequency_table(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent entities of each kind, ties by entity."""
    return E.top_entities(entity_frequency_table(spark, data_dir), n)


def monthly_top_hashtags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags of each UTC posting month."""
    docs = tables.corpus(spark, data_dir, ["posted_at"]).where(F.col("posted_at").isNotNull())
    docs = docs.withColumn("month", utc_month(F.col("posted_at")))
    tags = E.tagged_entities(docs, extra=["month"], kinds=["hashtag"])
    freq = tags.groupBy("month", F.col("entity").alias("hashtag")).agg(F.count(F.lit(1)).alias("frequency"))
    top = E.top_per_group(freq, ["month"], [F.desc("frequency"), F.asc("hashtag")], n)
    return top.select("month", F.col("rank").cast("int"), "hashtag", "frequency")


def author_top_entities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every author, the ``n`` handles they mention and hashtags they use most.

    Counting is by ``(author_id, kind, entity)`` with map-side partial counts,
    so a prolific author is spread over many tasks until the last, small step.
    """
    docs = tables.corpus(spark, data_dir, ["author_id"])
    ents = E.tagged_entities(docs, extra=["author_id"], kinds=["mention", "hashtag"])
    freq = ents.groupBy("author_id", "kind", "entity").agg(F.count(F.lit(1)).alias("frequency"))
    top = E.top_per_group(freq, ["author_id", "kind"], [F.desc("frequency"), F.asc("entity")], n)
    # author_id is the key of accounts: one handle per author, no regrouping needed.
    accounts = tables.read_table(spark, data_dir, "accounts").select("author_id", "handle")
    return top.join(accounts, "author_id", "left").select(
        "author_id", "handle", "kind", F.col("rank").cast("int"), "entity", "frequency")


def _stored_set(col: str):
    items = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda s: F.regexp_replace(s, f"^{P.WS}+|{P.WS}+$", ""))
    return F.array_distinct(F.filter(items, lambda s: s != ""))


def _bare(arr):
    # Drop the optional white space between '@' or '#' and the name.
    return F.transform(F.coalesce(arr, F.array().cast("array<string>")),
                       lambda e: F.regexp_replace(e, f"^([@#]){P.WS}", "$1"))


def scraped_entity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scraper's mention and hashtag lists with what each text holds.

    One row per kind: documents, equal sets, stored list missing while the text
    has entities, and other disagreements.
    """
    docs = tables.corpus(spark, data_dir, ["mentions", "hashtags"])
    arr = E.entity_arrays(docs, extra=["mentions", "hashtags"])
    found_m = F.array_distinct(F.concat(_bare(F.col("retweet")), _bare(F.col("mention"))))
    found_h = F.array_distinct(_bare(F.col("hashtag")))
    per_doc = arr.select(
        F.col("mentions").isNull().alias("m_null"), _stored_set("mentions").alias("m_stored"), found_m.alias("m_found"),
        F.col("hashtags").isNull().alias("h_null"), _stored_set("hashtags").alias("h_stored"), found_h.alias("h_found"),
    )

    def outcome(null_col, stored, found):
        same = F.array_sort(F.col(stored)) == F.array_sort(F.col(found))
        return (F.when(same, "equal")
                .when(F.col(null_col) & (F.size(found) > 0), "missing_stored")
                .otherwise("other"))

    rows = per_doc.select(
        F.explode(F.array(
            F.struct(F.lit("mention").alias("kind"), outcome("m_null", "m_stored", "m_found").alias("outcome")),
            F.struct(F.lit("hashtag").alias("kind"), outcome("h_null", "h_stored", "h_found").alias("outcome")),
        )).alias("r")).select("r.*")
    return rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("outcome") == "equal").alias("equal"),
        F.count_if(F.col("outcome") == "missing_stored").alias("missing_stored"),
        F.count_if(F.col("outcome") == "other").alias("other"),
    )



def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities and exact occurrences per kind, in one pass."""
    from textmill.operators import sketches
    return sketches.approx_distinct(E.tagged_entities(tables.corpus(spark, data_dir)))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags above 1% of all hashtag occurrences, with bounded-error counts."""
    from textmill.operators import sketches
    tags = E.tagged_entities(tables.corpus(spark, data_dir), kinds=["hashtag"]).select(F.col("entity").alias("item"))
    return sketches.heavy_hitters(tags).select(F.col("item").alias("hashtag"), "estimate")


# Reference SQL (DuckDB dialect; each table registered as a view under its
# name) stating what the entity queries return.  The regular expressions are
# written for RE2, which has no look-behind: the '@' of every 'RT' + white
# space + '@' is swapped for U+E000 before mentions are matched, so such a
# handle cannot start a mention.
_SQL_WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_SQL_WS = f"[{_SQL_WS_CHARS}]"
_SQL_NOT_WS = f"[^{_SQL_WS_CHARS}]"
_SQL_NAME = "[A-Za-z][A-Za-z0-9_-]+"
_SQL_WEB = f"(https?://{_SQL_NOT_WS}+|www\\.{_SQL_NOT_WS}+)"
_SQL_SHORT = f"(bit[^\\n]ly/{_SQL_NOT_WS}+)"
_SQL_PICTURE = "(pic[^\\n]twitter[^\\n]com/[a-zA-Z0-9]+)"
_SQL_UNLINKED = (f"regexp_replace(regexp_replace(regexp_replace(text, '{_SQL_WEB}', '', 'g'), "
                 f"'{_SQL_SHORT}', '', 'g'), '{_SQL_PICTURE}', '', 'g')")

_SQL_ENTITY_ARRAYS = f"""
WITH corpus AS (
  SELECT tweet_id AS doc_id, content AS text, posted_at, author_id, mentions, hashtags FROM posts
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1
), unlinked AS (
  SELECT doc_id, text, posted_at, author_id, mentions, hashtags, {_SQL_UNLINKED} AS bare FROM corpus
), arrays AS (
  SELECT doc_id, posted_at, author_id, mentions AS stored_mentions, hashtags AS stored_hashtags,
    regexp_extract(text, 'RT{_SQL_WS}(@{_SQL_WS}?{_SQL_NAME})', 1) AS retweet,
    regexp_extract_all(regexp_replace(bare, '(RT{_SQL_WS})@', '\\1' || chr(57344), 'g'),
                       '(@{_SQL_WS}?{_SQL_NAME})[^.]', 1) AS mention,
    regexp_extract_all(bare, '(#{_SQL_WS}?{_SQL_NAME})', 1) AS hashtag,
    list_concat(regexp_extract_all(text, '{_SQL_WEB}', 1), regexp_extract_all(text, '{_SQL_SHORT}', 1)) AS link,
    regexp_extract_all(text, '{_SQL_PICTURE}', 1) AS picture
  FROM unlinked WHERE text IS NOT NULL
)"""


def _sql_listed(kind: str) -> str:
    return (_SQL_ENTITY_ARRAYS + f"""
SELECT doc_id, CAST(unnest(generate_series(1, len({kind}))) AS INTEGER) AS ordinal,
       unnest({kind}) AS entity
FROM arrays WHERE len({kind}) > 0""")


RETWEETS_SQL = _SQL_ENTITY_ARRAYS + """
SELECT doc_id, retweet AS entity FROM arrays WHERE retweet <> ''"""
MENTIONS_SQL = _sql_listed("mention")
HASHTAGS_SQL = _sql_listed("hashtag")
LINKS_SQL = _sql_listed("link")
PICTURES_SQL = _sql_listed("picture")

_SQL_OCCURRENCES = """, occurrences AS (
  SELECT 'retweet' AS kind, retweet AS entity, posted_at FROM arrays WHERE retweet <> ''
  UNION ALL SELECT 'mention', unnest(mention), posted_at FROM arrays
  UNION ALL SELECT 'hashtag', unnest(hashtag), posted_at FROM arrays
  UNION ALL SELECT 'link', unnest(link), posted_at FROM arrays
  UNION ALL SELECT 'picture', unnest(picture), posted_at FROM arrays
)"""

ENTITY_REPORT_SQL = _SQL_ENTITY_ARRAYS + _SQL_OCCURRENCES + """, frequencies AS (
  SELECT kind, entity, count(*) AS frequency FROM occurrences GROUP BY kind, entity
), totals AS (
  SELECT k.kind, coalesce(sum(f.frequency), 0) AS kind_total
  FROM (VALUES ('retweet'), ('mention'), ('hashtag'), ('link'), ('picture')) k(kind)
  LEFT JOIN frequencies f ON f.kind = k.kind GROUP BY k.kind
), ranked AS (
  SELECT kind, entity, frequency,
         row_number() OVER (PARTITION BY kind ORDER BY frequency DESC, entity ASC) AS rank
  FROM frequencies
)
SELECT r.kind, CAST(r.rank AS INTEGER) AS rank, r.entity, r.frequency, CAST(t.kind_total AS BIGINT) AS kind_total
FROM ranked r JOIN totals t ON r.kind = t.kind WHERE r.rank <= 20"""

MONTHLY_TOP_HASHTAGS_SQL = _SQL_ENTITY_ARRAYS + """, tags AS (
  SELECT CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, unnest(hashtag) AS hashtag
  FROM arrays WHERE posted_at IS NOT NULL
), counted AS (
  SELECT month, hashtag, count(*) AS frequency FROM tags GROUP BY month, hashtag
), ranked AS (
  SELECT month, hashtag, frequency,
         row_number() OVER (PARTITION BY month ORDER BY frequency DESC, hashtag ASC) AS rank FROM counted
)
SELECT month, CAST(rank AS INTEGER) AS rank, hashtag, frequency FROM ranked WHERE rank <= 10"""

STRIP_LINKS_SQL = f"""
SELECT tweet_id AS doc_id, {_SQL_UNLINKED.replace('(text,', '(content,')} AS clean_text FROM posts
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1"""

PREVIEW_ROWS_SQL = """
SELECT * FROM posts
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1
ORDER BY tweet_id LIMIT 5"""

AUTHOR_TOP_ENTITIES_SQL = _SQL_ENTITY_ARRAYS + """, occurrences AS (
  SELECT author_id, 'mention' AS kind, unnest(mention) AS entity FROM arrays
  UNION ALL SELECT author_id, 'hashtag', unnest(hashtag) FROM arrays
), counted AS (
  SELECT author_id, kind, entity, count(*) AS frequency FROM occurrences GROUP BY author_id, kind, entity
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY author_id, kind ORDER BY frequency DESC, entity ASC) AS rank FROM counted
)
SELECT r.author_id, a.handle, r.kind, CAST(r.rank AS INTEGER) AS rank, r.entity, r.frequency
FROM ranked r LEFT JOIN accounts a ON a.author_id = r.author_id WHERE r.rank <= 5"""


def _sql_stored_set(col: str) -> str:
    trimmed = f"lambda s: regexp_replace(s, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"
    return (f"list_sort(list_distinct(list_filter(list_transform(string_split(coalesce({col}, ''), ','), "
            f"{trimmed}), lambda s: s <> '')))")


def _sql_found_set(items: str, mark: str) -> str:
    return f"list_sort(list_distinct(list_transform({items}, lambda e: regexp_replace(e, '^{mark}{_SQL_WS}', '{mark}'))))"


SCRAPED_ENTITY_AGREEMENT_SQL = f"""
WITH corpus AS (
  SELECT tweet_id AS doc_id, content AS text, mentions, hashtags FROM posts
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1
), unlinked AS (
  SELECT doc_id, text, mentions, hashtags, {_SQL_UNLINKED} AS bare FROM corpus
), sets AS (
  SELECT mentions IS NULL AS m_null, hashtags IS NULL AS h_null,
    {_sql_stored_set('mentions')} AS m_stored, {_sql_stored_set('hashtags')} AS h_stored,
    {_sql_found_set(f"""coalesce(list_concat(
        CASE WHEN regexp_extract(text, 'RT{_SQL_WS}(@{_SQL_WS}?{_SQL_NAME})', 1) <> ''
             THEN [regexp_extract(text, 'RT{_SQL_WS}(@{_SQL_WS}?{_SQL_NAME})', 1)] ELSE [] END,
        regexp_extract_all(regexp_replace(bare, '(RT{_SQL_WS})@', '\\1' || chr(57344), 'g'),
                           '(@{_SQL_WS}?{_SQL_NAME})[^.]', 1)), [])""", '@')} AS m_found,
    {_sql_found_set(f"coalesce(regexp_extract_all(bare, '(#{_SQL_WS}?{_SQL_NAME})', 1), [])", '#')} AS h_found
  FROM unlinked
), outcomes AS (
  SELECT 'mention' AS kind, CASE WHEN m_stored = m_found THEN 'equal'
         WHEN m_null AND len(m_found) > 0 THEN 'missing_stored' ELSE 'other' END AS outcome FROM sets
  UNION ALL
  SELECT 'hashtag', CASE WHEN h_stored = h_found THEN 'equal'
         WHEN h_null AND len(h_found) > 0 THEN 'missing_stored' ELSE 'other' END FROM sets
)
SELECT kind, count(*) AS documents, count(*) FILTER (WHERE outcome = 'equal') AS equal,
       count(*) FILTER (WHERE outcome = 'missing_stored') AS missing_stored,
       count(*) FILTER (WHERE outcome = 'other') AS other
FROM outcomes GROUP BY kind"""

ENTITY_FREQUENCIES_SQL = _SQL_ENTITY_ARRAYS + _SQL_OCCURRENCES + """
SELECT kind, entity, count(*) AS frequency FROM occurrences GROUP BY kind, entity"""

ENTITY_TOTALS_SQL = _SQL_ENTITY_ARRAYS + _SQL_OCCURRENCES + """
SELECT k.kind, CAST(count(o.entity) AS BIGINT) AS total
FROM (VALUES ('retweet'), ('mention'), ('hashtag'), ('link'), ('picture')) k(kind)
LEFT JOIN occurrences o ON o.kind = k.kind GROUP BY k.kind"""

TOP_ENTITIES_SQL = _SQL_ENTITY_ARRAYS + _SQL_OCCURRENCES + """, counted AS (
  SELECT kind, entity, count(*) AS frequency FROM occurrences GROUP BY kind, entity
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY frequency DESC, entity ASC) AS rank FROM counted
)
SELECT kind, CAST(rank AS INTEGER) AS rank, entity, frequency FROM ranked WHERE rank <= 20"""
