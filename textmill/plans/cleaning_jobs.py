"""Cleaning queries: each step on its own, the two profiles, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions import text as T
from textmill.operators import cleaning as C
from textmill.operators.entities import top_per_group
from textmill.sources import tables


def _step(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    docs = tables.corpus(spark, data_dir)
    return docs.select("doc_id", fn(F.col("text")).alias("clean_text"))


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove retweeted handles, then whole mention matches, from each post."""
    return _step(spark, data_dir, T.strip_mentions)


def strip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove web, short and picture links from each post."""
    return _step(spark, data_dir, T.strip_links)


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite contracted words with their expansions from the contraction lexicon."""
    forms = tables.lexicon_pairs(spark, data_dir, "contraction_forms", "form", "expansion")
    return _step(spark, data_dir, lambda c: T.expand_contractions(c, forms))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case each post."""
    return _step(spark, data_dir, T.lowercase)


def drop_stopwords(spark: SparkSession, data_dir: str, list_name: str = "extended") -> DataFrame:
    """Drop stop words from each post split at single spaces."""
    stops = tables.stop_terms(spark, data_dir, list_name)
    return _step(spark, data_dir, lambda c: T.drop_stopwords(c, stops))


def fold_to_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each post to ASCII by compatibility decomposition."""
    folds = tables.lexicon_pairs(spark, data_dir, "char_folds", "character", "folded")
    return _step(spark, data_dir, lambda c: T.fold_to_ascii(c, folds))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digits, and words that still hold a digit, from each post."""
    return _step(spark, data_dir, T.strip_digits)


def strip_punctuation(spark: SparkSession, data_dir: str, profile: str = "lda") -> DataFrame:
    """Replace punctuation runs with one space, using the profile's character set."""
    return _step(spark, data_dir, lambda c: T.strip_punctuation(c, profile))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each white-space run into one space."""
    return _step(spark, data_dir, T.collapse_whitespace)


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case, then map each space-separated piece to its lemma and Porter stem."""
    lemmas = tables.lexicon_pairs(spark, data_dir, "term_lemmas", "term", "lemma")
    return _step(spark, data_dir, lambda c: C.normalize_terms(F.lower(c), spark, lemmas))


def clean_for_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post under the LDA cleaning profile."""
    lex = C.Lexicons.load(spark, data_dir)
    return C.cleaned(tables.corpus(spark, data_dir), "lda", lex)


def clean_for_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post under the k-means cleaning profile."""
    lex = C.Lexicons.load(spark, data_dir)
    return C.cleaned(tables.corpus(spark, data_dir), "kmeans", lex)


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any post's k-means cleaned text is null."""
    clean = clean_for_kmeans(spark, data_dir)
    return clean.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("clean_text").isNull()).alias("null_texts"),
    ).withColumn("has_null", F.col("null_texts") > 0)


def lda_tokens(spark: SparkSession, data_dir: str, lex: C.Lexicons | None = None) -> DataFrame:
    lex = lex or C.Lexicons.load(spark, data_dir)
    clean = C.cleaned(tables.corpus(spark, data_dir), "lda", lex)
    return C.filter_tokens(clean, lex.stop_extended)


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """LDA-cleaned posts as token arrays without stop terms and short tokens."""
    return lda_tokens(spark, data_dir)


def keep_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the tokens tagged as singular common nouns."""
    tags = tables.lexicon_frame(spark, data_dir, "term_tags", "term", "tag")
    return C.keep_nouns(lda_tokens(spark, data_dir), tags)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word token of the LDA-cleaned corpus."""
    clean = clean_for_lda(spark, data_dir)
    words = clean.select(F.explode(T.word_tokens(F.col("clean_text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total word tokens and distinct words of the LDA-cleaned corpus."""
    freq = word_frequencies(spark, data_dir)
    return freq.agg(
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word."""
    freq = word_frequencies(spark, data_dir).withColumn("_all", F.lit(1))
    top = top_per_group(freq, ["_all"], [F.desc("frequency"), F.asc("word")], n)
    return top.select(F.col("rank").cast("int"), "word", "frequency")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` posts of the deduplicated corpus by id, all columns.

    Their ids are found first, each task passing on its ``n`` lowest; only the
    rows with these ids are then read in full.
    """
    posts = tables.read_table(spark, data_dir, "posts")
    place = F.dense_rank().over(Window.orderBy("tweet_id"))
    first = posts.where("tweet_id is not null").select("tweet_id", place.alias("place")).where(F.col("place") <= n)
    ids = [r["tweet_id"] for r in first.select("tweet_id").distinct().collect()]
    latest = tables.latest_posts(posts.where(F.col("tweet_id").isin(ids)), posts.columns)
    return latest.orderBy("tweet_id").limit(n).select(*posts.columns)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of post length in LDA tokens."""
    from textmill.operators import sketches
    lengths = lda_tokens(spark, data_dir).select(F.size("tokens").cast("long").alias("n"))
    return sketches.approx_quantiles(lengths, "n")


# Reference SQL (DuckDB dialect; each table registered as a view under its
# name) stating what single cleaning steps return.  Regular expressions are
# RE2: it has no look-behind, so an '@' right after 'RT' and white space is
# swapped for U+E000 while handles are matched, then swapped back.
_SQL_WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_SQL_WS = f"[{_SQL_WS_CHARS}]"
_SQL_NAME = "[A-Za-z][A-Za-z0-9_-]+"
_SQL_MARK = "chr(57344)"
_SQL_CORPUS = """WITH corpus AS (
  SELECT tweet_id AS doc_id, content AS text FROM posts
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1
)"""


def _sql_marked(expr: str) -> str:
    return f"regexp_replace({expr}, '(RT{_SQL_WS})@', '\\1' || {_SQL_MARK}, 'g')"


def _sql_unmarked(expr: str) -> str:
    return f"replace({expr}, {_SQL_MARK}, '@')"


_SQL_NO_RETWEETS = _sql_unmarked(
    f"regexp_replace({_sql_marked('text')}, {_SQL_MARK} || '{_SQL_WS}?{_SQL_NAME}', '', 'g')")
_SQL_NO_MENTIONS = _sql_unmarked(
    f"regexp_replace({_sql_marked(_SQL_NO_RETWEETS)}, '@{_SQL_WS}?{_SQL_NAME}[^.]', '', 'g')")

STRIP_MENTIONS_SQL = _SQL_CORPUS + f"""
SELECT doc_id, {_SQL_NO_MENTIONS} AS clean_text FROM corpus"""

DROP_STOPWORDS_SQL = _SQL_CORPUS + """, stops AS (
  SELECT list(term) AS terms FROM stop_terms WHERE list_name = 'extended'
)
SELECT doc_id, array_to_string(list_filter(string_split(text, ' '), lambda p: NOT list_contains(terms, p)), ' ') AS clean_text
FROM corpus, stops"""

# The LDA punctuation set: ! " $ % & ' ( ) * + , - . / : ; < = > ? @ [ ] ^ _ ` { | } ~ and U+201C U+201D U+2018 U+2019 U+2022.
STRIP_PUNCTUATION_SQL = _SQL_CORPUS + r"""
SELECT doc_id, regexp_replace(text, '[!"$%&''()*+,\-./:;<=>?@\[\]\^_`{|}~\x{201C}\x{201D}\x{2018}\x{2019}\x{2022}]+', ' ', 'g') AS clean_text
FROM corpus"""

COLLAPSE_WHITESPACE_SQL = _SQL_CORPUS + f"""
SELECT doc_id, regexp_replace(text, '{_SQL_WS}+', ' ', 'g') AS clean_text FROM corpus"""

STRIP_DIGITS_SQL = _SQL_CORPUS + r"""
SELECT doc_id, regexp_replace(regexp_replace(text, '[0-9]+', '', 'g'), '[\p{L}\p{N}_]*\p{Nd}[\p{L}\p{N}_]*', '', 'g') AS clean_text
FROM corpus"""

FOLD_TO_ASCII_SQL = _SQL_CORPUS + """, folds AS (
  SELECT map(list("character"), list(folded)) AS m FROM char_folds
)
SELECT doc_id, CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(text, ''),
         lambda c: CASE WHEN unicode(c) < 128 THEN c ELSE coalesce(m[c], '') END), '') END AS clean_text
FROM corpus, folds"""

EXPAND_CONTRACTIONS_SQL = _SQL_CORPUS + r""", forms AS (
  SELECT map(list(lower(form)), list(expansion)) AS m FROM contraction_forms
)
SELECT doc_id, CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_transform(
         regexp_extract_all(text, '[\p{L}''\x{2019}]+|[^\p{L}''\x{2019}]+'),
         lambda r: coalesce(m[lower(replace(r, chr(8217), ''''))], r)), '') END AS clean_text
FROM corpus, forms"""

# Every cleaning step keeps null as null and never turns text into null, so
# the cleaned text is null exactly where the content is.
NULL_CHECK_SQL = _SQL_CORPUS + """
SELECT count(*) AS documents, count(*) FILTER (WHERE text IS NULL) AS null_texts,
       count(*) FILTER (WHERE text IS NULL) > 0 AS has_null
FROM corpus"""
