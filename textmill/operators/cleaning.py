"""The two cleaning profiles and the lexicons they use.

A profile is a chain of column expressions, so Catalyst fuses it into one
projection over the scan; no document is dropped and null text stays null.
The only Python step is lemma-then-stem normalisation: an Arrow-batched
pandas UDF that looks terms up in the broadcast lemma lexicon and, for a whole
task, remembers each distinct term's stem, so Python work per token is one dictionary hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import porter
from textmill.functions import text as T
from textmill.session import ship_package
from textmill.sources import tables


@dataclass
class Lexicons:
    """The bounded language resources of the cleaning jobs."""

    stop_base: list[str]
    stop_extended: list[str]
    contractions: dict[str, str]
    folds: dict[str, str]
    lemmas: dict[str, str]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Lexicons":
        """The lexicons under ``data_dir``, read again only after their files changed."""
        key = (spark.sparkContext.applicationId, tables.snapshot(spark, data_dir, tables.LEXICONS))
        if key not in _LOADED:
            _LOADED[key] = cls._read(spark, data_dir)
        return _LOADED[key]

    @classmethod
    def _read(cls, spark: SparkSession, data_dir: str) -> "Lexicons":
        return cls(
            stop_base=tables.stop_terms(spark, data_dir, "base"),
            stop_extended=tables.stop_terms(spark, data_dir, "extended"),
            contractions=tables.lexicon_pairs(spark, data_dir, "contraction_forms", "form", "expansion"),
            folds=tables.lexicon_pairs(spark, data_dir, "char_folds", "character", "folded"),
            lemmas=tables.lexicon_pairs(spark, data_dir, "term_lemmas", "term", "lemma"),
        )

    def stops(self, list_name: str) -> list[str]:
        return {"base": self.stop_base, "extended": self.stop_extended}[list_name]


_LOADED: dict[tuple[str, str], Lexicons] = {}


#: Terms whose stems one task remembers before it starts afresh.
REMEMBERED_TERMS = 200_000


class _Stems(dict):
    """The stem of each term's lemma, found when the term is first met."""

    def __init__(self, lemmas: dict[str, str]):
        self.lemmas = lemmas

    def __missing__(self, term: str) -> str:
        if len(self) >= REMEMBERED_TERMS:
            self.clear()
        stem = self[term] = porter.stem(self.lemmas.get(term, term))
        return stem


def normalize_terms(col: Column, spark: SparkSession, lemmas: dict[str, str]) -> Column:
    """Split at single spaces; map each piece to its verb lemma, then its Porter stem."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(lemmas)

    @F.pandas_udf("string")
    def _normalize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        stem_of = _Stems(bc.value).__getitem__
        for texts in batches:
            yield texts.map(lambda t: " ".join(map(stem_of, t.split(" "))), na_action="ignore")

    return _normalize(col)


def clean_for_lda(col: Column, spark: SparkSession, lex: Lexicons) -> Column:
    """The LDA profile: handles, links, contractions, lower case, base stop words,
    ASCII folding, digits, LDA punctuation, white space, lemma and stem,
    extended stop words."""
    t = T.strip_mentions(col)
    t = T.strip_links(t)
    t = T.expand_contractions(t, lex.contractions)
    t = T.lowercase(t)
    t = T.drop_stopwords(t, lex.stop_base)
    t = T.fold_to_ascii(t, lex.folds)
    t = T.strip_digits(t)
    t = T.strip_punctuation(t, "lda")
    t = T.collapse_whitespace(t)
    t = T.lowercase(t)  # folding can bring capitals back, as in a trade mark sign
    t = normalize_terms(t, spark, lex.lemmas)
    return T.drop_stopwords(t, lex.stop_extended)


def clean_for_kmeans(col: Column, spark: SparkSession, lex: Lexicons) -> Column:
    """The k-means profile: as LDA but without the early stop-word pass, with the
    k-means punctuation set, and with extended stop words removed after stemming."""
    t = T.strip_mentions(col)
    t = T.strip_links(t)
    t = T.expand_contractions(t, lex.contractions)
    t = T.lowercase(t)
    t = T.fold_to_ascii(t, lex.folds)
    t = T.strip_digits(t)
    t = T.strip_punctuation(t, "kmeans")
    t = T.collapse_whitespace(t)
    t = T.lowercase(t)  # folding can bring capitals back, as in a trade mark sign
    t = normalize_terms(t, spark, lex.lemmas)
    return T.drop_stopwords(t, lex.stop_extended)


def cleaned(corpus: DataFrame, profile: str, lex: Lexicons, text: str = "text") -> DataFrame:
    """``(doc_id, clean_text)`` under ``profile`` ('lda' or 'kmeans')."""
    spark = corpus.sparkSession
    fn = {"lda": clean_for_lda, "kmeans": clean_for_kmeans}[profile]
    return corpus.select("doc_id", fn(F.col(text), spark, lex).alias("clean_text"))


def filter_tokens(clean: DataFrame, stops: list[str], text: str = "clean_text") -> DataFrame:
    """``(doc_id, tokens)``: white-space tokens that are not stop terms and have 3+ characters."""
    toks = F.coalesce(T.space_tokens(F.col(text)), F.array().cast("array<string>"))
    kept = F.filter(toks, lambda t: (F.length(t) >= 3) & ~t.isin(*stops))
    return clean.select("doc_id", kept.alias("tokens"))


def keep_nouns(tokens: DataFrame, tags: DataFrame, noun_tag: str = "NN") -> DataFrame:
    """``(doc_id, tokens)``: only tokens tagged ``noun_tag``; a term missing from
    ``tags`` counts as a noun.

    The tag lexicon is bounded, so only its non-noun terms are shipped, as a
    hash-set filter evaluated inside each task: no join and no regroup.
    """
    others = [r.term for r in tags.where(F.col("tag") != noun_tag).select("term").collect()]
    if not others:
        return tokens
    kept = F.filter(F.col("tokens"), lambda t: ~t.isin(*others))
    return tokens.select("doc_id", kept.alias("tokens"))
