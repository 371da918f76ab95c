"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts in Spark and turns them into a
matrix of log probabilities, one row for each hash bucket and one column for
each language.  The matrix is broadcast: its size depends on the number of
buckets and languages, not on the corpus.  Scoring is sparse: only the buckets
that a batch of texts touches are multiplied.

A null text or one without letters has language ``und`` and score 0.  If no
text is labelled, every text has.  Equal scores go to the language that is
first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, residue

BUCKETS = 1 << 15
#: About so many texts of each language are learned from, picked by a hash of their id.
TEXTS_PER_LANGUAGE = 4_000
#: Characters whose n-grams are scored together.
CHARS_AT_ONCE = 2_000_000


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all 1- to 3-grams of a lower-cased text."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + c[2:]
    h = np.concatenate([c, two, three]) * np.uint32(0xC2B2AE3D)
    return (h ^ (h >> np.uint32(15))) % np.uint32(BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    #: Log probability of each bucket's n-grams in each language.
    log_likelihood: np.ndarray

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        bags = [np.unique(ngram_buckets(t), return_counts=True) for t in texts]
        buckets, counts = (np.concatenate(x) for x in zip(*bags, strict=True))
        starts = np.cumsum([0, *[len(b) for b, _ in bags[:-1]]])
        total = np.add.reduceat(self.log_likelihood[buckets] * counts[:, None], starts) + self.log_prior
        odds = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        return [self.languages[i] for i in best], 1 / odds.sum(1)


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample of ``labelled``; ``doc_id`` only picks the sample."""
    ready_for_python(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found[languages.index(lang)] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        lang, bucket = np.nonzero(found)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": found[lang, bucket]})

    counted = sample.mapInPandas(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    cells = counted.toPandas()  # at most a row for each language and bucket
    counts = np.full((BUCKETS, len(languages)), 0.1)
    counts[cells["bucket"], cells["lang"]] += cells["n"]
    prior = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(counts / counts.sum(0)))


def language_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``."""
    ready_for_python(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": "und", "score": np.zeros(len(texts))})
        known = [i for i, t in enumerate(texts) if shared.value.languages and t and any(map(str.isalpha, t))]
        sizes = np.cumsum([len(texts.iloc[i]) for i in known])
        for part in np.split(np.array(known, int), np.searchsorted(sizes, np.arange(CHARS_AT_ONCE, sizes[-1], CHARS_AT_ONCE))) if known else []:
            if len(part):
                lang, score = shared.value.score([texts.iloc[i] for i in part])
                out.loc[part, "lang_pred"], out.loc[part, "score"] = lang, score
        return out

    return predict(text)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(residue("doc_id", 3) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
