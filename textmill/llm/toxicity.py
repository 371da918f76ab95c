"""Toxicity by multiple-instance learning: a document is toxic if any sentence is.

Only documents are labelled.  Each sentence gets a probability from the words
in it, and a noisy-or combines them: the document is clean if all sentences
are.  The weights are trained through that combination from the documents'
labels, so the model learns which sentences gave a document its label and can
point to them.

A word counts as itself and as its beginnings, so that inflected and compound
forms share what is learned; repeats in a sentence count once.  In scripts
without spaces every two and three neighbouring characters count as words.  A null or empty text has no sentence and scores 0.
Without any toxic label, nothing does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, residue, stored

BUCKETS = 1 << 20
#: About so many documents of each label are learned from, picked by a hash of their id.
DOCUMENTS_PER_LABEL = 4_000
#: Words whose weight one task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: Thai to Tibetan, Burmese, Khmer, kana and Han characters.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: Sentences end at full stops, question and exclamation marks of any script, and at line ends.
_SENTENCE = re.compile("[^.!?\n\u3002\uff0e\uff01\uff1f\uff61\u0964\u061f\u06d4]+")
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+")
_UNSPACED_RUN = re.compile(f"[{_UNSPACED}]+")


def words_in(text: str) -> set[str]:
    """The distinct lower-case words of a text."""
    text = text.lower()
    words = set(_WORD.findall(text))
    if not text.isascii():
        for run in _UNSPACED_RUN.findall(text):
            words.update(run[i : i + n] for n in (2, 3) for i in range(max(1, len(run) - n + 1)))
    return words


def word_buckets(word: str) -> set[int]:
    """Buckets of a word and of its first three to six letters."""
    return {crc32(f"{word[:n]}-".encode()) % BUCKETS for n in range(3, 7) if len(word) > n} | {crc32(word.encode()) % BUCKETS}


class _Weights(dict):
    """The summed weight of each word, computed when it is first met."""

    def __init__(self, weights: dict[int, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = sum(self.weights.get(b, 0.0) for b in word_buckets(word))
        return value


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[int, float]


def score_sentences(text: str | None, bias: float, words: _Weights) -> tuple[float, list[str]]:
    """The document's probability, and the sentences that are likelier toxic than not."""
    logits, offending = [], []
    for sentence in _SENTENCE.findall(text or ""):
        evidence = fsum(map(words.__getitem__, words_in(sentence)))
        if evidence:
            logits.append(bias + evidence)
            if logits[-1] >= 0:
                offending.append(sentence.strip())
    # Sentences without evidence don't add up: else any long text would become toxic.
    return 1 - float(np.exp(-np.logaddexp(0, logits).sum())) if logits else 0.0, offending


def _evidence(sample: DataFrame) -> list[int]:
    """The buckets that are in more toxic documents than chance explains."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                found[toxic].update(set().union(*map(word_buckets, words_in(text))))
        for toxic in (0, 1):
            yield pd.DataFrame({"bucket": list(found[toxic]), "toxic": toxic, "n": list(found[toxic].values())})

    counted = sample.mapInPandas(count, "bucket int, toxic int, n long").groupBy("bucket").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("good")
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * ((sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)))
    return sorted(r["bucket"] for r in counted.where("bad >= 3").where(odds > 1).select("bucket").collect())


def fit_noisy_or(sentence: np.ndarray, feature: np.ndarray, document: np.ndarray, toxic: np.ndarray, features: int, steps: int = 300) -> tuple[float, np.ndarray]:
    """Bias and weights that explain the documents' labels through a noisy-or of their sentences.

    ``sentence`` and ``feature`` list which features each sentence has;
    ``document`` is each sentence's document and ``toxic`` each document's label.
    """
    theta, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    theta[-1] = -2.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[feature], len(document)) + theta[-1]
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(document, np.logaddexp(0, z), len(toxic)))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[document] * p
        slope = np.append(np.bincount(feature, pull[sentence], features), pull.sum()) / max(len(toxic), 1)
        slope -= 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta = theta + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def draw_sample(labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> DataFrame:
    """``doc_id`` and ``toxic`` of about ``per_label`` labels of each kind."""
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / max(1, sizes.get(1, 0))).otherwise(per_label / max(1, sizes.get(0, 0)))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)


def train(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Learn from the ``text`` of a bounded sample of the documents in ``labels``; ``doc_id`` only draws it."""
    ready_for_python(docs.sparkSession)
    drawn = F.broadcast(draw_sample(labels, per_label))  # bounded by per_label
    sample = stored(docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text"), "toxicity-sample")
    index = {b: i for i, b in enumerate(_evidence(sample))}

    def sentences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                own = []
                for sentence in _SENTENCE.findall(text):
                    buckets = [index[b] for w in sorted(words_in(sentence)) for b in word_buckets(w) if b in index]
                    if buckets:
                        own.append(buckets)
                if own:
                    found.append((toxic, [len(s) for s in own], [b for s in own for b in s]))
            yield pd.DataFrame(found, columns=["toxic", "sizes", "buckets"])

    bags = sample.mapInPandas(sentences, "toxic int, sizes array<int>, buckets array<int>").toPandas()
    if not len(bags) or not bags["toxic"].any():
        return ToxicityModel(-2.0, {})
    sizes = np.concatenate(bags["sizes"].tolist())
    bias, weights = fit_noisy_or(
        np.repeat(np.arange(len(sizes)), sizes),
        np.concatenate(bags["buckets"].tolist()),
        np.repeat(np.arange(len(bags)), bags["sizes"].str.len()),
        bags["toxic"].to_numpy(),
        len(index),
    )
    return ToxicityModel(bias, {b: float(weights[i]) for b, i in index.items()})


def toxicity_column(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` and ``offending``, the sentences found toxic."""
    ready_for_python(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bias, words = shared.value.bias, _Weights(shared.value.weights)
        for texts in batches:
            yield pd.DataFrame([score_sentences(t, bias, words) for t in texts], columns=["score", "offending"])

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fifth."""
    return labels.where(residue("doc_id", 5) != 0)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    model = train(docs, training_labels(read_columns(spark, data_dir, "labels", ["doc_id", "toxic"])))
    held_out = F.coalesce(residue("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    found = docs.select("doc_id", held_out, toxicity_column(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.offending")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones."""
    model = train(docs, training_labels(labels))
    return docs.where(toxicity_column(docs.sparkSession, F.col("text"), model)["score"] < 0.5)
