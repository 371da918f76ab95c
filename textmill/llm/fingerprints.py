"""Document fingerprints: threshold-scaled sketches of character shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
A long text thus keeps more hashes than a short one, and the sketch of two
texts together is the union of their sketches.  That allows estimates of how
much of one text is contained in another, however unequal they are.  If no
hash of a text is below the threshold, its smallest one stands for it.

Null texts count as empty; an empty text has an empty sketch, which is like
another empty sketch only.  Texts shorter than a shingle are one shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, spread

#: One hash in so many is kept.
SCALE = 16
SHINGLE_CHARS = 24

_LOWEST_ID = -(2**63)


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes, ascending."""
    h = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(h):
        return h.astype(np.uint32)
    if len(h) < SHINGLE_CHARS:
        h = np.concatenate([h, np.zeros(SHINGLE_CHARS - len(h), np.uint64)])
    h = h + np.uint64(1)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-width] * np.uint64(factor) + h[width:]  # hashes of 2, 4 and then 8 characters
        h ^= h >> np.uint64(29)
    h = (h[:-16] * np.uint64(0xBF58476D1CE4E5B9) + h[8:-8]) * np.uint64(0xD6E8FEB86659FD93) + h[16:]
    h ^= h >> np.uint64(31)
    h = (h * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)
    kept = h[h < 2**32 // SCALE]
    return np.unique(kept if len(kept) else h.min(keepdims=True)).astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    both = np.union1d(a, b)
    below = both < 2**32 // SCALE
    return both[below] if below.any() else both[:1]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of both texts that they have in common."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def packed(a: np.ndarray) -> str:
    """Eight hexadecimal digits for each kept hash."""
    return a.astype(">u4").tobytes().hex()


def in_id_order(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, lead)`` in partitions that follow each other in ascending id order.

    Each partition starts with a ``lead`` row: a copy of the row before its
    first one, or for the lowest of all, of the highest.  So neighbours can be
    compared without one task that sees every row.  Rows without an id come
    first; rows with equal ids are ordered by text.
    """
    parts = spread(docs)
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LOWEST_ID)).alias("place"))
    rows = rows.withColumn("as_double", F.col("place").cast("double"))
    cuts = rows.select("as_double").approxQuantile("as_double", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="as_double", outputCol="part").transform(rows)
    else:
        rows = rows.withColumn("part", F.lit(0.0))
    rows = rows.withColumn("part", F.col("part").cast("int"))
    last = sorted(tuple(r) for r in rows.groupBy("part").agg(F.max("place")).collect())  # a row for each partition
    leads = [(last[i - 1][1], last[i][0]) for i in range(len(last))]
    spark = docs.sparkSession
    target = F.broadcast(spark.createDataFrame(leads, "place long, next_part int"))
    highest = rows.where(F.col("place").isin([place for place, _ in leads])).groupBy("place").agg(
        F.max(F.struct(F.col("text"), F.col("doc_id"))).alias("row")
    )
    lead = highest.join(target, "place").select(
        "row.doc_id", "row.text", "place", F.col("next_part").alias("part"), F.lit(True).alias("lead")
    )
    body = rows.select("doc_id", "text", "place", "part", F.lit(False).alias("lead"))
    ordered = body.unionByName(lead).repartitionById(parts, F.col("part"))
    return ordered.sortWithinPartitions(F.desc("lead"), "place", "text").select("doc_id", "text", "lead")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited versions of them, with their likeness.

    The edited text has its last third replaced by the start of the next
    document in descending id order; the lowest is followed by the highest.
    """
    ready_for_python(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following, following_sketch = "", sketch("")
        for batch in batches:
            out = []
            for doc_id, text, lead in zip(batch["doc_id"].array, batch["text"], batch["lead"], strict=True):
                text = text or ""
                own = sketch(text)
                if not lead:
                    third = len(text) // 3
                    edited = text[: len(text) - third] + following[:third]
                    other = sketch(edited) if third else own
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((doc_id, len(text), digest, packed(own), packed(other), likeness(own, other), likeness(own, following_sketch)))
                following, following_sketch = text, own
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    return in_id_order(docs).mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited version and with its neighbour."""
    return compare_with_edits(read_columns(spark, data_dir, "documents", ["doc_id", "text"]))
