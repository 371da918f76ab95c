"""Near-duplicate detection on 64-bit SimHash fingerprints with pivot distance tables.

Every distinct fingerprint gets a row of Hamming distances to many reference
fingerprints.  The references come in families; those of one family differ
from each other only inside one block of bits, so distances measured from the
family's first member depend on that block alone.  Two fingerprints at most
three bits apart leave all but three blocks untouched.  They therefore agree
on those blocks' rows and meet in a group keyed by them.  Within a group, a
pair is discarded when any coordinate of the table differs by more than the
allowed distance, because of the triangle inequality.  The exact distance
verifies the survivors.

A group with too many members is divided again by finer blocks, which leave
room for at most 4,096 different fingerprints.  No pair of linked texts is lost.

Null and empty texts have fingerprint zero and are linked like any other.  Rows
with the same text share a fingerprint, so copies are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, stored
from textmill.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: A group above this many fingerprints is divided by finer blocks.
GROUP_LIMIT = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; each repeat of a shingle counts."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = zip(*(words[i : i + n] for i in range(shingle)), strict=True) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 255):  # sums of 255 bits fit the bits' own type
        ones += bits[start : start + 255].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(spark: SparkSession, text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit integers."""
    ready_for_python(spark)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def references(blocks: int) -> np.ndarray:
    """Reference fingerprints: one row of 12 for each of ``blocks`` blocks of bits."""
    edges = [64 * b // blocks for b in range(blocks + 1)]
    random = np.random.default_rng(64)
    inside = random.integers(0, 2**64, (blocks, 12), np.uint64)
    masks = np.array([(1 << y) - (1 << x) for x, y in zip(edges, edges[1:], strict=False)], np.uint64)
    return (inside & masks[:, None]) ^ random.integers(0, 2**64, (blocks, 1), np.uint64)


def distance_table(fingerprints: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to each reference: (fingerprints, blocks, 12)."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None, None] ^ refs).astype(np.int8)


def group_keys(fingerprints: np.ndarray, blocks: int, distance: int) -> np.ndarray:
    """For every choice of ``distance`` blocks to leave out, a key of the table's other blocks."""
    table = distance_table(fingerprints, references(blocks))
    weights = np.random.default_rng(12).integers(0, 2**63, (blocks, 12))
    own = ((table - table[:, :, :1]).astype(np.int64) * weights).sum(2)
    total = own.sum(1)
    left_out = list(combinations(range(blocks), distance))
    return np.stack([total - own[:, list(c)].sum(1) + n for n, c in enumerate(left_out)], 1)


def linked_in_group(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each member that has links in its group, with the smallest fingerprint it reaches there."""
    table = distance_table(members, references(6)).reshape(len(members), -1)
    near = np.zeros((len(members), len(members)), bool)
    for i in range(0, len(members), 32):
        rows = table[i : i + 32]
        kept = np.abs(rows[:, None, :8] - table[:, :8]).max(2) <= distance
        a, b = np.nonzero(kept)
        ok = np.abs(rows[a] - table[b]).max(1) <= distance
        a, b = a[ok], b[ok]
        ok = np.bitwise_count(members[i + a].view(np.uint64) ^ members[b].view(np.uint64)) <= distance
        near[i + a[ok], b[ok]] = True
    lowest = members
    while True:
        some = (near[i : i + 256] for i in range(0, len(members), 256))  # all at once would need eight times the room of near
        reached = np.concatenate([np.where(rows, lowest, np.iinfo(np.int64).max).min(1) for rows in some])
        if (reached == lowest).all():
            break
        lowest = reached
    linked = lowest != members
    return members[linked], lowest[linked]


def _grouped(spark: SparkSession, prints: DataFrame, blocks: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The members of every shared key, and how many there are for each key."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                own = batch["fp"].to_numpy()[start : start + 2000]
                found = group_keys(own, blocks, distance)
                yield pd.DataFrame({"key": found.ravel(), "fp": np.repeat(own, found.shape[1])})

    keyed = prints.select("fp").mapInPandas(keys, "key long, fp long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return keyed, sizes


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct fingerprints ``fp`` within ``distance`` bits."""
    spark = prints.sparkSession
    ready_for_python(spark)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [linked_in_group(np.asarray(m, np.int64), distance) for m in batch["members"]]
            if pairs:
                u, v = map(np.concatenate, zip(*pairs, strict=True))
                yield pd.DataFrame({"u": u, "v": v}).drop_duplicates()

    def within(grouped: DataFrame) -> DataFrame:
        members = grouped.groupBy("key").agg(F.collect_list("fp").alias("members"))
        return members.select("members").mapInPandas(links, "u long, v long")

    keyed, sizes = _grouped(spark, prints, 6, distance)
    met = stored(keyed.join(sizes, "key"), "simhash-groups")
    found = within(met.where(F.col("size") <= GROUP_LIMIT))
    crowded = met.where(F.col("size") > GROUP_LIMIT).select("fp").distinct()
    if not crowded.isEmpty():
        keyed, sizes = _grouped(spark, crowded, 16, distance)
        found = found.unionByName(within(keyed.join(sizes, "key")))
    return found.distinct()


def grouped_rows(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``fp`` and ``root``, its group's smallest fingerprint, of every row.

    ``component_id`` is the group's smallest id, null if no row in it has one.
    """
    text = F.col("text")
    prints = docs.select("doc_id", F.xxhash64(text).alias("version"), fingerprint_column(docs.sparkSession, text, shingle).alias("fp"))
    prints = stored(prints, "simhash")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(classes, distance))
    placed = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    placed = stored(placed, "simhash-classes")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = stored(placed.join(smallest, "root").select("fp", "root", "component_id"), "simhash-components")
    return prints.join(placed, "fp")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id reachable over links."""
    return grouped_rows(docs, shingle, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the lowest id.

    Rows that repeat both its id and its text stay with it.
    """
    rows = grouped_rows(docs, shingle, distance)
    best = rows.groupBy("root").agg(F.min(F.struct("doc_id", "version")).alias("best"))
    best = stored(best.select(F.col("best.doc_id").alias("_id"), F.col("best.version").alias("_version")).distinct(), "simhash-kept")
    same = docs["doc_id"].eqNullSafe(best["_id"]) & (F.xxhash64(docs["text"]) == best["_version"])
    return docs.join(best, same, "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(read_columns(spark, data_dir, "documents", ["doc_id", "text"]))
