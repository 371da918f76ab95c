"""Groups of texts with nearly the same words.

Texts with equal word sets count once.  Each set's words are ordered by rarity.  Two
sets that share most of their words also share two of their rarest, so sets meet
in the buckets of pairs of those words only, and no link is missed.  A crowded bucket, such as
that of a template's text, is divided into parts; every two parts meet in a task of their own.

A task doesn't return all links but a star for each group that they join.
That has the same chains, and grows with the number of sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.operators.network import connected_components
from textmill.operators.vectors import dense_ids
from textmill.session import ship_package, stored

#: Word sets of one part of a crowded bucket; two parts meet in a task.
PART_SETS = 1_000
#: Rows that share a task where buckets are small.
SMALL_BUCKET_ROWS = 30_000
#: Sets with more words meet by single rare words, as they have too many pairs of them.
PAIRED_WORDS = 100


def _keys(sets: DataFrame, similarity: float) -> DataFrame:
    """``set_id, words, key``: each set once for every key that a similar set must share one of.

    ``words`` are numbers, the rarest word's being the lowest.
    """
    each = sets.select("set_id", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("sets"))
    numbers = dense_ids(counts.select("word", F.struct("sets", "word").alias("rarity")), "rarity", "number")
    alone = numbers.where("rarity.sets = 1").count()  # these have the lowest numbers, and nobody meets by them
    ordered = each.join(numbers.select("word", "number"), "word").groupBy("set_id").agg(F.array_sort(F.collect_list("number")).alias("words"))
    size = F.size("words")

    def common(n: Column) -> Column:
        """Words that a set of ``n`` shares with a similar one at least; the small number guards against rounding."""
        return F.ceil(n * F.lit(similarity) - F.lit(1e-9)).cast("int")

    # The larger of two similar sets decides whether they meet by one word or by two.
    largest = F.floor(size / F.lit(similarity) + F.lit(1e-9)).cast("int")
    by_one = (common(size) < 2) | (largest > PAIRED_WORDS)
    by_two = (common(largest) >= 2) & (size <= PAIRED_WORDS)

    def rarest(n: Column) -> Column:
        return F.filter(F.slice("words", F.lit(1), F.least(size, n)), lambda a: a >= alone)

    rare, rarer = rarest(size - common(size) + 1), rarest(size - common(size) + 2)
    ones = F.transform(rare, lambda a: F.xxhash64(a))
    twos = F.flatten(F.transform(rarer, lambda a: F.transform(F.filter(rarer, lambda b: b > a), lambda b: F.xxhash64(a, b))))
    none = F.array().cast("array<bigint>")
    keys = F.concat(F.when(by_one, ones).otherwise(none), F.when(by_two, twos).otherwise(none))
    return ordered.select("set_id", "words", F.explode(keys).alias("key"))


def _tasks(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``task`` for every part of its bucket that a row has to meet."""
    crowded = rows.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > PART_SETS)
    crowded = crowded.select("key", F.ceil(F.col("members") / PART_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    shared = max(1, rows.count() // SMALL_BUCKET_ROWS)

    def task(other: Column) -> Column:
        return F.concat_ws(":", "key", F.least(own, other), F.greatest(own, other))

    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), task)
    small = F.array(F.pmod(F.xxhash64("key"), F.lit(shared)).cast("string"))
    sized = rows.join(F.broadcast(crowded), "key", "left")  # a crowded bucket has over PART_SETS rows, so there are few
    return sized.select("set_id", "words", "key", F.explode(F.when(F.col("parts").isNull(), small).otherwise(met)).alias("task"))


def _join(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``root``, the lowest member of each one's group, after the groups of ``u`` and ``v`` are joined."""
    while (root[u] != root[v]).any():
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _stars(similarity: float):
    def join(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        ids, own = np.unique(task["set_id"].to_numpy(), return_inverse=True)
        lists = task["words"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        words, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        sizes = np.diff(ends, prepend=0)
        starts = ends - sizes
        # Two sets differ in at least as many words as their marks differ in bits.
        marks = np.bitwise_or.reduceat(np.uint64(1) << (words % 64).astype(np.uint64), starts)
        order = np.lexsort((own, sizes, task["key"].to_numpy()))
        key, own, sizes, starts, marks = task["key"].to_numpy()[order], own[order], sizes[order], starts[order], marks[order]

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            both = np.concatenate([a, b])
            pair = np.repeat(np.tile(np.arange(len(a)), 2), sizes[both])
            first = np.repeat(starts[both] - np.cumsum(sizes[both]) + sizes[both], sizes[both])
            found = np.sort(pair << 32 | words[first + np.arange(len(first))])
            common = np.bincount(found[1:][found[1:] == found[:-1]] >> 32, minlength=len(a))
            return common / (sizes[a] + sizes[b] - common) >= similarity

        root = np.arange(len(ids))
        a, apart = np.arange(len(key)), 0
        while len(a):
            apart += 1
            a = a[a + apart < len(key)]
            b = a + apart
            # Sets of a bucket are in order of size, so what is too large for one now is so from here on.
            near = (key[a] == key[b]) & (sizes[a] >= similarity * sizes[b] - 1e-9)
            a, b = a[near], b[near]
            differ = np.bitwise_count(marks[a] ^ marks[b])
            maybe = (differ * (1 + similarity) <= (sizes[a] + sizes[b]) * (1 - similarity) + 1e-6) & (root[own[a]] != root[own[b]])
            if maybe.any():
                u, v = a[maybe], b[maybe]
                linked = similar(u, v)
                root = _join(root, own[u[linked]], own[v[linked]])
        found = root != np.arange(len(ids))
        return pa.table({"u": ids[root[found]], "v": ids[found]})

    return join


def joined_sets(sets: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs ``(u, v)`` of ``sets (set_id, words)`` that have the same chains as all links between similar sets.

    Sets are similar if they share at least ``similarity`` of their union.
    """
    ship_package(sets.sparkSession)
    rows = stored(_keys(sets, similarity), "rare-words")
    return stored(_tasks(rows).groupBy("task").applyInArrow(_stars(similarity), "u long, v long").distinct(), "set-links")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, author_id, group_id)`` of ``docs (doc_id, author_id, tokens)``.

    ``group_id`` is the smallest id that a chain of near duplicates leads to.
    Order and repeats of tokens don't matter; documents without tokens are left out.
    """
    words = F.array_sort(F.array_distinct("tokens"))
    docs = docs.where(F.size("tokens") > 0).select("doc_id", "author_id", words.alias("words"))
    docs = stored(docs.withColumn("key", F.sha2(F.to_json("words"), 256)), "word-sets")
    sets = stored(docs.groupBy("key").agg(F.min("doc_id").alias("set_id"), F.any_value("words").alias("words")), "distinct-word-sets")
    roots = connected_components(joined_sets(sets.select("set_id", "words"), similarity))
    grouped = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", F.coalesce("root", "set_id").alias("group_id"))
    return docs.join(grouped, "key").select("doc_id", "author_id", "group_id")
