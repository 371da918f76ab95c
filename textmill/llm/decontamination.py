"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words that occurs in any item.  A document's
words are streamed through it while the length of the longest match ending at
each word is tracked.  A match of ten words or more (the length limit) is
contamination.  An item shorter than that counts when all of it occurs (the
coverage limit).  Matched spans can be reported or cut from the text.

Items are read in blocks of bounded size, so that an automaton always fits into
a task's memory.  Null texts have no words.  Items without words are ignored;
items without an id are matched but not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, set_aside, stored

MATCH_WORDS = 10
#: Words of items in one automaton, about.
BLOCK_WORDS = 200_000

# Letters, digits and everything outside ASCII make words; A-Z becomes lower-case.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that each long match belongs to."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], match_words: int = MATCH_WORDS):
        self.match_words = match_words
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.word_ids: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        coded = [[self.word_ids.setdefault(w, len(self.word_ids)) for w in words] for _, words in items]
        self.shortest = min([match_words, *[len(c) for c in coded if c]])
        for words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.items: dict[int, list[int]] = {}
        #: Whole short items ending in a state: their number and length.
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for n, words in enumerate(coded):
            state, seen = 0, set()
            for w in words:
                state = self.next[state][w]
                at = state
                while at > 0 and self.length[at] >= match_words and at not in seen:
                    seen.add(at)
                    self.items.setdefault(at, []).append(n)
                    at = self.link[at]
            if 0 < len(words) < match_words:
                self.whole.setdefault(state, []).append((n, len(words)))

    def _state(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(arrows)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of ``parent``'s strings followed by ``word``, separate from longer ones."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans ``(first word, end)`` that are over a limit, and the items they come from."""
        known = np.fromiter(map(self.word_ids.get, words, [-1] * len(words)), np.int64, len(words))
        gaps = np.concatenate([[-1], np.flatnonzero(known < 0), [len(words)]])
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for run in np.flatnonzero(np.diff(gaps) > self.shortest):
            start = int(gaps[run]) + 1
            self._stream(known[start : gaps[run + 1]].tolist(), start, spans, found)
        spans.sort()
        merged: list[tuple[int, int]] = []
        for a, b in spans:
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
            else:
                merged.append((a, b))
        return merged, found

    def _stream(self, words: list[int], at: int, spans: list[tuple[int, int]], found: set[int]) -> None:
        state, matched, limit = 0, 0, self.match_words
        for end, word in enumerate(words, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            if matched >= limit:
                spans.append((end - matched, end))
                top = state
                while self.length[self.link[top]] >= limit:
                    top = self.link[top]
                found.update(self.items[top])
            top = state if self.whole else 0
            while top > 0:
                for item, size in self.whole.get(top, ()):
                    if size <= matched:
                        spans.append((end - size, end))
                        found.add(item)
                top = self.link[top]


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in parts of bounded size."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * BLOCK_WORDS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        own = [(r["item_id"], words_of(r["text"])) for r in sorted(rows, key=lambda r: (r["item_id"] or "", r["text"]))]
        yield [x for x in own if x[1]]


def _match_column(text: Column, automaton: Broadcast) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<first: int, end: int>>, matched_items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            words = words_of(t)
            spans, own = automaton.value.matches(words)
            names = {automaton.value.names[i] for i in own} - {None}
            found.append((len(words), [{"first": a, "end": b} for a, b in spans], sorted(names)))
        return pd.DataFrame(found, columns=["n_words", "spans", "matched_items"])

    return match(text)


def find_matches(docs: DataFrame, items: DataFrame, match_words: int = MATCH_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, the matched ``spans`` (word positions, end exclusive) and ``matched_items``.

    Columns of those names that ``docs`` already has are replaced.
    """
    spark = docs.sparkSession
    ready_for_python(spark)
    empty = F.expr("cast(array() as array<struct<first: int, end: int>>)"), F.expr("cast(array() as array<string>)")
    added = ["n_words", "spans", "matched_items"]
    names = docs.drop(*added).columns
    docs = set_aside(docs.drop(*added), "text").withColumns({"n_words": F.lit(0).cast("long"), "spans": empty[0], "matched_items": empty[1]})
    for number, block in enumerate(_blocks(items)):
        if number:
            docs = stored(docs, "decontamination")  # one automaton in memory at a time
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block, match_words))
        docs = docs.withColumn("_found", _match_column(F.col("text"), automaton)).withColumns({
            "n_words": F.col("_found.n_words"),
            "spans": F.concat("spans", "_found.spans"),
            "matched_items": F.array_union("matched_items", "_found.matched_items"),
        }).drop("_found")
    return docs.toDF(*names, *added)


def covered_words(spans: list[tuple[int, int]]) -> int:
    """How many words lie in any of the spans."""
    total, reached = 0, 0
    for first, end in sorted(spans):
        total += max(0, end - max(first, reached))
        reached = max(reached, end)
    return total


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw.translate(_WORD_BYTES))]
    kept, reached = [], 0
    for first, end in sorted(spans):
        kept.append(raw[reached : max(reached, places[first][0])])
        reached = max(reached, places[end - 1][1])
    return b"".join([*kept, raw[reached:]]).decode()


def remove_matches(docs: DataFrame, items: DataFrame, match_words: int = MATCH_WORDS) -> DataFrame:
    """``docs`` with every matched span cut from ``text``; the other columns stay as they are."""
    plain = set_aside(docs, "text")
    found = find_matches(plain, items, match_words)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_spans(t, [(x["first"], x["end"]) for x in s]) for t, s in zip(texts, spans, strict=True)], dtype=object)

    hit = F.size("spans") > 0
    cleaned = F.when(hit, cut(F.when(hit, F.col("text")), "spans")).otherwise(F.col("text"))
    return found.withColumn("text", cleaned).select(plain.columns).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark text, and from which items."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_matches(docs, read_columns(spark, data_dir, "benchmark", ["item_id", "text"]))

    @F.pandas_udf("long")
    def covered(spans: pd.Series) -> pd.Series:
        return pd.Series([covered_words([(x["first"], x["end"]) for x in s]) for s in spans], dtype="int64")

    hit = covered("spans")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("matched_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("matched_items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans",
    )
