"""Line deduplication by aligning documents that share rare lines.

Text ends up repeated in the middle of a paragraph as often as on lines of its
own.  A line here is therefore a piece that stops at a line break, the end of a
sentence or before a capital letter.  Every piece has its place, however short.

Most lines are in one document only, and even of common ones few follow each other
twice.  So lines are looked up in pairs of neighbours, and long ones alone.  Where such rare pieces
of at least twenty words stand next to each other and all occur in earlier documents,
each names its first holder, and the document is aligned with those.  A patience diff puts
lines that both have once in the longest common order, then fills the gaps.  It is repeated on
what is left, so that passages may have moved.  Common blocks of twenty words are deleted from the
later document, and so are shorter ones, down to five words, that are aligned with them:
repeated headers, footers and single lines.  Common lines that stand apart, or
together only here, stay.

White space makes no difference.  In scripts without spaces sentence marks
end a line, and words are counted by their usual length.
The work grows with the number of lines and not with the pairs of their holders.

A document never loses lines to itself or to a later one, so one copy of each
line stays.  Null texts and rows without an id are left alone.  A copy of an
earlier document keeps its row, with an empty text if it has a block.  An empty table stays empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, set_aside, stored

#: A repeated passage with fewer words stays.
BLOCK_WORDS = 20
#: Beside such a passage, shorter blocks that both documents have go too, down to this many words.
SHORT_BLOCK_WORDS = 5

#: Each way to end a line begins with white space, which is quick to look for.
_CAPITAL = "A-Z\u00c0-\u00d6\u00d8-\u00de\u0391-\u03a9\u0410-\u042f"
_BREAK = re.compile(rf"[\s](?:(?<=\n)\s*|(?<=[.!?][^\S\n])[^\S\n]*|(?<=[^\n])[^\S\n]*(?=[{_CAPITAL}]))")
#: Scripts without spaces between words: Chinese and Japanese, and those from Thai to Khmer with longer words.
_HAN = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_THAI = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_HAN}{_THAI}]")
_HAN_WORD, _THAI_WORD = re.compile(f"[{_HAN}]{{1,2}}"), re.compile(f"[{_THAI}]{{1,4}}")
_UNSPACED_BREAK = re.compile(f"(?<=[\u3002\uff01\uff1f\uff1b\u104b\u17d4])|(?<=[{_THAI}])[^\\S\\n]+|{_BREAK.pattern}")


def lines_of(text: str) -> list[tuple[int, str, int]]:
    """Start, words and number of words of each line."""
    lines, start = [], 0
    unspaced = not text.isascii() and _UNSPACED.search(text)
    ends = [found.span() for found in (_UNSPACED_BREAK if unspaced else _BREAK).finditer(text)]
    for at, after in [*ends, (len(text), len(text))]:
        if words := text[start:at].split():
            line, size = " ".join(words), len(words)
            if unspaced:
                size = max(size, len(_HAN_WORD.findall(line)) + len(_THAI_WORD.findall(line)))
            lines.append((start, line, size))
        start = after
    return lines


def hashed_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and words of each line."""
    lines = lines_of(text)
    hashes = np.array([xxhash.xxh64_intdigest(words) for _, words, _ in lines], np.uint64)
    return hashes.view(np.int64), np.array([size for _, _, size in lines], np.int32)


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, that also rises in the second."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for n, (_, place) in enumerate(pairs):
        at = bisect_left(ends, place)
        ends[at:at + 1], last[at:at + 1] = [place], [n]
        before[n] = last[at - 1] if at else -1
    chain, n = [], last[-1] if last else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def _common(earlier: list[int], later: list[int], once: bool) -> list[tuple[int, int]]:
    """Places in ``later`` and ``earlier`` of their common lines in order: those that both have ``once``,
    or else the n-th occurrence of a line in one with the n-th in the other."""
    shared = set(earlier).intersection(later)
    if not shared:
        return []
    ours, theirs = ([(line, place) for place, line in enumerate(lines) if line in shared] for lines in (later, earlier))
    if len(shared) == len(ours) == len(theirs):  # every common line is there once
        at = dict(theirs)
        return _in_order([(place, at[line]) for line, place in ours])
    places: list[dict] = []
    for lines in (theirs, ours):
        seen: Counter = Counter()
        found = {}
        for line, place in lines:
            found[line, seen[line]] = place
            seen[line] += 1
        places.append({key: place for key, place in found.items() if not once or seen[key[0]] == 1})
    return _in_order([(place, places[0][key]) for key, place in places[1].items() if key in places[0]])


def align(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """A patience diff: places in ``later`` and ``earlier`` of lines that correspond, in order."""
    fixed = [(-1, -1), *_common(earlier, later, once=True), (len(later), len(earlier))]
    found = []
    for (a, b), (c, d) in zip(fixed, fixed[1:], strict=False):
        if c - a > 1 and d - b > 1:
            found += [(a + 1 + x, b + 1 + y) for x, y in _common(earlier[b + 1 : d], later[a + 1 : c], once=False)]
        found.append((c, d))
    return found[:-1]


def common_blocks(earlier: list[int], later: list[int], sizes: list[int], block_words: int) -> list[tuple[int, int]]:
    """First line, and the one after the last, of the blocks of ``later`` that ``earlier`` has too.

    ``sizes`` has the words of each line of ``later``.  No block of at least
    ``block_words`` means that there are none at all.
    """
    if earlier == later:
        return [(0, len(later))] if sum(sizes) >= block_words else []
    known, together = set(earlier), set(zip(earlier, earlier[1:], strict=False))
    rest, found, short = list(later), [], []
    while sum([size for line, size in zip(rest, sizes, strict=True) if line in known]) >= block_words:
        pairs = align(earlier, rest)
        blocks: list[list[int]] = []
        for (x, y), (px, py) in zip(pairs, [(-2, -2), *pairs], strict=False):
            if x == px + 1 and y == py + 1:
                blocks[-1][1] = x + 1
            else:
                blocks.append([x, x + 1])
        words = [sum(sizes[a:b]) for a, b in blocks]
        long = [(a, b) for (a, b), n in zip(blocks, words, strict=True) if n >= block_words]
        found += long
        if long:
            short += [(a, b) for (a, b), n in zip(blocks, words, strict=True) if SHORT_BLOCK_WORDS <= n < block_words]
        # What is left may have moved: look again at lines that are next to each other in both, and at long ones.
        for a, b in blocks:
            rest[a:b] = [None] * (b - a)
        beside = [pair in together for pair in zip(rest, rest[1:], strict=False)]
        may = zip(rest, sizes, [False, *beside], [*beside, False], strict=True)
        rest = [line if before or after or size >= block_words else None for line, size, before, after in may]
    return found + short if found else []


def _holders(places: np.ndarray, sizes: np.ndarray, ids: np.ndarray, versions: np.ndarray, block_words: int) -> set[tuple[int, int]]:
    """The first holders of shared lines that stand next to each other with at least ``block_words``."""
    stretch = np.cumsum(np.diff(places, prepend=places[:1]) != 1)
    long = np.bincount(stretch, sizes)[stretch] >= block_words
    return set(zip(ids[long].tolist(), versions[long].tolist(), strict=True))


def without_runs(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the lines of the given runs, and how many lines that are."""
    starts = [*(start for start, _, _ in lines_of(text)), len(text)]
    kept, reached, done, removed = [], 0, 0, 0
    for first, end in sorted(runs):
        if end > done:
            first = max(first, done)
            kept.append(text[reached : starts[first]])
            reached, done, removed = starts[end], end, removed + end - first
    rest = "".join([*kept, text[reached:]])
    return (rest if rest.strip() else ""), removed


def _overlapping(lists: DataFrame, block_words: int) -> DataFrame:
    """``doc_id, version, first_id, first_version``: which documents to align with which earlier ones."""
    def piece(line: Column, place: Column) -> Column:
        """What starts at a line: the line alone if it is long, or with the next one; nothing at a short last line."""
        size, following = F.get("sizes", place), F.get("lines", place + 1)
        both = F.struct(place.alias("place"), F.xxhash64(line, following).alias("hash"), (size + F.get("sizes", place + 1)).alias("size"))
        return F.when(size >= block_words, F.struct(place.alias("place"), line.alias("hash"), size.alias("size"))).when(following.isNotNull(), both)

    lines = lists.select("doc_id", "version", F.inline(F.filter(F.transform("lines", piece), lambda x: x.isNotNull())))
    holders = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "version")).alias("first"), F.max("doc_id").alias("last_id"))
    # Small tables of their own: a join of two plain shuffles can split a very common line.
    shared = stored(holders.where("first.doc_id < last_id").select("hash", F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version")), "line-holders")
    later = lines.join(shared, "hash").where("doc_id > first_id")
    found = later.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("place", "size", "first_id", "first_version"))).alias("found"))

    @F.pandas_udf("array<struct<first_id: long, first_version: long>>")
    def holders_of(places: pd.Series, sizes: pd.Series, ids: pd.Series, versions: pd.Series) -> pd.Series:
        each = (_holders(*row, block_words) for row in zip(places, sizes, ids, versions, strict=True))
        return pd.Series([[{"first_id": i, "first_version": v} for i, v in some] for some in each], dtype=object)

    named = holders_of(*[F.col(f"found.{c}") for c in ("place", "size", "first_id", "first_version")])
    return found.where(F.aggregate("found.size", F.lit(0), lambda a, n: a + n) >= block_words).select("doc_id", "version", F.inline(named))


def find_repeats(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``repeats``, the blocks of lines that an earlier document has."""
    ready_for_python(docs.sparkSession)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hashed_lines(text) for text in batch.pop("text")]
            yield batch.assign(lines=pd.Series([x for x, _ in found], batch.index, object), sizes=pd.Series([n for _, n in found], batch.index, object))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [
                common_blocks(earlier.tolist(), later.tolist(), sizes.tolist(), block_words)
                for earlier, later, sizes in zip(batch["earlier"], batch["lines"], batch["sizes"], strict=True)
            ]
            found = batch[["doc_id", "version"]].assign(
                firsts=pd.Series([[a for a, _ in some] for some in blocks], batch.index, object),
                ends=pd.Series([[b for _, b in some] for some in blocks], batch.index, object))
            yield found[[bool(some) for some in blocks]]

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    lists = stored(texts.mapInPandas(split, "doc_id long, version long, lines array<long>, sizes array<int>"), "line-lists")
    lists = lists.where(F.size("lines") > 0)
    pairs = stored(_overlapping(lists, block_words), "overlapping")
    once = lists.dropDuplicates(["doc_id", "version"])
    earlier = once.select(F.col("doc_id").alias("first_id"), F.col("version").alias("first_version"), F.col("lines").alias("earlier"))
    pairs = pairs.join(once, ["doc_id", "version"]).join(earlier, ["first_id", "first_version"])
    blocks = pairs.select("doc_id", "version", "lines", "sizes", "earlier").mapInPandas(compare, "doc_id long, version long, firsts array<int>, ends array<int>")
    return blocks.select("doc_id", "version", F.inline(F.arrays_zip(F.col("firsts").alias("first"), F.col("ends").alias("end")))).groupBy(
        "doc_id", "version").agg(F.collect_set(F.struct("first", "end")).alias("repeats"))


def drop_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated blocks cut from ``text``, and ``lines_removed``, which replaces a column of that name."""
    names = docs.drop("lines_removed").columns
    docs = set_aside(docs.drop("lines_removed"), "doc_id", "text")
    repeats = find_repeats(docs, block_words).withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    joined = docs.join(repeats, (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if t is None else without_runs(t, list(zip(a, b, strict=True))) for t, a, b in zip(texts, firsts, ends, strict=True)]
        return pd.DataFrame(done, columns=["text", "removed"])

    hit = F.col("repeats").isNotNull()
    joined = joined.withColumn("_cut", cut(F.when(hit, docs["text"]), "repeats.first", "repeats.end"))
    cleaned = F.when(hit, F.col("_cut.text")).otherwise(docs["text"])
    columns = [cleaned.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, F.col("_cut.removed")).toDF(*names, "lines_removed")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    return drop_repeated_lines(read_columns(spark, data_dir, "documents", ["doc_id", "text"]))
