"""Phrases whose words keep company, mined from whole documents.

A corpus has nearly as many different word sequences as words, and few of them
are frequent.  So sequences are first counted as numbers.  Each batch of text
becomes one prefix polynomial over its words' hashes, and the difference of two
prefixes is the Rabin-Karp fingerprint of the words between them.  Fingerprints
go through the shuffle packed, six bytes each, and are summed up there.  Those
that are frequent leave a mark in a bitmap of fixed size.

Then the texts are read again.  A sequence with a mark is looked up at its first
place in the batch, compared word by word, and only then written out and counted
as text.  Sequences that share a fingerprint or a mark are thereby told apart, so
that counts are exact and only frequent phrases ever become strings.  A full bitmap would cost
time, never rows.

Words and pieces: A-Z are lower-cased, ``.,;:!?`` and line breaks end a piece, spaces
and tabs a word.  Null texts count as empty, a null group as ``und``.  Repeated rows count
as often as they occur.  An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python, spread, stored

#: Rarer phrases are no candidates.
MIN_COUNT = 10
#: Words of the longest candidate.
MAX_WORDS = 3
#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
INSIDE_PERCENT = 50
#: Phrases reported for each group.
TOP = 2000

#: Characters of text that are looked at together.
CHARS_AT_ONCE = 5_000_000
#: Size of the bitmap of frequent fingerprints: 16 MB, whatever the size of the corpus.
MARKS = 1 << 27

_END = b"\xff"  # in no UTF-8 text
_BYTES = bytes.maketrans(b".,;:!?\n\v\f\r\t", _END * 10 + b" ")
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words:
    """The words of some texts in a row, each text and piece followed by an end mark."""

    def __init__(self, texts: list[str]):
        joined = _END.join([text.encode().lower().translate(_BYTES) for text in texts])
        words = (joined + _END).replace(_END, b" \xff ").split()
        number = {word: n for n, word in enumerate(dict.fromkeys([_END, *words]))}
        self.distinct = list(number)
        self.codes = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        self.total = int(np.count_nonzero(self.codes))
        self._ends = np.concatenate([[0], np.cumsum(self.codes == 0, dtype=np.int32)])

    def places(self, size: int) -> np.ndarray:
        """Where ``size`` words follow each other within a piece."""
        return np.flatnonzero(self._ends[size:] == self._ends[:-size]) if size < len(self._ends) else np.zeros(0, np.int64)

    def fingerprints(self, max_words: int, seed: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: their places and fingerprints."""
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in self.distinct], np.uint64)[self.codes]
        n = len(hashes)
        powers = np.cumprod(np.full(n, _BASE, np.uint64), dtype=np.uint64)
        back = np.cumprod(np.full(n, _INVERSE, np.uint64), dtype=np.uint64)
        prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
        for size in range(1, max_words + 1):
            at = self.places(size)
            salt = np.uint64(xxhash.xxh64_intdigest(f"{size}:{seed}"))
            mixed = (prefix[at + size] - prefix[at]) * back[at] + salt
            mixed ^= mixed >> np.uint64(32)
            yield size, at, mixed * np.uint64(_BASE)

    def counted(self, at: np.ndarray, size: int) -> tuple[list[str], np.ndarray]:
        """The different phrases of ``size`` words at some places, compared by their words, and their counts."""
        columns = [self.codes[at + k] for k in range(size)]
        order = np.lexsort(columns)
        columns = [c[order] for c in columns]
        new = np.ones(len(at), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        first = np.flatnonzero(new)
        words = [[self.distinct[code] for code in c[first].tolist()] for c in columns]
        phrases = [b" ".join(phrase).decode() for phrase in zip(*words, strict=True)]
        return phrases, np.diff(np.append(first, len(at)))


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The words of a few million characters of one group at a time."""
    for batch in batches:
        for group, texts in batch.groupby("grp", sort=False)["text"]:
            for _, some in texts.groupby(texts.str.len().cumsum() // CHARS_AT_ONCE, sort=False):
                yield group, Words(some.tolist())


def _mark(fingerprints: np.ndarray, buckets: int, marks: int) -> np.ndarray:
    """The place of each fingerprint in the bitmap; a bucket's places lie together."""
    width = marks // buckets
    return (fingerprints >> np.uint64(64 - buckets.bit_length() + 1)) * np.uint64(width) + (fingerprints & np.uint64(width - 1))


def frequent_marks(texts: DataFrame, max_words: int, min_count: int, buckets: int, marks: int) -> np.ndarray:
    """A bitmap with a mark for every word sequence that occurs at least ``min_count`` times."""
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, words in _parts(batches):
            every = np.sort(np.concatenate([f for _, _, f in words.fingerprints(max_words, group)]))
            first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
            counts = np.minimum(np.diff(np.append(first, len(every))), 255).astype(np.uint8)
            every = every[first]
            bounds = np.searchsorted(every >> shift, np.arange(buckets + 1, dtype=np.uint64)).tolist()
            low = every.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            rows = [(n, low[a:b].tobytes(), counts[a:b].tobytes()) for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
            yield pd.DataFrame(rows, columns=["bucket", "low", "counts"])

    def marked(bucket: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(bucket["low"]), np.uint8).reshape(-1, 6)
        whole = np.zeros((len(low), 8), np.uint8)
        whole[:, :6] = low
        fingerprints = whole.view("<u8").ravel()
        order = np.argsort(fingerprints)
        fingerprints, counts = fingerprints[order], np.frombuffer(b"".join(bucket["counts"]), np.uint8)[order]
        first = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]]))
        often = fingerprints[first][np.add.reduceat(counts, first, dtype=np.int64) >= min_count]
        bits = np.zeros(marks // buckets, np.uint8)
        bits[often & np.uint64(len(bits) - 1)] = 1
        return pd.DataFrame({"bucket": [bucket["bucket"].iloc[0]], "marks": [np.packbits(bits).tobytes()]})

    each = texts.mapInPandas(packed, "bucket int, low binary, counts binary")
    rows = each.groupBy("bucket").applyInPandas(marked, "bucket int, marks binary").toLocalIterator()
    bitmap = np.zeros((buckets, marks // buckets // 8), np.uint8)
    for row in rows:  # ``marks`` bits in all
        bitmap[row.bucket] = np.frombuffer(row.marks, np.uint8)
    return bitmap.ravel()


def count_phrases(docs: DataFrame, group: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, marks: int = MARKS) -> DataFrame:
    """``grp, size, phrase, f``: exact counts of all sequences of up to ``max_words`` words that occur ``min_count`` times.

    The row of size 0 has the number of all words of the group.  ``marks`` is the
    size of the bitmap in bits, a power of two; the result doesn't depend on it.
    """
    if min_count > 255:
        raise ValueError("min_count can be 255 at most")
    spark = docs.sparkSession
    ready_for_python(spark)
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"), "text").where("text is not null")
    buckets = min(1 << (4 * spread(texts)).bit_length(), 1 << 16, marks >> 3)
    shipped = spark.sparkContext.broadcast(frequent_marks(texts, max_words, min_count, buckets, marks))

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = shipped.value
        for grp, words in _parts(batches):
            yield pd.DataFrame({"grp": [grp], "size": [0], "phrase": [""], "f": [words.total]})
            for size, at, fingerprints in words.fingerprints(max_words, grp):
                mark = _mark(fingerprints, buckets, marks)
                marked = at[(bitmap[mark >> np.uint64(3)] << (mark & np.uint64(7)).astype(np.uint8)) & 0x80 > 0]
                if len(marked):
                    found, counts = words.counted(marked, size)
                    yield pd.DataFrame({"grp": grp, "size": size, "phrase": found, "f": counts})

    counted = texts.mapInPandas(phrases, "grp string, size int, phrase string, f long")
    return counted.groupBy("grp", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("size") == 0))


def mine_collocations(docs: DataFrame, group: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each group by how much more often their parts meet than the parts' counts suggest.

    A phrase ``a`` cut into parts ``l`` and ``r`` scores ``1000000 * a * a / (l * r)``,
    rounded down; its weakest cut counts.  ``n`` is the number of all words of the group.
    """
    counts = stored(count_phrases(docs, group, max_words, min_count), "phrase-counts")
    candidates = counts.where("size > 1").select("grp", "size", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    part = counts.where("size > 0").select("grp", "phrase", "f")

    def joined(first: str, length: str):
        return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left_part", joined("1", "k")).withColumn("right_part", joined("k + 1", "size - k"))
    cuts = cuts.join(part.toDF("grp", "left_part", "l"), ["grp", "left_part"]).join(part.toDF("grp", "right_part", "r"), ["grp", "right_part"])
    big = "cast({} as decimal(15, 0))".format  # products of three such numbers are exact
    score = F.expr(f"({big('a')} * {big('a')} * cast(1000000 as decimal(7, 0))) div ({big('l')} * {big('r')})")
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k"))
    scored = cuts.withColumn("score", score).groupBy("grp", "size", "phrase", "a").agg(weakest.alias("cut"))

    inner = candidates.where("size > 2").select(
        "grp", "a", "size", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("length")
    ).select("grp", "a", "length", "words", F.explode(F.expr("sequence(1, size - length + 1)")).alias("first"))
    around = inner.groupBy("grp", joined("first", "length").alias("phrase")).agg(F.max("a").alias("around"))
    scored = scored.join(around, ["grp", "phrase"], "left").where(f"around is null or 100 * around < {INSIDE_PERCENT} * a")

    best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("grp", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "grp").select(
        F.col("grp").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return mine_collocations(read_columns(spark, data_dir, "documents", ["lang", "text"]))
