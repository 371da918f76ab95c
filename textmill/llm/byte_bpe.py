"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A batch of texts is cut into words, and every distinct word becomes part of
one long symbol sequence.  An inverted index leads from each mergeable pair
to all its positions in that sequence.  Merges are applied in rank order to
all positions of a pair together, and only the neighbours of a merged pair
are indexed anew.  The cost follows the number of distinct words, not the
length of the text.

Rank files hold one ``base64-bytes rank`` pair per line.  Ids are returned
packed as little-endian unsigned 32-bit integers, the layout of training shards.

Null texts count as empty and give no ids.  Any valid text decodes to the bytes
it was made from.  Repeated rows and extra columns pass through unchanged.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python

#: How the vocabulary's rank files expect text to be split into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words remembered by one task before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Longer pieces of text are forgotten once their batch is done, which bounds the memory in bytes too.
REMEMBERED_LENGTH = 64

#: Characters of texts whose new words are encoded together.
CHARS_AT_ONCE = 5_000_000

_GAP, _GONE = -1, -2


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MergeTable:
    """What each pair of tokens of a vocabulary merges into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.merges = {
            (ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.results = np.array([self.merges[x] for x in self.pairs.tolist()], np.int64)
        #: The same for pairs of single bytes.
        self.of_bytes = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int32)
        #: Tokens that can go on to a merge of lower rank than their own.
        parts = ((x >> 32, x & 0xFFFFFFFF, rank) for x, rank in self.merges.items())
        self.unruly = {part for left, right, rank in parts for part in (left, right) if rank < part >= 256}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that neighbouring tokens merge into; -1 where they don't."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.results[at], -1)

    def encode_word(self, word: bytes) -> list[int]:
        """One word by itself: always merge the leftmost pair of the lowest rank."""
        tok = self.single[np.frombuffer(word, np.uint8)].tolist()
        n, merges = len(tok), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        todo = [(r, i) for i in range(n - 1) if (r := merges.get((tok[i] << 32) + tok[i + 1], -1)) >= 0]
        heapify(todo)
        while todo:
            rank, i = heappop(todo)
            j = after[i]
            if tok[i] == _GONE or j >= n or merges.get((tok[i] << 32) + tok[j]) != rank:
                continue
            tok[i], tok[j] = rank, _GONE
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := merges.get((rank << 32) + tok[k], -1)) >= 0:
                    heappush(todo, (r, i))
            if (p := before[i]) >= 0 and (r := merges.get((tok[p] << 32) + rank, -1)) >= 0:
                heappush(todo, (r, p))
        return [t for t in tok if t != _GONE]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of all words, found together, merge by merge."""
        text = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        starts = np.cumsum([1, *[len(w) + 1 for w in words]])
        tok = self.single[text]
        tok[starts - 1] = _GAP
        after, before = np.arange(1, len(tok) + 1, dtype=np.int32), np.arange(-1, len(tok) - 1, dtype=np.int32)
        positions: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            by_rank = np.argsort(ranks, kind="stable")
            at, ranks = at[by_rank], ranks[by_rank]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            firsts = [0, *cuts.tolist()] if len(ranks) else []
            for rank, x, y in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(at)], strict=False):
                if rank in positions:
                    positions[rank].append(at[x:y])
                else:
                    positions[rank] = [at[x:y]]
                    heappush(order, rank)

        inside = np.flatnonzero((tok[:-1] >= 0) & (tok[1:] >= 0)).astype(np.int32)
        index(inside, self.of_bytes[text[inside].astype(np.int32) * 256 + text[inside + 1]])
        del inside, text
        alone: list[np.ndarray] = []
        while order:
            rank = heappop(order)
            at = np.concatenate(positions.pop(rank))
            at.sort()
            at = at[(tok[at] >= 0) & (self.merged(tok[at], tok[after[at]]) == rank)]
            if (at[1:] <= after[at[:-1]]).any():  # overlapping pairs: the leftmost goes first
                kept, taken = [], -1
                for i, j in zip(at.tolist(), after[at].tolist(), strict=True):
                    if i > taken:
                        kept.append(i)
                        taken = j
                at = np.array(kept, np.int32)
            if not len(at):
                continue
            second = after[at]
            tok[at], tok[second] = rank, _GONE
            after[at] = third = after[second]
            before[third] = at
            first = before[at]
            touched = np.concatenate([first, at])
            ranks = self.merged(tok[touched], tok[np.concatenate([at, third])])
            if rank in self.unruly:  # there the next merge of a word may come before this one's other places
                alone.append(np.concatenate([at, at])[(ranks >= 0) & (ranks < rank)])
                alone.append(at[1:][first[1:] == at[:-1]])
            index(touched, ranks)
        kept = tok >= 0
        ids, ends = tok[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept)).tolist()
        firsts = starts.tolist()
        out = [ids[ends[x - 1] : ends[y - 1]] for x, y in zip(firsts, firsts[1:], strict=False)]
        if alone:
            for n in set((np.searchsorted(starts, np.concatenate(alone), "right") - 1).tolist()):
                out[n] = np.array(self.encode_word(words[n]), "<u4").tobytes()
        return out


#: White space on both sides of a single space: cutting at that space would split a run.
_WIDE_GAP = regex.compile(r"\s (?:\s|$)")


def _chunks(text: str, words: regex.Pattern) -> list[str]:
    """Cut a text where words always end; the pieces joined are the text."""
    if not text:
        return []
    if _WIDE_GAP.search(text):
        return words.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]] if first else [" " + x for x in rest]


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.table, self.words = MergeTable(read_ranks(rank_lines)), regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new: set[str] = set()
        for text in texts:
            new.update(_chunks(text, self.words))
        new.difference_update(self.known)
        distinct = list({word for chunk in new for word in self.words.findall(chunk)})
        packed = dict(zip(distinct, self.table.encode_words([w.encode() for w in distinct]), strict=True))
        for chunk in new:
            self.known[chunk] = packed.get(chunk) or b"".join([packed[w] for w in self.words.findall(chunk)])
        done = [b"".join(map(self.known.__getitem__, _chunks(text, self.words))) for text in texts]
        for chunk in new:
            if len(chunk) > REMEMBERED_LENGTH:
                del self.known[chunk]
        return done


def _rank_file(vocabulary: str) -> bytes:
    with open(vocabulary, "rb") as f:
        return f.read()


def _decoder(rank_lines: bytes) -> Callable[[bytes | None], bytes]:
    token = {rank: token for token, rank in read_ranks(rank_lines).items()}.__getitem__
    return lambda packed: b"".join(map(token, np.frombuffer(packed or b"", "<u4").tolist()))


def encode_column(spark: SparkSession, text: Column, vocabulary: str, pattern: str = SPLIT_PATTERN, decode: bool = False) -> Column:
    """Packed token ids of a text column, a struct with the field ``token_ids``.

    ``vocabulary`` is the path of a rank file.  With ``decode`` the struct also
    has the bytes that the ids decode to, in ``decoded``.
    """
    ready_for_python(spark)
    ranks = spark.sparkContext.broadcast(_rank_file(vocabulary))

    @F.pandas_udf("token_ids binary, decoded binary" if decode else "token_ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(ranks.value, pattern)
        decoded = _decoder(ranks.value) if decode else None
        for texts in batches:
            done: list[bytes] = []
            part = texts.str.len().cumsum() // CHARS_AT_ONCE
            for _, some in texts.groupby(part, sort=True):
                done += encoder.encode(some.tolist())
            out = pd.DataFrame({"token_ids": pd.Series(done, dtype=object)})
            yield out.assign(decoded=[decoded(ids) for ids in done]) if decoded else out

    return encode(F.coalesce(text, F.lit("")))


def decode_column(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The bytes that packed token ids stand for."""
    ready_for_python(spark)
    ranks = spark.sparkContext.broadcast(_rank_file(vocabulary))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoded = _decoder(ranks.value)
        for packed in batches:
            yield pd.Series([decoded(ids) for ids in packed], dtype=object)

    return decode(ids)


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with their packed token ids in ``token_ids`` and the count in ``n_tokens``.

    Columns of those names that ``docs`` already has are replaced.
    """
    ids = encode_column(docs.sparkSession, F.col("text"), vocabulary or default_vocabulary())["token_ids"]
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, the digest of its ids and that of the bytes they decode to."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", encode_column(spark, F.col("text"), default_vocabulary(), decode=True).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
