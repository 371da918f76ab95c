"""Exact token counts at every prefix of a text, for piece vocabularies merged by score.

The last token of a prefix decides how the prefix is encoded: take that token
away, and what is left is encoded as it would be alone.  So each place of a text
needs one token only, the vocabulary piece ending there that doesn't merge into
the token before it, and the count of the prefix is that of the shorter one plus
one.  One pass over a text therefore gives the count of every prefix.  Whether a
text fits a limit, where to cut it for a budget, or how many tokens a part adds,
can then be read off without encoding anything again.

No piece goes on after a word's end, so words are counted one by one and
remembered.  Files are those of sentencepiece, of the byte-fallback merge kind
that leaves text as it is; others raise an error.

Null texts count as empty and have no tokens.  Repeated rows and extra columns
pass through; columns that share the name of a result are replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from textmill.llm.common import read_columns, ready_for_python

#: Documents with more tokens than this don't fit the context of the model.
CONTEXT_TOKENS = 4096

#: Words, and pairs of neighbouring tokens, that one Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000

#: Longer words are counted each time.
LONGEST_REMEMBERED = 60

#: Characters of texts whose words are counted together.
CHARS_AT_ONCE = 5_000_000

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n[^{SPACE}\n]*")
_NORMAL, _BYTE, _UNKNOWN, _CONTROL = 1, 6, 2, 3


class PrefixCounter:
    """Counts the tokens of every prefix of a text."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        text, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (
            proto.trainer_spec.model_type != proto.trainer_spec.BPE
            or not proto.trainer_spec.byte_fallback
            or text.precompiled_charsmap
            or text.remove_extra_whitespaces
            or not text.escape_whitespaces
            or not text.add_dummy_prefix
            or not kinds <= {_NORMAL, _BYTE, _UNKNOWN, _CONTROL}
        ):
            raise ValueError("needs a merge vocabulary with byte fallback that leaves text unchanged")
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.scores):
            raise ValueError("needs a vocabulary whose pieces end with the word")
        #: The number of every piece, and -1 for what is only the end of one.
        self.endings = {piece[k:]: -1 for piece in self.scores for k in range(len(piece))}
        self.endings |= {piece: number for number, piece in enumerate(self.scores)}
        self.names = list(self.scores)
        self.apart: dict[int, bool] = {}
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        """The pieces of a short text: the neighbours of highest score merge first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, pair: int) -> bool:
        """Whether two tokens stay what they are next to each other; see ``count_words`` for the pair's number."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        left, right = divmod(pair, len(self.names))
        parts = [self.names[left - 1], self.names[right]] if left else [self.names[right]]
        self.apart[pair] = answer = self.pieces("".join(parts)) == parts
        return answer

    def count_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with the token counts of its first 0, 1, 2, ... characters.

        In alphabetical order a word mostly shares a prefix with the one before,
        whose counts then stand.  The list is used again for the next word.
        """
        ending, known, size = self.endings.get, self.apart.get, len(self.names)
        # The last token of each prefix, as one more than its number times the vocabulary's size.
        # Nothing merges with a letter that no piece has; it counts as the start of a word.
        counts, last, before = [0], [0], ""
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                same += 1
            del counts[same + 1 :], last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                start = end - 2
                while start >= 0 and (piece := ending(word[start:end])) is not None:
                    if piece >= 0:
                        pair = last[start] + piece
                        if (fits := known(pair)) or (fits is None and self.stay_apart(pair)):
                            counts.append(counts[start] + 1)
                            last.append((piece + 1) * size)
                            break
                    start -= 1
                else:
                    letter = word[end - 1]
                    piece = ending(letter, -1)
                    counts.append(counts[-1] + (1 if piece >= 0 else len(letter.encode())))
                    last.append((piece + 1) * size)
            before = word
            yield word, counts

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut where no piece goes on: before white space that follows something else, and at line breaks."""
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE in text:
            return _WORD.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n")).split(" ")

    def totals(self, texts: Iterable[str]) -> list[int]:
        """Tokens of each whole text."""
        split = [self.words(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        self.known.update((word, counts[-1]) for word, counts in self.count_words(new))
        done = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return done

    def prefixes(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Tokens of the first 1, 2, ... characters of each text."""
        split = [self.words(text) for text in texts]
        known = {word: np.array(counts[1:], np.int32) for word, counts in self.count_words(set().union(*split))}
        return [self._joined([known[word] for word in words]) for words in split]

    @staticmethod
    def _joined(each: list[np.ndarray]) -> np.ndarray:
        if not each:
            return np.zeros(0, np.int32)
        before = np.cumsum([0, *[counts[-1] for counts in each[:-1]]], dtype=np.int32)
        counts = np.concatenate(each) + np.repeat(before, [len(counts) for counts in each])
        return counts[1:]  # without the space that stands before every text


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    """One counter for all tasks of a Python worker, so that words stay known."""
    return PrefixCounter(model)


def default_vocabulary() -> str:
    """The 32k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shipped(spark: SparkSession, vocabulary: str | None):
    ready_for_python(spark)
    with open(vocabulary or default_vocabulary(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _parts(texts: pd.Series) -> Iterator[pd.Series]:
    """Neighbouring texts of a few million characters together."""
    for _, some in texts.groupby(texts.str.len().cumsum() // CHARS_AT_ONCE, sort=True):
        yield some


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the count at the last prefix of ``text``."""
    model = _shipped(docs.sparkSession, vocabulary)

    @F.pandas_udf("long")
    def total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model.value)
        for texts in batches:
            yield pd.Series([n for some in _parts(texts) for n in counter.totals(some)], dtype="int64")

    return docs.withColumn("n_tokens", total(F.coalesce("text", F.lit(""))))


def prefix_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``prefix_tokens``: element k is the token count of the first k characters of ``text``."""
    model = _shipped(docs.sparkSession, vocabulary)

    @F.pandas_udf("array<int>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model.value)
        for texts in batches:
            yield pd.Series([counts for some in _parts(texts) for counts in counter.prefixes(some)], dtype=object)

    return docs.withColumn("prefix_tokens", prefixes(F.coalesce("text", F.lit(""))))


def longest_within(prefix_tokens: Column, budget: int | Column) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one, so all are looked at.
    """
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    fitting = F.transform(prefix_tokens, lambda count, place: F.when(count <= budget, place + 1))
    return F.coalesce(F.array_max(fitting), F.lit(0))


def truncate(docs: DataFrame, budget: int, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with every ``text`` cut to its longest prefix of at most ``budget`` tokens."""
    counted = prefix_counts(docs, vocabulary)
    kept = F.col("text").substr(F.lit(1), longest_within(F.col("prefix_tokens"), budget))
    return counted.withColumn("text", kept).select(*docs.columns)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over the model's context."""
    counted = count_tokens(read_columns(spark, data_dir, "documents", ["doc_id", "text"]))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
