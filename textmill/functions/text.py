"""Cleaning steps as Spark column expressions.

Each function maps a string column to a string column, keeps null as null
and runs inside the JVM (regular expressions, ``translate``, array
higher-order functions), so whole cleaning profiles compile into a single
projection over the scan.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.functions import patterns as P


def _re(col: Column, pattern: str, replacement: str = "") -> Column:
    return F.regexp_replace(col, F.lit(pattern), F.lit(replacement))


def _where(col: Column, test: Callable[[Column], Column], change: Callable[[Column], Column]) -> Column:
    """``change`` of the texts that pass ``test``, and all others as they are.

    A cheap test spares most texts a costly expression.  The text itself is
    computed once: a plain ``when`` would repeat all steps before it.
    """
    return F.get(F.transform(F.array(col), lambda t: F.when(test(t), change(t)).otherwise(t)), 0)


def strip_mentions(col: Column) -> Column:
    """Delete every retweeted handle, then every mention with the character after it."""
    return _where(col, lambda t: F.contains(t, F.lit("@")), lambda t: _re(_re(t, P.RETWEET), P.MENTION))


def strip_links(col: Column) -> Column:
    """Delete web links, then short links, then picture links."""
    marks = ("://", "www.", "ly/", "com/")  # every link has one of them
    return _where(col, lambda t: reduce(or_, [F.contains(t, F.lit(m)) for m in marks]),
                  lambda t: _re(_re(_re(t, P.WEB_LINK), P.SHORT_LINK), P.PICTURE))


def expand_contractions(col: Column, forms: dict[str, str]) -> Column:
    """Replace each whole word (a run of letters and apostrophes) found in ``forms``.

    Matching ignores case and reads U+2019 as an apostrophe; the expansion is
    inserted exactly as stored.  The text is cut once into alternating word
    and non-word runs, each word found in the set of forms is looked up in a
    literal map (a bounded lexicon), and the runs are joined again: one regex
    pass per document whatever the number of forms, all inside the JVM.
    """
    if not forms:
        return col
    word = "[\\p{L}'\\x{2019}]"
    runs = F.regexp_extract_all(col, F.lit(f"({word}+|[^'\\x{{2019}}\\p{{L}}]+)"), 1)
    lowered: dict[str, str] = {}
    for form in sorted(forms, reverse=True):
        lowered[form.lower()] = forms[form]
    table = F.create_map(*[F.lit(x) for k in sorted(lowered) for x in (k, lowered[k])])
    key = lambda r: F.lower(F.replace(r, F.lit("\u2019"), F.lit("'")))
    # A map is searched from its start to its end, a set by hash; most words are in neither.
    swapped = F.transform(runs, lambda r: F.when(key(r).isin(*lowered), F.try_element_at(table, key(r))).otherwise(r))
    return F.array_join(swapped, "")


def lowercase(col: Column) -> Column:
    return F.lower(col)


@lru_cache(maxsize=1)
def _one_to_one_folds() -> tuple[str, str]:
    """Characters of the Basic Multilingual Plane whose compatibility
    decomposition leaves exactly one ASCII character, and that character."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def fold_to_ascii(col: Column, folds: dict[str, str] | None = None) -> Column:
    """NFKD-fold to ASCII and drop whatever is left outside ASCII.

    ``folds`` (character -> ASCII text) takes precedence; it must cover the
    characters whose fold is longer than one character.  Single-character
    folds of other characters come from the Unicode tables.
    """
    folds = folds or {}
    src, dst = _one_to_one_folds()
    table = dict(zip(src, dst))
    multi = {}
    for ch, out in folds.items():
        if len(ch) != 1:
            continue
        if len(out) == 1:
            table[ch] = out
        else:
            table.pop(ch, None)
            if out:
                multi[ch] = out
    keys = "".join(table)

    def folded(t: Column) -> Column:
        out = F.translate(t, keys, "".join(table[k] for k in keys))
        for ch in sorted(multi):
            out = F.replace(out, F.lit(ch), F.lit(multi[ch]))
        return _re(out, "[^\\x00-\\x7F]")

    if any(ch.isascii() for ch in folds):
        return folded(col)
    return _where(col, lambda t: F.octet_length(t) > F.char_length(t), folded)


def strip_digits(col: Column) -> Column:
    """Delete ASCII digits, then any word that still holds a decimal digit."""
    word = "[\\p{L}\\p{N}_]"
    # Tried at the start of a word only, and without going back: long words would take the square of their length.
    numbered = f"(?<!{word})[\\p{{L}}\\p{{N}}_&&[^\\p{{Nd}}]]*+\\p{{Nd}}{word}*+"
    return _where(col, lambda t: F.rlike(t, F.lit("\\p{Nd}")), lambda t: _re(_re(t, "[0-9]+"), numbered))


def strip_punctuation(col: Column, profile: str = "lda") -> Column:
    """Replace each run of the profile's punctuation with one space."""
    chars = {"lda": P.LDA_PUNCTUATION, "kmeans": P.KMEANS_PUNCTUATION}[profile]
    return _re(col, P.char_class(chars) + "+", " ")


def collapse_whitespace(col: Column) -> Column:
    """Turn each white-space run into one space, without trimming."""
    return _re(col, P.WS + "+", " ")


def drop_stopwords(col: Column, stops: list[str]) -> Column:
    """Split at single spaces, drop pieces equal to a stop term, join with spaces.

    The membership test compiles to a hash-set lookup (``InSet``).
    """
    pieces = F.split(col, " ", -1)
    if not stops:
        return F.array_join(pieces, " ")
    kept = F.filter(pieces, lambda p: ~p.isin(*stops))
    return F.array_join(kept, " ")


def word_tokens(col: Column) -> Column:
    """Runs of characters other than white space, '#' and backslash; '#' and
    backslash are tokens of their own."""
    return F.regexp_extract_all(col, F.lit(f"([^{P.WS_CHARS}#\\\\]+|[#\\\\])"), 1)


def space_tokens(col: Column) -> Column:
    """Maximal runs of non-white-space characters (no empty tokens)."""
    return F.regexp_extract_all(col, F.lit(f"({P.NOT_WS}+)"), 1)
