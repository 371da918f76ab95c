"""Phrase mining against plain counting."""

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from folders import data_root

from textmill.llm import collocations
from textmill.llm.collocations import count_phrases, mine_collocations


def plain(rows, min_count, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in often.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    around[inner] = max(around[inner], a)
        found = []
        for p, a in often.items():
            if around[p] and 100 * around[p] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(seed):
    draw = random.Random(seed)
    words = ["The", "the", "cat", "sat", "on", "a", "mat", "é", "É", "x y", "\x00", "\x1f"]
    gaps = [" "] * 9 + ["\t", "  ", ", ", ".", "\n", "\r\n", "!?"]
    return [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 60)))) for _ in range(150)] + [("en", None), ("fr", "")]


def test_made_up_texts(spark):
    rows = made_up(1)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(map(tuple, mine_collocations(docs, min_count=5, top=40).collect()))
    assert got == plain(rows, 5, 40)


def test_full_bitmap_changes_nothing(spark):
    docs = spark.createDataFrame(made_up(2), "lang string, text string").repartition(3)
    few, many = (sorted(map(tuple, count_phrases(docs, min_count=5, marks=m).collect())) for m in (1 << 9, 1 << 22))
    assert few == many


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_documents(spark, folder):
    table = os.path.join(data_root(), folder, "documents.parquet")
    rows = [(r["lang"], r["text"]) for r in pq.read_table(table, columns=["lang", "text"]).to_pylist()]
    got = sorted(map(tuple, collocations.document_collocations(spark, os.path.dirname(table)).collect()))
    assert got == plain(rows, 10, 2000)


def test_counts_past_64_bits(spark):
    # 3e12 occurrences squared and times a million need more than 64 bits.
    a = 3 * 10**12
    row = spark.range(1).selectExpr(f"({a}L) as a")
    big = "cast(a as decimal(15, 0))"
    assert row.selectExpr(f"({big} * {big} * cast(1000000 as decimal(7, 0))) div ({big} * {big})").first()[0] == 10**6


def test_empty(spark):
    docs = spark.createDataFrame([], "lang string, text string, phrase string")
    assert mine_collocations(docs).count() == 0
    assert count_phrases(docs).count() == 0
