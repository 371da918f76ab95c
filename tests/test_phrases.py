"""Phrase scores equal a brute-force count over small token lists, including
empty and single-token documents; n-grams never cross documents."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from textmill.operators import phrases as PH

DOCS = [
    (1, ["new", "york", "city", "new", "york"]),
    (2, ["new", "york", "times"]),
    (3, []),
    (4, ["york"]),
    (5, ["city", "new", "york", "city"]),
    (6, None),
]


def _brute(n, min_count):
    toks = [t for _, ts in DOCS for t in (ts or [])]
    uni = Counter(toks)
    grams = Counter(tuple(ts[i:i + n]) for _, ts in DOCS for i in range(len(ts or []) - n + 1))
    N = len(toks)
    out = {}
    for g, c in grams.items():
        if c >= min_count:
            out[g] = (c, math.log2(c * N ** (n - 1) / math.prod(uni[w] for w in g)))
    return out


def _tokens(spark):
    return spark.createDataFrame(DOCS, "doc_id long, tokens array<string>").selectExpr(
        "doc_id", "coalesce(tokens, array()) AS tokens")


def test_pmi_matches_brute_force(spark):
    toks = _tokens(spark)
    for n in (2, 3):
        got = {tuple(r[:n]): (r.frequency, r.pmi) for r in PH.ngram_pmi(toks, n, 1).collect()}
        want = _brute(n, 1)
        assert set(got) == set(want)
        for g in want:
            assert got[g][0] == want[g][0] and abs(got[g][1] - want[g][1]) < 1e-9
    # ('york', 'york') would only appear across documents 1/2 or 4/5.
    assert ("york", "york") not in _brute(2, 1)


def test_shared_gram_table(spark):
    table = PH.gram_table(_tokens(spark), 2, 3)
    two = {tuple(r[:2]): r.frequency for r in PH.ngram_pmi(None, 2, 2, table).collect()}
    assert two == {g: c for g, (c, _) in _brute(2, 2).items()}


def test_sketch_keeps_all_frequent_pairs(spark, monkeypatch):
    draw = random.Random(4)
    docs = [(i, [f"t{min(int(draw.expovariate(0.05)), 400)}" for _ in range(60)]) for i in range(200)]
    tokens = spark.createDataFrame(docs, "doc_id long, tokens array<string>")
    want = {g: c for g, c in Counter((a, b) for _, ts in docs for a, b in zip(ts, ts[1:])).items() if c >= 8}
    pairs = tokens.select(F.inline(PH._ngrams(F.col("tokens"), 2)))
    for slots in (PH.SKETCH_SLOTS, 300):  # with few counters rare pairs pass too, and are dropped later
        monkeypatch.setattr(PH, "SKETCH_SLOTS", slots)
        assert {(r.w1, r.w2): r.frequency for r in PH.ngram_pmi(tokens, 2, 8).collect()} == want
        passed = PH.maybe_frequent(pairs, ["w1", "w2"], 8).distinct().count()
        assert len(want) <= passed < len(want) + 10 if slots > 300 else passed > len(want) + 1000


def test_likelihood_ratio_pairs(spark):
    top = PH.likelihood_ratio_pairs(_tokens(spark), stops=["the"], min_count=2, min_len=3, n=5).collect()
    toks = [t for _, ts in DOCS for t in (ts or [])]
    N, uni = len(toks), Counter(toks)
    pairs = Counter(tuple(ts[i:i + 2]) for _, ts in DOCS for i in range(len(ts or []) - 1))

    def llr(a, b):
        o11, ca, cb = pairs[(a, b)], uni[a], uni[b]
        cells = [(o11, ca * cb / N), (ca - o11, ca * (N - cb) / N), (cb - o11, (N - ca) * cb / N),
                 (N - ca - cb + o11, (N - ca) * (N - cb) / N)]
        return 2 * sum(o * math.log(o / e) for o, e in cells if o > 0)

    want = sorted(((-llr(a, b), a, b) for (a, b), c in pairs.items() if c >= 2), key=lambda x: x)[:5]
    assert [(r.w1, r.w2) for r in top] == [(a, b) for _, a, b in want]
    for r, (s, _, _) in zip(top, want):
        assert abs(r.score + s) < 1e-9
