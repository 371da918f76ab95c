"""Every cleaning step and entity kind agrees with the brute-force rules on
whole tables (sf0.01 and the odd-row copy) and on hand-made cases."""

import time

import pytest
from pyspark.sql import functions as F

import plain_rules as R
from textmill.functions import porter
from textmill.functions import text as T
from textmill.operators import cleaning as C
from textmill.operators import entities as E
from textmill.sources import tables


def _texts(spark, data_dir):
    docs = tables.corpus(spark, data_dir)
    return docs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus_rows(request, spark):
    import os
    from folders import data_root
    d = os.path.join(data_root(), request.param)
    docs = tables.corpus(spark, d).cache()
    return d, docs, {r.doc_id: r.text for r in docs.collect()}


def _compare(docs, rows, col_fn, py_fn):
    got = {r.doc_id: r.out for r in docs.select("doc_id", col_fn(F.col("text")).alias("out")).collect()}
    bad = [(k, rows[k], got[k], py_fn(rows[k])) for k in rows if got[k] != py_fn(rows[k])]
    assert not bad, bad[:3]


def test_strip_mentions(corpus_rows):
    _, docs, rows = corpus_rows
    _compare(docs, rows, T.strip_mentions, R.strip_mentions)


def test_strip_links(corpus_rows):
    _, docs, rows = corpus_rows
    _compare(docs, rows, T.strip_links, R.strip_links)


def test_lower_fold_digits_punct_ws(corpus_rows, spark):
    d, docs, rows = corpus_rows
    folds = tables.lexicon_pairs(spark, d, "char_folds", "character", "folded")
    _compare(docs, rows, lambda c: T.fold_to_ascii(c, folds), R.fold)
    _compare(docs, rows, T.strip_digits, R.strip_digits)
    _compare(docs, rows, lambda c: T.strip_punctuation(c, "lda"), lambda t: R.strip_punct(t, R.LDA_SET))
    _compare(docs, rows, lambda c: T.strip_punctuation(c, "kmeans"), lambda t: R.strip_punct(t, R.KMEANS_SET))
    _compare(docs, rows, T.collapse_whitespace, R.collapse)
    _compare(docs, rows, T.lowercase, lambda t: None if t is None else t.lower())


def test_contractions_and_stopwords(corpus_rows, spark):
    d, docs, rows = corpus_rows
    forms = tables.lexicon_pairs(spark, d, "contraction_forms", "form", "expansion")
    _compare(docs, rows, lambda c: T.expand_contractions(c, forms), lambda t: R.expand_words(t, forms))
    stops = tables.stop_terms(spark, d, "extended")
    _compare(docs, rows, lambda c: T.drop_stopwords(c, stops), lambda t: R.drop_stop(t, set(stops)))


def test_entities(corpus_rows):
    _, docs, rows = corpus_rows
    arr = E.entity_arrays(docs).collect()
    for r in arr:
        want = R.entities(rows[r.doc_id])
        for k in E.KINDS:
            assert (getattr(r, k) or []) == want.get(k, []), (k, rows[r.doc_id])


CASES = [
    # Hand-made entity cases; kinds not listed are empty.
    ("RT @ann: hi RT @bob: yo", {"retweet": ["@ann"]}),
    ("START @bob now", {"retweet": ["@bob"]}),
    ("hi @alice, and @ bob too", {"mention": ["@alice", "@ bob"]}),
    ("bye @alice.", {"mention": ["@alic"]}),
    ("bye @al", {}),
    ("me@example.com", {"mention": ["@exampl"]}),
    ("#Go #go # go #a #2020", {"hashtag": ["#Go", "#go", "# go"]}),
    ("see https://example.com/a#frag,", {"link": ["https://example.com/a#frag,"]}),
    ("http://bit.ly/x1", {"link": ["http://bit.ly/x1", "bit.ly/x1"]}),
    ("look pic.twitter.com/Ab3!", {"picture": ["pic.twitter.com/Ab3"]}),
    (None, {}),
    ("", {}),
]


def test_entity_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "doc_id long, text string")
    got = {r.doc_id: r for r in E.entity_arrays(df).collect()}
    for i, (_, want) in enumerate(CASES):
        for k in E.KINDS:
            assert (getattr(got[i], k) or []) == want.get(k, []), (CASES[i], k)


def test_cleaning_cases(spark):
    rows = [
        (1, "RT @ann: hi @bob, ok"), (2, "a www.example.com b"), (3, "the cat the, cat"),
        (4, "café ﬁn a—b straße…"), (5, "vote2020 b2b"), (6, "a,b.c!d#e\\f_g"), (7, "  a  b "),
        (8, None), (9, ""), (10, "   "),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    t = F.col("text")
    out = df.select(
        "doc_id",
        T.strip_mentions(t).alias("c1"), T.strip_links(t).alias("c2"),
        T.drop_stopwords(t, ["the"]).alias("c5"), T.fold_to_ascii(t, {"ﬁ": "fi", "…": "..."}).alias("c6"),
        T.strip_digits(t).alias("c7"), T.strip_punctuation(t, "lda").alias("c8l"),
        T.strip_punctuation(t, "kmeans").alias("c8k"), T.collapse_whitespace(t).alias("c9"),
    ).collect()
    got = {r.doc_id: r for r in out}
    assert got[1].c1 == "RT : hi  ok"
    assert got[2].c2 == "a  b"
    assert got[3].c5 == "cat the, cat"
    assert got[4].c6 == "cafe fin ab strae..."
    assert got[5].c7 == "vote bb"
    assert got[6].c8l == "a b c d#e\\f g"
    assert got[6].c8k == "a b c!d#e\\f g"
    assert got[7].c9 == " a b "
    assert all(getattr(got[8], c) is None for c in ("c1", "c2", "c5", "c6", "c7", "c8l", "c9"))
    assert got[9].c5 == "" and got[10].c9 == " "


def test_long_words_take_linear_time(spark):
    long = "a" * 400_000  # made up: quadratic steps would take minutes
    df = spark.createDataFrame([(f"{long} b2c \u0663d {long}",)], "text string")
    start = time.monotonic()
    assert df.select(T.strip_digits(F.col("text"))).first()[0] == f"{long} bc  {long}"
    assert time.monotonic() - start < 30


def test_terms_are_stemmed_once_for_all_batches(monkeypatch):
    stemmed = []
    monkeypatch.setattr(porter, "stem", lambda term: stemmed.append(term) or term[:3])
    monkeypatch.setattr(C, "REMEMBERED_TERMS", 2)
    stems = C._Stems({"went": "going"})
    assert [stems[t] for t in ("went", "cats", "went", "cats")] == ["goi", "cat", "goi", "cat"]
    assert stemmed == ["going", "cats"]
    assert stems["dogs"] == "dog" and len(stems) == 1


def test_porter_cases():
    cases = {
        "caresses": "caress", "ponies": "poni", "ties": "tie", "caress": "caress", "cats": "cat",
        "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
        "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
        "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
        "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
        "rational": "ration", "valenci": "valenc", "digitizer": "digit", "conformabli": "conform",
        "radicalli": "radic", "differentli": "differ", "vileli": "vile", "analogousli": "analog",
        "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
        "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
        "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
        "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
        "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
        "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
        "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
        "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
        "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
        "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
        "dying": "die", "died": "die", "cried": "cri", "is": "is", "": "", "generously": "gener",
        "news": "news", "run": "run", "running": "run", "ran": "ran",
    }
    bad = {w: (porter.stem(w), s) for w, s in cases.items() if porter.stem(w) != s}
    assert not bad, bad
