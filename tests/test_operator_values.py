"""Operators on small made-up tables, against plain Python and NumPy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from textmill.operators import cleaning, phrases, reduction, vectors
from textmill.plans import cleaning_jobs

TOKENS = {1: ["sun", "moon", "sun"], 2: ["moon", "tree"], 3: [], 4: ["river", "sun", "tree", "tree"], 5: ["moon", "tree"]}


@pytest.fixture(scope="module")
def tokens(spark):
    return spark.createDataFrame(list(TOKENS.items()), "doc_id long, tokens array<string>")


def test_vocabulary_and_bag_of_words(tokens):
    vocabulary = vectors.build_vocabulary(tokens)
    terms = sorted({t for ts in TOKENS.values() for t in ts})
    want = [(i, t, sum(t in ts for ts in TOKENS.values()), sum(ts.count(t) for ts in TOKENS.values())) for i, t in enumerate(terms)]
    assert sorted(map(tuple, vocabulary.collect())) == want
    bag = {(r.doc_id, r.term_id, r.term): r.tf for r in vectors.bag_of_words(tokens, vocabulary).collect()}
    assert bag == {(d, terms.index(t), t): n for d, ts in TOKENS.items() for t, n in Counter(ts).items()}


def test_tfidf_by_definition(tokens):
    want = {}
    for doc, ts in TOKENS.items():
        raw = {t: n * (math.log((1 + len(TOKENS)) / (1 + sum(t in x for x in TOKENS.values()))) + 1) for t, n in Counter(ts).items()}
        want |= {(doc, t): w / math.sqrt(sum(x * x for x in raw.values())) for t, w in raw.items()}
    assert {(r.doc_id, r.term): r.weight for r in vectors.tfidf(tokens).collect()} == pytest.approx(want)


def test_token_filters(spark):
    clean = spark.createDataFrame([(1, "the old  house is an oak"), (2, ""), (3, None), (4, "run")], "doc_id long, clean_text string")
    kept = cleaning.filter_tokens(clean, ["the"])
    assert {r.doc_id: r.tokens for r in kept.collect()} == {1: ["old", "house", "oak"], 2: [], 3: [], 4: ["run"]}
    tags = spark.createDataFrame([("old", "JJ"), ("house", "NN"), ("run", "VB")], "term string, tag string")
    assert {r.doc_id: r.tokens for r in cleaning.keep_nouns(kept, tags).collect()} == {1: ["house", "oak"], 2: [], 3: [], 4: []}


def test_phrases_are_filtered_and_selected(spark):
    two = [("old", "house", 9, 7.0), ("run", "go", 9, 9.0), ("go", "home", 9, 6.0), ("n", "home", 9, 8.0), ("the", "home", 9, 8.0), ("my", "ox", 9, 8.0), ("low", "tide", 9, 5.0)]
    three = [("old", "oak", "tree", 5, 11.0), ("run", "go", "home", 5, 12.0), ("new", "oak", "the", 5, 12.0)]
    tags = spark.createDataFrame([("old", "JJ"), ("run", "VB"), ("go", "VB")], "term string, tag string")
    kept = phrases.filter_phrases(
        spark.createDataFrame(two, "w1 string, w2 string, frequency long, pmi double"),
        spark.createDataFrame(three, "w1 string, w2 string, w3 string, frequency long, pmi double"), tags, ["the"])
    found = {tuple(w for w in (r.w1, r.w2, r.w3) if w) for r in kept.collect()}
    assert found == {("old", "house"), ("go", "home"), ("my", "ox"), ("low", "tide"), ("old", "oak", "tree")}
    chosen = phrases.select_phrases(kept, threshold=5.0).collect()
    assert {(r.n, r["rank"], r.phrase) for r in chosen} == {(2, 1, "old house"), (2, 2, "go home"), (3, 1, "old oak tree")}


def test_merged_phrases_equal_one_replacement_after_the_other(spark):
    r = random.Random(7)
    words = ["a", "b", "ab", "ba", "aab", "éa", "\U0001f600"]
    chosen = [(n, k, " ".join(r.choice(words) for _ in range(n))) for n in (3, 2) for k in range(1, 16)]
    texts = [None, "", " ", "a", *[" ".join(r.choice([*words, ""]) for _ in range(r.randint(1, 25))) for _ in range(400)]]
    merged = phrases.merge_phrases(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, clean_text string"),
        spark.createDataFrame(r.sample(chosen, len(chosen)), "n int, rank int, phrase string"))
    for row in merged.collect():
        want = texts[row.doc_id]
        for _, _, phrase in chosen:
            want = want and want.replace(phrase, phrase.replace(" ", "_"))
        assert row.clean_text == want


def silhouette(points, labels):
    total = 0.0
    for i, own in enumerate(labels):
        apart = {c: [math.dist(points[i], p) for j, p in enumerate(points) if labels[j] == c and j != i] for c in set(labels)}
        if apart[own] and len(apart) > 1:
            a, b = np.mean(apart[own]), min(np.mean(x) for c, x in apart.items() if c != own)
            total += (b - a) / max(a, b) if max(a, b) else 0.0
    return total / len(points)


def test_singular_vectors_equal_numpy(spark):
    r = np.random.default_rng(5)
    matrix = r.random((30, 8)) * (r.random((30, 8)) < 0.5)
    matrix[4] = 0
    cells = spark.createDataFrame([(i, j, float(matrix[i, j])) for i, j in zip(*map(lambda x: x.tolist(), matrix.nonzero()))], "doc_id long, term_id int, value double")
    rows = vectors.sparse_vectors(spark.range(30).withColumnRenamed("id", "doc_id"), cells, 8)
    u, s, v = np.linalg.svd(matrix, full_matrices=False)
    sign = np.sign(v[np.arange(3), np.abs(v[:3]).argmax(1)])
    found = {x.doc_id: x.coords for x in reduction.truncated_svd(cells, rows, 3).collect()}
    assert np.allclose([found[i] for i in range(30)], u[:, :3] * s[:3] * sign)


def test_word_counts_add_up(spark, sf0001):
    texts = [r.clean_text or "" for r in cleaning_jobs.clean_for_lda(spark, sf0001).collect()]
    counts = {r.word: r.frequency for r in cleaning_jobs.word_frequencies(spark, sf0001).collect()}
    assert all(n <= sum(text.count(word) for text in texts) for word, n in counts.items())
    plain = Counter(w for text in texts for w in text.split() if w.isascii() and w.isalpha())
    assert all(counts[w] >= n for w, n in plain.items())
    total = cleaning_jobs.token_total(spark, sf0001).first()
    assert (total.tokens, total.distinct_words) == (sum(counts.values()), len(counts))
    top = cleaning_jobs.top_words(spark, sf0001).collect()
    assert [(r.word, r.frequency) for r in top] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]


def test_phrases_with_words_of_one_letter_are_merged(spark):
    chosen = ["abc d ef", "ab cd", "a bcd", "bcd e"]
    texts = {1: "xab cdx ab cd", 2: "a bcd e", 3: "abc d ef a bcd", 4: "b cd", 5: "", 6: None}
    clean = spark.createDataFrame(list(texts.items()), "doc_id long, clean_text string")
    table = spark.createDataFrame([(3 if p.count(" ") == 2 else 2, i, p) for i, p in enumerate(chosen)], "n int, rank int, phrase string")
    merged = {r.doc_id: r.clean_text for r in phrases.merge_phrases(clean, table).collect()}
    assert merged == {1: "xab_cdx ab_cd", 2: "a_bcd_e", 3: "abc_d_ef a_bcd", 4: "b cd", 5: "", 6: None}
