"""Copy campaigns against a comparison of all pairs of word sets."""

import os
import random

import pytest
from folders import data_root
from pyspark.sql import functions as F

from textmill.operators import cleaning, near_duplicates, vectors
from textmill.operators.near_duplicates import near_duplicate_groups
from textmill.plans import author_jobs
from textmill.sources import tables


def all_links(sets):
    """Every pair of different sets with a likeness of 0.8, by an index of words."""
    index = {}
    for n, words in enumerate(sets):
        for w in words:
            index.setdefault(w, []).append(n)
    links = []
    for n, words in enumerate(sets):
        shared = {}
        for w in words:
            for m in index[w]:
                if m < n:
                    shared[m] = shared.get(m, 0) + 1
        links += [(m, n) for m, k in shared.items() if k / (len(words) + len(sets[m]) - k) >= 0.8]
    return links


def components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_whole_tables(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r.doc_id: r for r in author_jobs.near_duplicate_posts(spark, d).collect()}
    lex = cleaning.Lexicons.load(spark, d)
    posts = tables.corpus(spark, d)
    found = tables.read_table(spark, d, "keyword_posts").select(F.col("post_id").alias("doc_id"), F.col("content").alias("text"))
    posts = posts.unionByName(found.join(posts, "doc_id", "left_anti"))
    clean = cleaning.cleaned(posts, "kmeans", lex)
    tokens = clean.select("doc_id", vectors.tfidf_tokens(F.col("clean_text"), lex.stop_extended).alias("tokens")).collect()
    holders = {}
    for r in tokens:
        if r.tokens:
            holders.setdefault(frozenset(r.tokens), []).append(r.doc_id)
    sets = list(holders)
    links = all_links(sets)
    ids = [min(holders[s]) for s in sets]
    group = {i: got[i].group_id if i in got else i for i in ids}
    lost = sum(group[ids[a]] != group[ids[b]] for a, b in links)
    assert links and lost == 0
    exact = dict(zip(ids, components(len(sets), links), strict=True))
    assert all(exact[i] == exact[group[i]] for i in ids)
    for own in holders.values():
        assert len({got[i].group_id for i in own if i in got}) <= 1 and (len(own) == 1 or own[0] in got)


def test_order_repeats_and_empty_texts(spark):
    docs = spark.createDataFrame([
        (5, 1, ["a", "b", "c", "d"]), (3, 1, ["d", "c", "b", "a", "a"]), (9, 2, ["a", "b", "c", "d", "e"]),
        (4, 2, ["a", "b", "x", "y"]), (1, 1, []), (2, 3, None),
    ], "doc_id long, author_id long, tokens array<string>")
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()} == {3: 3, 5: 3, 9: 3, 4: 4}


def test_many_variants_of_one_text(spark):
    # Made-up campaign: one text of 20 words with one word changed in each of 2,000 copies.
    base = F.transform(F.sequence(F.lit(1), F.lit(19)), lambda i: F.concat(F.lit("word"), i.cast("string")))
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(1).alias("author_id"), F.concat(base, F.array(F.col("id").cast("string"))).alias("tokens"))
    assert near_duplicate_groups(docs).select("group_id").distinct().count() == 1


def test_many_pairs_within_one_template(spark):
    # Made-up template of 32 words: two copies share four more words, and each has four of its own.
    number = F.col("id").cast("string")
    own = F.array(*[F.concat(F.lit(f"own{i}-"), number) for i in range(4)])
    pair = F.array(*[F.concat(F.lit(f"pair{i}-"), F.floor(F.col("id") / 2).cast("string")) for i in range(4)])
    template = F.array(*[F.lit(f"word{i}") for i in range(32)])
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(1).alias("author_id"), F.concat(template, pair, own).alias("tokens"))
    groups = near_duplicate_groups(docs)
    assert groups.where("group_id = doc_id - doc_id % 2").count() == 4000


def made_up_sets(draw, n, longest, words):
    """Random word sets, a third of them an earlier one with a few words changed."""
    sets = []
    for _ in range(n):
        own = set(draw.choice(sets)) if sets and draw.random() < 0.33 else set(draw.sample(range(words), draw.randint(1, longest)))
        for _ in range(draw.randint(0, 1 + len(own) // 10)):
            own ^= {draw.randrange(words)}
        sets.append(sorted(own) or [0])
    return [list(s) for s in sorted({tuple(s) for s in sets})]


@pytest.mark.parametrize(("similarity", "longest"), [(0.8, 20), (0.5, 6), (0.8, 180)])
def test_no_link_is_lost_or_made_up(spark, similarity, longest):
    sets = made_up_sets(random.Random(longest), 500, longest, 400)
    likeness = lambda a, b: len(a & b) / len(a | b)
    plain = [set(s) for s in sets]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if likeness(plain[a], plain[b]) >= similarity]
    want = components(len(sets), links)
    rows = spark.createDataFrame([(i, [str(w) for w in s]) for i, s in enumerate(sets)], "set_id long, words array<string>")
    got = components(len(sets), [(r.u, r.v) for r in near_duplicates.joined_sets(rows, similarity).collect()])
    assert links and len(set(zip(want, got, strict=True))) == len(set(want)) == len(set(got))


def test_different_texts_of_common_words_seldom_meet(spark):
    draw = random.Random(1)
    sets = [(i, [str(w) for w in draw.sample(range(300), 12)]) for i in range(3000)]
    keys = near_duplicates._keys(spark.createDataFrame(sets, "set_id long, words array<string>"), 0.8)
    meetings = keys.groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert meetings < 10 * len(sets)
