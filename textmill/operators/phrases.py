"""Phrase mining: n-gram counts, PMI and likelihood-ratio scores, selection and merging.

N-grams are built inside each row from the token array (no self-join), counted
with map-side partial aggregation, filtered by count, and only then joined to
the unigram counts; the survivors are few, so the joins are cheap.

Most n-grams of a corpus are rare, and would be shuffled only to be dropped.  A
count-min sketch, whose numbers are never too low, finds them before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.operators.entities import top_per_group
from textmill.session import materialize, stored

#: Counters in each row of the sketch.  Its frequent ones are broadcast, so this bounds their number.
SKETCH_SLOTS = 1 << 20
SKETCH_ROWS = 2


def _ngrams(tokens: Column, n: int) -> Column:
    """Array of structs w1..wn over consecutive tokens of one document."""
    grams = F.transform(tokens, lambda x, i: F.struct(
        *[(x if k == 0 else F.get(tokens, i + k)).alias(f"w{k + 1}") for k in range(n)]))
    return F.filter(grams, lambda g: g[f"w{n}"].isNotNull())


def ngram_counts(tokens: DataFrame, n: int) -> DataFrame:
    cols = [f"w{k + 1}" for k in range(n)]
    grams = tokens.select(F.explode(_ngrams(F.col("tokens"), n)).alias("g")).select("g.*")
    return grams.groupBy(*cols).agg(F.count(F.lit(1)).alias("frequency"))


def _slot(row: int, words: list[str]) -> Column:
    """The counter of an n-gram in one row of the sketch."""
    return F.pmod(F.xxhash64(F.lit(row), *words), F.lit(SKETCH_SLOTS)).cast("int")


def maybe_frequent(grams: DataFrame, words: list[str], min_count: int) -> DataFrame:
    """``grams`` without most of those that occur fewer than ``min_count`` times, and with all others.

    Counters are summed up in each task first, so a task shuffles numbers, at
    most as many as the sketch has, and no words.
    """
    slots = F.array(*[F.struct(F.lit(r).alias("row"), _slot(r, words).alias("slot")) for r in range(SKETCH_ROWS)])
    sketch = grams.select(F.inline(slots)).groupBy("row", "slot").agg(F.count(F.lit(1)).alias("seen"))
    often = stored(sketch.where(F.col("seen") >= min_count).select("row", "slot"), "frequent-slots")
    for r in range(SKETCH_ROWS):
        marked = F.broadcast(often.where(F.col("row") == r).select(F.col("slot").alias("_slot")))
        grams = grams.join(marked, _slot(r, words) == F.col("_slot"), "left_semi")
    return grams


def gram_table(tokens: DataFrame, *ns: int, min_count: int = 1) -> DataFrame:
    """``(n, w1..wm, frequency)``: unigram counts (n = 1) and the counts of each
    n-gram length in ``ns`` that reach ``min_count`` (m = the longest; unused words are
    null), written once to the shared folder so every score can read it without
    recomputing the tokens."""
    cols = [f"w{k + 1}" for k in range(max(ns))]
    if min_count > 1:
        tokens = stored(tokens.select("tokens"), "phrase-tokens")  # the sketch reads them first

    def widened(n: int) -> Column:
        grams = _ngrams(F.col("tokens"), n)
        return F.transform(grams, lambda g: F.struct(
            F.lit(n).alias("n"), *[(g[c] if k < n else F.lit(None).cast("string")).alias(c) for k, c in enumerate(cols)]))

    def counted(grams: DataFrame) -> DataFrame:
        return grams.groupBy("n", *cols).agg(F.count(F.lit(1)).alias("frequency"))

    if min_count <= 1:
        return materialize(counted(tokens.select(F.inline(F.concat(*[widened(n) for n in (1, *ns)])))))
    grams = tokens.select(F.inline(F.concat(*[widened(n) for n in ns])))
    frequent = counted(maybe_frequent(grams, cols, min_count)).where(F.col("frequency") >= min_count)
    return materialize(counted(tokens.select(F.inline(widened(1)))).unionByName(frequent))


def _split(table: DataFrame, n: int) -> tuple[DataFrame, DataFrame, float]:
    """Unigram counts ``(w, c)``, n-gram counts and the token total of a gram table."""
    uni = table.where(F.col("n") == 1).select(F.col("w1").alias("w"), F.col("frequency").alias("c"))
    grams = table.where(F.col("n") == n).select(*[f"w{k + 1}" for k in range(n)], "frequency")
    total = uni.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("double")).first()[0]
    return uni, grams, float(total)


def _sorted_product(cols: list[Column]) -> Column:
    # Multiply in ascending order so equal multisets give bit-identical products.
    return F.aggregate(F.array_sort(F.array(*[c.cast("double") for c in cols])), F.lit(1.0), lambda a, x: a * x)


def ngram_pmi(tokens: DataFrame | None, n: int, min_count: int = 50, table: DataFrame | None = None) -> DataFrame:
    """``(w1..wn, frequency, pmi)`` for n-grams seen at least ``min_count`` times.

    pmi = log2(c(w1..wn) * N^(n-1) / prod c(wi)), with N and c(w) counted over
    all tokens before filtering; computed in logarithms, so no overflow.
    ``table`` is a :func:`gram_table` holding length ``n``, when one is at hand.
    """
    cols = [f"w{k + 1}" for k in range(n)]
    uni, grams, total = _split(table if table is not None else gram_table(tokens, n, min_count=min_count), n)
    grams = grams.where(F.col("frequency") >= min_count)
    for k, c in enumerate(cols):
        grams = grams.join(uni.select(F.col("w").alias(c), F.col("c").alias(f"c{k + 1}")), c)
    big_n = F.lit(total)
    logs = (F.log2(F.col("frequency").cast("double")) + (n - 1) * F.log2(big_n)
            - F.log2(_sorted_product([F.col(f"c{k + 1}") for k in range(n)])))
    return grams.select(*cols, "frequency", logs.alias("pmi"))


def likelihood_ratio_pairs(tokens: DataFrame, stops: list[str], min_count: int = 2,
                           min_len: int = 3, n: int = 20) -> DataFrame:
    """Top ``n`` adjacent pairs by Dunning's log-likelihood ratio.

    The 2x2 table counts, over the N token positions, (first word or not) by
    (second word or not); empty cells add nothing.  Pairs must occur
    ``min_count`` times and both words must have ``min_len``+ characters and
    not be stop words.
    """
    uni, pairs, total = _split(gram_table(tokens, 2), 2)
    ok = lambda c: (F.length(c) >= min_len) & ~c.isin(*stops)
    pairs = pairs.where((F.col("frequency") >= min_count) & ok(F.col("w1")) & ok(F.col("w2")))
    pairs = (pairs.join(uni.select(F.col("w").alias("w1"), F.col("c").alias("ca")), "w1")
             .join(uni.select(F.col("w").alias("w2"), F.col("c").alias("cb")), "w2"))
    o11, ca, cb = (F.col(c).cast("double") for c in ("frequency", "ca", "cb"))
    N = F.lit(total)
    cells = [
        (o11, ca * cb / N),
        (ca - o11, ca * (N - cb) / N),
        (cb - o11, (N - ca) * cb / N),
        (N - ca - cb + o11, (N - ca) * (N - cb) / N),
    ]
    score = F.lit(2.0) * sum((F.when(o > 0, o * F.log(o / e)).otherwise(F.lit(0.0)) for o, e in cells), F.lit(0.0))
    scored = pairs.select("w1", "w2", "frequency", score.alias("score")).withColumn("_all", F.lit(1))
    top = top_per_group(scored, ["_all"], [F.desc("score"), F.asc("w1"), F.asc("w2")], n)
    return top.select(F.col("rank").cast("int"), "w1", "w2", "frequency", "score")


def filter_phrases(bigrams: DataFrame, trigrams: DataFrame, tags: DataFrame, stops: list[str],
                   keep_tags=("JJ", "NN"), default_tag: str = "NN", banned=("n", "t")) -> DataFrame:
    """Keep n-grams whose first or second word is tagged in ``keep_tags`` (unknown
    words count as ``default_tag``), with no stop word and no word in ``banned``."""
    grams = (bigrams.select(F.lit(2).alias("n"), "w1", "w2", F.lit(None).cast("string").alias("w3"), "frequency", "pmi")
             .unionByName(trigrams.select(F.lit(3).alias("n"), "w1", "w2", "w3", "frequency", "pmi")))
    t = F.broadcast(tags)
    grams = (grams.join(t.select(F.col("term").alias("w1"), F.col("tag").alias("t1")), "w1", "left")
             .join(t.select(F.col("term").alias("w2"), F.col("tag").alias("t2")), "w2", "left"))
    bad = set(stops) | set(banned)
    words = [F.col("w1"), F.col("w2"), F.col("w3")]
    keep = (F.coalesce("t1", F.lit(default_tag)).isin(*keep_tags) | F.coalesce("t2", F.lit(default_tag)).isin(*keep_tags))
    for w in words:
        keep = keep & (w.isNull() | ~w.isin(*bad))
    return grams.where(keep).select("n", "w1", "w2", "w3", "frequency", "pmi")


def select_phrases(filtered: DataFrame, threshold: float = 5.0, top: int = 500, min_len: int = 2) -> DataFrame:
    """Per n: pmi above ``threshold``, best ``top`` by pmi then phrase, then the
    word-length test; ranks number the survivors."""
    phrase = F.concat_ws(" ", "w1", "w2", "w3")
    cand = filtered.where(F.col("pmi") > threshold).withColumn("phrase", phrase)
    best = top_per_group(cand, ["n"], [F.desc("pmi"), F.asc("phrase")], top, rank="pre_rank")
    long_ = lambda c: F.length(c) > min_len
    keep = F.when(F.col("n") == 2, long_(F.col("w1")) | long_(F.col("w2"))).otherwise(
        long_(F.col("w1")) | (long_(F.col("w2")) & long_(F.col("w3"))))
    kept = best.where(keep)
    return top_per_group(kept, ["n"], [F.asc("pre_rank")], top).select(
        F.col("n").cast("int"), F.col("rank").cast("int"), "phrase", "pmi")


def merge_phrases(clean: DataFrame, phrases: DataFrame, text: str = "clean_text") -> DataFrame:
    """Replace each selected phrase (trigrams first, each in rank order) by its
    words joined with '_', as plain substring replacement, each on the result
    of the previous one.

    The phrase list is bounded (at most ``top`` per length), so it travels as
    literals.  A phrase can only be in a text that has the same characters
    around a space, two on each side or one if a word is that short, so a
    text's spaces lead to the few phrases worth trying.  Words hold no underscores, as cleaning removes them.
    """
    rows = phrases.orderBy(F.desc("n"), "rank").select("phrase").collect()
    ordered = [r.phrase for r in rows]
    if not ordered:
        return clean.select("doc_id", F.col(text).alias("clean_text"))
    by_space: dict[str, list[int]] = {}
    for i, phrase in enumerate(ordered):
        first, second = phrase.split(" ")[:2]
        side = min(len(first), len(second), 2)
        by_space.setdefault(f"{first[-side:]} {second[:side]}", []).append(i)
    sides = sorted({len(key) // 2 for key in by_space})
    found = F.array_distinct(F.concat(*[F.regexp_extract_all(F.col(text), F.lit(f"(?s)(?=([^ ]{{{n}}} [^ ]{{{n}}}))"), 1) for n in sides]))
    places = F.create_map(*[x for key, at in by_space.items() for x in (F.lit(key), F.array(*map(F.lit, at)))])
    # A map is searched from its start to its end, a set by hash; most spaces are in neither.
    known = F.filter(found, lambda key: key.isin(*by_space))
    tried = F.sort_array(F.flatten(F.transform(known, lambda key: F.try_element_at(places, key))))
    words = F.array(*map(F.lit, ordered))
    merged = F.aggregate(tried, F.col(text), lambda acc, i: F.replace(acc, F.get(words, i), F.translate(F.get(words, i), " ", "_")))
    return clean.select("doc_id", merged.alias("clean_text"))
