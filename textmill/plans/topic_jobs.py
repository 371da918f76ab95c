"""Phrase mining, vocabulary and LDA topic jobs over the LDA-cleaned corpus."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import text as T
from textmill.operators import cleaning as C
from textmill.operators import phrases as PH
from textmill.operators import topics as TP
from textmill.operators import vectors as V
from textmill.operators.lda import TopicModel
from textmill.session import materialize, run_dir
from textmill.sources import tables

LDA_TOPICS = 9
LDA_ALPHA = "asymmetric"
LDA_ETA = 0.61
LDA_SEED = 100
LDA_ITERATIONS = 60


def _clean_lda(spark: SparkSession, data_dir: str, lex: C.Lexicons) -> DataFrame:
    return C.cleaned(tables.corpus(spark, data_dir), "lda", lex)


def _space_tokens(clean: DataFrame) -> DataFrame:
    toks = F.coalesce(T.space_tokens(F.col("clean_text")), F.array().cast("array<string>"))
    return clean.select("doc_id", toks.alias("tokens"))


def bigram_pmi(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Bigrams within posts seen at least ``min_count`` times, scored by PMI."""
    lex = C.Lexicons.load(spark, data_dir)
    return PH.ngram_pmi(_space_tokens(_clean_lda(spark, data_dir, lex)), 2, min_count)


def trigram_pmi(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Trigrams within posts seen at least ``min_count`` times, scored by PMI."""
    lex = C.Lexicons.load(spark, data_dir)
    return PH.ngram_pmi(_space_tokens(_clean_lda(spark, data_dir, lex)), 3, min_count)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 adjacent word pairs with the highest likelihood ratio."""
    lex = C.Lexicons.load(spark, data_dir)
    clean = _clean_lda(spark, data_dir, lex)
    toks = clean.select("doc_id", F.coalesce(T.word_tokens(F.col("clean_text")),
                                             F.array().cast("array<string>")).alias("tokens"))
    return PH.likelihood_ratio_pairs(toks, lex.stop_base)


def _filtered_phrases(spark, data_dir, lex, min_count=50, clean=None):
    clean = clean if clean is not None else _clean_lda(spark, data_dir, lex)
    grams = PH.gram_table(_space_tokens(clean), 2, 3, min_count=min_count)
    tags = tables.lexicon_frame(spark, data_dir, "term_tags", "term", "tag")
    return PH.filter_phrases(PH.ngram_pmi(None, 2, min_count, grams), PH.ngram_pmi(None, 3, min_count, grams),
                             tags, lex.stop_extended)


def filter_phrases(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Scored n-grams with a noun or adjective in front and no stop words."""
    return _filtered_phrases(spark, data_dir, C.Lexicons.load(spark, data_dir), min_count)


def select_phrases(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """The phrases to merge: per length, top 500 noun-like n-grams with PMI above 5."""
    lex = C.Lexicons.load(spark, data_dir)
    return PH.select_phrases(_filtered_phrases(spark, data_dir, lex, min_count))


def merge_phrases(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """LDA-cleaned posts with the selected phrases joined by underscores."""
    lex = C.Lexicons.load(spark, data_dir)
    clean = materialize(_clean_lda(spark, data_dir, lex))
    phrases = PH.select_phrases(_filtered_phrases(spark, data_dir, lex, min_count, clean=clean))
    return PH.merge_phrases(clean, phrases)


def topic_tokens(spark: SparkSession, data_dir: str, clean: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(doc_id, tokens)`` of cleaned texts: merged phrases, filtered tokens, nouns only."""
    merged = PH.merge_phrases(clean, phrases)
    tags = tables.lexicon_frame(spark, data_dir, "term_tags", "term", "tag")
    return C.keep_nouns(C.filter_tokens(merged, C.Lexicons.load(spark, data_dir).stop_extended), tags)


def _tokens_and_phrases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lex = C.Lexicons.load(spark, data_dir)
    # Cleaned once and materialised: phrase mining and merging both read it.
    clean = materialize(_clean_lda(spark, data_dir, lex))
    phrases = materialize(PH.select_phrases(_filtered_phrases(spark, data_dir, lex, clean=clean)))
    return topic_tokens(spark, data_dir, clean, phrases), phrases


def lda_training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, tokens)`` that the LDA model is trained on."""
    return _tokens_and_phrases(spark, data_dir)[0]


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every LDA training term with its id, document and occurrence counts."""
    return V.build_vocabulary(lda_training_tokens(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each post's LDA token list."""
    toks = lda_training_tokens(spark, data_dir).cache()
    return V.bag_of_words(toks, V.build_vocabulary(toks))


@dataclass
class LdaFit:
    model: TopicModel
    vocab: DataFrame
    counts: DataFrame
    tokens: DataFrame
    phi: DataFrame
    phrases: DataFrame


def count_vectors(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``tokens`` with ``term_ids``, their counts ``tfs`` and ``n_tokens``, the tokens that are in the vocabulary."""
    bag = materialize(V.bag_of_words(tokens, vocab))
    sizes = bag.groupBy("doc_id").agg(F.sum("tf").cast("int").alias("n_tokens"))
    docs = tokens.join(sizes, "doc_id", "left").fillna(0, ["n_tokens"])
    return V.term_rows(docs, bag.select("doc_id", "term_id", F.col("tf").alias("value")))


_FITS: dict[tuple, LdaFit] = {}


def lda_fit(spark: SparkSession, data_dir: str, k: int = LDA_TOPICS, alpha=LDA_ALPHA, eta=LDA_ETA,
            seed: int = LDA_SEED, max_iter: int = LDA_ITERATIONS) -> LdaFit:
    """Fit (once per application and settings) the LDA model on the training tokens."""
    key = (spark.sparkContext.applicationId, tables.snapshot(spark, data_dir), k, str(alpha), str(eta), seed, max_iter)
    if key in _FITS:
        return _FITS[key]
    tokens, phrases = _tokens_and_phrases(spark, data_dir)
    tokens = tokens.checkpoint()
    vocab = V.build_vocabulary(tokens).checkpoint()
    counts = count_vectors(tokens, vocab)
    model = TP.fit_lda(counts, vocab.count(), k, alpha, eta, seed, max_iter)
    phi = TP.topic_term_table(model, vocab).checkpoint()
    fit = LdaFit(model, vocab, counts, tokens, phi, phrases)
    _FITS[key] = fit
    return fit


def topic_terms(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The ``n`` heaviest terms of every topic with their probabilities."""
    return TP.top_terms(lda_fit(spark, data_dir).phi, n)


def topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 words of each topic, one column per topic."""
    fit = lda_fit(spark, data_dir)
    top = TP.top_terms(fit.phi, 20)
    k = fit.model.getK()
    wide = top.groupBy("rank").pivot("topic", list(range(k))).agg(F.first("term"))
    return wide.select("rank", *[F.col(str(i)).alias(f"topic_{i}") for i in range(k)]).orderBy("rank")


def document_topics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every post's topic mixture, written next to the posts."""
    fit = lda_fit(spark, data_dir)
    out = output_dir or run_dir(spark, "document_topics")
    TP.document_topics(fit.model, fit.counts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def lda_word_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-word likelihood bound of the fitted model on its training corpus."""
    fit = lda_fit(spark, data_dir)
    bound = TP.word_bound(fit.model, fit.counts)
    return spark.range(1).select(F.lit(bound).alias("word_bound"))


def _doc_lengths(fit: LdaFit) -> DataFrame:
    return fit.counts.select("doc_id", F.col("n_tokens").cast("long"))


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's share of all tokens, in model topic order."""
    fit = lda_fit(spark, data_dir)
    theta = TP.document_topics(fit.model, fit.counts)
    return TP.topic_prevalence(theta, _doc_lengths(fit))


def term_relevance(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Per topic, the 30 most relevant terms with their saliency."""
    fit = lda_fit(spark, data_dir)
    theta = TP.document_topics(fit.model, fit.counts)
    prev = TP.topic_prevalence(theta, _doc_lengths(fit))
    total = fit.vocab.agg(F.sum("term_freq").cast("double")).scalar()
    share = fit.vocab.select("term", (F.col("term_freq") / total).alias("p"))
    return TP.term_relevance(fit.phi, share, prev, lam)


def topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon divergence between every pair of topics."""
    return TP.topic_distances(lda_fit(spark, data_dir).phi)


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """c_v coherence of each topic's 20 heaviest terms on the training tokens."""
    fit = lda_fit(spark, data_dir)
    return TP.coherence_cv(fit.tokens, TP.top_terms(fit.phi, 20))


def save_lda_model(fit: LdaFit, output_dir: str) -> None:
    """Save what is needed to find the topics of other posts."""
    fit.model.save(fit.vocab.sparkSession, os.path.join(output_dir, "model"))
    fit.vocab.write.mode("overwrite").parquet(os.path.join(output_dir, "vocabulary"))
    fit.phrases.write.mode("overwrite").parquet(os.path.join(output_dir, "phrases"))


def lda_topic_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the 9-topic model and publish each topic's top 20 terms with the
    model's c_v coherence and per-word bound.

    Saves the model, the vocabulary, the merged phrases and the document mixtures under ``output_dir``.
    """
    fit = lda_fit(spark, data_dir)
    out = output_dir or run_dir(spark, "lda_topic_job")
    save_lda_model(fit, out)
    TP.document_topics(fit.model, fit.counts).write.mode("overwrite").parquet(
        os.path.join(out, "document_topics"))
    top = TP.top_terms(fit.phi, 20)
    coh = TP.coherence_cv(fit.tokens, top).select("model_coherence").limit(1).scalar()
    bound = TP.word_bound(fit.model, fit.counts)
    return top.select("topic", "rank", "term", "weight", coh.alias("coherence"), F.lit(bound).alias("word_bound"))


TUNING_TOPICS = [5, 6, 7, 8]
TUNING_ALPHAS = ["0.01", "0.31", "0.61", "0.91", "symmetric", "asymmetric"]
TUNING_BETAS = ["0.01", "0.31", "0.61", "0.91", "symmetric"]
TUNING_ITERATIONS = 20


def lda_tuning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   topics=TUNING_TOPICS, alphas=TUNING_ALPHAS, betas=TUNING_BETAS,
                   max_iter: int = TUNING_ITERATIONS) -> DataFrame:
    """Fit LDA over the grid of topic counts and priors (seed 100 each), score
    every fit by c_v coherence, write the results as a headed CSV, read them
    back with an explicit schema and rank them.

    All fits share one cached corpus and each pass over it; the coherence of all
    models comes from a single pass over the tokens.
    """
    out = output_dir or run_dir(spark, "lda_tuning_job")
    base = lda_fit(spark, data_dir)
    grid = [(k, a, b) for k in topics for a in alphas for b in betas]
    models = TP.fit_grid(base.counts, base.vocab.count(), grid, LDA_SEED, max_iter)
    tops = [(i, t, term_id) for i, model in enumerate(models) for t, term_id in TP.top_term_ids(model, 20)]
    words = spark.createDataFrame(tops, "model int, topic int, term_id int").join(base.vocab, "term_id").select("model", "topic", "term")
    coh = TP.coherence_cv(base.tokens, words).select("model", "model_coherence").distinct()
    labels = spark.createDataFrame([(i, k, a, b) for i, (k, a, b) in enumerate(grid)],
                                   "model int, topics int, alpha string, beta string")
    results = labels.join(coh, "model").select(
        F.lit("100% Corpus").alias("validation_set"), "topics", "alpha", "beta",
        F.col("model_coherence").alias("coherence"))
    csv_dir = os.path.join(out, "lda_tuning_results")
    results.coalesce(1).write.mode("overwrite").option("header", True).csv(csv_dir)
    back = (spark.read.schema("validation_set string, topics int, alpha string, beta string, coherence double")
            .option("header", True).csv(csv_dir))
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("coherence"), "topics", "alpha", "beta")
    return back.select(F.row_number().over(w).cast("int").alias("rank"), "*")
