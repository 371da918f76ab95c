"""Finding posts by their words, and the topics of posts that came after the fit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.operators import cleaning as C
from textmill.operators import topics as TP
from textmill.operators import vectors as V
from textmill.operators.entities import top_per_group
from textmill.operators.lda import TopicModel
from textmill.plans import topic_jobs
from textmill.plans.cluster_jobs import tfidf_space
from textmill.session import run_dir, stored
from textmill.sources import exports as X
from textmill.sources import tables


def search(phrases: DataFrame, weights: DataFrame, idf: DataFrame, stops: list[str], n: int = 10) -> DataFrame:
    """``(phrase, rank, doc_id, score)``: the ``n`` documents most like each of ``phrases`` ``(phrase)``.

    The score is the cosine between the phrase's idf weights and the document's
    TF-IDF row, to six decimals.  Terms that no document has are ignored.
    """
    terms = phrases.select("phrase").distinct().select(
        "phrase", F.explode(F.array_distinct(V.tfidf_tokens(F.col("phrase"), stops))).alias("term"))
    known = terms.join(idf.select("term", "idf"), "term")
    norm = F.sqrt(F.sum(F.col("idf") ** 2).over(Window.partitionBy("phrase")))
    wanted = stored(known.select("phrase", "term", (F.col("idf") / norm).alias("wanted")), "searches")
    found = weights.join(wanted, "term").groupBy("phrase", "doc_id").agg(
        F.round(F.least(F.sum(F.col("weight") * F.col("wanted")), F.lit(1.0)), 6).alias("score"))
    top = top_per_group(found.where("score > 0"), ["phrase"], [F.desc("score"), F.asc("doc_id")], n)
    return top.select("phrase", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def phrase_search_job(spark: SparkSession, data_dir: str, searches: list[str] | None = None) -> DataFrame:
    """The ten best matches of each of ``searches``, by default of every mined phrase, with the posts' text."""
    if searches is None:
        phrases = topic_jobs.select_phrases(spark, data_dir)
    else:
        phrases = spark.createDataFrame([(s,) for s in searches], "phrase string")
    space = tfidf_space(spark, data_dir)
    top = stored(search(phrases, space.weights, space.idf, C.Lexicons.load(spark, data_dir).stop_extended), "matches")
    posts = tables.read_table(spark, data_dir, "posts").join(top.select(F.col("doc_id").alias("tweet_id")), "tweet_id", "left_semi")
    texts = tables.latest_posts(posts, ["content"]).withColumnRenamed("tweet_id", "doc_id")
    return top.join(texts, "doc_id").select("phrase", "rank", "doc_id", "score", "content")


def topics_of(spark: SparkSession, data_dir: str, posts: DataFrame, model_dir: str) -> DataFrame:
    """``(doc_id, topic, known_tokens, weight)`` of ``posts`` ``(doc_id, text)`` under a saved model.

    Tokens outside the model's vocabulary are ignored.  A post without known
    tokens has the mixture that the model expects of any post.
    """
    model = TopicModel.load(spark, os.path.join(model_dir, "model"))
    vocab, phrases = (spark.read.parquet(os.path.join(model_dir, name)) for name in ("vocabulary", "phrases"))
    clean = C.cleaned(posts, "lda", C.Lexicons.load(spark, data_dir))
    tokens = stored(topic_jobs.topic_tokens(spark, data_dir, clean, phrases), "new-tokens")
    counts = topic_jobs.count_vectors(tokens, vocab)
    mixtures = TP.document_topics(model, counts)
    known = counts.select("doc_id", F.col("n_tokens").cast("long").alias("known_tokens"))
    return mixtures.join(known, "doc_id").select("doc_id", "topic", "known_tokens", "weight")


def new_post_topics_job(spark: SparkSession, data_dir: str, model_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Find the topics of posts that only the export files have, and append them to a table.

    ``model_dir`` is where ``lda_topic_job`` saved its model; without it, the
    model of the present posts is saved first.  A post's text is that of its
    newest export record.  Posts that the table has already are left alone, so
    another run over the same files adds nothing.
    """
    if model_dir is None:
        model_dir = run_dir(spark, "lda-model")
        topic_jobs.save_lda_model(topic_jobs.lda_fit(spark, data_dir), model_dir)
    out = table_dir or run_dir(spark, "new_post_topics")
    valid = X.ingest(tables.read_table(spark, data_dir, "post_exports"), os.path.join(out, "exports"))
    posts = tables.read_table(spark, data_dir, "posts").select("tweet_id")
    newest = F.max_by(F.struct("content"), F.struct("exported_at", "export_id", "record_no"))
    new = valid.join(posts, "tweet_id", "left_anti").groupBy(F.col("tweet_id").alias("doc_id")).agg(newest["content"].alias("text"))
    return X.append_new(topics_of(spark, data_dir, new, model_dir), os.path.join(out, "topics"), "doc_id")
