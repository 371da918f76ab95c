"""Phrase search against a pandas search, and topics of new posts against those of the fitted corpus."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmill.operators import cleaning as C
from textmill.plans import cluster_jobs, search_jobs, topic_jobs
from textmill.session import run_dir
from textmill.sources import tables


def test_matches_equal_a_search_of_every_document(spark, sf0001):
    space = cluster_jobs.tfidf_space(spark, sf0001)
    idf = space.idf.toPandas().set_index("term")["idf"]
    rows = space.weights.toPandas()
    common = idf.sort_values().index[:4].tolist()
    searches = [" ".join(common[:2]), f"{common[2]} {common[2]} {common[3].upper()} unheardofword", "unheardofword", "the", common[0]]
    got = search_jobs.phrase_search_job(spark, sf0001, searches).toPandas()
    stops = set(C.Lexicons.load(spark, sf0001).stop_extended)
    content = tables.corpus(spark, sf0001).toPandas().set_index("doc_id")["text"]
    for phrase in searches:
        own = got[got["phrase"] == phrase].sort_values("rank")
        wanted = idf[[t for t in sorted(set(phrase.lower().split()) - stops) if t in idf.index]]
        scores = rows[rows["term"].isin(wanted.index)]
        scores = (scores["weight"] * scores["term"].map(wanted)).groupby(scores["doc_id"]).sum() / np.sqrt((wanted**2).sum())
        best = scores.round(6).reset_index(name="s").sort_values(["s", "doc_id"], ascending=[False, True]).head(10)
        assert own["rank"].tolist() == list(range(1, len(best) + 1))
        assert own["doc_id"].tolist() == best["doc_id"].tolist() and np.allclose(own["score"], best["s"], atol=2e-6)
        assert (own["content"] == own["doc_id"].map(content)).all()


@pytest.fixture(scope="module")
def saved_model(spark, sf0001):
    path = run_dir(spark, "test-model")
    topic_jobs.save_lda_model(topic_jobs.lda_fit(spark, sf0001), path)
    return path


def test_old_posts_keep_their_mixture(spark, sf0001, saved_model):
    old = topic_jobs.document_topics(spark, sf0001).withColumnRenamed("weight", "old")
    posts = tables.corpus(spark, sf0001).select("doc_id", "text")
    both = search_jobs.topics_of(spark, sf0001, posts, saved_model).join(old, ["doc_id", "topic"])
    assert both.count() == old.count()
    assert both.agg(F.max(F.abs(F.col("weight") - F.col("old")))).first()[0] < 0.05
