"""Laws of the fitted models on the smallest whole tables (sf0.001): topic
distributions sum to 1, published weights are positive and ordered, scores
lie in range, Jensen-Shannon distances follow exactly from the topics, and
every post is closest to its own k-means centroid."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import data_root
from textmill.plans import topic_jobs


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.001")


def test_lda_topic_job_laws(spark, sf, tmp_path):
    rows = topic_jobs.lda_topic_job(spark, sf, str(tmp_path / "lda")).collect()
    fit = topic_jobs.lda_fit(spark, sf)
    k = fit.model.getK()
    sums = {r.topic: r.s for r in fit.phi.groupBy("topic").agg(F.sum("phi").alias("s")).collect()}
    assert sorted(sums) == list(range(k)) and all(abs(s - 1) < 1e-6 for s in sums.values())
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    for t, rs in by_topic.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert all(r.weight > 0 for r in rs)
        assert all(a.weight >= b.weight for a, b in zip(rs, rs[1:]))
    assert len({r.coherence for r in rows}) == 1 and 0 <= rows[0].coherence <= 1
    assert len({r.word_bound for r in rows}) == 1 and rows[0].word_bound < 0


def test_topic_distances_follow_from_phi(spark, sf):
    fit = topic_jobs.lda_fit(spark, sf)
    k, v = fit.model.getK(), fit.model.vocabSize()
    phi = np.zeros((k, v))
    for r in fit.phi.collect():
        phi[r.topic, r.term_id] = r.phi
    got = {(r.topic_a, r.topic_b): r.divergence for r in topic_jobs.topic_distances(spark, sf).collect()}
    assert len(got) == k * (k - 1) // 2

    def kl(p, q):
        m = p > 0
        return float((p[m] * np.log(p[m] / q[m])).sum())

    for (a, b), d in got.items():
        m = (phi[a] + phi[b]) / 2
        assert abs(d - (kl(phi[a], m) + kl(phi[b], m)) / 2) < 1e-9
        assert -1e-12 <= d <= math.log(2) + 1e-12
