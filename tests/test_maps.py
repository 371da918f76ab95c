"""Similar posts against brute force; 2-D maps keep planted groups and similar posts together, and clusters are settled."""

import numpy as np
import pytest

from textmill.operators import layout, neighbors
from textmill.plans import cluster_jobs


def nearest(points, n):
    apart = ((points[:, None] - points[None]) ** 2).sum(2)
    np.fill_diagonal(apart, np.inf)
    return np.argsort(apart, axis=1)[:, :n]


def likeness_of(space):
    """Cosines of all posts with terms, by brute force."""
    weights = space.weights.toPandas().pivot(index="doc_id", columns="term", values="weight").fillna(0)
    alike = (weights @ weights.T).to_numpy()
    np.fill_diagonal(alike, 0)
    return weights.index, np.round(alike, 6)


def test_planted_groups_stay_together(spark):
    rng = np.random.default_rng(2)
    links = [(i, int(j), 1.0) for i in range(400) for j in rng.choice(50, 5, False) * 8 + i % 8 if i != j]
    links = spark.createDataFrame(links, "node long, other long, weight double")
    rows = layout.lay_out(spark.range(401).withColumnRenamed("id", "node"), links).collect()
    places = {r["node"]: (r["x"], r["y"]) for r in rows}
    assert len(rows) == 401 and places.pop(400) == (0.0, 0.0)
    found = nearest(np.array([places[i] for i in range(400)]), 10)
    assert (found % 8 == np.arange(400)[:, None] % 8).mean() > 0.9


def test_no_links(spark):
    links = spark.createDataFrame([], "node long, other long, weight double")
    assert [tuple(r) for r in layout.lay_out(spark.range(1).withColumnRenamed("id", "node"), links).collect()] == [(0, 0.0, 0.0)]


def test_equal_rows(spark):
    """Copies are never passed over, and lists hold the smallest ids of equally similar posts."""
    rows = [(d, t, 0.6 if t else 0.8) for d in range(30) for t in (0, 1)] + [(30, 0, 1.0), (31, 5, 1.0)]
    members, groups = neighbors.equal_rows(spark.createDataFrame(rows, "doc_id long, term_id int, value double"))
    found = neighbors.similar_documents(members, neighbors.similar_groups(groups, 3), 3).toPandas()
    lists = found.sort_values("rank").groupby("doc_id")["neighbor_id"].agg(list)
    assert lists[0] == [1, 2, 3] and lists[2] == [0, 1, 3] and lists[29] == [0, 1, 2] and lists[30] == [0, 1, 2]
    assert 31 not in lists and set(found[found.doc_id == 30].similarity) == {0.8}


@pytest.mark.parametrize("crowded", [False, True])
def test_similar_posts(spark, sf0001, monkeypatch, crowded):
    if crowded:  # blocks are divided, some of them by hash
        monkeypatch.setattr(neighbors, "BLOCK_ROWS", 120)
    space = cluster_jobs.tfidf_space(spark, sf0001)
    ids, alike = likeness_of(space)
    members, groups = neighbors.equal_rows(space.cells)
    rows = neighbors.similar_documents(members, neighbors.similar_groups(groups)).toPandas()
    at, other = ids.get_indexer(rows.doc_id), ids.get_indexer(rows.neighbor_id)
    assert np.abs(alike[at, other] - rows.similarity).max() < 2e-6
    assert not rows.duplicated(["doc_id", "neighbor_id"]).any() and (rows.doc_id != rows.neighbor_id).all()
    lists = rows.sort_values(["doc_id", "rank"]).groupby("doc_id")
    assert (lists["rank"].agg(list).map(lambda x: x == list(range(1, len(x) + 1)))).all()
    assert (lists["similarity"].diff().fillna(0) <= 0).all()
    best = -np.sort(-alike, axis=1)[:, :10]
    right = (rows.similarity.to_numpy() >= best[at, 9] - 2e-6).sum() / (best > 0).sum()
    assert right > (0.6 if crowded else 0.95)


def test_maps_of_posts(spark, sf0001):
    rows = cluster_jobs.labelled_post_maps(spark, sf0001).toPandas()
    space = cluster_jobs.tfidf_space(spark, sf0001)
    ids, alike = likeness_of(space)
    likeness = {}
    for name, own in rows.groupby("map"):
        assert len(own) == space.tokens.count() and np.isfinite(own[["x", "y"]]).all().all()
        means = own.groupby("cluster")[["x", "y"]].mean()
        apart = np.sqrt(((own[["x", "y"]].to_numpy()[:, None] - means.to_numpy()) ** 2).sum(2))
        assert (apart[np.arange(len(own)), means.index.get_indexer(own.cluster)] <= apart.min(1) + 1e-7).all()
        assert np.allclose(own.groupby("cluster").size() / len(own) * 100, own.groupby("cluster")["cluster_percent"].first(), atol=0.0051)
        found = nearest(own.set_index("doc_id").loc[ids, ["x", "y"]].to_numpy(), 10)
        likeness[name] = np.take_along_axis(alike, found, 1).mean()
    assert likeness["neighbor"] > likeness["linear"]
