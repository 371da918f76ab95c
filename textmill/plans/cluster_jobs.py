"""TF-IDF k-means topic jobs: vectors, fits, labels, top terms, shares, scores
and reduced spaces."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import cleaning as C
from textmill.operators import clustering as K
from textmill.operators import layout as L
from textmill.operators import metrics as M
from textmill.operators import neighbors as N
from textmill.operators import reduction as R
from textmill.operators import vectors as V
from textmill.session import run_dir, stored
from textmill.sources import tables

KMEANS_K = 6
KMEANS_SEED = 1
#: Similar posts that each post is linked to.
NEIGHBORS = 10


@dataclass
class TfidfSpace:
    tokens: DataFrame    # (doc_id, tokens)
    idf: DataFrame       # (term, df, idf)
    weights: DataFrame   # (doc_id, term, weight)

    @cached_property
    def cells(self) -> DataFrame:
        """``(doc_id, term_id, value)``: the weights with numbered terms."""
        terms = V.dense_ids(self.idf.select("term"), "term", "term_id")
        return stored(self.weights.join(terms, "term").select("doc_id", "term_id", F.col("weight").alias("value")), "tfidf-cells")

    @cached_property
    def vectors(self) -> DataFrame:
        """``(doc_id, features)`` for the estimators that need vectors."""
        return V.sparse_vectors(self.tokens.select("doc_id"), self.cells, self.idf.count())

    def reduced(self, d: int) -> DataFrame:
        """``(doc_id, coords)`` on the ``d`` leading right singular vectors."""
        return R.truncated_svd(self.cells, self.vectors, d)

    @cached_property
    def graph(self) -> tuple[DataFrame, DataFrame]:
        """Posts with equal rows as groups, and every group's most similar others."""
        members, groups = N.equal_rows(self.cells)
        return members, N.similar_groups(groups, NEIGHBORS)

    @cached_property
    def neighbor_map(self) -> DataFrame:
        """``(doc_id, coords)`` on a plane that keeps similar posts close; posts without terms are at the origin."""
        members, similar = self.graph
        groups = members.select(F.col("group_id").alias("node")).distinct()
        places = L.lay_out(groups, similar.select(F.col("group_id").alias("node"), "other", F.col("similarity").alias("weight")))
        placed = members.join(places, F.col("group_id") == F.col("node")).select("doc_id", F.array("x", "y").alias("coords"))
        origin = F.array(F.lit(0.0), F.lit(0.0))
        return stored(self.tokens.select("doc_id").join(placed, "doc_id", "left").withColumn("coords", F.coalesce("coords", origin)), "neighbor-map")


_SPACES: dict[tuple, TfidfSpace] = {}


def tfidf_space(spark: SparkSession, data_dir: str) -> TfidfSpace:
    """TF-IDF of the k-means cleaned corpus, built once per application."""
    key = (spark.sparkContext.applicationId, tables.snapshot(spark, data_dir))
    if key in _SPACES:
        return _SPACES[key]
    lex = C.Lexicons.load(spark, data_dir)
    clean = C.cleaned(tables.corpus(spark, data_dir), "kmeans", lex)
    tokens = clean.select("doc_id", V.tfidf_tokens(F.col("clean_text"), lex.stop_extended).alias("tokens")).checkpoint()
    idf = V.idf_table(tokens).checkpoint()
    weights = V.tfidf(tokens, idf).checkpoint()
    space = TfidfSpace(tokens, idf, weights)
    _SPACES[key] = space
    return space


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF rows of every post."""
    return tfidf_space(spark, data_dir).weights


@dataclass
class KmeansFit:
    labels: DataFrame     # (doc_id, cluster)
    centroids: DataFrame  # (cluster, term, weight, n_docs)
    cost: float


_KFITS: dict[tuple, KmeansFit] = {}


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = KMEANS_K, seed: int = KMEANS_SEED) -> KmeansFit:
    key = (spark.sparkContext.applicationId, tables.snapshot(spark, data_dir), k, seed)
    if key in _KFITS:
        return _KFITS[key]
    space = tfidf_space(spark, data_dir)
    model = K.fit_kmeans(space.vectors, k, seed)
    labels = K.labels_from_model(model, space.vectors).checkpoint()
    labels, cents = K.refine_assignment(space.weights, space.tokens.select("doc_id"), labels, k)
    fit = KmeansFit(labels, cents, float(model.summary.trainingCost))
    _KFITS[key] = fit
    return fit


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = KMEANS_K, seed: int = KMEANS_SEED) -> DataFrame:
    """Every post's k-means cluster and its distance to the cluster mean."""
    fit = kmeans_fit(spark, data_dir, k, seed)
    return K.distances(tfidf_space(spark, data_dir).weights, fit.labels, fit.centroids)


def cluster_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and percentage of each k-means cluster."""
    return K.cluster_shares(kmeans_fit(spark, data_dir).labels)


def kmeans_topic_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cluster the posts into 6 groups and publish each cluster's 200 heaviest
    centroid terms.

    Writes under ``output_dir``: ``labels`` (each post's cluster), ``shares``
    (cluster sizes and percentages) and ``model`` (centroids, vocabulary with
    idf, and k) for labelling new posts later.
    """
    fit = kmeans_fit(spark, data_dir)
    out = output_dir or run_dir(spark, "kmeans_topic_job")
    fit.labels.write.mode("overwrite").parquet(os.path.join(out, "labels"))
    K.cluster_shares(fit.labels).write.mode("overwrite").parquet(os.path.join(out, "shares"))
    save_kmeans_model(spark, data_dir, os.path.join(out, "model"))
    return K.top_centroid_terms(fit.centroids, 200)


@dataclass
class SavedKmeans:
    """A fitted k-means model as tables: the vocabulary with idf and the centroids."""

    idf: DataFrame        # (term, idf)
    centroids: DataFrame  # (cluster, term, weight)
    k: int


def save_kmeans_model(spark: SparkSession, data_dir: str, output_dir: str,
                      k: int = KMEANS_K, seed: int = KMEANS_SEED) -> str:
    """Save centroids, vocabulary with idf, and k of the fit for later labelling."""
    fit = kmeans_fit(spark, data_dir, k, seed)
    space = tfidf_space(spark, data_dir)
    fit.centroids.select("cluster", "term", "weight").write.mode("overwrite").parquet(
        os.path.join(output_dir, "centroids"))
    space.idf.select("term", "idf").write.mode("overwrite").parquet(os.path.join(output_dir, "idf"))
    spark.createDataFrame([(k, seed)], "k int, seed int").write.mode("overwrite").parquet(
        os.path.join(output_dir, "meta"))
    return output_dir


def load_kmeans_model(spark: SparkSession, model_dir: str) -> SavedKmeans:
    meta = spark.read.parquet(os.path.join(model_dir, "meta")).first()
    return SavedKmeans(spark.read.parquet(os.path.join(model_dir, "idf")),
                       spark.read.parquet(os.path.join(model_dir, "centroids")), int(meta.k))


def label_with_model(corpus: DataFrame, model: SavedKmeans, lex: C.Lexicons) -> DataFrame:
    """``(doc_id, cluster, distance)``: each post of ``corpus`` ``(doc_id, text)``
    cleaned with the k-means profile, weighted with the model's idf (unknown
    terms ignored), scaled to unit length and put in the nearest cluster."""
    clean = C.cleaned(corpus, "kmeans", lex)
    tokens = clean.select("doc_id", V.tfidf_tokens(F.col("clean_text"), lex.stop_extended).alias("tokens"))
    weights = V.tfidf(tokens, model.idf)
    return K.nearest_centroids(weights, tokens.select("doc_id"), model.centroids, model.k)


_MB: dict[tuple, tuple] = {}


def _minibatch(spark, data_dir, k=KMEANS_K, seed=KMEANS_SEED):
    key = (spark.sparkContext.applicationId, tables.snapshot(spark, data_dir), k, seed)
    if key not in _MB:
        space = tfidf_space(spark, data_dir)
        centers, labels = K.minibatch_kmeans(space.weights, space.tokens, k=k, seed=seed)
        _MB[key] = (centers, labels.checkpoint())
    return _MB[key]


def minibatch_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post labelled by the nearest centre of a mini-batch k-means fit."""
    return _minibatch(spark, data_dir)[1]


def minibatch_cluster_top_terms(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The 200 heaviest final-centre terms of each mini-batch cluster."""
    cells, labels = _minibatch(spark, data_dir)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_docs"))
    cents = cells.join(sizes, "cluster")
    return K.top_centroid_terms(cents, n)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the k-means labels on the TF-IDF rows."""
    space = tfidf_space(spark, data_dir)
    return M.silhouette_sparse(space.weights, kmeans_fit(spark, data_dir).labels)


def reduce_dimensions(spark: SparkSession, data_dir: str, d: int = 10) -> DataFrame:
    """Each post's coordinates on the ``d`` leading right singular vectors."""
    return tfidf_space(spark, data_dir).reduced(d)


def neighbor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D coordinates that keep textually similar posts close."""
    return tfidf_space(spark, data_dir).neighbor_map


def similar_posts(spark: SparkSession, data_dir: str, k: int = NEIGHBORS) -> DataFrame:
    """Every post's ``k`` most similar others by cosine of their TF-IDF rows, for browsing the corpus.

    Neighbours are found approximately: few are missed, and all similarities are true values.
    """
    space = tfidf_space(spark, data_dir)
    members, similar = space.graph if k == NEIGHBORS else (lambda rows: (rows[0], N.similar_groups(rows[1], k)))(N.equal_rows(space.cells))
    return N.similar_documents(members, similar, k)


def labelled_post_maps(spark: SparkSession, data_dir: str, k: int = KMEANS_K) -> DataFrame:
    """Every post's place and cluster on two maps: ``linear``, of the two leading
    singular vectors, and ``neighbor``, which keeps similar posts close."""
    space = tfidf_space(spark, data_dir)
    maps = []
    for name, coords in (("linear", stored(space.reduced(2), "linear-map")), ("neighbor", space.neighbor_map)):
        labels = M.kmeans_dense_labels(coords, k, KMEANS_SEED)
        shares = K.cluster_shares(labels).select("cluster", F.col("percent").alias("cluster_percent"))
        maps.append(coords.join(labels, "doc_id").join(F.broadcast(shares), "cluster").select(
            F.lit(name).alias("map"), "doc_id", F.get("coords", 0).alias("x"), F.get("coords", 1).alias("y"), "cluster", "cluster_percent"))
    return maps[0].unionByName(maps[1])


def cluster_count_selection_job(spark: SparkSession, data_dir: str, ks=range(2, 15), d: int = 10) -> DataFrame:
    """For each k: k-means cost on TF-IDF, and Gaussian-mixture mean log-likelihood,
    BIC and silhouette on the 10-D reduction."""
    space = tfidf_space(spark, data_dir)
    coords = stored(space.reduced(d), "reduced")
    return M.cluster_count_selection(space.vectors, coords, list(ks), d, seed=KMEANS_SEED)


def elbow_curve(spark: SparkSession, data_dir: str, ks=range(2, 15)) -> DataFrame:
    """k-means sum of squared distances on the TF-IDF rows for each k."""
    return M.elbow_curve(tfidf_space(spark, data_dir).vectors, list(ks), KMEANS_SEED)


def mixture_sweep(spark: SparkSession, data_dir: str, ks=range(2, 15), d: int = 10) -> DataFrame:
    """Gaussian-mixture mean log-likelihood, BIC and silhouette on the 10-D
    reduction for each k."""
    space = tfidf_space(spark, data_dir)
    coords = stored(space.reduced(d), "reduced")
    return M.mixture_sweep(coords, list(ks), d, KMEANS_SEED)


def space_comparison_job(spark: SparkSession, data_dir: str, k: int = KMEANS_K) -> DataFrame:
    """Silhouette of k-means clusters in the raw TF-IDF space and two 2-D maps."""
    space = tfidf_space(spark, data_dir)
    raw = M.silhouette_sparse(space.weights, kmeans_fit(spark, data_dir, k).labels).select(
        F.lit("tfidf").alias("space"), "documents", "silhouette")
    svd2, nmap = stored(space.reduced(2), "linear-map"), space.neighbor_map
    rows = [raw]
    for name, coords in (("svd_2d", svd2), ("neighbor_map", nmap)):
        labels = M.kmeans_dense_labels(coords, k, KMEANS_SEED)
        rows.append(M.silhouette_dense(coords, labels).select(F.lit(name).alias("space"), "documents", "silhouette"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
