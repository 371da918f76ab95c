"""Vocabulary, bag of words and TF-IDF, as long tables and as MLlib vectors.

Long tables ``(doc_id, term, value)`` are the public format.  Per-document
counts are grouped by ``(doc_id, term)``; the corpus is already hash
partitioned by ``doc_id``, so that grouping needs no extra shuffle.  Vectors
for the estimators are assembled from them.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from textmill.session import run_dir, stored


def dense_ids(df: DataFrame, key: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``key`` 0, 1, ... in ascending order.

    Range-partitions by ``key``, numbers rows inside each partition and adds
    the count of all earlier partitions, so no single task sees every row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(key)) - 1)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_off"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(doc_id, term, tf)`` from ``(doc_id, tokens)``; documents without tokens have no rows."""
    return (tokens.select("doc_id", F.explode("tokens").alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def build_vocabulary(tokens: DataFrame) -> DataFrame:
    """``(term_id, term, doc_freq, term_freq)``: every term, ids in code-point order."""
    counts = term_counts(tokens).groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("term_freq"))
    return dense_ids(counts, "term", "term_id").select("term_id", "term", "doc_freq", "term_freq")


def bag_of_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(doc_id, term_id, term, tf)``."""
    return term_counts(tokens).join(vocabulary.select("term", "term_id"), "term").select(
        "doc_id", "term_id", "term", "tf")


def tfidf_tokens(clean: Column, stops: list[str]) -> Column:
    """Lower-cased runs of two or more word characters, minus ``stops``."""
    toks = F.regexp_extract_all(F.lower(clean), F.lit("([\\p{L}\\p{N}_]{2,})"), 1)
    toks = F.coalesce(toks, F.array().cast("array<string>"))
    return F.filter(toks, lambda t: ~t.isin(*stops)) if stops else toks


def document_frequencies(tokens: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term."""
    return (tokens.select("doc_id", F.explode(F.array_distinct("tokens")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def idf_table(tokens: DataFrame) -> DataFrame:
    """``(term, df, idf)`` with idf = ln((1+n)/(1+df)) + 1 and n counting every document."""
    n_docs = tokens.agg(F.count(F.lit(1)).cast("double")).scalar()
    dfs = document_frequencies(tokens)
    return dfs.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def tfidf(tokens: DataFrame, idf: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term, weight)``: tf * idf, scaled to unit length per document."""
    idf = idf if idf is not None else idf_table(tokens)
    raw = term_counts(tokens).join(idf.select("term", "idf"), "term").select(
        "doc_id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term", (F.col("raw") / norm).alias("weight"))


def _rows(cells: DataFrame) -> DataFrame:
    row = F.array_sort(F.collect_list(F.struct("term_id", F.col("value").cast("double").alias("value"))))
    return cells.groupBy("doc_id").agg(row["term_id"].alias("_ids"), row["value"].alias("_values"))


def term_rows(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """``docs`` with the ``term_ids`` of each document and how often it has them, ``tfs``, from ``(doc_id, term_id, value)``."""
    found = docs.join(_rows(cells), "doc_id", "left").select(
        *[docs[c] for c in docs.columns], F.coalesce("_ids", F.array().cast("array<int>")).alias("term_ids"),
        F.coalesce("_values", F.array().cast("array<double>")).alias("tfs"))
    return stored(found.sortWithinPartitions("doc_id"), "term-rows")  # sums depend on the order of rows


def sparse_vectors(docs: DataFrame, cells: DataFrame, size: int, out: str = "features") -> DataFrame:
    """``docs`` with an MLlib vector of length ``size`` for each ``doc_id``, from ``(doc_id, term_id, value)``.

    Spark assembles the vectors, so that no vocabulary has to fit on its
    driver: a stored struct of a sparse vector's fields reads back as a vector.
    """
    spark = docs.sparkSession
    rows = _rows(cells)
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
        F.coalesce("_ids", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("_values", F.array().cast("array<double>")).alias("values"))
    path = run_dir(spark, "vectors")
    found = docs.join(rows, "doc_id", "left").select(*[docs[c] for c in docs.columns], vector.alias(out))
    found.sortWithinPartitions("doc_id").write.parquet(path)  # seeded fits depend on the order of rows
    return spark.read.schema(StructType([*docs.schema, StructField(out, VectorUDT())])).parquet(path)
