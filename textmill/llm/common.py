"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import shared_dir, ship_package


#: Rows that Python tasks get at once; documents are long, and a batch has to fit into memory.
ROWS_PER_BATCH = 2_000


def ready_for_python(spark: SparkSession) -> None:
    """Make the package known to Python tasks and bound the batches that they get."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, ROWS_PER_BATCH)


def read_columns(spark: SparkSession, data_dir: str, table: str, columns: list[str]) -> DataFrame:
    """The named columns of one table, so that the scan reads nothing else."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet")).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    It is computed once, every executor can read it, and nothing has to be
    computed again when an executor is lost.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), "textmill-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def residue(id_column: str, modulus: int):
    """crc32 of the id's text modulo ``modulus``: a stable split into folds (null ids: null)."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


def spread(df: DataFrame) -> int:
    """How many partitions a shuffle of ``df`` should have."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with every column but the ``used`` ones renamed, so that none clashes with an operator's own.

    ``result.select(...).toDF(*docs.columns)`` brings the names back.
    """
    return docs.toDF(*[c if c in used else f"aside_{i}" for i, c in enumerate(docs.columns)])


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after ``text`` was changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
