"""From raw documents to token ids for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``,
works on all that the step before kept, and returns the columns of ``docs``;
the last one adds token ids.  ``run`` applies them to the documents table and
writes every step's result, so that a lost executor never costs more than the
step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.llm.byte_bpe import encode_documents
from textmill.llm.common import read_columns, stored, with_length
from textmill.llm.decontamination import remove_matches
from textmill.llm.line_dedup import drop_repeated_lines
from textmill.llm.simhash import keep_one_of_each
from textmill.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the noisy-or model finds toxic."""
    return drop_toxic(docs, read_columns(spark, data_dir, "labels", ["doc_id", "toxic"]))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document has."""
    return with_length(drop_repeated_lines(docs).select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return with_length(remove_matches(docs, read_columns(spark, data_dir, "benchmark", ["item_id", "text"])))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids and their count."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
