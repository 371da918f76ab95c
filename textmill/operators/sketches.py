"""Single-pass approximate summaries: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import ship_package


def approx_distinct(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(kind, distinct_entities, occurrences)``: HyperLogLog++ distinct estimate
    (relative standard deviation ``rsd``) and exact occurrence count per kind."""
    agg = tagged.groupBy("kind").agg(
        F.approx_count_distinct("entity", rsd).cast("bigint").alias("estimate"),
        F.count(F.lit(1)).alias("occurrences"))
    # The distinct count can never exceed the occurrence count.
    return agg.select("kind", F.least("estimate", "occurrences").alias("distinct_entities"), "occurrences")


def _misra_gries(capacity: int):
    def run(batches):
        counts: dict[str, int] = {}
        total = 0
        for pdf in batches:
            vc = pdf["item"].value_counts()
            total += int(vc.sum())
            for item, c in vc.items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter.
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        rows = [(k, v) for k, v in counts.items()] + [(None, total)]
        yield pd.DataFrame(rows, columns=["item", "c"])
    return run


def heavy_hitters(items: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """``(item, estimate)`` for every item with frequency at least ``support`` x T
    and none below ``support - error`` (T = number of items).

    Each partition keeps a Misra-Gries summary of ``capacity`` counters, which
    undercounts any item by at most T_p / (capacity + 1); summing partition
    summaries keeps the bound T / (capacity + 1) < error / 2, so reporting
    estimates of at least (support - error) x T is exact on both sides.
    Memory per task is bounded by ``capacity`` whatever the data.
    """
    ship_package(items.sparkSession)
    capacity = int(2 / error)
    summaries = items.select(F.col("item")).mapInPandas(_misra_gries(capacity), "item string, c long")
    merged = summaries.groupBy("item").agg(F.sum("c").alias("c")).cache()
    total = merged.where(F.col("item").isNull()).select(F.col("c").cast("double")).scalar()
    return merged.where(F.col("item").isNotNull() & (F.col("c") >= total * (support - error))).select(
        "item", F.col("c").alias("estimate"))


def approx_quantiles(values: DataFrame, col: str, probs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """``(p, value, documents)``: approximate percentiles with rank error at most
    count / ``accuracy``, in one pass; ``documents`` is exact."""
    agg = values.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"), F.count(F.lit(1)).alias("documents"))
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return agg.select(F.inline(rows), "documents").select(
        F.col("p").cast("double"), F.col("value").cast("bigint"), "documents")
