"""Table profile: per column type, non-null count and numeric summaries, in one scan."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.session import materialize


def exact_quantiles(df: DataFrame, columns: list[str], qs: list[float],
                    partitions: int | None = None) -> dict[str, list[float | None]]:
    """Exact quantiles of numeric columns, interpolating linearly between the
    order statistics around position q (n - 1) of the non-null values.

    No task ever holds a whole column: values are first counted (a hot value
    becomes one row), the value counts are range-partitioned, per-partition
    totals give each partition's rank offset, and only the few rows whose
    rank span covers a wanted position are brought back.
    """
    if not columns:
        return {}
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in columns])
    long_ = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counts = long_.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    ranged = materialize(counts.repartitionByRange(n_parts, "column_name", "value")
                         .withColumn("pid", F.spark_partition_id()))
    per_part = ranged.groupBy("column_name", "pid").agg(F.sum("c").alias("c")).collect()
    offsets: dict[tuple[str, int], int] = {}
    totals: dict[str, int] = {}
    for r in sorted(per_part, key=lambda r: (r.column_name, r.pid)):
        offsets[(r.column_name, r.pid)] = totals.get(r.column_name, 0)
        totals[r.column_name] = totals.get(r.column_name, 0) + int(r.c)
    wanted: dict[str, set[int]] = {}
    for c in columns:
        n = totals.get(c, 0)
        for q in qs:
            if n:
                h = q * (n - 1)
                wanted.setdefault(c, set()).update({math.floor(h), min(math.floor(h) + 1, n - 1)})
    if not wanted:
        return {c: [None] * len(qs) for c in columns}
    off = F.create_map(*[x for (c, p), o in offsets.items() for x in (F.lit(f"{c}\u0000{p}"), F.lit(o))])
    w = Window.partitionBy("column_name", "pid").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    spans = ranged.select("column_name", "value", "c", (
        F.sum("c").over(w) - F.col("c")
        + F.try_element_at(off, F.concat_ws("\u0000", "column_name", F.col("pid").cast("string")))).alias("start"))
    targets = F.create_map(*[x for c, ranks in wanted.items()
                             for x in (F.lit(c), F.array(*[F.lit(r) for r in sorted(ranks)]))])
    hit = F.exists(F.coalesce(F.try_element_at(targets, F.col("column_name")), F.array().cast("array<int>")),
                   lambda r: (r >= F.col("start")) & (r < F.col("start") + F.col("c")))
    found = spans.where(hit).select("column_name", "value", "start", "c").collect()

    def at(c: str, rank: int) -> float:
        for r in found:
            if r.column_name == c and r.start <= rank < r.start + r.c:
                return float(r.value)
        raise RuntimeError(f"rank {rank} of {c} not found")

    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = totals.get(c, 0)
        vals: list[float | None] = []
        for q in qs:
            if not n:
                vals.append(None)
                continue
            h = q * (n - 1)
            lo = math.floor(h)
            hi = min(lo + 1, n - 1)
            vals.append(at(c, lo) + (h - lo) * (at(c, hi) - at(c, lo)))
        out[c] = vals
    return out


def profile(df: DataFrame, summaries: bool = True) -> DataFrame:
    """One row per column, in table order.

    ``position, column_name, data_type, non_null, row_count, column_count`` and,
    for bigint columns, ``mean, stddev`` (sample), ``min, p25, median, p75, max``
    with percentiles interpolated between order statistics at q (n - 1).
    Counts, means, deviations and extremes come from one aggregation over the
    table; percentiles from :func:`exact_quantiles`.
    """
    fields = df.schema.fields
    numeric_cols = [f.name for f in fields if summaries and isinstance(f.dataType, T.LongType)]
    quantiles = exact_quantiles(df, numeric_cols, [0.25, 0.5, 0.75])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"nn{i}"))
        if f.name in numeric_cols:
            # Moments of values shifted by the exact median: large ids keep
            # their precision (no cancellation around a huge mean).
            centre = quantiles[f.name][1] or 0.0
            shifted = (c.cast("decimal(20,0)") - F.lit(centre).cast("decimal(38,1)")).cast("double")
            aggs += [(F.avg(shifted) + F.lit(centre)).alias(f"mean{i}"), F.stddev_samp(shifted).alias(f"sd{i}"),
                     F.min(c).cast("double").alias(f"min{i}"), F.max(c).cast("double").alias(f"max{i}")]
    one = df.agg(*aggs)
    null = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(fields):
        numeric = f.name in numeric_cols
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"nn{i}").alias("non_null"),
            F.col("_rows").alias("row_count"), F.lit(len(fields)).alias("column_count"),
            (F.col(f"mean{i}") if numeric else null).alias("mean"),
            (F.col(f"sd{i}") if numeric else null).alias("stddev"),
            (F.col(f"min{i}") if numeric else null).alias("min"),
            (F.lit(quantiles[f.name][0]).cast("double") if numeric else null).alias("p25"),
            (F.lit(quantiles[f.name][1]).cast("double") if numeric else null).alias("median"),
            (F.lit(quantiles[f.name][2]).cast("double") if numeric else null).alias("p75"),
            (F.col(f"max{i}") if numeric else null).alias("max"),
        ))
    return one.select(F.inline(F.array(*rows)))
