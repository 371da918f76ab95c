"""The most similar documents of each document, by cosine of sparse unit-length rows.

Documents with equal rows count as one group.  Pivots, drawn from the groups, divide
the space: each group goes to the blocks of the pivots that it is most like, and
is compared with all others there.  A crowded block is divided by the next pivot in line,
and then by hash, so that no task ever holds more than a bounded number of rows.  Only the best few of each group leave a block.
Three independent draws of pivots make up for neighbours that one of them parts.

The result is approximate: a neighbour is missed if no block has both.  All
similarities given are true values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import ship_package, stored

#: Groups for each pivot, and the most pivots there are; their rows are broadcast.
PER_PIVOT, MOST_PIVOTS = 80, 2_000
#: Pivots longer than this would make the broadcast grow with their texts.
PIVOT_TERMS = 60
#: Blocks that a group is in, for each draw of pivots.
PROBES = 5
DRAWS = 3
#: Rows of a block that are compared in one task.
BLOCK_ROWS = 1_500
#: Terms of a block that are multiplied at once.
TERMS_AT_ONCE = 4_096
DECIMALS = 6


def equal_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members (doc_id, group_id)`` and ``groups (group_id, terms, weights)`` from ``cells (doc_id, term_id, value)``.

    A group is named by its smallest document.
    """
    row = F.array_sort(F.collect_list(F.struct("term_id", "value")))
    rows = cells.groupBy("doc_id").agg(row.alias("row"))
    key = F.sha2(F.to_json(F.transform("row", lambda x: F.struct(x["term_id"], F.round(x["value"], 9)))), 256)
    rows = stored(rows.withColumn("key", key), "keyed-rows")
    first = rows.groupBy("key").agg(F.min("doc_id").alias("group_id"))
    members = stored(rows.select("doc_id", "key").join(first, "key").select("doc_id", "group_id"), "equal-rows")
    groups = rows.join(first.select("group_id"), F.col("doc_id") == F.col("group_id"), "left_semi")
    return members, stored(groups.select(F.col("doc_id").alias("group_id"), F.col("row.term_id").alias("terms"), F.col("row.value").alias("weights")), "distinct-rows")


def _blocks(groups: DataFrame, pivots: int, draw: int) -> DataFrame:
    """``group_id, block``: the blocks of each group's most similar pivots."""
    drawn = groups.where(F.size("terms") <= PIVOT_TERMS).orderBy(F.xxhash64(F.lit(draw), "group_id"), "group_id").limit(pivots).collect()
    if not drawn:
        return groups.select("group_id", F.lit("0").alias("block"))
    known = np.unique(np.concatenate([r["terms"] for r in drawn]))
    table = np.zeros((len(known) + 1, len(drawn)), np.float32)  # the last row stands for all other terms
    for n, r in enumerate(drawn):
        table[np.searchsorted(known, r["terms"]), n] = r["weights"]
    shipped = groups.sparkSession.sparkContext.broadcast((known, table))

    @F.pandas_udf("array<int>")
    def nearest(terms: pd.Series, weights: pd.Series) -> pd.Series:
        known, table = shipped.value
        out = []
        for ids, values in zip(terms, weights, strict=True):
            at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            like = np.asarray(values, np.float32) @ table[np.where(known[at] == ids, at, len(known))]
            out.append(np.argsort(-like, kind="stable")[: PROBES + 1].astype(np.int32))
        return pd.Series(out, dtype=object)

    places = groups.select("group_id", nearest("terms", "weights").alias("near")).select("group_id", "near", F.posexplode("near").alias("probe", "pivot"))
    places = places.where((F.col("probe") < PROBES) | (F.col("probe") == 0))
    beside = F.get("near", F.when(F.col("probe") == 0, 1).otherwise(0))
    places = stored(places.select("group_id", "pivot", F.coalesce(beside, F.lit(-1)).alias("beside")), "pivot-blocks")
    wide = places.groupBy("pivot").agg(F.count("*").alias("n_wide"))
    narrow = places.groupBy("pivot", "beside").agg(F.count("*").alias("n_narrow"))
    sized = places.join(F.broadcast(wide), "pivot").join(narrow, ["pivot", "beside"])  # at most MOST_PIVOTS rows are broadcast
    part = F.pmod(F.xxhash64("group_id"), F.ceil(F.col("n_narrow") / BLOCK_ROWS))
    block = F.when(F.col("n_wide") <= BLOCK_ROWS, F.concat_ws("-", "pivot")).otherwise(F.concat_ws("-", "pivot", "beside", part))
    return sized.select("group_id", F.concat(F.lit(f"{draw}:"), block).alias("block"))


def _best_in_block(k: int):
    def best(block: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = block["group_id"].to_numpy(), block["terms"].str.len().to_numpy()
        terms, columns = np.unique(np.concatenate(block["terms"].to_list()), return_inverse=True)
        rows, values = np.repeat(np.arange(len(ids)), sizes), np.concatenate(block["weights"].to_list())
        like = np.zeros((len(ids), len(ids)))
        order = np.argsort(columns, kind="stable")
        rows, columns, values = rows[order], columns[order], values[order]
        for start in range(0, len(terms), TERMS_AT_ONCE):
            a, b = np.searchsorted(columns, [start, start + TERMS_AT_ONCE])
            part = np.zeros((len(ids), min(TERMS_AT_ONCE, len(terms) - start)))
            part[rows[a:b], columns[a:b] - start] = values[a:b]
            like += part @ part.T
        np.fill_diagonal(like, 0)
        like = np.round(like, DECIMALS)
        top = np.argpartition(-like, min(k, len(ids) - 1), axis=1)[:, :k]
        found = np.take_along_axis(like, top, 1)
        at, nth = np.nonzero(found > 0)
        return pd.DataFrame({"group_id": ids[at], "other": ids[top[at, nth]], "similarity": found[at, nth]})

    return best


def similar_groups(groups: DataFrame, k: int = 10) -> DataFrame:
    """``(group_id, other, similarity)``: about the ``k`` most similar groups of each, similarity above 0."""
    ship_package(groups.sparkSession)
    pivots = max(1, min(groups.count() // PER_PIVOT, MOST_PIVOTS))
    blocks = _blocks(groups, pivots, 0)
    for draw in range(1, DRAWS):
        blocks = blocks.unionByName(_blocks(groups, pivots, draw))
    found = blocks.join(groups, "group_id").groupBy("block").applyInPandas(_best_in_block(k), "group_id long, other long, similarity double")
    pairs = found.groupBy("group_id", "other").agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy("group_id").orderBy(F.desc("similarity"), "other")
    return stored(pairs.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank"), "similar-groups")


def similar_documents(members: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """``(doc_id, rank, neighbor_id, similarity)``: each document's ``k`` most similar others, equal ones by id.

    Documents of one group have similarity 1.  Of each group only the first
    ``k + 1`` members can be in a list, so that large groups need no more room.
    """
    by_id = Window.partitionBy("group_id").orderBy("doc_id")
    first = members.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
    first = stored(first.groupBy("group_id").agg(F.collect_list("doc_id").alias("ids")), "first-members")
    links = similar.unionByName(first.select("group_id", F.col("group_id").alias("other"), F.lit(1.0).alias("similarity")))
    offered = links.join(first.withColumnRenamed("group_id", "other"), "other").select(
        "group_id", F.explode("ids").alias("neighbor_id"), "similarity")
    order = F.struct((-F.col("similarity")).alias("unlike"), F.col("neighbor_id"))
    lists = offered.groupBy("group_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k + 1).alias("best"))
    own = members.join(lists, "group_id").select(
        "doc_id", F.slice(F.filter("best", lambda x: x["neighbor_id"] != F.col("doc_id")), 1, k).alias("best"))
    return own.select("doc_id", F.posexplode("best").alias("place", "near")).select(
        "doc_id", (F.col("place") + 1).alias("rank"), "near.neighbor_id", (-F.col("near.unlike")).alias("similarity"))
