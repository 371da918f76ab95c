"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.common import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang the neighbours of every node ``u`` on its smallest neighbour.

    With ``larger_only`` the neighbours above ``u`` move; otherwise ``u`` and
    those below it do.  Minima are combined before the shuffle, and the join
    back can split a node with very many links.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = around.join(lowest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select("u", F.col("low").alias("v"))
        )
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links (u, v)``; the root is its component's smallest node.

    Alternating star contraction: the number of passes grows with the
    logarithm of the component's size.  Links stay distributed; each pass is
    written to the shared folder.  Null ends are ignored.
    """
    links = links.select("u", "v").where("u <> v")
    before = None
    while True:
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
