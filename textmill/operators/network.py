"""Graphs held as tables of links: influence and connected components.

Links stay distributed.  Results of the passes over them are written to the
shared folder, so a lost executor costs few passes at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import stored


#: Passes of influence between two writes.
PASSES_AT_ONCE = 5


def influence(accounts: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """``(account, influence)`` of every account: the PageRank of weighted ``links (source, target, weight)``.

    An account without links spreads its influence evenly.  That only scales the
    solution, so it is solved without them and scaled to a sum of one.  Accounts
    that nobody links to keep the base value and take no part in the passes.
    Passes go on until what is missing from the total is below ``tolerance``.
    """
    n = accounts.count()
    given = links.groupBy("source").agg(F.sum("weight").alias("given"))
    shares = stored(links.join(given, "source").select("source", "target", (damping * F.col("weight") / F.col("given")).alias("share")), "shares")
    values = shares.select(F.col("target").alias("account")).distinct().withColumn("value", F.lit(1.0))
    total = 0.0
    while True:
        for _ in range(PASSES_AT_ONCE):
            passed = shares.join(values.withColumnRenamed("account", "source"), "source", "left")
            gained = F.sum(F.col("share") * F.coalesce("value", F.lit(1.0)))
            values = passed.groupBy(F.col("target").alias("account")).agg((1 + gained).alias("value"))
        values = stored(values, "influence")
        before, total = total, values.agg(F.sum("value")).first()[0] or 0.0
        if total - before <= tolerance * (1 - damping) * n:
            break
    total += n - values.count()
    return accounts.join(values, "account", "left").select(
        "account", (F.coalesce("value", F.lit(1.0)) / total).alias("influence"))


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
    logarithm of the component's size.  Null ends are ignored.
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
