"""A 2-D map of a graph of similar documents that keeps neighbours together.

Every document starts at a place of its own, drawn by hash.  In each step it
moves halfway to the mean of its neighbours.  Documents with common neighbours soon stand
together.  Going on would turn the map into the leading eigenvectors of
the graph, which tell its few largest parts apart but no longer what is near within them.  So the
steps end early.  Each is one join and one sum over the links, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import stored

STEPS = 20
#: Steps that Spark plans together before the places are written.
STEPS_AT_ONCE = 5


def _moves(links: DataFrame) -> DataFrame:
    """``(node, other, share)``: how much of each place goes into the next one; shares of a node add up to 1."""
    both = links.select("node", "other", "weight").unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"), "weight"))
    both = stored(both.groupBy("node", "other").agg(F.max("weight").alias("weight")), "map-links")
    total = both.groupBy("node").agg(F.sum("weight").alias("total"))
    shares = both.join(total, "node").select("node", "other", (F.col("weight") / F.col("total") / 2).alias("share"))
    return stored(shares.unionByName(total.select("node", F.col("node").alias("other"), F.lit(0.5).alias("share"))), "map-moves")


def lay_out(nodes: DataFrame, links: DataFrame, steps: int = STEPS, seed: int = 1) -> DataFrame:
    """``(node, x, y)`` for all ``nodes (node)`` from ``links (node, other, weight)`` with positive weights.

    The map has mean 0 and deviation 1 in both directions.  Nodes without links stay at the origin.
    """
    moves = _moves(links)

    def drawn(axis: int):  # the sum of uniform numbers is close to a normal one
        return sum((F.pmod(F.xxhash64(F.lit(seed), F.lit(axis), F.lit(i), "node"), F.lit(1_000_003)) / 1_000_003 for i in range(4)), F.lit(-2.0))

    places = moves.select("node").distinct().select("node", drawn(0).alias("x"), drawn(1).alias("y"))
    for step in range(1, steps + 1):
        moved = moves.join(places.withColumnRenamed("node", "other"), "other")
        # Sums are rounded, so that the order in which they are added up doesn't show.
        places = moved.groupBy("node").agg(*[F.round(F.sum(F.col("share") * F.col(c)), 12).alias(c) for c in ("x", "y")])
        if step % STEPS_AT_ONCE == 0 or step == steps:
            places = stored(places, "map-places")
    middle = places.agg(*[f(c).alias(f"{name}_{c}") for c in ("x", "y") for name, f in (("mean", F.mean), ("spread", F.stddev_pop))]).first()

    def scaled(c: str):
        spread = middle[f"spread_{c}"]
        return F.coalesce(F.round((F.col(c) - F.lit(middle[f"mean_{c}"])) / F.lit(spread), 6), F.lit(0.0)) if spread else F.lit(0.0)

    return nodes.select("node").join(places, "node", "left").select("node", scaled("x").alias("x"), scaled("y").alias("y"))
