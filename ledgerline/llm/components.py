"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import settle


def _hooked(edges: DataFrame) -> DataFrame:
    """Each row (a, b) with m, the smallest neighbour of a, or a itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least.select("a", F.least("a", "m").alias("m")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `edges` has columns a and b of one sortable type, in any direction;
    repeated links and self links change nothing. Returns (node, root) for
    every node with a link to another node; an empty table gives an empty one.

    Each round first hangs the larger neighbours of every node on its smallest
    neighbour, then does the same with the smaller ones. The rounds needed grow
    with the logarithm of the number of nodes, not with the longest chain. The
    smallest neighbour comes from an aggregate with partial sums per task, so a
    node with very many links is never gathered in one place.
    """
    edges = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_hooked(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = _hooked(large)
        edges = settle(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
