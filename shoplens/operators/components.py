"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with one node of its component.

    ``links`` has (a, b), both long; direction, repeats and self-links do not matter.
    Returns (node, label), one row per node that has a link to another.

    Each round moves every node onto its neighbour of the highest rank, or leaves it if
    it ranks highest itself, and keeps only links between what is left. Rank is the size
    class of a node's degree, then a hash drawn anew each round, so a hub takes in all its
    neighbours at once and long chains shrink by a constant factor.
    """
    ends = links.filter("a <> b")
    ends = stored(ends.unionAll(ends.select("b", "a")).distinct(), "links")
    moves: list[DataFrame] = []
    while not ends.isEmpty():
        rank = lambda node, degree: F.struct(F.floor(F.log2(degree)), F.xxhash64(node, F.lit(len(moves))), F.col(node))
        degrees = ends.groupBy("a").agg(F.count("*").alias("degree"))
        ranked = ends.join(degrees.select(F.col("a").alias("b"), "degree"), "b")
        best = ranked.groupBy("a").agg(F.max(rank("b", "degree")).alias("other"), F.count("*").alias("own"))
        onto = F.greatest(F.col("other"), F.struct(F.floor(F.log2("own")), F.xxhash64("a", F.lit(len(moves))), F.col("a").alias("b")))
        move = stored(best.select("a", onto["b"].alias("to")), "moves")
        moves.append(move)
        ends = (ends.join(move, "a").select(F.col("to").alias("a"), "b")
                .join(move.select(F.col("a").alias("b"), "to"), "b").select("a", F.col("to").alias("b")))
        ends = stored(ends.filter("a <> b").distinct(), "links")
    if not moves:
        return links.limit(0).select(F.col("a").alias("node"), F.col("b").alias("label"))

    def follow(labels: DataFrame, move: DataFrame) -> DataFrame:
        return (labels.join(move.withColumnRenamed("a", "label"), "label", "left")
                .select("node", F.coalesce("to", "label").alias("label")))

    first = moves[0].select(F.col("a").alias("node"), F.col("to").alias("label"))
    return stored(reduce(follow, moves[1:], first), "components")
