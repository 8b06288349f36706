"""Connected components of items that are linked through shared values.

Each value contributes one edge per item, to the smallest item that holds it, so a value
shared by a third of all items adds no pairs.  The edges are then rewired towards the
smallest item they can see, alternating over larger and smaller neighbours
("large-star / small-star"), until every component is a star around its smallest item.
The number of rounds grows with the logarithm of the longest chain, and there is no limit
on it.  Every round ends in a reliable checkpoint, so the plan stays short and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges for each task of a round.
TASK_EDGES = 200_000


def components_of_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest reachable node."""
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL").checkpoint()
    tasks = 1 + ends.count() // TASK_EDGES

    def star(of: DataFrame) -> DataFrame:
        """Distinct edges, in no more tasks than they need: a round moves little, but moves it often."""
        return of.coalesce(tasks).distinct().coalesce(tasks)

    nodes = star(ends.select(F.explode(F.array("x", "y")).alias("x")))
    stars = star(ends.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))).checkpoint()
    before, now = None, ()
    while now != before:
        both = stars.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = star(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # Each node's edges move to its smallest neighbour, and its own edge to that one stays.
        moved = F.when(F.col("b") == F.col("m"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        stars = star(large.join(least, "a").select(moved.alias("e")).select("e.*")).checkpoint()
        before, now = now, tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    roots = stars.groupBy("a").agg(F.min("b").alias("root"))
    return (nodes.join(roots, nodes.x == roots.a, "left")
                 .select(F.col("x").alias("node"), F.coalesce("root", "x").alias("component")))


def connected_components(links: DataFrame, entity: str, value: str) -> DataFrame:
    """(entity, component) where component is the smallest entity linked to it through any chain of values.

    ``links`` holds (entity, value) rows; entities without any link must be added by the
    caller as their own component.
    """
    held = links.select(F.col(entity).alias("e"), F.col(value).alias("v")).distinct()
    first = held.groupBy("v").agg(F.min("e").alias("first"))
    edges = held.join(first, "v").select("e", "first").distinct()
    return components_of_edges(edges, "e", "first").select(F.col("node").alias(entity), "component")
