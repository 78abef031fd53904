"""Connected components of an edge table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``a`` and ``b`` of ``edges`` link two nodes.  Returns
    ``(node, component)`` for every node that has a link to another one;
    ``component`` is one of the component's nodes, the same for all of them.
    Links with a null end are ignored.

    Randomised contraction: in each round every node moves to the neighbour
    (or itself) that comes first in an order drawn anew for the round, and the
    links move along.  The number of nodes shrinks by a constant factor on
    average whatever the shape, so chains and stars take few rounds.  The
    moves are minima, which are combined before the shuffle; each round is
    written to the shared folder, which keeps plans short and survives the
    loss of executors.
    """
    links = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = F.lit(len(rounds))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(F.xxhash64("b", order).alias("rank"), F.col("b").alias("to"))).alias("best"))
        moves = first.select("node", F.when(F.col("best.rank") < F.xxhash64("node", order), F.col("best.to")).otherwise(F.col("node")).alias("to"))
        moves = materialize(moves, "moves")
        rounds.append(moves)
        moved = (
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
        )
        links = materialize(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("to", "component")
    for moves in rounds[1:]:
        later = moves.select(F.col("node").alias("component"), "to")
        found = found.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
