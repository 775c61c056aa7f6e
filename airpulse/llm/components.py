"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % 1000003)).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of every node: rows (node, root) for each node that has an edge to another.

    ``edges`` has two columns of longs.  The root is the smallest node reachable.  Self
    links, repeated edges and either direction are fine; edges with a null end are ignored.

    Alternates two contraction steps until nothing changes: every larger neighbour of a
    node moves to the node's smallest neighbour, then every smaller one does.  Each step is
    a partial aggregation and a join, so a node with very many neighbours is not gathered
    in one task.  Each round's edges go to the shared checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    links = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .toDF("a", "b", "real").where("real").select("a", "b").distinct().checkpoint()
    )
    before = _state(links)
    while before[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = larger.checkpoint()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            larger.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(lowest.toDF("a", "b")).distinct().checkpoint()
        )
        after = _state(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "root")
