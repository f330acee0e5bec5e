"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baize.llm.scratch import written


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Add to each edge (u, v) the smallest neighbour of u, as ``low``."""

    def key(name: str) -> Column:
        # Joined on a changed key, both sides are exchanged, and adaptive execution can split a hub.
        return F.col(name).bitwiseXOR(F.lit(1))

    lowest = edges.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
    return edges.join(lowest, key("u") == key("of")).select("u", "v", "low")


def _pull_up(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_lowest(both)
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
        .distinct()
    )


def _pull_together(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    tied = _with_lowest(edges)
    return (
        tied.select("u", F.col("low").alias("v"))
        .union(tied.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of an edge table (two bigint columns) with the smallest node they are linked to.

    Returns ``node`` and ``component`` for every node but the smallest of each component.  Edges
    move towards the smallest node in alternating star steps until nothing changes, which takes a
    number of steps that grows with the logarithm of the graph.  Null ends and loops are ignored;
    repeated edges count once; an empty table gives an empty one.
    """
    a, b = edges.columns[:2]
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = written(edges, "edges")

    def summary(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    state = summary(edges)
    while state[0]:
        edges = written(_pull_together(_pull_up(edges)), "edges")
        state, before = summary(edges), state
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
