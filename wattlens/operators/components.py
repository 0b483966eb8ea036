"""Connected components of an edge table, in a number of steps that grows with the
logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattlens.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of ``edges`` with the smallest node it is connected to.

    Returns ``(node, component)``, one row per node that has an edge to another node;
    self-loops and edges with a null end are ignored.  Each step first hangs every
    node's larger neighbours on its smallest neighbour, then every node's smaller
    neighbours on the smallest of them, so chains shrink to stars.  The edge table never
    outgrows the input, and steps are cut with ``checkpoint()``, which a lost executor
    does not undo.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _oriented(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    state = _fingerprint(current)
    while state[0]:
        following = _hang_smaller(_hang_larger(current)).checkpoint()
        reached = _fingerprint(following)
        current = following
        if reached == state:
            break
        state = reached
    # In a star forest every leaf has exactly one edge, to its centre.
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component"))
                         .distinct()))


def _oriented(pairs: DataFrame) -> DataFrame:
    """Edges from the larger end to the smaller, each once."""
    return (pairs.filter("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return _oriented(both.filter("v > u").join(lowest, "u")
                     .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return _oriented(edges.join(lowest, "u")
                     .select(F.col("v").alias("u"), F.col("low").alias("v"))
                     .unionByName(lowest.select("u", F.col("low").alias("v"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash: equal exactly when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
