"""Connected components of an edge list too large for one machine.

Two alternating steps pull every node towards the smallest node it can reach:
the *large star* hands a node's larger neighbours to its smallest neighbour,
the *small star* does the same with its smaller ones.  Distances roughly halve
each round, so a chain of n nodes needs about log2(n) rounds.  Minima are plain
grouped aggregations (combined before the shuffle) and joins, which adaptive
execution splits where one hub holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.session import drop_stage, run_dir, write_stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(least, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge list."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and NULLs do not matter (a node that only has a loop is left out).
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    first, second = (F.col(c) for c in edges.columns)
    oriented = (edges.where(first != second)
                .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")))
    current = write_stage(oriented.distinct(), f"{folder}/0")
    state, turn = _state(current), 0
    while state[0]:
        turn += 1
        after = write_stage(_small_star(_large_star(current)), f"{folder}/{turn}")
        before, state = state, _state(after)
        drop_stage(spark, f"{folder}/{turn - 1}")
        current = after
        if state == before:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
