"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepress.session import run_folder, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); components are smallest nodes.

    Every step hangs the neighbours of each node on the smallest of them, first
    those above the node, then those below. Trees get flat in a few steps, and
    only minima are gathered per node, so a node may have any number of edges.
    Each step is stored, which also ends the growth of the plan.
    """
    folder, step = run_folder(edges.sparkSession, "components"), 0
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), f"{folder}/0")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        above = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        joined = above.join(least, "a")
        below = (least.select("a", F.col("m").alias("b"))
                 .unionByName(joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct())
        step += 1
        after = stage(below, f"{folder}/{step}")
        # Done when every node hangs on one other that hangs on none.
        hanging = after.select("a").distinct()
        if (after.count() == hanging.count()
                and after.join(hanging.withColumnRenamed("a", "b"), "b", "left_semi").isEmpty()):
            break
        edges = after
    roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
