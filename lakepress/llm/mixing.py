"""Mixing sources to target weights by Poisson replication.

A source's rate is how often each of its documents should appear on average. Each
document draws its number of copies from a Poisson distribution with that mean,
by inverting it at a number hashed from the document and a seed: no counter or
order is needed, and a rerun draws the same copies. The copies are then dealt out
at random over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.session import read_table, run_folder, stage


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight): each source by a power of its size, so that small ones gain."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, up to where it rounds to one."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate / k)
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(acc["all"], total).alias("all"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["all"])


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 7) -> DataFrame:
    """``docs`` replicated to the shares in ``weights``, with ``copy`` from 1 up, shuffled.

    The expected output is ``size`` times the input. ``weights`` has ``source``
    and ``weight``; its null source stands for documents without one. Sources
    missing there, or with a null or non-positive weight, are left out. Equal
    rows draw the same number of copies. A column ``copy`` of ``docs`` is replaced.
    """
    null_safe = lambda a: a.withColumn("_source", F.struct(F.col("source").alias("s")))
    counts = null_safe(docs.groupBy("source").agg(F.count("*").alias("n"))).drop("source")
    wanted = null_safe(weights.where("weight > 0").groupBy("source")
                       .agg(F.sum("weight").alias("weight"))).drop("source")
    rates = counts.join(wanted, "_source")
    total = rates.agg(F.sum("weight").alias("sum_weight"), F.sum("n").alias("sum_n"))
    # One row of totals beside one row per source.
    rates = rates.join(F.broadcast(total)).select("_source", poisson_steps(
        F.col("weight") / F.col("sum_weight") * F.col("sum_n") * size / F.col("n")).alias("_steps"))
    # Stored, so that Spark knows their size: it broadcasts them only while they are
    # small, and documents then move once, to their final place.
    rates = stage(rates, run_folder(docs.sparkSession, "mixing-rates"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0 ** -53)
    place = F.xxhash64(F.lit(seed + 1), "doc_id", F.xxhash64("text"), "copy")
    # One copy for each step at or below the draw.
    copies = (null_safe(docs).join(rates, "_source").withColumn("_u", draw)
              .select(*[c for c in docs.columns if c.lower() != "copy"],
                      F.posexplode(F.filter("_steps", lambda p: p <= F.col("_u"))).alias("copy", "_step"))
              .withColumn("copy", F.col("copy") + 1).drop("_step"))
    return (copies.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions("_place").drop("_place"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that each source weighs by the square root of its size."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs, tempered_weights(docs))
