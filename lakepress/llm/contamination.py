"""Benchmark passages in training documents, found by winnowed word fingerprints.

Words are hashed in runs of ``GRAM``; of every ``SPAN`` consecutive hashes only
the smallest is kept. Any ``WINDOW`` words shared by two texts therefore share a
kept hash at the same place, so a join on the few kept hashes finds every such
span. Each hit is then extended to its whole window and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.llm.words import ascii_lower, gram_hashes, let, positions, split_words
from lakepress.session import read_table, run_folder, stage

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1

# Words are digits, lower-case letters and everything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def text_key(text: Column) -> Column:
    """Equal for equal texts; null texts count as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: (fp, off, len, window, items).

    ``fp`` is the kept hash and ``off`` its place in the window. An item of fewer
    than ``WINDOW`` words is one window, hashed whole. Items without words have
    no window; a null ``item_id`` is left out of ``items``.
    """
    words = benchmark.select("item_id", item_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    windows = words.select("item_id", F.explode(F.transform(
        positions(F.greatest(F.size("w") - (WINDOW - 1), F.lit(1))),
        lambda i: F.slice("w", i + 1, WINDOW))).alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    grams = gram_hashes(F.col("window"), GRAM)
    return (windows.withColumn("len", F.size("window"))
            .withColumn("g", F.when(F.col("len") == WINDOW, grams).otherwise(
                F.array(F.xxhash64(*[F.get("window", F.lit(j)) for j in range(WINDOW - 1)]))))
            .withColumn("fp", F.array_min("g"))
            .withColumn("off", (F.array_position("g", F.col("fp")) - 1).cast("int"))
            .drop("g"))


def _whole_hashes(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, equal to those of items of ``n`` words."""
    return F.transform(positions(F.size(words) - (n - 1)), lambda i: F.xxhash64(
        *[F.get(words, i + j) if j < n else F.lit(None).cast("string") for j in range(WINDOW - 1)]))


def kept_hashes(words: Column, short: list[int]) -> Column:
    """Distinct fingerprints of a text, also for items of the ``short`` lengths."""
    smallest = let(gram_hashes(words, GRAM), lambda g: F.transform(
        positions(F.size(g) - (SPAN - 1)), lambda i: F.least(*[F.get(g, i + j) for j in range(SPAN)])))
    return F.array_distinct(F.concat(smallest, *[_whole_hashes(words, n) for n in short]))


def kept_places(words: Column, short: list[int]) -> Column:
    """Fingerprints with their place and the words around it, null beyond the text's ends."""
    around = lambda p: F.transform(
        F.sequence(F.lit(1 - SPAN), F.lit(WINDOW - 1)), lambda d: F.get(words, p + d))
    entry = lambda h, p: F.struct(
        h.alias("fp"), p.cast("int").alias("pos"), around(p).alias("around"))
    smallest = let(gram_hashes(words, GRAM), lambda g: F.transform(
        positions(F.size(g) - (SPAN - 1)), lambda i: let(F.slice(g, i + 1, SPAN), lambda s: let(
            F.array_min(s), lambda m: F.struct(
                m.alias("fp"), (i + F.array_position(s, m) - 1).alias("pos"))))))
    # The kept places never go back as the window moves on, so equal ones are neighbours.
    smallest = let(smallest, lambda m: F.filter(
        m, lambda x, i: (i == 0) | (x["pos"] != F.get(m, F.greatest(i - 1, F.lit(0)))["pos"])))
    return F.concat(
        F.transform(smallest, lambda x: entry(x["fp"], x["pos"])),
        *[F.transform(_whole_hashes(words, n), lambda h, i: entry(h, i)) for n in short])


class Contamination:
    """Fingerprints of ``docs`` stored once, and the matches found through them.

    ``measured`` has the columns of ``docs`` without the text, with ``key`` and
    ``n_words``. ``matches`` has a row per distinct text with a hit: ``key``,
    ``n_hit`` (words inside an occurring window), ``n_items`` and ``item_ids``
    (sorted as strings). Documents need no usable or unique id.
    """

    def __init__(self, docs: DataFrame, benchmark: DataFrame):
        spark = docs.sparkSession
        folder = run_folder(spark, "contamination")
        windows = stage(benchmark_windows(benchmark), f"{folder}/windows")
        hashes = stage(windows.select("fp").distinct(), f"{folder}/hashes")
        short = [r["len"] for r in windows.where(F.col("len") < WINDOW).select("len")
                 .distinct().orderBy("len").collect()]  # WINDOW - 1 rows at most
        words = let(item_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), kept_hashes(w, short).alias("fps")))
        measured = stage(
            docs.withColumns({"key": text_key(F.col("text")), "_w": words}).drop("text")
            .withColumns({"n_words": F.col("_w.n_words"), "_fps": F.col("_w.fps")}).drop("_w"),
            f"{folder}/measured")
        found = (measured.select("key", F.explode("_fps").alias("fp"))
                 .join(hashes, "fp", "left_semi").select("key").distinct())
        candidates = (docs.select(text_key(F.col("text")).alias("key"), "text")
                      .join(stage(found, f"{folder}/found"), "key", "left_semi")
                      .dropDuplicates(["key"]))
        places = candidates.select("key", F.explode(let(
            item_words(F.col("text")), lambda w: kept_places(w, short))).alias("p"))
        hits = (places.select("key", "p.*").join(windows, "fp")
                .where(F.slice("around", F.lit(SPAN) - F.col("off"), F.col("len")) == F.col("window"))
                .select("key", (F.col("pos") - F.col("off")).alias("start"), "len", "items"))
        spans = F.transform(F.collect_set(F.struct("start", "len")), lambda s: F.sequence(
            s["start"], s["start"] + s["len"] - 1))
        matches = hits.groupBy("key").agg(
            F.size(F.array_distinct(F.flatten(spans))).cast("bigint").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>"))
            .alias("item_ids"))
        self.measured = measured.drop("_fps")
        self.matches = stage(matches.withColumn("n_items", F.size("item_ids").cast("bigint")),
                             f"{folder}/matches")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items these come from."""
    found = Contamination(read_table(spark, root, "documents").select("doc_id", "text"),
                          read_table(spark, root, "benchmark"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return found.measured.join(found.matches, "key", "left").select(
        "doc_id", "n_words", zero("n_hit"), zero("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.coalesce(F.col("n_hit"), F.lit(0)) > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold any window of a benchmark item."""
    matches = Contamination(docs.select("text"), benchmark).matches
    return (docs.withColumn("_key", text_key(F.col("text")))
            .join(matches.select(F.col("key").alias("_key")), "_key", "left_anti").drop("_key"))
