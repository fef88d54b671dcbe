"""Similarity join of texts on word shingles by T-occurrence search in inverted lists.

Two texts are linked if their sets of shingles share a given part of their union. A
text then has at least T shingles in common with any text it is linked to. The search
for such texts merges the short inverted lists of its shingles, which leaves few
candidates, and looks these up in the long lists by binary search (DivideSkip).

Texts are dealt to searches by bands of up to three min-hashes: texts that agree in a
whole band form a group. Texts that only share a common passage seldom do, so groups
don't fill up with unrelated texts as a collection grows. First every text of a group is held against the group's first one, which joins
most near copies. Only groups whose texts are then still apart are searched whole, and
there only for links between texts that aren't joined yet. Groups of any size are split
by the shingles they hold: what is already joined is spread over the searches, and the
rest, which is small, goes to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from lakepress.llm.batches import sorted_groups
from lakepress.llm.components import connected_components
from lakepress.llm.contamination import text_key
from lakepress.llm.near_duplicates import shingles
from lakepress.session import read_table, run_folder, stage

BANDS = 32
BAND_HASHES = 3  # at most
MISSED = 1e-9  # chance that a linked pair has no band in common, at most (10**-10 at similarity 0.8)
SEARCH_SHINGLES = 3_000_000  # shingles of the texts in one search, about

_random = np.random.default_rng(77)
FACTORS = _random.integers(1, 2**62, BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = (StructType().add("n_shingles", LongType()).add("set_key", BinaryType())
          .add("bands", ArrayType(LongType())))
EDGE = StructType().add("a", BinaryType()).add("b", BinaryType())


def band_hashes(percent: int) -> int:
    """Min-hashes in a band: as many as still find pairs of similarity ``percent``, or one."""
    fits = [n for n in range(2, BAND_HASHES + 1) if (1 - (percent / 100) ** n) ** BANDS <= MISSED]
    return max(fits, default=1)


def _bands(s: np.ndarray, width: int) -> np.ndarray:
    """One number for each band of ``width`` min-hashes of the shingles ``s``."""
    factors = FACTORS[:BANDS * width, None]
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for i in range(0, len(s), 1000):
        least = np.minimum(least, (factors * s[i:i + 1000]).min(axis=1))
    return (least.reshape(BANDS, width) * FACTORS[:width]).sum(axis=1, dtype=np.uint64)


def _sketches(texts: pa.Array, size: int, width: int) -> pa.StructArray:
    counts, keys, bands = [], [], []
    for text in texts:
        s = shingles(text.as_py(), size)
        counts.append(len(s))
        keys.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
        bands.append(_bands(s, width).view(np.int64) if len(s) else None)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        ["n_shingles", "set_key", "bands"])


class InvertedLists:
    """For each shingle the sets that hold it, by number."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
        # Sorted by shingle, then set: each list is a slice, and any entry can be looked up.
        self.entries = np.sort(number * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))
        self.starts = np.searchsorted(self.entries, np.arange(len(self.shingles) + 1) * len(sets))

    def linked(self, query: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` sets that share ``percent`` of their union with ``query``."""
        n = len(self.sizes)
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = at[self.shingles[at] == query]
        required = -(-percent * len(query) // 100)
        if len(lists) < required:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.starts[lists + 1] - self.starts[lists], kind="stable")]
        # A set in T lists is in one of the short ones, whichever T - 1 are left out.
        short, long = lists[:len(lists) - required + 1], lists[len(lists) - required + 1:]
        merged = np.concatenate([self.entries[self.starts[i]:self.starts[i + 1]] - i * n for i in short])
        found, shared = np.unique(merged, return_counts=True)
        fits = wanted[found] & (self.sizes[found] >= required) & (percent * self.sizes[found] <= 100 * len(query))
        found, shared = found[fits], shared[fits]
        for i in range(0, len(found), 1000):
            probes = long[:, None] * n + found[i:i + 1000]
            place = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            shared[i:i + 1000] += (self.entries[place] == probes).sum(axis=0)
        return found[100 * shared >= percent * (len(query) + self.sizes[found] - shared)]


def _search(size: int, percent: int):
    """Links between sets of a search with different ``label``, one for each pair of labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "search"):
            if len(rows) < 2:
                continue
            keys = rows.column("set_key").to_pylist()
            labels = np.unique(np.array([k.hex() for k in rows.column("label").to_pylist()]), return_inverse=True)[1]
            sets = [shingles(t.as_py(), size) for t in rows.column("text")]
            listed = np.flatnonzero(rows.column("listed").to_numpy())
            lists, links = InvertedLists([sets[i] for i in listed]), []
            for q in np.flatnonzero(rows.column("asks").to_numpy()):
                for i in listed[lists.linked(sets[q], percent, labels[listed] != labels[q])]:
                    if labels[i] != labels[q]:
                        links.append((keys[q], keys[i]))
                        labels[labels == labels[i]] = labels[q]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])
    return run


def _parts(shingle_count) -> F.Column:
    return F.ceil(shingle_count / SEARCH_SHINGLES).cast("int")


def _numbers(n) -> F.Column:
    return F.sequence(F.lit(0), n - 1)


def _against_first(groups: DataFrame) -> DataFrame:
    """Searches that hold the texts of each group against its first one."""
    pairs = groups.where("set_key != head").select("head", "set_key", "n_shingles").distinct()
    parts = pairs.groupBy("head").agg(_parts(F.sum("n_shingles")).alias("parts"))
    own = F.pmod(F.xxhash64("set_key"), "parts").cast("int")
    asking = pairs.join(parts, "head").select(F.xxhash64("head", own).alias("search"), "set_key",
                                              F.lit(False).alias("listed"), F.lit(True).alias("asks"))
    heads = parts.select("head", F.explode(_numbers(F.col("parts"))).alias("part")).select(
        F.xxhash64("head", "part").alias("search"), F.col("head").alias("set_key"),
        F.lit(True).alias("listed"), F.lit(False).alias("asks"))
    return asking.unionByName(heads).withColumn("label", F.col("set_key"))


def _still_apart(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """Searches through groups with texts that aren't all joined yet."""
    known = groups.join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "group", "set_key", "n_shingles", F.coalesce("component", "set_key").alias("label"))
    sizes = known.groupBy("group", "label").agg(
        F.sum("n_shingles").alias("size"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("x"),
        F.bit_xor(F.xxhash64("set_key", F.lit(1))).alias("y"))
    apart = sizes.groupBy("group").agg(
        F.count("*").alias("labels"), F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("size"),
        F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).where("labels > 1")
    # Near copies meet in many groups with the same texts: one of these is enough.
    apart = apart.dropDuplicates(["n", "x", "y"]).select(
        "group", F.col("main.label").alias("main"), _parts(F.col("main.size")).alias("inner"),
        _parts(F.col("size") - F.col("main.size")).alias("outer"))
    part = lambda n: F.pmod(F.xxhash64("set_key"), n).cast("int")
    asks = F.col("label") != F.col("main")
    inside = F.transform(_numbers(F.col("outer")), lambda i: F.xxhash64("group", i, part("inner")))
    outside = F.transform(_numbers(F.col("inner")), lambda i: F.xxhash64("group", part("outer"), i))
    # Texts outside the largest joined part also meet each other, in all pairs of parts.
    others = F.when(F.col("outer") > 1, F.transform(_numbers(F.col("outer")), lambda i: F.xxhash64(
        "group", F.least(i, part("outer")), F.greatest(i, part("outer")), F.lit("outer")))).otherwise(F.array())
    return known.join(apart, "group").select(
        F.explode(F.when(asks, F.concat(outside, others)).otherwise(inside)).alias("search"), "set_key", "label",
        F.lit(True).alias("listed"), asks.alias("asks"))


def linked_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without its text, with ``n_shingles`` and ``component``, equal for linked texts.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of fewer
    than ``shingle_words`` words is one shingle; one without words, or null, has none
    and a null ``component``, as it is linked with nothing. Texts are linked directly or
    through others. Ids and other columns may be null, repeated or of any name but these.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "overlap-join")
    sketch = F.arrow_udf(lambda texts: _sketches(texts, shingle_words, band_hashes(percent)), SKETCH)
    others = [c for c in docs.columns if c not in ("text", "n_shingles", "component")]
    rows = stage(docs.select(F.struct(*others).alias("_row"), text_key(F.col("text")).alias("text_key"),
                             sketch("text").alias("_s")).select("_row", "text_key", "_s.*"), f"{folder}/rows")
    sets = stage(rows.where("set_key is not null").groupBy("set_key").agg(
        F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"),
        F.min("text_key").alias("text_key")), f"{folder}/sets")
    bands = sets.select("set_key", "n_shingles", F.posexplode("bands").alias("i", "h")).select(
        F.xxhash64("i", "h").alias("group"), "set_key", "n_shingles")
    heads = bands.groupBy("group").agg(F.min("set_key").alias("head"), F.max("set_key").alias("_last"))
    groups = stage(bands.join(heads.where("head != _last").drop("_last"), "group"), f"{folder}/groups")
    wanted = sets.join(groups.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "text_key")
    texts = stage(docs.select(text_key(F.col("text")).alias("text_key"), "text").join(wanted, "text_key")
                  .dropDuplicates(["set_key"]).select("set_key", "text"), f"{folder}/texts")

    def links(searches: DataFrame, name: str) -> DataFrame:
        found = searches.join(texts, "set_key").repartition("search").sortWithinPartitions("search")
        return stage(found.mapInArrow(_search(shingle_words, percent), EDGE), f"{folder}/{name}")

    first = links(_against_first(groups), "first-links")
    more = links(_still_apart(groups, connected_components(first)), "more-links")
    joined = connected_components(first.unionByName(more)).withColumnRenamed("node", "set_key")
    return rows.join(joined, "set_key", "left").select(
        "_row.*", "n_shingles", F.coalesce("component", "set_key").alias("component"))


def overlap_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of five-word shingles and the smallest id it is linked to."""
    rows = linked_texts(read_table(spark, root, "documents").select("doc_id", "text"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
