"""Near-duplicate texts by a chosen-path set similarity join on word shingles.

Each text is a set of hashed word shingles. In every tree a set follows one
min-hash of its own into a node, so that similar sets tend to meet. Small nodes are
compared exhaustively; large ones branch again by further min-hashes until they fit.
Independent trees make it all but certain that a similar pair meets somewhere.

Nodes compare short signatures only and yield groups of sets that may be linked.
Within those few groups the full sets are then compared, so every link is exact.
Nothing is emitted per pair: comparisons return one edge per connected set.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from lakepress.llm.components import connected_components
from lakepress.llm.contamination import text_key
from lakepress.session import read_table, run_folder, stage

TREES = 8  # a pair of similarity 0.8 misses all of them once in 400,000 times
BRANCHES = 6
LEVELS = 3  # times that a node may branch
SIGNATURE = 64
# Agreeing places of two signatures that make a link possible: five standard
# deviations below what sets of similarity 0.8 agree in.
MIN_AGREEMENT = 35
NODE = 4000  # sets compared with each other in one task
GROUP_SHINGLES = 8_000_000  # shingles of the texts compared in one task, about
SLOTS = 1 << 20

_random = np.random.default_rng(20240229)
MULTIPLIERS = _random.integers(1, 2**62, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or "").encode().lower().split()  # for bytes, both mean ASCII alone
    if not words:
        return np.zeros(0, np.uint64)
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(h))
    n = len(h) - size + 1
    runs = h[:n]
    for j in range(1, size):
        runs = _mix(runs) + h[j:j + n]
    return np.unique(_mix(runs))


SKETCH = (StructType().add("n_shingles", LongType()).add("set_key", BinaryType())
          .add("paths", ArrayType(LongType())).add("signature", BinaryType()))


def sketches(texts: pa.Array, size: int) -> pa.StructArray:
    counts, keys, paths, signatures = [], [], [], []
    for t in texts:
        s = shingles(t.as_py(), size)
        counts.append(len(s))
        if not len(s):
            keys.append(None), paths.append(None), signatures.append(None)
            continue
        least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
        for i in range(0, len(s), 2000):
            least = np.minimum(least, (s[i:i + 2000, None] * MULTIPLIERS).min(axis=0))
        keys.append(blake2b(s.tobytes(), digest_size=16).digest())
        paths.append(least[:TREES + LEVELS * BRANCHES].view(np.int64))
        signatures.append((_mix(least) >> np.uint64(56)).astype(np.uint8).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
         pa.array(paths, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
        ["n_shingles", "set_key", "paths", "signature"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each value of ``group``, by which the rows are sorted."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("group").to_numpy(zero_copy_only=False)
        ends = [*np.flatnonzero(ids[1:] != ids[:-1]) + 1, len(ids)]
        if rest and len(ids) and rest[0].column("group")[0].as_py() != ids[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        start = 0
        for end in ends[:-1]:
            yield pa.Table.from_batches([*rest, batch.slice(start, end - start)])
            rest, start = [], end
        if len(ids):
            rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def _stars(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """One edge from each row to the first row of its connected component."""
    left = np.ones(len(linked), bool)
    for first in range(len(linked)):
        if not left[first]:
            continue
        left[first], front = False, [first]
        while front:
            near = np.flatnonzero(linked[front.pop()] & left)
            left[near] = False
            front.extend(near)
            yield from ((i, first) for i in near)


def _edges(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in found], pa.binary()), pa.array([b for _, b in found], pa.binary())],
        ["a", "b"])


def _possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for node in _groups(batches):
        if len(node) < 2:
            continue
        keys = node.column("set_key").to_pylist()
        s = np.frombuffer(b"".join(node.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        linked = np.zeros((len(s), len(s)), bool)
        for i in range(0, len(s), 64):
            linked[i:i + 64] = (s[i:i + 64, None] == s).sum(axis=2, dtype=np.uint8) >= MIN_AGREEMENT
        if found := [(keys[i], keys[j]) for i, j in _stars(linked)]:
            yield _edges(found)


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share ``percent`` of their union, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets], float)
    tokens, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = np.bincount(token, minlength=len(tokens)) > 1
    place = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], place[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(token, (start, start + 2048))
        holds = np.zeros((len(sets), 2048), np.float32)
        holds[owner[a:b], token[a:b] - start] = 1
        both += holds @ holds.T
    return 100 * both.astype(float) >= percent * (sizes[:, None] + sizes - both)


def _exact_links(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            keys = group.column("set_key").to_pylist()
            if len(keys) > 1:
                linked = links([shingles(t.as_py(), size) for t in group.column("text")], percent)
                if found := [(keys[i], keys[j]) for i, j in _stars(linked)]:
                    yield _edges(found)
    return compare


def _in_groups(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def _pairs_of_parts(parts, *group) -> F.Column:
    """One group for every pair that a set's part makes with the ``parts`` of its group."""
    own = F.pmod(F.xxhash64("set_key"), parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1),
                       lambda other: F.xxhash64(*group, F.least(own, other), F.greatest(own, other)))


def _nodes(sets: DataFrame, folder: str) -> DataFrame:
    """(group, set_key, signature): the nodes of all trees with two sets or more.

    Only keys are dealt out until it is known which sets share a node. Sets that still
    share a large one after all branches are alike: every pair of its parts is compared.
    """
    def branch(rows: DataFrame, start: int, n: int, *parent: str) -> DataFrame:
        return rows.select(*parent, "set_key", F.posexplode(F.slice("paths", start + 1, n)).alias("i", "value")).select(
            F.xxhash64(*parent, "i", "value").alias("group"), "set_key")

    nodes, small = branch(sets, 0, TREES), []
    for level in range(LEVELS + 1):
        sizes = nodes.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
        nodes = stage(nodes.join(sizes, "group"), f"{folder}/nodes-{level}")
        small.append(nodes.where(F.col("n") <= NODE).select("group", "set_key"))
        large = nodes.where(F.col("n") > NODE)
        if level == LEVELS or large.isEmpty():
            break
        nodes = branch(large.join(sets.select("set_key", "paths"), "set_key"), TREES + level * BRANCHES, BRANCHES, "group")
    parts = F.ceil(2 * F.col("n") / NODE).cast("int")
    keys = large.select(F.explode(_pairs_of_parts(parts, "group")).alias("group"), "set_key")
    for nodes in small:
        keys = keys.unionByName(nodes)
    return keys.join(sets.select("set_key", "signature"), "set_key")


class NearDuplicates:
    """Components of texts linked by at least ``percent`` of shared shingles.

    ``rows`` has the columns of ``docs`` without the text, with ``text_key``,
    ``n_shingles``, ``set_key`` (equal sets, null for none) and ``component``,
    which is null for texts without words: they are linked with nothing. Ids may
    be null or repeated; they take no part in the comparison.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, percent: int = 80):
        folder = run_folder(docs.sparkSession, "near-duplicates")
        sketch = F.arrow_udf(lambda texts: sketches(texts, shingle_words), SKETCH)
        rows = stage(docs.withColumns({"text_key": text_key(F.col("text")), "_s": sketch("text")})
                     .select(*[c for c in docs.columns if c != "text"], "text_key", "_s.*"), f"{folder}/rows")
        sets = rows.where("set_key is not null").groupBy("set_key").agg(
            F.first("paths").alias("paths"), F.first("signature").alias("signature"),
            F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"))
        edge = StructType().add("a", BinaryType()).add("b", BinaryType())
        sets = stage(sets, f"{folder}/sets")
        possible = _in_groups(_nodes(sets, folder)).mapInArrow(_possible_links, edge)
        groups = connected_components(possible).withColumnsRenamed({"node": "set_key", "component": "g"}).join(
            sets.select("set_key", "text_key", "n_shingles"), "set_key")
        # Groups beyond one task are cut in parts, and every pair of parts is compared.
        excess = F.greatest(F.count("*") / NODE, F.sum("n_shingles") / GROUP_SHINGLES)
        parts = groups.groupBy("g").agg(F.when(excess <= 1, 1).otherwise(F.ceil(2 * excess)).cast("int").alias("parts"))
        texts = stage(groups.join(parts, "g").select(
            F.explode(_pairs_of_parts(F.col("parts"), "g")).alias("group"), "set_key", "text_key"), f"{folder}/members")
        # Most texts have no possible link. Those outside the slots of the wanted ones, of
        # which there are at most SLOTS, are left out before any text is moved.
        slot = F.pmod(F.xxhash64("text_key"), F.lit(SLOTS)).alias("slot")
        wanted = texts.select("text_key").distinct()
        whole = (docs.select(text_key(F.col("text")).alias("text_key"), "text").select("*", slot)
                 .join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi").drop("slot")
                 .join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]))
        linked = connected_components(_in_groups(texts.join(whole, "text_key").select("group", "set_key", "text"))
                                      .mapInArrow(_exact_links(shingle_words, percent), edge))
        self.rows = (rows.drop("paths", "signature")
                     .join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
                     .withColumn("component", F.coalesce("component", "set_key")))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of four-word shingles and the smallest id it is linked to."""
    rows = NearDuplicates(read_table(spark, root, "documents").select("doc_id", "text"), shingle_words=4).rows
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("least", "doc_id"), F.lit(False)).alias("kept"))


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest ``doc_id``.

    Null ids come last; of equal ids the text with the smallest digest stays, and
    of equal rows one. Texts without words are linked with nothing and all stay.
    """
    rows = NearDuplicates(docs.select("doc_id", "text"), shingle_words, percent).rows
    chosen = rows.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("c"))
    chosen = chosen.select(F.struct(F.col("c.doc_id").alias("i"), F.col("c.text_key").alias("t")).alias("_row"))
    wordless = rows.where("component is null").select(
        F.struct(F.col("doc_id").alias("i"), F.col("text_key").alias("t")).alias("_row")).distinct()
    times = rows.groupBy(F.struct(F.col("doc_id").alias("i"), F.col("text_key").alias("t")).alias("_row")).agg(
        F.count("*").alias("_n"))
    keep = stage(chosen.join(times, "_row").unionByName(wordless.withColumn("_n", F.lit(1).cast("bigint"))),
                 run_folder(docs.sparkSession, "one-of-each"))
    own = docs.withColumn("_row", F.struct(F.col("doc_id").alias("i"), text_key(F.col("text")).alias("t")))
    once = own.join(keep.where("_n = 1"), "_row")
    # Rows that repeat both id and text are too few to matter, but must not all stay.
    again = own.join(keep.where("_n > 1"), "_row").dropDuplicates(["_row"])
    return once.unionByName(again).select(docs.columns)
