"""Removal of long passages that occur more than once, byte for byte.

A byte goes if some string of ``WINDOW`` bytes around it also starts anywhere
else. Comparing all windows of a corpus would shuffle eight bytes for each of its
bytes, so texts are first reduced to anchors: the smallest hashes of short runs,
one of which lies in every window, at the same place in equal windows. Windows
whose anchor occurs once are unique. Only the others are hashed and counted, in
packs of texts that send each hash once, so that no passage is too common. Windows
count as equal if 80 bits of hashes agree. Long texts are hashed block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from lakepress.llm.contamination import text_key
from lakepress.llm.near_duplicates import SLOTS, _groups, _in_groups, _mix
from lakepress.session import read_table, run_folder, stage

WINDOW = 200
RUN = 64  # bytes hashed for an anchor
BLOCK = 1 << 20  # windows hashed at once
PACK_BYTES = 4_000_000
BUCKET_BYTES = 8_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


class RunHashes:
    """64-bit hashes of all runs of a text, from differences of one running sum."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, text: np.ndarray, *sizes: int) -> list[np.ndarray]:
        n = len(text)
        if len(self.powers) < n:
            grown = np.full(max(n, 2 * len(self.powers), 1 << 16), BASE, np.uint64)
            grown[0] = 1
            self.powers = np.cumprod(grown, dtype=np.uint64)
            grown[1:] = pow(BASE, -1, 1 << 64)
            self.inverses = np.cumprod(grown, dtype=np.uint64)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.powers[:n], out=total[1:])
        return [_mix((total[k:] - total[:n + 1 - k]) * self.inverses[:n + 1 - k]) for k in sizes]


HASHES = RunHashes()


def _sliding(smaller: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``smaller`` over every ``size`` neighbours, by doubling."""
    span = 1
    while span * 2 <= size:
        x = smaller(x[:-span], x[span:])
        span *= 2
    return smaller(x[:len(x) - (size - span)], x[size - span:]) if size > span else x


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def window_anchors(runs: np.ndarray) -> np.ndarray:
    """The anchor of every window: its smallest run hash."""
    return _sliding(np.minimum, runs, WINDOW - RUN + 1)


def _blocks(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text with their places; each window starts in one of them and lies in it."""
    data = _bytes(text)
    for at in range(0, len(data) - WINDOW + 1, BLOCK):
        yield at, data[at:at + BLOCK + WINDOW - 1]


def anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors of a text, and those of them that occur in it more than once.

    An anchor where two blocks overlap can count twice; its windows are then compared for nothing.
    """
    found, edge = [np.zeros(0, np.uint64)], np.zeros(WINDOW - RUN, np.uint64)
    for _, data in _blocks(text):
        runs, = HASHES.of(data, RUN)
        # A run is an anchor if it is the smallest of any window that holds it.
        best = _sliding(np.maximum, np.concatenate([edge, window_anchors(runs), edge]), WINDOW - RUN + 1)
        found.append(runs[runs == best])
    own, n = np.unique(np.concatenate(found), return_counts=True)
    return own, own[n > 1]


ANCHORS = StructType().add("all", ArrayType(LongType())).add("again", ArrayType(LongType()))


@F.arrow_udf(ANCHORS)
def _anchors(texts: pa.Array) -> pa.Array:
    found = [anchors(t.as_py()) for t in texts]
    kind = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array([a.view(np.int64) for a, _ in found], kind),
         pa.array([b.view(np.int64) for _, b in found], kind)], ["all", "again"])


# One window of a pack: its hash, a second one to confirm it, and whether the pack has it again.
SENT = np.dtype([("hash", np.uint64), ("check", np.uint16), ("again", bool)])


def _to_planes(rows: np.ndarray) -> bytes:
    """The first bytes of all rows, then the second ones, and so on: sorted hashes are smaller to move that way."""
    return rows.view(np.uint8).reshape(-1, rows.dtype.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel()


def _open_windows(text: str, shared: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its place, and starts in it and ``SENT`` rows of the windows whose anchor occurs elsewhere."""
    shared = np.array(shared, np.int64).view(np.uint64)
    for at, data in _blocks(text):
        runs, windows = HASHES.of(data, RUN, WINDOW)
        anchor = window_anchors(runs)
        new = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])  # neighbours mostly share theirs
        starts = np.flatnonzero(np.repeat(np.isin(anchor[new], shared), np.diff(new, append=len(anchor))))
        sent = np.zeros(len(starts), SENT)
        sent["hash"] = windows[starts]
        check = np.zeros(len(starts), np.uint64)
        for k in (*range(0, WINDOW - RUN, RUN), WINDOW - RUN):  # these runs cover the window
            check = check * np.uint64(BASE) + runs[starts + k]
        sent["check"] = check >> np.uint64(48)
        yield at, starts, sent


def _by_bucket(pack: int, windows: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Each window of a pack once, in one row per bucket: a range of hashes."""
    sent = np.concatenate(windows)
    sent = sent[np.argsort(sent["hash"])]
    new = np.concatenate([[True], sent["hash"][1:] != sent["hash"][:-1]])
    again = np.diff(np.flatnonzero(new), append=len(sent)) > 1
    sent = sent[new]
    sent["again"] = again
    bucket = (sent["hash"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = [0, *np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(sent)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]].astype(np.int64)), pa.array([pack] * (len(cuts) - 1), pa.int64()),
         pa.array([_to_planes(sent[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary())], ["group", "pack", "windows"])


def _pack_windows(buckets: int):
    """Windows of each pack by bucket; a pack may come in parts, which then count as packs of their own."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _groups(batches):
            group, held, n = pack.column("group")[0].as_py(), [], 0
            for text, shared in zip(pack.column("text"), pack.column("shared")):
                for _, _, sent in _open_windows(text.as_py(), shared.as_py()):
                    held.append(sent)
                    n += len(sent)
                    if n >= PACK_BYTES:
                        yield _by_bucket(group, held, buckets)
                        held, n = [], 0
            if n:
                yield _by_bucket(group, held, buckets)
    return emit


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket: hashes of the windows of each pack that occur twice or more in all."""
    for bucket in _groups(batches):
        packs = [_from_planes(w, SENT) for w in bucket.column("windows").to_pylist()]
        sent = np.concatenate(packs)
        order = np.lexsort((sent["check"], sent["hash"]))
        hashes, checks = sent["hash"][order], sent["check"][order]
        same = (hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1])
        twice = sent["again"].copy()
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        ends = np.cumsum([len(p) for p in packs])
        found = [_to_planes(p["hash"][twice[e - len(p):e]]) for p, e in zip(packs, ends)]
        yield pa.RecordBatch.from_arrays([bucket.column("pack").combine_chunks(), pa.array(found, pa.binary())],
                                         ["group", "repeated"])


def _uncovered(text: str, shared: list[int], repeated: np.ndarray) -> tuple[np.ndarray, int]:
    """Which bytes no window with a hash in ``repeated`` (sorted) covers, and the number of covered runs."""
    covered = np.zeros(len(_bytes(text)), bool)
    for at, starts, sent in _open_windows(text, shared):
        place = np.minimum(np.searchsorted(repeated, sent["hash"]), len(repeated) - 1)
        starts = starts[repeated[place] == sent["hash"]]
        if len(starts):
            # Windows that touch or overlap make one stretch.
            first = np.concatenate([[0], np.flatnonzero(np.diff(starts) > WINDOW) + 1])
            for i, j in zip(starts[first], starts[np.append(first[1:], len(starts)) - 1]):
                covered[at + i:at + j + WINDOW] = True
    return ~covered, int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())


CLEANED = (StructType().add("text_key", BinaryType()).add("n_removed", LongType())
           .add("n_spans", LongType()).add("kept_sha256", StringType()).add("kept", BinaryType()))


def _clean(texts: pa.Table, found: pa.Table) -> pa.Table:
    repeated = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
        _from_planes(h.as_py(), np.dtype(np.uint64)) for h in found.column("repeated")]))
    rows = []
    for t, key, shared in zip(*[texts.column(c) for c in ("text", "text_key", "shared")]):
        if not len(repeated):
            break
        keep, spans = _uncovered(t.as_py(), shared.as_py(), repeated)
        if spans:
            kept = _bytes(t.as_py())[keep].tobytes()
            rows.append({"text_key": key.as_py(), "n_removed": int((~keep).sum()), "n_spans": spans,
                         "kept_sha256": sha256(kept).hexdigest(), "kept": kept})
    return pa.Table.from_pylist(rows, pa.schema([
        ("text_key", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each distinct text that loses bytes, by ``text_key``.

    Columns: ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept`` (the
    other bytes, which may split a character) and their ``kept_sha256``. Texts of
    under ``WINDOW`` bytes, empty and null ones lose nothing; of repeated texts
    nothing is left.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "substrings")
    rows = stage(docs.select(text_key(F.col("text")).alias("text_key"), F.octet_length("text").alias("n"),
                             _anchors("text").alias("a")).where(f"n >= {WINDOW}")
                 .select("text_key", "n", F.col("a.all").alias("anchors"), F.col("a.again").alias("again")),
                 f"{folder}/anchors")
    each = rows.select("text_key", F.explode("anchors").alias("anchor"))
    again = rows.select(F.explode("again").alias("anchor"))
    short = F.xxhash64("text_key")
    shared = (each.groupBy("anchor").agg(F.min(short).alias("x"), F.max(short).alias("y")).where("x != y")
              .select("anchor").unionByName(again).distinct())
    marked = (each.join(shared, "anchor").groupBy("text_key")
              .agg(F.collect_set("anchor").alias("shared")))
    copies = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("n").alias("n"))
    marked = stage(marked.join(copies, "text_key"), f"{folder}/marked")
    size = marked.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    packs, buckets = int(size // PACK_BYTES + 1), int(size * SENT.itemsize // BUCKET_BYTES + 1)
    # Texts that share no anchor are left out before any text is moved: their keys fall
    # outside the slots of the others, of which there are at most SLOTS.
    slot = F.pmod(F.xxhash64("text_key"), F.lit(SLOTS)).alias("slot")
    texts = stage(_in_groups(
        docs.select(text_key(F.col("text")).alias("text_key"), "text").select("*", slot)
        .join(F.broadcast(marked.select(slot).distinct()), "slot", "left_semi").drop("slot")
        .dropDuplicates(["text_key"]).join(marked.drop("n", "copies"), "text_key")
        .withColumn("group", F.pmod(F.xxhash64("text_key"), F.lit(packs)))), f"{folder}/texts")
    sent = StructType().add("group", LongType()).add("pack", LongType()).add("windows", BinaryType())
    found = _in_groups(texts.mapInArrow(_pack_windows(buckets), sent)).mapInArrow(
        _repeated, StructType().add("group", LongType()).add("repeated", BinaryType()))
    cleaned = texts.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(_clean, CLEANED)
    whole = copies.where("copies > 1").select(
        "text_key", F.col("n").cast("bigint").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"),
        F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit(b"").alias("kept"))
    return cleaned.join(whole, "text_key", "left_anti").unionByName(whole)


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed, and a digest of what is left."""
    docs = read_table(spark, root, "documents")
    found = repeated_passages(docs).drop("kept")
    text = F.coalesce(F.col("text"), F.lit(""))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return (docs.select("doc_id", text_key(text).alias("text_key"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                        F.sha2(text, 256).alias("sha256"))
            .join(found, "text_key", "left")
            .select("doc_id", "n_bytes", zero("n_removed"), zero("n_spans"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))
