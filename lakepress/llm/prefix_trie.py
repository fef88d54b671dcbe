"""Prefix trie of conversations: which ones begin with the same turns, and what sharing saves.

A conversation becomes a sequence of turn ids (digests of role and text), so texts
leave the first pass no more. Equal sequences collapse to one row with the number and
digest of their conversations. The distinct sequences are dealt into ranges, the
shards; each shard sorts a padded matrix of turn ids, marks where the columns change
and adds up every depth of the trie from those marks.

A node may lie in several shards. Each shard therefore also gets the first sequence
of the next one, as a row that counts for nothing: a node on the path of a shard's
first or that last row is open, and open nodes are added up over the shards. All
others are whole. Every number is a plain sum because a node's own text, and its
place among the children of its parent, are counted only at its last sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepress.llm.batches import run_starts, sorted_groups
from lakepress.session import run_folder, stage

DIGEST = 16  # bytes of a turn id
SHARD_TURNS = 500_000  # turns of the distinct sequences that one shard holds, about
COLUMNS = 8  # turns compared at once
NO_ID = np.iinfo(np.int64).max
EMPTY = sha256().hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) with their ``position`` from 1.

    Null turns come first; rows of one turn follow each other by role and text.
    Null roles and texts become empty.
    """
    filled = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("position", F.row_number().over(order))


def _sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, key, sizes): the joined turn ids of each conversation and their text bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("position", F.md5(F.concat_ws(":", F.octet_length(role), F.concat(role, text))).alias("id"),
                    F.octet_length(text).alias("size"))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), turn))).alias("t"))
    return rows.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.size").alias("sizes"))


PIECE = "key binary, sizes array<int>, conv_id bigint, n bigint, ids string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal sequences of a batch in one row each, with the ids of their conversations."""
    for batch in batches:
        starts = run_starts(batch.column("key"))
        ends = [*starts[1:], len(batch)]
        ids = batch.column("conv_id").to_pylist()
        first = batch.take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [first.column("key"), first.column("sizes"), first.column("conv_id"),
             pa.array([int(e - s) for s, e in zip(starts, ends)], pa.int64()),
             pa.array([",".join(map(str, ids[s:e])) for s, e in zip(starts, ends)], pa.string())],
            ["key", "sizes", "conv_id", "n", "ids"])


SEQUENCE = "key binary, sizes array<int>, conv_id bigint, n bigint, ends string"


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence; the ids are hashed as they pass, never held together."""
    def row(first, n, digest):
        return pa.RecordBatch.from_pylist(
            [{**first, "n": n, "ends": digest.hexdigest()}],
            schema=pa.schema([("key", pa.binary()), ("sizes", pa.list_(pa.int32())), ("conv_id", pa.int64()),
                              ("n", pa.int64()), ("ends", pa.string())]))

    done, first, n, digest = [], None, 0, sha256()
    for batch in batches:
        for piece in batch.to_pylist():
            ids, count = piece.pop("ids"), piece.pop("n")
            if first is not None and piece["key"] == first["key"]:
                digest.update(b",")
            else:
                if first is not None:
                    done.append(row(first, n, digest))
                first, n, digest = piece, 0, sha256()
            digest.update(ids.encode())
            n += count
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if first is not None:
        yield row(first, n, digest)


def sorted_rows(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of distinct sequences, and how many first turns each shares with the one before.

    Sequence r is ``ids[start[r]:start[r] + length[r]]``. A padded matrix holds the next
    few turns of those sequences that are still equal to a neighbour, so that a few very
    long ones cost no width for the rest.
    """
    order, shared = np.arange(len(length)), np.zeros(len(length), np.int64)
    at, group, depth = np.arange(len(length)), np.zeros(len(length), np.int64), 0
    while len(at) > 1:
        rows, columns = order[at], depth + np.arange(COLUMNS)
        inside = columns < length[rows, None]
        matrix = np.full(inside.shape, -1, np.int64)
        matrix[inside] = ids[(start[rows, None] + columns)[inside]]
        by = np.lexsort((*matrix.T[::-1], group))
        order[at], matrix = rows[by], matrix[by]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = (matrix[1:] != matrix[:-1]) | (group[1:] != group[:-1])[:, None]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        equal = COLUMNS - changed.sum(axis=1)
        shared[at] += equal
        tied = equal == COLUMNS
        more = tied | np.append(tied[1:], False)
        at, group, depth = at[more], np.cumsum(~tied)[more], depth + COLUMNS
    return order, shared


def _path(key: bytes) -> list[bytes]:
    """Names of the nodes from the root along a sequence."""
    digest, names = blake2b(digest_size=DIGEST), []
    for i in range(0, len(key) + 1, DIGEST):
        names.append(digest.copy().digest())
        digest.update(key[i:i + DIGEST])
    return names


NODE = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard; ``node`` and ``parent`` name open nodes and are null for whole ones."""
    for shard in sorted_groups(batches, "shard"):
        keys = shard.column("key").to_pylist()
        length = np.array([len(k) // DIGEST for k in keys])
        start = np.cumsum(length) - length
        ids = np.unique(np.frombuffer(b"".join(keys), f"S{DIGEST}"), return_inverse=True)[1]
        order, shared = sorted_rows(ids, start, length)
        length, start = length[order], start[order]
        n = shard.column("n").to_numpy()[order]
        conv = np.where(n > 0, shard.column("conv_id").to_numpy()[order], NO_ID)
        ends = shard.column("ends").combine_chunks().take(pa.array(order))
        real, after = n > 0, np.append(shared[1:], 0)
        own = after + 1  # the nodes from this depth on end with the sequence
        leaf = real & ~np.append(shared[1:] == length[:-1], False)
        size = np.concatenate([[0], np.cumsum(np.concatenate(
            [np.asarray(s, np.int64) for s in shard.column("sizes").to_pylist()] or [[]]))]).astype(np.int64)
        first, last = _path(keys[order[0]]), [] if real[-1] else _path(keys[order[-1]])
        above, open_above = np.full(len(order), NO_ID), np.zeros(len(order), np.int8)
        alive = np.arange(len(order))
        for depth in range(int(length.max()) + 1):
            alive = alive[length[alive] >= depth]
            starts = np.flatnonzero(shared[alive] < depth) if depth else np.zeros(1, np.int64)
            at = alive[starts]
            end, top = start[alive] + length[alive], start[alive] + max(depth, 1) - 1
            top = np.minimum(top, end)
            owned = np.minimum(np.maximum(top, start[alive] + own[alive] - 1), end)
            saved = n[alive] * (size[end] - size[top]) - real[alive] * (size[end] - size[owned])
            add = lambda v: np.add.reduceat(v.astype(np.int64), starts)
            members, least = add(n[alive]), np.minimum.reduceat(conv[alive], starts)
            children = add(real[alive] & (own[alive] <= depth + 1) & (length[alive] > depth))
            leaves, saved = add(leaf[alive]), add(saved)
            # 1: on the path of the first sequence, 2: on that of the next shard's first
            opened = np.zeros(len(starts), np.int8)
            if last and alive[-1] == len(order) - 1:
                opened[-1] = 2
            if alive[0] == 0:
                opened[0] = 1
            parents, open_parent = above[at], open_above[at]
            span = np.diff(np.append(starts, len(alive)))
            above[alive], open_above[alive] = np.repeat(least, span), np.repeat(opened, span)
            has = members > 0
            name = lambda o, d: None if not o else (first if o == 1 else last)[d]
            closes = pa.array(np.where(length[at] == depth, at, -1)[has])
            yield pa.RecordBatch.from_arrays([
                pa.array([name(o, depth) for o in opened[has]], pa.binary()),
                pa.array([name(o, depth - 1) for o in open_parent[has]], pa.binary()),
                pa.array(least[has]), pa.array(np.full(has.sum(), depth)),
                pa.array(parents[has], mask=(open_parent[has] > 0) | (depth == 0)), pa.array(members[has]),
                pa.array(children[has]), pa.array(leaves[has]), pa.array(saved[has]),
                ends.take(pc.if_else(pc.less(closes, 0), None, closes)),
            ], [c.split()[0] for c in NODE.split(", ")])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of conversations given as rows (conv_id, position, role, text), in any order.

    A node is a distinct sequence of first turns; the root is the empty one. Per node:
    ``conv_id``, the smallest conversation that begins with it; ``depth``, its turns;
    ``parent_conv_id``, null for the root; ``n_convs``; ``n_children``; ``n_leaves``, the
    nodes below or at it that nothing continues; ``saved_tokens``, the text bytes that
    storing each node below or at it once saves; ``ends_sha256``, a digest of the
    conversations that end there, by ascending id.

    A row with null ``position`` only says that a conversation exists, so one without
    turns is a member of the root. Rows with null ``conv_id`` are left out, null roles
    and texts count as empty, an empty table has no nodes, other columns are ignored.
    Two rows must not share a position (see ``numbered_turns``).
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "prefix-trie")
    rows = stage(_sequences(turns), f"{folder}/rows")
    total = rows.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))
    # Ranges of ids keep the pieces of a common conversation in order and apart.
    pieces = (rows.repartitionByRange("conv_id").sortWithinPartitions("key", "conv_id")
              .select("key", "sizes", "conv_id").mapInArrow(_pieces, PIECE))
    sequences = stage(
        stage(pieces, f"{folder}/pieces").repartitionByRange(shards, "key").sortWithinPartitions("key", "conv_id")
        .mapInArrow(_joined, SEQUENCE).withColumn("shard", F.spark_partition_id()), f"{folder}/sequences")
    heads = sequences.groupBy("shard").agg(F.min(F.struct("key", "sizes")).alias("head"))
    # One row a shard, so that a single task can put them in order.
    following = heads.select("head.*", F.lag("shard").over(Window.orderBy("shard")).alias("shard")).where(
        "shard is not null").selectExpr("key", "sizes", "0L AS conv_id", "0L AS n", "'' AS ends", "shard")
    nodes = stage(sequences.unionByName(following).repartition("shard").sortWithinPartitions("shard")
                  .mapInArrow(_nodes, NODE), f"{folder}/nodes")
    joined = stage(nodes.where("node is not null").groupBy("node", "depth").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends").alias("ends")), f"{folder}/open")
    every = nodes.where("node is null").unionByName(joined.select(nodes.columns))
    # Open nodes lie on two paths a shard, few enough to send to every task.
    parents = F.broadcast(joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    return every.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("_above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"))
