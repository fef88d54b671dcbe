"""ZIP archives held as whole-file rows ``(path, modification_time, length, content)``.

This is the shape ``spark.read.format("binaryFile")`` returns for a landing
prefix. Archive directories are read inside ``mapInArrow`` tasks, one archive at
a time, on the partitions of the scan itself, so archive bytes are never
shuffled; only the per-entry metadata rows that come out are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepress.functions import filebytes
from lakepress.operators.ordering import running_total
from lakepress.session import run_folder, spread, stage

ENTRY_SCHEMA = (
    "path string, modification_time timestamp, n_bytes bigint, readable boolean, "
    "reason string, member_index int, member string, is_dir boolean, "
    "compressed_size bigint, size bigint, sha256 string, entry_error string"
)


def _entries_task(verify: bool):
    def run(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            mtimes = batch.column("modification_time")
            contents = batch.column("content") if "content" in batch.schema.names else None
            out = {k: [] for k in ("path", "n_bytes", "readable", "reason", "member_index",
                                   "member", "is_dir", "compressed_size", "size", "sha256",
                                   "entry_error")}
            take = []
            for i, path in enumerate(paths):
                if contents is not None:
                    content = contents[i].as_py()
                    n_bytes = len(content or b"")
                    readable, reason, entries = filebytes.inspect_zip(content, verify)
                else:
                    n_bytes = filebytes.stored_size(path)
                    readable, reason, entries = (False, "empty", []) if n_bytes == 0 else \
                        filebytes.inspect_archive(filebytes.open_zip_at(path), verify)
                rows = entries or [(None,) * 7]
                for e in rows:
                    take.append(i)
                    out["path"].append(path)
                    out["n_bytes"].append(n_bytes)
                    out["readable"].append(readable)
                    out["reason"].append(reason)
                    for key, value in zip(("member_index", "member", "is_dir", "compressed_size",
                                           "size", "sha256", "entry_error"), e):
                        out[key].append(value)
            yield pa.RecordBatch.from_arrays([
                pa.array(out["path"], pa.string()),
                mtimes.take(pa.array(take, pa.int64())),
                pa.array(out["n_bytes"], pa.int64()),
                pa.array(out["readable"], pa.bool_()),
                pa.array(out["reason"], pa.string()),
                pa.array(out["member_index"], pa.int32()),
                pa.array(out["member"], pa.string()),
                pa.array(out["is_dir"], pa.bool_()),
                pa.array(out["compressed_size"], pa.int64()),
                pa.array(out["size"], pa.int64()),
                pa.array(out["sha256"], pa.string()),
                pa.array(out["entry_error"], pa.string()),
            ], names=["path", "modification_time", "n_bytes", "readable", "reason",
                      "member_index", "member", "is_dir", "compressed_size", "size", "sha256",
                      "entry_error"])
    return run


MEMBER_BYTES = 256 << 20  # decompressed bytes that one task reads, about


def deal_members(members: DataFrame) -> DataFrame:
    """Members (path, member_index, size, ...) spread over tasks by their size.

    Members of one archive stay neighbours, so a task opens few archives, while an
    archive of many members still keeps many tasks busy.
    """
    spark = members.sparkSession
    members = stage(members, f"{run_folder(spark, 'members')}/listed")
    total = members.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // MEMBER_BYTES))
    placed = running_total(members, ["path", "member_index"], "size", "_upto", f"{run_folder(spark, 'members')}/ranges")
    share = F.least(F.floor(F.col("_upto") / F.lit(total / tasks or 1)), F.lit(tasks - 1))
    return placed.withColumn("_share", share).repartitionByRange(int(tasks), "_share") \
        .sortWithinPartitions("path", "member_index").drop("_upto", "_share")


def opened(paths):
    """(position, archive) for each path; archives are opened once while the path stays the same."""
    last, zf = None, None
    for i, path in enumerate(paths):
        if path != last:
            if zf is not None:
                zf.close()
            last, zf = path, filebytes.open_zip_at(path)
            if zf is None:
                raise ValueError(f"archive no longer readable: {path}")
        yield i, zf
    if zf is not None:
        zf.close()


def _check_members(batches):
    for batch in batches:
        index, found = batch.column("member_index").to_pylist(), []
        for i, zf in opened(batch.column("path").to_pylist()):
            try:
                found.append((*filebytes.member_digest(zf, zf.infolist()[index[i]]), None))
            except Exception as exc:  # whatever stops the reading of a member makes it corrupt
                found.append((None, None, type(exc).__name__))
        size, digest, error = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("member_index"), pa.array(size, pa.int64()),
             pa.array(digest, pa.string()), pa.array(error, pa.string())],
            ["path", "member_index", "real_size", "digest", "error"])


def _verified_by_member(archives: DataFrame) -> DataFrame:
    """Entries of stored archives, checked member by member."""
    listed = stage(archive_entries(archives), f"{run_folder(archives.sparkSession, 'entries')}/listed")
    checked = deal_members(listed.where("member_index is not null").select("path", "member_index", "size")).mapInArrow(
        _check_members, "path string, member_index int, real_size bigint, digest string, error string")
    checked = stage(checked, f"{run_folder(archives.sparkSession, 'entries')}/checked")
    corrupt = checked.where("error is not null").select("path").distinct().withColumn("corrupt", F.lit("corrupt"))
    rows = listed.join(checked, ["path", "member_index"], "left").join(corrupt, "path", "left")
    values = {"reason": F.coalesce("reason", "corrupt"), "size": F.coalesce("real_size", "size"), "sha256": F.col("digest"),
              "entry_error": F.col("error")}
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in listed.columns])


def archive_entries(archives: DataFrame, verify: bool = False) -> DataFrame:
    """One row per directory entry of every archive, and one row (null entry) per
    archive without entries or without a readable directory.

    ``reason`` is the archive's first problem ('empty', 'unreadable',
    'unsafe_path', and with ``verify`` also 'corrupt'), null for a good archive.
    With ``verify`` each entry is decompressed: its CRC is checked and ``size``
    and ``sha256`` describe the actual member bytes.

    Without a ``content`` column (for example a ``binaryFile`` listing that
    selects only path and time, which reads no bytes) each task opens its
    archives from storage by path and reads them with seeks, so archives of any
    size work and their bytes never pass through Spark rows. Members are then
    verified one by one, spread over tasks by size.
    """
    if verify and "content" not in archives.columns:
        return _verified_by_member(archives)
    cols = ["path", "modification_time"] + (["content"] if "content" in archives.columns else [])
    src = spread(archives.select(*cols))
    return src.mapInArrow(_entries_task(verify), ENTRY_SCHEMA)


def _digest_task(batches):
    for batch in batches:
        found = [filebytes.stored_digest(p) for p in batch.column("path").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array([d for d, _ in found], pa.string()),
                                          pa.array([n for _, n in found], pa.int64())], ["path", "sha256", "n_bytes"])


def with_digest(archives: DataFrame) -> DataFrame:
    """``path``, ``sha256`` and ``n_bytes`` of every archive, from its row or its stored object."""
    if "content" in archives.columns:
        return archives.select("path", F.sha2("content", 256).alias("sha256"),
                               F.length("content").cast("bigint").alias("n_bytes"))
    return spread(archives.select("path")).mapInArrow(_digest_task, "path string, sha256 string, n_bytes bigint")
