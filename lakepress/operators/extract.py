"""Safe extraction of landing archives into the CSV zone.

1. ``archive_entries(verify=True)`` reads every archive once, checks names and
   CRCs, and yields per-entry metadata.
2. Archives with a problem are quarantined; nothing of theirs is written.
3. Members of accepted archives map to targets; where several members share a
   target, the greatest (archive modification time, archive path, member
   index) wins, chosen with one aggregate per target.
4. Winners are written by the tasks that hold their archive's bytes: the
   small per-archive winner lists join onto the archive rows, so archive bytes
   stay in the partitions of their scan.

Writes go to a temporary name and are then renamed, so a retried task simply
publishes the same bytes again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepress.functions import filebytes
from lakepress.session import join_small, stage
from lakepress.sources.archives import archive_entries, deal_members, opened

CSV_ZONE_PREFIX = "data/csv"


def archive_problems(entries: DataFrame) -> DataFrame:
    """One row per rejected archive: path, reason, n_bytes."""
    return entries.where(F.col("reason").isNotNull()) \
        .groupBy("path").agg(F.first("reason").alias("reason"),
                             F.first("n_bytes").alias("n_bytes"))


def accepted_members(entries: DataFrame) -> DataFrame:
    """Non-directory entries of archives without a problem."""
    return entries.where(F.col("reason").isNull() & F.col("member_index").isNotNull()
                         & ~F.col("is_dir"))


def storage_key(path: str):
    """A path as a relative key: scheme and leading slashes removed."""
    return F.regexp_replace(F.col(path), r"^([A-Za-z][A-Za-z0-9+.-]*:)?/*", "")


def target_of(member, prefix: str | None = CSV_ZONE_PREFIX):
    m = F.col(member) if isinstance(member, str) else member
    if not prefix:
        return m
    return F.concat(F.lit(prefix.rstrip("/") + "/"), m)


def resolve_targets(members: DataFrame, prefix: str | None = CSV_ZONE_PREFIX) -> DataFrame:
    """Members with their target, ``winner`` (one per target) and ``n_writers``."""
    m = members.withColumn("target", target_of("member", prefix)) \
        .withColumn("rank_key", F.struct(F.col("modification_time"), F.col("path"),
                                         F.col("member_index")))
    best = m.groupBy("target").agg(F.max("rank_key").alias("best"),
                                   F.count(F.lit(1)).alias("n_writers"))
    return m.join(best, "target").withColumn("winner", F.col("rank_key") == F.col("best")) \
        .drop("rank_key", "best")


LEDGER = "target string, archive string, member string, size bigint, sha256 string"


def _ledger_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if i == 3 else pa.string()) for i, c in enumerate(columns)],
        ["target", "archive", "member", "size", "sha256"])


def _write_from_rows(zone_root: str):
    """Write the winners listed beside each archive's bytes."""
    def run(batches):
        for batch in batches:
            rows = []
            for path, content, winners in zip(batch.column("path").to_pylist(), batch.column("content"),
                                              batch.column("winners").to_pylist()):
                zf = filebytes.open_zip(content.as_py())
                if zf is None:
                    raise ValueError(f"archive no longer readable: {path}")
                with zf:
                    rows += [(w["target"], path, w["member"], *filebytes.write_member(
                        zf, w["member_index"], zone_root, w["target"])) for w in winners]
            yield _ledger_batch(rows)
    return run


def _write_from_storage(zone_root: str):
    """Write one winner a row, read from its stored archive with seeks."""
    def run(batches):
        for batch in batches:
            winners = batch.to_pylist()
            yield _ledger_batch([
                (winners[i]["target"], winners[i]["path"], winners[i]["member"],
                 *filebytes.write_member(zf, winners[i]["member_index"], zone_root, winners[i]["target"]))
                for i, zf in opened([w["path"] for w in winners])])
    return run


def write_winners(archives: DataFrame, targets: DataFrame, zone_root: str) -> DataFrame:
    """Write each winning member under ``zone_root/<target>``; one ledger row per target.

    Lazy: the files are written when the returned frame is computed, so write it
    once and read it back. Members of stored archives (no ``content`` column) are
    spread over tasks by size.
    """
    winners = targets.where("winner")
    if "content" not in archives.columns:
        size = F.col("size") if "size" in targets.columns else F.lit(1).cast("bigint")
        here = join_small(winners.select("path", "member_index", "member", "target", size.alias("size")),
                          archives.select("path").distinct(), "path", "left_semi")
        return deal_members(here).mapInArrow(_write_from_storage(zone_root), LEDGER)
    plans = winners.groupBy("path").agg(F.collect_list(F.struct("member_index", "member", "target")).alias("winners"))
    return join_small(archives.select("path", "content"), plans, "path").mapInArrow(_write_from_rows(zone_root), LEDGER)


def _copy_task(root: str, key_column: str):
    def run(batches):
        for batch in batches:
            keys = batch.column(key_column).to_pylist()
            by_path = "content" not in batch.schema.names
            sources = batch.column("path").to_pylist() if by_path else batch.column("content")
            written = []
            for i, key in enumerate(keys):
                if by_path:
                    filebytes.copy_stored(sources[i], root, key)
                else:
                    filebytes.write_bytes(sources[i].as_py() or b"", root, key)
                written.append(key)
            yield pa.RecordBatch.from_pydict({key_column: written},
                                             schema=pa.schema([(key_column, pa.string())]))
    return run


def copy_objects(objects: DataFrame, key_column: str, root: str) -> DataFrame:
    """Copy each object unchanged to ``root/<key>``; one row per copy.

    The bytes come from the ``content`` column, or, without one, from the
    stored object named by ``path``.
    """
    if key_column == "path":
        objects = objects.withColumn("_key", F.col("path"))
        return copy_objects(objects, "_key", root).withColumnRenamed("_key", "path")
    source = "content" if "content" in objects.columns else "path"
    return objects.select(key_column, source).mapInArrow(
        _copy_task(root, key_column), f"{key_column} string")


def _csv_member_counts_task():
    def run(batches):
        for batch in batches:
            out = {"archive": [], "member": [], "n_records": [], "n_rejected": []}
            paths = batch.column("path").to_pylist()
            contents = batch.column("content") if "content" in batch.schema.names else None
            for i, path in enumerate(paths):
                zf = filebytes.open_zip(contents[i].as_py()) if contents is not None \
                    else filebytes.open_zip_at(path)
                if zf is None:
                    continue
                with zf:
                    for info in zf.infolist():
                        name = info.orig_filename
                        if name.endswith("/") or not name.endswith(".csv"):
                            continue
                        status, _, _, _, header, records = filebytes.scan_csv(
                            lambda info=info: zf.open(info))
                        width = len(header or [])
                        good = bad = 0
                        for r in records:
                            if len(r) == width:
                                good += 1
                            else:
                                bad += 1
                        out["archive"].append(path)
                        out["member"].append(name)
                        out["n_records"].append(good)
                        out["n_rejected"].append(bad)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("archive", pa.string()), ("member", pa.string()),
                ("n_records", pa.int64()), ("n_rejected", pa.int64())]))
    return run


def csv_member_counts(archives: DataFrame) -> DataFrame:
    """Accepted and ragged CSV records of every '.csv' member of the given archives."""
    cols = ["path"] + (["content"] if "content" in archives.columns else [])
    return archives.select(*cols).mapInArrow(
        _csv_member_counts_task(),
        "archive string, member string, n_records bigint, n_rejected bigint")


def extract_archives(archives: DataFrame, run: str, on_error: str = "quarantine") -> dict:
    """Validate, quarantine and extract ``archives`` into ``run/zone``."""
    entries = stage(archive_entries(archives, verify=True), f"{run}/entries")
    rejects = stage(archive_problems(entries), f"{run}/rejects")
    if on_error == "fail" and rejects.limit(1).count():
        raise RuntimeError(f"rejected archives; see {run}/rejects")
    bad = join_small(archives, rejects.select("path"), "path", "left_semi") \
        .withColumn("quarantine_key", storage_key("path"))
    stage(copy_objects(bad, "quarantine_key", f"{run}/quarantine"), f"{run}/quarantined")
    targets = resolve_targets(accepted_members(entries))
    ledger = stage(write_winners(archives, targets, f"{run}/zone"), f"{run}/ledger")
    members = targets.select(
        F.col("path").alias("archive"), "member_index", "member", "target", "size", "sha256",
        F.when(F.col("winner"), "extracted").otherwise("superseded").alias("status"))
    return {"entries": entries, "rejects": rejects, "ledger": ledger, "members": members,
            "zone": f"{run}/zone"}
