"""Extraction of archives that lie inside archives, at any depth.

Archives are opened level by level, each level in one set of jobs. A nested archive
is stored and checked once per level, however many copies of it there are. Of its
copies inside the same archives only the greatest in rank is followed, as the files
of all others would lose their targets to those of this one; archives made of
copies of copies therefore don't multiply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepress.operators.extract import (
    CSV_ZONE_PREFIX, accepted_members, archive_problems, copy_objects, storage_key, target_of, write_winners,
)
from lakepress.session import join_small, stage
from lakepress.sources.archives import archive_entries, with_digest

# Rank of a file among those with its target: the last upload, then the deepest and last place in it.
RANK = ("modification_time", "archive", "depth", "place")


def _files(entries: DataFrame, holders: DataFrame) -> DataFrame:
    """Files of the accepted archives among ``holders``, each with its place below the landing archive."""
    members = accepted_members(entries).select("path", "member_index", "member", "size", "sha256")
    return members.join(holders, "path").withColumns({
        "place": F.concat("place", F.array("member_index")), "depth": F.size("place") + 1})


def _inner_archives(files: DataFrame) -> DataFrame:
    """The archives to open next: no copy of an archive that it lies in, and one of equal ones."""
    return (files.where(F.col("member").endswith(".zip") & ~F.array_contains("inside", F.col("sha256")))
            .groupBy("sha256", F.array_sort(F.concat("inside", F.array("sha256"))).alias("inside"))
            .agg(F.max(F.struct(*RANK, "path", "member_index", "member", "size")).alias("last"))
            .select("sha256", "inside", "last.*"))


def _reject(archives: DataFrame, entries: DataFrame, holders: DataFrame, key, run: str) -> DataFrame:
    """Copy the rejected archives of a level to ``run/quarantine``; their places and reasons."""
    problems = stage(archive_problems(entries), f"{run}/problems")
    bad = join_small(archives, problems.select("path"), "path", "left_semi").withColumn("_key", key)
    stage(copy_objects(bad, "_key", f"{run}/quarantine"), f"{run}/quarantined")
    return holders.join(problems, "path").select("archive", "place", "reason", "n_bytes")


def extract_nested(archives: DataFrame, run: str, prefix: str = CSV_ZONE_PREFIX) -> dict[str, DataFrame | str]:
    """Extract ``archives`` and all archives inside them into ``run/zone``.

    An entry named '*.zip' is a file and an archive. ``place`` gives the positions in
    the directories that lead to an entry from the landing archive. Returns the
    ``ledger`` (target, archive, place, size, sha256), one row per target, the
    ``rejects`` (archive, place, reason, n_bytes; landing archives have an empty place)
    and the ``zone``.
    """
    level = 0
    holders = stage(archives.select("path", "modification_time").join(with_digest(archives), "path").select(
        "path", F.col("path").alias("archive"), "modification_time", F.array().cast("array<int>").alias("place"),
        F.array("sha256").alias("inside")), f"{run}/0/holders")
    sources, files, rejects, key = [archives], [], [], storage_key("path")
    while True:
        here = f"{run}/{level}"
        entries = stage(archive_entries(sources[-1], verify=True), f"{here}/entries")
        rejects.append(_reject(sources[-1], entries, holders, key, here))
        files.append(stage(_files(entries, holders), f"{here}/files"))
        inner = stage(_inner_archives(files[-1]), f"{here}/inner")
        if inner.isEmpty():
            break
        name = F.concat("sha256", F.lit(".zip"))
        copies = inner.groupBy("sha256").agg(F.min(F.struct("path", "member_index", "member", "size")).alias("one")) \
            .select("one.*", name.alias("target"), F.lit(True).alias("winner"))
        written = stage(write_winners(sources[-1], copies, f"{here}/archives"), f"{here}/copied")
        stored = lambda column: F.concat(F.lit(f"{here}/archives/"), column)
        sources.append(written.select(stored(F.col("target")).alias("path"),
                                      F.lit(None).cast("timestamp").alias("modification_time")))
        holders = inner.select(stored(name).alias("path"), "archive", "modification_time", "place", "inside")
        key, level = F.substring_index("path", "/", -1), level + 1

    found = reduce(DataFrame.unionByName, files).withColumn("target", target_of("member", prefix))
    last = stage(found.groupBy("target").agg(F.max(F.struct(
        *RANK, "path", "member_index", "member", "size", "sha256")).alias("last")).select("target", "last.*"),
        f"{run}/winners")
    for i, source in enumerate(sources):
        winners = last.where(F.col("depth") == i + 1).withColumn("winner", F.lit(True))
        stage(write_winners(source, winners, f"{run}/zone"), f"{run}/{i}/written")
    return {"ledger": last.select("target", "archive", "place", "size", "sha256"),
            "rejects": stage(reduce(DataFrame.unionByName, rejects), f"{run}/rejects"), "zone": f"{run}/zone"}
