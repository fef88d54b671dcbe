"""Session helpers: table loading and the shared work folder for written outputs.

Jobs that write (sinks, extraction, catalog tables, stream checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared by all executors, so it survives the loss of any one of them. Only a
local-mode session with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; only a local-mode session without one gets a fresh
    folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared "
            "by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakepress-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/lakepress/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open the path directly."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return the stored copy.

    Used to cut lineage after steps with side effects or costly recomputation:
    later actions read the stored rows instead of running the plan again.
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Largest number of metadata rows shipped to every task as a broadcast join side.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a small metadata frame onto ``big`` without moving ``big``'s rows.

    ``small`` is counted first; up to ``max_rows`` rows it is broadcast, so the
    rows of ``big`` (for example file bytes) stay in the partitions of their
    scan. Beyond that the join falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def spread(df: DataFrame) -> DataFrame:
    """Whole-file rows spread over the cluster when their scan yields too few tasks.

    A file listing gives one task per split of files, which is plenty at scale;
    a table of whole-file rows stored in a few large row groups would leave all
    per-file work to a few tasks, so such input is hashed out on its (unique)
    path: no hot key, and a retried task gets the same rows without a sort.
    """
    if df.isStreaming:
        return df
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n, "path")
    return df
