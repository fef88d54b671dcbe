"""Downloads from a URL manifest into object storage, with a fetch ledger.

Requests are checked first (usable URL, usable target, one winning request per
target); only accepted requests are fetched. Fetching runs in ``mapInArrow``
tasks spread over the cluster: each task streams a response body in chunks to
a temporary name next to its target and renames it when complete, so a failed
or retried download never leaves a partial object. TLS certificates are
verified and every request has a timeout.
"""

from __future__ import annotations

import hashlib
import urllib.error
import urllib.request
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepress.functions import filebytes

URL_PATTERN = r"(?s)^(https|http|file)://.+"
LEDGER_SCHEMA = ("request_id bigint, url string, target string, http_status int, "
                 "n_bytes bigint, sha256 string, error string")


def request_status(manifest: DataFrame) -> DataFrame:
    """Each request with ``status``: bad_url, no_target, bad_target, superseded or ok."""
    url, target = F.col("url"), F.col("target")
    first = (F.when(~F.coalesce(url.rlike(URL_PATTERN), F.lit(False)), "bad_url")
             .when(target.isNull() | (target == ""), "no_target")
             .when(target.contains("//") | target.endswith("/"), "bad_target"))
    checked = manifest.withColumn("_first", first)
    valid = checked.where(F.col("_first").isNull())
    best = valid.groupBy(F.col("target").alias("_t")).agg(
        F.max(F.struct("requested_at", "request_id")).alias("_best"))
    j = checked.join(best, checked["target"] == best["_t"], "left")
    mine = F.struct("requested_at", "request_id")
    status = F.coalesce(F.col("_first"),
                        F.when(mine < F.col("_best"), "superseded").otherwise("ok"))
    return j.select(*manifest.columns, status.alias("status"),
                    F.coalesce(url.startswith("http://"), F.lit(False)).alias("insecure"))


def default_opener(url: str, timeout: float, headers: dict):
    request = urllib.request.Request(url, headers=headers or {})
    return urllib.request.urlopen(request, timeout=timeout)


def _fetch_task(landing_root: str, timeout: float, headers: dict, opener):
    def fetch_one(url, target):
        status, n, digest, tmp = None, None, None, None
        if ".." in target.split("/") or target.startswith("/"):
            return None, None, None, f"target outside the landing zone: {target}"
        try:
            with opener(url, timeout, headers) as response:
                status = getattr(response, "status", None)
                if url.startswith("file://"):
                    status = None
                fs, base = filebytes._filesystem(landing_root)
                final = base.rstrip("/") + "/" + target
                parent = final.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
                h, n = hashlib.sha256(), 0
                with fs.open_output_stream(tmp, compression=None) as out:
                    while True:
                        chunk = response.read(filebytes.CHUNK)
                        if not chunk:
                            break
                        h.update(chunk)
                        n += len(chunk)
                        out.write(chunk)
                promised = getattr(response, "headers", None) and response.headers.get("Content-Length")
                if promised and int(promised) != n:
                    return status, None, None, f"got {n} of {promised} bytes"
                fs.move(tmp, final)
                tmp = None
                return status, n, h.hexdigest(), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, None, f"HTTP {exc.code}"
        except Exception as exc:
            return status, None, None, f"{type(exc).__name__}: {exc}"
        finally:
            if tmp is not None and fs.get_file_info(tmp).is_file:  # the part of a failed download
                fs.delete_file(tmp)

    def run(batches):
        for batch in batches:
            out = {k: [] for k in ("request_id", "url", "target", "http_status", "n_bytes",
                                   "sha256", "error")}
            for rid, url, target in zip(batch.column("request_id").to_pylist(),
                                        batch.column("url").to_pylist(),
                                        batch.column("target").to_pylist()):
                status, n, digest, error = fetch_one(url, target)
                for k, v in (("request_id", rid), ("url", url), ("target", target),
                             ("http_status", status), ("n_bytes", n), ("sha256", digest),
                             ("error", error)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("request_id", pa.int64()), ("url", pa.string()), ("target", pa.string()),
                ("http_status", pa.int32()), ("n_bytes", pa.int64()), ("sha256", pa.string()),
                ("error", pa.string())]))
    return run


def fetch_urls(manifest: DataFrame, landing_root: str, timeout: float = 30.0,
               headers: dict | None = None, opener=None, parallelism: int | None = None):
    """Fetch accepted requests to ``landing_root/<target>``; lazy ledger, one row each.

    Write the ledger once (it performs the downloads) and read it back.
    """
    accepted = request_status(manifest).where(F.col("status") == "ok") \
        .select("request_id", "url", "target")
    n = parallelism or manifest.sparkSession.sparkContext.defaultParallelism
    return accepted.repartition(n).mapInArrow(
        _fetch_task(landing_root, timeout, headers or {}, opener or default_opener),
        LEDGER_SCHEMA)


def split_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored downloads, failures) of a fetch ledger."""
    return ledger.where(F.col("error").isNull()), ledger.where(F.col("error").isNotNull())


def _read_task(landing_root: str):
    def run(batches):
        for batch in batches:
            for target in batch.column("target").to_pylist():  # one file at a time in memory
                fs, base = filebytes._filesystem(landing_root)
                path = f"{base.rstrip('/')}/{target}"
                with fs.open_input_file(path) as f:
                    content = f.read()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([target]), pa.array([fs.get_file_info(path).mtime], pa.timestamp("us", tz="UTC")),
                     pa.array([len(content)], pa.int64()), pa.array([content], pa.binary())],
                    ["path", "modification_time", "length", "content"])
    return run


def stored_downloads(ledger: DataFrame, landing_root: str) -> DataFrame:
    """The files that a fetch ledger lists as stored, as whole-file rows, whatever their names."""
    return split_ledger(ledger)[0].select("target").mapInArrow(
        _read_task(landing_root), "path string, modification_time timestamp, length bigint, content binary")
