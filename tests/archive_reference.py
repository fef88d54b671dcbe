"""Brute-force, single-process reference results for the archive queries.

Reads the whole-file table with pyarrow and walks each archive with zipfile,
the plain way, so the distributed plans can be checked against it.
"""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow.parquet as pq


def load(root: str, name: str = "landing_archives") -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def directory(content: bytes):
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content)).infolist()
    except Exception:
        return None


def check(content: bytes):
    """(reason, [(index, name, is_dir, size, sha256)]) with full decompression."""
    if not content:
        return "empty", []
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except Exception:
        return "unreadable", []
    rows, corrupt = [], False
    for i, info in enumerate(infos):
        try:
            data = zf.read(info)
            rows.append((i, info.orig_filename, info.orig_filename.endswith("/"), len(data),
                         hashlib.sha256(data).hexdigest()))
        except Exception:
            corrupt = True
            rows.append((i, info.orig_filename, info.orig_filename.endswith("/"),
                         info.file_size, None))
    names = [r[1] for r in rows]
    if any(n.startswith("/") or ".." in n.split("/") for n in names):
        return "unsafe_path", rows
    return ("corrupt" if corrupt else None), rows


def targets(archives: list[dict], prefix: str = "data/csv"):
    """{(archive, index): (member, target, winner, n_writers)} over accepted archives."""
    members = []
    for a in archives:
        reason, rows = check(a["content"])
        if reason is None:
            for i, name, is_dir, _, _ in rows:
                if not is_dir:
                    members.append((a["modification_time"], a["path"], i, name))
    by_target: dict[str, list] = {}
    for m in members:
        by_target.setdefault(f"{prefix}/{m[3]}", []).append(m)
    out = {}
    for target, ms in by_target.items():
        best = max(ms)
        for m in ms:
            out[(m[1], m[2])] = (m[3], target, m == best, len(ms))
    return out
