"""Per-file helpers that run inside Spark tasks: ZIP directories, member bytes, CSV records.

These are the only places where Python touches file bytes. Each function works
on one file at a time, streams members in chunks, and returns plain tuples that
the calling ``mapInArrow`` stage turns into Arrow batches. Everything else
(joins, winners, typing, aggregation) happens in Spark. The module imports only
the standard library and pyarrow, so it can be shipped to workers by value.
"""

from __future__ import annotations

import codecs
import csv
import hashlib
import io
import itertools
import os
import sys
import uuid
import zipfile

CHUNK = 1 << 20
BOM = codecs.BOM_UTF8


def is_unsafe_name(name: str) -> bool:
    """An absolute name or one with a '..' path segment."""
    return name.startswith("/") or ".." in name.split("/")


def open_zip(content: bytes | None):
    """A ``ZipFile`` over the bytes, or None when there is no readable directory."""
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError):
        return None
    except Exception:
        return None


def member_digest(zf: zipfile.ZipFile, info: zipfile.ZipInfo):
    """(bytes, sha256 hex) of a member, read in chunks; raises if it is corrupt."""
    h = hashlib.sha256()
    n = 0
    with zf.open(info) as f:
        while True:
            chunk = f.read(CHUNK)
            if not chunk:
                break
            h.update(chunk)
            n += len(chunk)
    return n, h.hexdigest()


def inspect_zip(content: bytes | None, verify: bool):
    """Check one archive held in memory; see :func:`inspect_archive`."""
    if not content:
        return False, "empty", []
    return inspect_archive(open_zip(content), verify)


def inspect_archive(zf: zipfile.ZipFile | None, verify: bool):
    """Check one opened archive and describe its entries.

    Returns ``(readable, reason, entries)``. ``reason`` is the first that applies
    of 'unreadable', 'unsafe_path' and 'corrupt' (the last only when
    ``verify``), else None. Each entry is ``(index, name, is_dir,
    compressed_size, size, sha256, error)``; with ``verify`` every entry is fully
    decompressed, which checks its stored CRC and gives its digest.
    """
    if zf is None:
        return False, "unreadable", []
    with zf:
        infos = zf.infolist()
        entries = []
        unsafe = False
        corrupt = False
        for i, info in enumerate(infos):
            name = info.orig_filename
            unsafe = unsafe or is_unsafe_name(name)
            size, digest, error = info.file_size, None, None
            if verify:
                try:
                    size, digest = member_digest(zf, info)
                except Exception as exc:
                    corrupt = True
                    error = type(exc).__name__
            entries.append((i, name, name.endswith("/"), info.compress_size,
                            size, digest, error))
    reason = "unsafe_path" if unsafe else ("corrupt" if corrupt else None)
    return True, reason, entries


def stored_size(uri: str) -> int:
    """Size in bytes of a stored object."""
    filesystem, path = _filesystem(uri)
    return filesystem.get_file_info(path).size or 0


def stored_digest(uri: str):
    """(sha256 hex, bytes) of a stored object, read in chunks."""
    h, n = hashlib.sha256(), 0
    with stream_opener(uri=uri)() as f:
        while chunk := f.read(CHUNK):
            h.update(chunk)
            n += len(chunk)
    return h.hexdigest(), n


def open_zip_at(uri: str):
    """A ``ZipFile`` reading the stored object ``uri`` with seeks (no full download).

    None when the object holds no readable ZIP directory. Small objects are read in one
    go: the look for a directory may seek to before their start, which only bytes in memory allow.
    """
    filesystem, path = _filesystem(uri)
    handle = filesystem.open_input_file(path)
    if handle.size() <= CHUNK:
        with handle:
            return open_zip(handle.read())
    try:
        return zipfile.ZipFile(handle)
    except Exception:
        handle.close()
        return None


def copy_stored(uri: str, root: str, relative: str) -> None:
    """Copy the stored object ``uri`` unchanged to ``root/relative`` via a temporary name."""
    src_fs, src = _filesystem(uri)
    filesystem, base = _filesystem(root)
    final = _join(base, relative)
    parent = final.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temporary = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with src_fs.open_input_stream(src, compression=None) as source, \
            filesystem.open_output_stream(temporary, compression=None) as dst:
        while True:
            chunk = source.read(CHUNK)
            if not chunk:
                break
            dst.write(chunk)
    filesystem.move(temporary, final)


def _join(root: str, relative: str) -> str:
    return root.rstrip("/") + "/" + relative


def write_member(zf: zipfile.ZipFile, index: int, root: str, target: str):
    """Copy member ``index`` byte for byte to ``root/target``: temporary name, then rename.

    Returns ``(size, sha256)`` of the bytes written. A retried task writes the
    same bytes again and publishes them over the first copy.
    """
    filesystem, base = _filesystem(root)
    final = _join(base, target)
    parent = final.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temporary = f"{parent}/.{uuid.uuid4().hex}.tmp"
    h = hashlib.sha256()
    n = 0
    info = zf.infolist()[index]
    with zf.open(info) as src, filesystem.open_output_stream(temporary, compression=None) as dst:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                break
            h.update(chunk)
            n += len(chunk)
            dst.write(chunk)
    filesystem.move(temporary, final)
    return n, h.hexdigest()


def write_bytes(content: bytes, root: str, relative: str) -> None:
    """Store ``content`` unchanged at ``root/relative`` via a temporary name."""
    filesystem, base = _filesystem(root)
    final = _join(base, relative)
    parent = final.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temporary = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temporary, compression=None) as dst:
        for start in range(0, len(content), CHUNK):
            dst.write(content[start:start + CHUNK])
    filesystem.move(temporary, final)


def _filesystem(uri: str):
    from pyarrow import fs as pafs

    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file://"):]
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    return pafs.FileSystem.from_uri(uri)


# ------------------------------------------------------------------ CSV


def snake(name: str) -> str:
    """Header name trimmed, lower-cased, inner runs of spaces turned into '_'."""
    out = []
    prev_space = False
    for ch in name.strip(" ").lower():
        if ch == " ":
            if not prev_space:
                out.append("_")
            prev_space = True
        else:
            out.append(ch)
            prev_space = False
    return "".join(out)


def stream_opener(content: bytes | None = None, uri: str | None = None):
    """A function returning a fresh binary stream over in-memory bytes or a stored object."""
    if uri is None:
        return lambda: io.BytesIO(content or b"")

    def open_stored():
        filesystem, path = _filesystem(uri)
        return filesystem.open_input_stream(path, compression=None)
    return open_stored


# Stands for a carriage return that ends no line; it can't occur in decoded UTF-8.
RETURN = "\udc0d"


def _guard_returns(line: str) -> str:
    """A physical line whose carriage returns, but for that of a CRLF end, are plain characters."""
    if "\r" not in line:
        return line
    end = "\r\n" if line.endswith("\r\n") else ""
    return line.removesuffix(end).replace("\r", RETURN) + end


def scan_csv(opener):
    """Check and split one CSV file read as a stream, without holding it whole.

    Returns ``(status, has_bom, crlf, header_line, raw_header, records)``: status
    is 'empty', 'not_utf8', 'header_only' or 'ok'; ``records`` iterates the data
    records lazily. A first pass checks that the bytes are valid UTF-8, a second
    splits them into RFC 4180 records.
    """
    with opener() as f:
        first = f.read(CHUNK)
        if not first:
            return "empty", False, False, None, None, iter(())
        has_bom = first.startswith(BOM)
        head = [first]  # up to the end of the header line, however long
        decoder = codecs.getincrementaldecoder("utf-8")()
        try:
            decoder.decode(first)
            while True:
                chunk = f.read(CHUNK)
                if not chunk:
                    break
                decoder.decode(chunk)
                if b"\n" not in head[-1]:
                    head.append(chunk)
            decoder.decode(b"", final=True)
            valid = True
        except UnicodeDecodeError:
            valid = False
    line, end, _ = b"".join(head).partition(b"\n")
    crlf = bool(end) and line.endswith(b"\r")
    if not valid:
        return "not_utf8", has_bom, crlf, None, None, iter(())
    if crlf or not end:
        line = line.removesuffix(b"\r")
    line = line.removeprefix(BOM).decode("utf-8", errors="replace")

    def records():
        with opener() as f:
            text = io.TextIOWrapper(f, encoding="utf-8-sig" if has_bom else "utf-8",
                                    newline="\n")
            csv.field_size_limit(sys.maxsize)
            for row in csv.reader(map(_guard_returns, text), strict=False):
                if row:
                    yield [v.replace(RETURN, "\r") for v in row]

    rows = records()
    header = next(rows, None)
    if header is None:
        return "header_only", has_bom, crlf, line, [], iter(())
    first_record = next(rows, None)
    if first_record is None:
        return "header_only", has_bom, crlf, line, header, iter(())
    return "ok", has_bom, crlf, line, header, itertools.chain([first_record], rows)


# ------------------------------------------------------------------ blocks of one large CSV file


def range_opener(content: bytes | None = None, uri: str | None = None):
    """A function returning a seekable, buffered stream over bytes or a stored object."""
    if uri is None:
        return lambda: io.BytesIO(content or b"")

    def open_stored():
        filesystem, path = _filesystem(uri)
        return io.BufferedReader(filesystem.open_input_file(path), CHUNK)
    return open_stored


def lines_from(f, start: int):
    """(offset, line) of the lines that begin at or after ``start``, without a byte-order mark."""
    f.seek(max(start - 1, 0))
    at = start - 1 + len(f.readline()) if start else 0
    for line in iter(f.readline, b""):
        yield at, line.removeprefix(BOM) if at == 0 else line
        at += len(line)


def ends_quoted(line: bytes, quoted: bool) -> bool:
    """Whether a quoted field is still open after ``line``, given whether one was before it."""
    at = 0
    while True:
        if not quoted:
            if line[at:at + 1] != b'"':
                at = line.find(b',"', at) + 1
                if not at:
                    return False
            at += 1
        at = line.find(b'"', at)
        if at < 0:
            return True
        if line[at + 1:at + 2] == b'"':
            at, quoted = at + 2, True
            continue
        at = line.find(b",", at) + 1
        if not at:
            return False
        quoted = False


def scan_block(opener, start: int, end: int):
    """What the lines that begin in [start, end) do, whether or not a quoted field is open before them.

    Returns (valid UTF-8, records that begin there and whether a field is open
    afterwards if none was open before, the same two if one was).
    """
    valid, count, quoted = True, [0, 0], [False, True]
    with opener() as f:
        for at, line in lines_from(f, start):
            if at >= end:
                break
            if not line.isascii():
                try:
                    line.decode("utf-8")
                except UnicodeDecodeError:
                    valid = False
            record = line not in (b"", b"\n", b"\r\n")
            for i in (0, 1):
                count[i] += record and not quoted[i]
            if b'"' in line:
                quoted = [ends_quoted(line, q) for q in quoted]
    return valid, count[0], quoted[0], count[1], quoted[1]


def block_records(opener, start: int, end: int, quoted: bool):
    """The records that begin in [start, end); the last one may run on beyond it."""
    def lines(f, quoted):
        before = quoted  # still inside a record of an earlier block
        for at, line in lines_from(f, start):
            if at >= end and (before or not quoted):
                return
            if b'"' in line:
                quoted = ends_quoted(line, quoted)
            if not before:
                yield _guard_returns(line.decode("utf-8"))
            before = before and quoted

    csv.field_size_limit(sys.maxsize)
    with opener() as f:
        for row in csv.reader(lines(f, quoted), strict=False):
            if row:
                yield [v.replace(RETURN, "\r") for v in row]


def first_line(opener):
    """(has a byte-order mark, ends in CRLF, text) of a file's first line."""
    with opener() as f:
        line = f.readline()
    has_bom, ended = line.startswith(BOM), line.endswith(b"\n")
    text = line.removeprefix(BOM).removesuffix(b"\n")
    return has_bom, ended and text.endswith(b"\r"), text.removesuffix(b"\r").decode("utf-8", errors="replace")
