"""A plain RFC 4180 splitter used as an independent reference in tests."""

from __future__ import annotations


def split_records(text: str) -> list[list[str]]:
    """Records of ``text``: quoted fields may hold ',', '"' (doubled) and line breaks.

    Lines end in LF or CRLF; a line that is empty holds no record.
    """
    records, fields, field = [], [], []
    i, n, quoted, started = 0, len(text), False, False
    while i < n:
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted = True
            started = True
        elif ch == ",":
            fields.append("".join(field))
            field, started = [], True
        elif ch == "\n" or text[i:i + 2] == "\r\n":
            i += ch == "\r"
            if fields or field or started:
                fields.append("".join(field))
                records.append(fields)
            fields, field, started = [], [], False
        else:
            field.append(ch)
            started = True
        i += 1
    if fields or field or started:
        fields.append("".join(field))
        records.append(fields)
    return records


def snake(name: str) -> str:
    return "_".join(part for part in name.strip(" ").lower().split(" ") if part) \
        if name.strip(" ") else ""


def read_file(path: str, content: bytes):
    """(status, header names, [(record_no, fields)]) by the reading rules."""
    if not path.endswith(".csv"):
        return "skipped_name", None, []
    if not content:
        return "empty", None, []
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None, []
    text = text.removeprefix("﻿")
    recs = split_records(text)
    if not recs:
        return "header_only", [], []
    header = [snake(h) for h in recs[0]]
    data = [(i + 1, r) for i, r in enumerate(recs[1:])]
    return ("ok" if data else "header_only"), header, data
