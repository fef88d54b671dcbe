"""Secrets in texts: keyword automaton, anchored patterns near its hits, checksums.

One pass of an Aho-Corasick automaton finds the places where a keyword stands;
patterns are tried only there. Tokens that carry a checksum are reported only if
it holds. Hexadecimal runs have no keyword and are found by a scan of their own.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from lakepress.session import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Thirty random characters, then their CRC-32 as six base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access", "npm_": "npm",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(payload: str) -> str:
    """CRC-32 of ``payload`` as six base-62 digits."""
    n, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start, then by kind as in ``KINDS``."""
    if not text:
        return []
    # bytes.lower() changes A-Z alone, so that places stay the same.
    lower = text.lower() if text.isascii() else text.encode().lower().decode()
    hits = sorted((end + 1 - n, kind) for end, (n, kind) in _automaton().iter(lower))
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    done = dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start < done[kind]:
            continue
        pattern = {"assign": ASSIGN, "access": ACCESS}.get(kind, CHECKED)
        if not (m := pattern.match(text, start)):
            continue
        done[kind] = m.end()  # matches that fail the tests below still take up their characters
        if (len(m[2]) >= 6 if kind == "assign" else m.end() - start >= 20 if kind == "access"
                else checksum(m[1]) == m[2]):
            found.append((start, m.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py())]
                     for t in texts], to_arrow_type(SPANS))


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t.as_py()) for t in texts], pa.string())


def redact(text: str | None) -> str | None:
    """``text`` with every secret, or run of overlapping ones, replaced by ``[secret]``."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end); empty for null texts."""
    return docs.withColumn("secrets", _spans(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in their texts replaced; null texts stay null."""
    return docs.withColumn(text, _redacted(F.col(text)))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts by kind, a digest of the keyword and run spans, and all spans."""
    found = with_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(of(kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("github"), count("npm"))

