"""Column expressions for keys, paths and names.

All are built-in Spark expressions, so they run inside generated code on the
executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepress.functions.typing import as_col

# Directory name Spark and Hive give the partition of a null (or empty) value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_PREFIX = "data/partitions/country="


def percent_decoded(c) -> Column:
    """%XX sequences decoded as UTF-8; a literal '+' stays '+'. Null if malformed."""
    return F.try_url_decode(F.replace(as_col(c), F.lit("+"), F.lit("%2B")))


def form_decoded(c) -> Column:
    """URL form decoding, as object keys in notifications arrive: '+' is a space."""
    return F.try_url_decode(as_col(c))


def partition_value(c="country") -> Column:
    """The partition value a row is written under: empty and null are one null value."""
    return F.when(F.col(c) != "", F.col(c))


def partition_value_of_key(c, marker: str = "country=") -> Column:
    """Decoded partition value between the first ``marker`` and the next '/' of a key or path."""
    c = as_col(c)
    after = F.substring(c, F.instr(c, marker) + len(marker), F.length(c))
    raw = F.substring_index(after, "/", 1)
    return F.when(raw != DEFAULT_PARTITION, percent_decoded(raw))


def parent_prefix(c) -> Column:
    """A key up to (not including) its last '/'; null when it has none."""
    c = as_col(c)
    return F.when(F.instr(c, "/") > 0, F.regexp_extract(c, r"^(.*)/[^/]*$", 1))


def base_name(c) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(as_col(c), "/", -1)


def zone_of_key(c) -> Column:
    """Top-level key segment; for 'data' with two or more '/', also the second one."""
    c = as_col(c)
    first = F.substring_index(c, "/", 1)
    n_slashes = F.length(c) - F.length(F.replace(c, F.lit("/"), F.lit("")))
    second = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    return F.when((first == "data") & (n_slashes >= 2), F.concat(first, F.lit("/"), second)) \
        .otherwise(first)


def snake_name(c) -> Column:
    """Header name trimmed, lower-cased, inner runs of spaces turned into '_'."""
    return F.regexp_replace(F.lower(F.trim(as_col(c))), " +", "_")


def norm_text(c) -> Column:
    """Text trimmed of spaces and lower-cased (Unicode-aware)."""
    return F.lower(F.trim(as_col(c)))
