"""Column helpers for word-level work inside Spark's own expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row.

    A lambda variable keeps the optimizer from copying a costly expression into
    the loops that use it, where it would run again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = SPACE) -> Column:
    """Words between runs of ``separators``; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def positions(n: Column) -> Column:
    """0 .. n-1, empty when n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))


def gram_hashes(words: Column, k: int) -> Column:
    """64-bit hash of every run of ``k`` consecutive words, by start position."""
    return F.transform(positions(F.size(words) - (k - 1)),
                       lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))
