"""Typed view over the string-only sales records.

Every raw field of a sales record is text. Queries that compute with numbers or
dates go through :func:`typed_sales`, which turns a value that does not fit its
type into null instead of raising, so one bad row never stops a report. All
checks are built-in column expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields kept as text exactly as delivered (an empty string becomes null).
TEXT_FIELDS = ("region", "country", "product_type", "channel", "priority")
# The twelve raw business fields of a sales record, in file order.
RAW_FIELDS = (
    "region", "country", "product_type", "channel", "priority", "order_date",
    "order_id", "ship_date", "units", "unit_price", "unit_cost", "revenue",
)
MONEY = "decimal(18,2)"

# Accepted spellings: order ids are plain digits, units may carry a minus sign,
# dates are ISO yyyy-MM-dd and amounts have at most two decimals.
ID_PATTERN = r"^[0-9]+\z"
UNITS_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The value itself, or null for the empty string."""
    c = as_col(c)
    return F.when(c != "", c)


def trimmed(c) -> Column:
    """The value trimmed of spaces, or null when nothing is left."""
    t = F.trim(as_col(c))
    return F.when(t != "", t)


def typed_id(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def typed_units(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(UNITS_PATTERN), t.try_cast("bigint"))


def typed_date(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def typed_money(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY))


def typed_columns() -> list[Column]:
    """The typed business columns, in the order of the typed view."""
    return [
        *(blank_to_null(name).alias(name) for name in TEXT_FIELDS),
        typed_id("order_id").alias("order_id"),
        typed_date("order_date").alias("order_date"),
        typed_date("ship_date").alias("ship_date"),
        typed_units("units").alias("units"),
        typed_money("unit_price").alias("unit_price"),
        typed_money("unit_cost").alias("unit_cost"),
        typed_money("revenue").alias("revenue"),
    ]


def typed_sales(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of raw sales records: ``source_file``, ``line_no``, typed fields.

    ``keep`` names extra raw columns (for example ``file_modified_at``) to carry
    along after the typed ones.
    """
    return records.select(
        "source_file", "line_no", *typed_columns(), *(F.col(k) for k in keep))


def money_total(c) -> Column:
    """Exact decimal sum, cast to double only at the end."""
    return F.sum(as_col(c)).cast("double")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(as_col(c), F.current_timezone()))


def month_start(c) -> Column:
    return F.trunc(as_col(c), "month")
