"""Column expressions shared by the queries.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp the shop's snapshot was taken at; default "now" for look-backs.
SNAPSHOT_TIME = "2025-01-01 00:00:00"

# Order and line statuses as the shop writes them.
FULFILLED = "Fulfilled"
UNFULFILLED = "Unfulfilled"
# Cart line statuses.
IN_CART = "in_cart"
SAVED = "saved_for_later"


def ts_ntz(value: "str | _dt.datetime | _dt.date") -> Column:
    """A ``timestamp_ntz`` literal (the shop's times carry no zone)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def look_back_start(as_of, days: int) -> Column:
    """``as_of - days`` as a timestamp_ntz."""
    return ts_ntz(as_of) - F.make_dt_interval(F.lit(days))


def full_name(first: "str | Column", last: "str | Column") -> Column:
    """First name, a space, last name; a missing part counts as empty."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def like_pattern(query: str) -> str:
    """``%query%`` for a case-insensitive LIKE where ``%`` and ``_`` in the
    query keep their wildcard meaning; a backslash is taken literally."""
    return "%" + query.replace("\\", "\\\\") + "%"


def contains_like(col: "str | Column", query: str) -> Column:
    """The column contains ``query`` ignoring case, ``%``/``_`` as wildcards."""
    col = F.col(col) if isinstance(col, str) else col
    return col.ilike(like_pattern(query))


def contains_literal(col: "str | Column", text: str) -> Column:
    """The column contains ``text`` as a literal substring, ignoring case."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(col).contains(text.lower())


def round_half_up_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals,
    computed exactly in integers and returned as ``decimal(10, places)``.

    ``round(avg)`` on doubles misrounds ties such as 9/8 = 1.125; integer
    arithmetic does not.  Null when ``count`` is 0 or null.
    """
    scale = 10**places
    mag = F.abs(total).cast("long")
    units = int_div(mag * (2 * scale) + count, count * 2)
    signed = F.when(total < 0, -units).otherwise(units)
    value = (signed.cast(f"decimal(20,0)") / F.lit(scale)).cast(f"decimal(10,{places})")
    return F.when(count > 0, value)


def mean_or_zero(total: Column, count: Column) -> Column:
    """Unrounded mean as a double, 0 when there is nothing to average."""
    return F.when(count > 0, total.cast("double") / count.cast("double")).otherwise(F.lit(0.0))


def int_div(a: Column, b: "Column | int") -> Column:
    """Floor of ``a / b`` for a >= 0 and b > 0, exact (no float rounding)."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    """ceil(a / b) for positive integers, as an int."""
    return int_div(a + (b - 1), b).cast("int")
