"""Scalar and aggregate building blocks."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_price(price: ColumnOrName = "l_extendedprice", discount: ColumnOrName = "l_discount") -> Column:
    """Discounted line price, ``price * (1 - discount)``, exact in decimals."""
    return _col(price) * (F.lit(1) - _col(discount))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean as an exact sum divided once in double precision; NULL without values.

    Averaging decimals with ``avg`` rounds to a few extra digits; dividing the
    exact sum gives the closest double and does not depend on row order.
    """
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


_SHIFT = re.compile(r"^\s*([+-]?\d+)\s+(day|month|year)s?\s*$", re.IGNORECASE)


def shift_date(start: str | dt.date, modifier: str | None = None) -> Column:
    """A literal date moved by a modifier such as ``'-90 day'`` or ``'+3 months'``.

    Month and year shifts use ``add_months``, which keeps the day of month
    (clamped to the month's end).
    """
    base = F.to_date(F.lit(str(start)))
    if not modifier:
        return base
    m = _SHIFT.match(modifier)
    if not m:
        raise ValueError(f"unsupported date modifier: {modifier!r}")
    amount, unit = int(m.group(1)), m.group(2).lower()
    if unit == "day":
        return F.date_add(base, amount)
    return F.add_months(base, amount * (12 if unit == "year" else 1))


def year_text(d: ColumnOrName) -> Column:
    """Four-digit year of a date, as text."""
    return F.date_format(_col(d), "yyyy")


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(d), "month")


def quarter_start(d: ColumnOrName) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(_col(d), "quarter")


def date_from_epoch_ms(ms: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session time zone."""
    days = F.floor(_col(ms).cast("double") / F.lit(86_400_000.0)).cast("int")
    return F.date_from_unix_date(days)


def parse_yyyymmdd(text: ColumnOrName) -> Column:
    """Date from exactly eight digits forming a real ``yyyyMMdd`` date; NULL otherwise."""
    text = _col(text)
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(text.rlike(r"^[0-9]{8}$"), parsed)


def strip_unicode_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space as Unicode defines it (spaces, tabs,
    line breaks, no-break and other wide spaces). Plain ``trim`` only removes ASCII spaces.
    """
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def host_of(url: ColumnOrName) -> Column:
    """Lower-cased host of an absolute http(s) URL; NULL for anything else."""
    url = _col(url)
    host = F.regexp_extract(url, r"^(?i)https?://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1)
    return F.when(url.rlike(r"^(?i)https?://") & (host != ""), F.lower(host))


def array_get(arr: ColumnOrName, index: int) -> Column:
    """Element at a 0-based index; NULL when the index is out of range."""
    return F.get(_col(arr), index)


def array_count(arr: ColumnOrName, value) -> Column:
    """Number of elements equal to ``value``."""
    return F.size(F.filter(_col(arr), lambda x: x == F.lit(value)))


def array_filter_above(arr: ColumnOrName, threshold) -> Column:
    """Elements greater than ``threshold``, in their original order."""
    return F.filter(_col(arr), lambda x: x > F.lit(threshold))
