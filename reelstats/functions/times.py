"""Date and time column helpers.  All of them assume a UTC session clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.text import strip_ws

# ISO-8601 calendar date, optionally followed by a time (T or space), optional
# fractional seconds and an optional zone (Z or +hh:mm / -hhmm).  The cast to
# timestamp alone also accepts "2024" or "2024-1-5", which are not instants.
ISO_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?"
    r"(?:Z|[+-]\d{2}:?\d{2})?$"
)
ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"

# The fixed "now" the derived ages are measured from.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp.

    Offsets are applied, text without an offset is taken as UTC, a bare date
    is midnight UTC; anything else (``NA``, empty, ``2023-02-30``) is null.
    """
    s = strip_ws(_c(col).cast("string"))
    return F.when(s.rlike(ISO_INSTANT), s.try_cast("timestamp"))


def parse_day(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; invalid calendar dates give null."""
    c = _c(col)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def week_end(col: Column | str) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds the date."""
    return F.date_add(F.date_trunc("week", _c(col)), 6)


def month_key(col: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def day_text(col: Column | str) -> Column:
    """UTC day as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def as_of_literal(as_of: _dt.datetime | str | None = None) -> Column:
    """The reference instant as a timestamp literal (UTC)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")))


def days_since(ts: Column | str, as_of: Column) -> Column:
    """Fractional days from ``ts`` to ``as_of``; negative for a later ``ts``."""
    return (F.unix_micros(as_of) - F.unix_micros(_c(ts).cast("timestamp"))) / F.lit(
        86_400_000_000.0
    )
