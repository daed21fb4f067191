"""Helpers for nested API fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thumbnail sizes, best first.
THUMBNAIL_PREFERENCE = ("maxres", "standard", "high", "medium", "default")

WHOLE_NUMBER = r"^[+-]?\d+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def best_thumbnail(thumbnails: Column | str) -> Column:
    """URL of the first non-empty thumbnail entry by size preference.

    The first entry that has any keys wins even when it has no ``url``, in
    which case the result is null.
    """
    t = _c(thumbnails)
    chosen = F.coalesce(
        *[F.when(F.size(t.getItem(k)) > 0, t.getItem(k)) for k in THUMBNAIL_PREFERENCE]
    )
    return chosen.getItem("url")


def join_tags(tags: Column | str) -> Column:
    """Tags joined with ``|``; a null or empty array gives the empty string."""
    return F.concat_ws("|", _c(tags))


def whole_number(col: Column | str, to: str = "bigint") -> Column:
    """Decimal text to an integer type; null when not a whole number or out of range."""
    c = _c(col)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(to))
