"""ISO-8601 video durations as seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.text import strip_ws

# P[nD][T][nH][nM][nS]: every part optional, whole numbers, upper case.
# "P" and "PT" are zero; "P5M" is five minutes.  Weeks, years, fractions and
# lower case do not match and give null.
ISO_DURATION = r"^P(?:(\d+)D)?T?(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$"

_WEIGHTS = ((1, 86400), (2, 3600), (3, 60), (4, 1))


def iso_duration_seconds(col: Column | str) -> Column:
    """Seconds in an ISO-8601 duration such as ``PT4M13S`` (253.0), else null."""
    s = strip_ws(F.col(col) if isinstance(col, str) else col)
    total = F.lit(0.0)
    for group, weight in _WEIGHTS:
        part = F.regexp_extract(s, ISO_DURATION, group)
        total = total + F.coalesce(part.try_cast("double"), F.lit(0.0)) * F.lit(
            float(weight)
        )
    return F.when(s.rlike(ISO_DURATION), total)
