"""Lasting changes in the level of a channel's daily views."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest daily rows on one level, so that a passing spike is none.
SHORTEST = 28
#: Cost of a cut in variances of the daily noise, times the logarithm of the row count.
CUT_COST = 3


def best_cuts(x: np.ndarray, shortest: int = SHORTEST, cut_cost: float = CUT_COST) -> list[int]:
    """Where to cut a series into levels of at least ``shortest`` values, at the least cost.

    The cost is the squared distance of all values from their level's mean, plus
    ``cut_cost`` times noise times log(n) for each cut.  Noise is half the mean
    squared step from one value to the next.  Among equal costs fewer cuts win,
    then earlier ones.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    x = x - x.mean()
    price = cut_cost * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))

    def spread(start: np.ndarray, end: int) -> np.ndarray:
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    # The best way to cut the values before each place: its cost, and the cuts.
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    tie = 1e-12 * max(squares[n], 1e-300)
    for end in range(shortest, n + 1):
        cost[end] = spread(np.zeros(1, int), end)[0]
        if end >= 2 * shortest:
            starts = np.arange(shortest, end - shortest + 1)
            ways = cost[starts] + spread(starts, end) + price
            least = min(cost[end], ways.min())
            close = starts[ways <= least + tie]
            options = [(*cuts[s], int(s)) for s in close] + ([()] if cost[end] <= least + tie else [])
            cuts[end] = min(options, key=lambda way: (len(way), way))
            cost[end] = least
    return list(cuts[n])


def level_shifts(daily: DataFrame) -> DataFrame:
    """One row per lasting change of level in ``daily`` (``channel_id``, ``date``, ``views``).

    ``date`` is the first day on the new level; ``views_before`` and ``views_after``
    are the mean views of the two levels that meet there.  A channel has one row a
    day at most, so its series fits into a task.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        views = rows["views"].to_numpy(float)
        cuts = best_cuts(np.log1p(views))
        levels = [views[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(views)])]
        return pd.DataFrame(
            {
                "channel_id": rows["channel_id"].iloc[0],
                "date": rows["date"].to_numpy()[cuts],
                "views_before": levels[:-1],
                "views_after": levels[1:],
            }
        )

    counted = daily.where(F.col("views") >= 0).select("channel_id", "date", "views")
    schema = "channel_id string, date date, views_before double, views_after double"
    return counted.groupBy("channel_id").applyInPandas(shifts, schema)
