"""Cleaning the analytics exports.

The exports are flat but dirty: padded ids, publish times in several ISO
forms, impossible days, re-exported days with revised numbers and exact
duplicate rows.  Each function keeps the rows the downstream metrics need
and types them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import parse_day, parse_instant, ratio, rnd, standardize_id
from reelstats.operators.common import join_groups

DAILY_METRICS = [
    "views",
    "estimatedMinutesWatched",
    "averageViewDuration",
    "subscribersGained",
    "subscribersLost",
]


def typed_video_exports(video_exports: DataFrame) -> DataFrame:
    """The per-video export typed: trimmed ids, UTC publish times, every row kept.

    ``valid`` is false for rows whose id is empty after trimming; they are
    kept here so the caller can quarantine them.
    """
    vid = standardize_id("video_id")
    return video_exports.select(
        "channel_id",
        vid.alias("video_id"),
        "title",
        parse_instant("published_at").alias("published_at"),
        F.col("category_id").cast("int").alias("category_id"),
        F.col("duration_seconds").cast("double").alias("duration_seconds"),
        F.col("views").cast("bigint").alias("views"),
        F.col("likes").cast("bigint").alias("likes"),
        F.col("comments").cast("bigint").alias("comments"),
        (F.length(vid) > 0).alias("valid"),
    )


def newest_daily_rows(daily_exports: DataFrame) -> DataFrame:
    """The newest export of each (channel, day) as exported, for storing; exact ties to the greatest views."""
    newest = daily_exports.groupBy("channel_id", "day").agg(
        F.max(F.struct("exported_at", *DAILY_METRICS)).alias("r")
    )
    return newest.select("channel_id", "day", "r.*")


def latest_daily_rows(daily_exports: DataFrame) -> DataFrame:
    """One row per (channel, valid day): the newest export, ties to the greatest views.

    Rows with a day that is not a real ``yyyy-MM-dd`` date are dropped
    first.  The maximum of (exported_at, views, ...) is taken in one
    partial-aggregating pass, so re-exports collapse before the shuffle.
    """
    dated = daily_exports.withColumn("date", parse_day("day")).where(F.col("date").isNotNull())
    best = dated.groupBy("channel_id", "date").agg(
        F.max(F.struct("exported_at", *DAILY_METRICS)).alias("r")
    )
    return best.select("channel_id", "date", *[F.col(f"r.{m}").alias(m) for m in DAILY_METRICS])


def rolling_mean(
    df: DataFrame,
    value: str = "views",
    rows: int = 7,
    order: str = "date",
    by: Sequence[str] = ("channel_id",),
    digits: int = 2,
    name: str = "views_7d_avg",
) -> DataFrame:
    """Mean of non-null ``value`` over this row and the ``rows - 1`` before it.

    The frame counts rows, not calendar days, and is shorter at the start.
    Per-channel daily series are bounded by the calendar (one row per day),
    so partitioning the window by channel keeps each task small.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, rnd(F.avg(value).over(w), digits))


def daily_channel(daily_exports: DataFrame) -> DataFrame:
    """Each channel's cleaned daily series with its seven-row rolling view mean."""
    return rolling_mean(latest_daily_rows(daily_exports))


def with_share_of_total(
    df: DataFrame, by: Sequence[str] = ("channel_id",), value: str = "views", digits: int = 2
) -> DataFrame:
    """``pct_of_total_views``: each row's share of its group's total, in percent.

    The total is a partial aggregate joined back on the group key rather
    than a window, so a channel holding a third of the rows is not funnelled
    into one task; the per-group totals are small and adaptive execution
    broadcasts them once their size is known.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    joined = join_groups(df, totals, by, "left")
    return joined.withColumn(
        "pct_of_total_views",
        rnd(ratio(F.col(value), F.col("_total")) * F.lit(100.0), digits),
    ).drop("_total")


def country_shares(country_exports: DataFrame) -> DataFrame:
    """Country rows with their share of the channel's country-table views."""
    return with_share_of_total(country_exports).select(
        "channel_id", "country", "views", "estimatedMinutesWatched", "pct_of_total_views"
    )


def traffic_shares(source_exports: DataFrame) -> DataFrame:
    """Traffic-source rows with their share of the channel's traffic-table views."""
    return with_share_of_total(source_exports).select(
        "channel_id",
        "insightTrafficSourceType",
        "views",
        "estimatedMinutesWatched",
        "pct_of_total_views",
    )
