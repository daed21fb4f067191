"""Queries over the cleaned daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import trends, video_trends
from reelstats.operators.level_shifts import level_shifts
from reelstats.plans.data import ChannelData
from reelstats.session import saved


def period_growth_90d(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, views in the newest 90 daily rows against the 90 before."""
    return trends.period_growth(ChannelData(spark, root).daily)


def subscriber_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, subscribers gained, lost and net."""
    return trends.subscriber_totals(ChannelData(spark, root).daily)


def daily_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, first and last date and number of days."""
    return trends.date_range(ChannelData(spark, root).daily)


def weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, weekly sums labelled by the Sunday, empty weeks as zeros."""
    return trends.weekly_totals(ChannelData(spark, root).daily)


def trailing_year_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the daily rows of the last 365 days up to its latest date."""
    return trends.trailing_days(ChannelData(spark, root).daily)


def monthly_channel_views(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and month, views and change from the previous month."""
    return trends.monthly_views(ChannelData(spark, root).daily)


def subscriber_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and month, subscribers gained and lost and their ratio."""
    return trends.subscriber_churn_monthly(ChannelData(spark, root).daily)


def daily_view_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Channel days with views at least three times the preceding 28-row mean."""
    return trends.view_anomalies(ChannelData(spark, root).daily)


def late_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Channel days exported more than once, with first and latest views."""
    return trends.late_revisions(ChannelData(spark, root).table("daily_exports"))


def explore_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """The raw daily export de-duplicated and numbered in date order."""
    return trends.explore_daily_trend(ChannelData(spark, root).table("daily_exports"))


def channel_growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, linear trends of daily views and net subscribers, projected 30 days ahead."""
    return trends.growth_forecast(ChannelData(spark, root).daily)


def video_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """The ``video_daily`` table: each video's daily views with age, rolling mean and running total."""
    d = ChannelData(spark, root)
    return saved(video_trends.video_daily(d.table("video_daily_views"), d.video_details), "video_daily")


def retention_by_publish_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, first-week views by the UTC weekday and hour at which videos went public."""
    d = ChannelData(spark, root)
    daily = saved(video_trends.video_daily(d.table("video_daily_views"), d.video_keys), "video_daily")
    return video_trends.first_week_by_publish_hour(daily, d.video_keys)


def _spikes(d: ChannelData) -> DataFrame:
    daily = video_trends.video_daily(d.table("video_daily_views"), d.video_keys)
    return video_trends.spike_drivers(daily, d.daily)


def spike_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each day a channel's views spike, the video that drove it and what subscribers did."""
    return _spikes(ChannelData(spark, root))


def spike_video_traits(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, categories, lengths and publish weekdays over-represented among spike videos."""
    d = ChannelData(spark, root)
    return video_trends.spike_video_traits(d.master, _spikes(d))


def video_half_life(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, how many days it takes until half of a video's first-year views are in."""
    d = ChannelData(spark, root)
    return video_trends.half_lives(saved(video_trends.video_daily(d.table("video_daily_views"), d.video_keys), "video_daily"))


def views_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Views by channel, category and month with every subtotal, ready for drilling down."""
    d = ChannelData(spark, root)
    return video_trends.views_subtotals(video_trends.video_daily(d.table("video_daily_views"), d.video_keys), d.video_keys)


def view_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Dates at which a channel's daily views change level for good, apart from passing spikes."""
    return level_shifts(ChannelData(spark, root).daily)
