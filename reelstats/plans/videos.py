"""Queries over the master video table: features, categories, KPIs, rankings, reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import engagement, ingest, master, rankings, reports, sentiment, tag_sets
from reelstats.operators.common import top_k
from reelstats.operators.master import MASTER_COLUMNS
from reelstats.plans.data import ChannelData
from reelstats.session import saved

log = logging.getLogger(__name__)

SEARCH_TERM = "guide"


def build_master_video(spark: SparkSession, root: str) -> DataFrame:
    """The ``master_video`` table: metadata joined to metrics with derived features.

    Logs how many videos have different durations in the two sources.
    """
    table = saved(ChannelData(spark, root).master.select(*MASTER_COLUMNS), "master_video")
    log.info("videos with a duration mismatch: %d", table.where("duration_mismatch").count())
    return table


def build_video_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with their comment-sentiment rollup (nulls for videos without comments).

    The rollup is aggregated per video before the join, so a viral video's
    comments collapse to one row first.
    """
    d = ChannelData(spark, root)
    rollup = sentiment.video_sentiment(d.scored)
    analysis = d.master.join(rollup, "video_id", "left").select(
        "video_id",
        "channel_id",
        "title",
        "views",
        "engagement_rate",
        "n_comments_scored",
        "avg_compound",
        "pct_positive",
        "pct_negative",
    )
    return saved(analysis, "video_analysis")


def video_source_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, matched videos whose sources disagree on time, category or duration."""
    d = ChannelData(spark, root)
    return master.source_mismatches(d.video_details, d.video_exports)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and category: videos, mean views, mean engagement, reliability."""
    return engagement.category_performance(ChannelData(spark, root).master)


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the best-viewed category among those with at least three videos."""
    return engagement.top_category(ChannelData(spark, root).master)


def engagement_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, duration/engagement, duration/views and age/daily-views correlations."""
    return engagement.correlations(ChannelData(spark, root).master)


def publish_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, videos published in each month that has any."""
    return engagement.publish_cadence(ChannelData(spark, root).master)


def video_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per channel headline numbers: counts, totals, engagement mean and median."""
    return engagement.video_kpis(ChannelData(spark, root).master)


def engagement_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, engagement percent counted in twenty equal-width bins."""
    return engagement.engagement_histogram(ChannelData(spark, root).master)


def engagement_by_duration_class(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, short, medium and long videos compared."""
    return engagement.engagement_by_duration_class(ChannelData(spark, root).master)


def approx_engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, approximate quartiles of engagement percent."""
    return engagement.engagement_quantiles(reports.video_report(ChannelData(spark, root).master))


def title_keyword_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, title words that go with higher or lower engagement than the channel's mean."""
    return engagement.title_keyword_lift(ChannelData(spark, root).master)


def publish_slot_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, engagement by the weekday and hour videos went public."""
    return engagement.publish_slot_engagement(ChannelData(spark, root).master)


def channel_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All channels ranked by total video views (ties: channel id)."""
    kpis = engagement.video_kpis(ChannelData(spark, root).master)
    ranked = rankings.numbered(
        kpis, [F.desc("total_views"), F.asc("channel_id")], (), "rank"
    )
    return ranked.select("rank", "channel_id", "n_videos", "total_views", "median_engagement_rate_pct")


def top_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the five videos with the highest engagement rate."""
    return rankings.top_by_engagement(ChannelData(spark, root).master)


def top_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the five most viewed videos."""
    return rankings.top_by_views(ChannelData(spark, root).master)


def bottom_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the five videos with the lowest engagement rate."""
    return rankings.bottom_by_engagement(ChannelData(spark, root).master)


def top_videos_series(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the ten most viewed videos in ascending order for a bar chart."""
    return rankings.top_videos_series(ChannelData(spark, root).master)


def video_report(spark: SparkSession, root: str) -> DataFrame:
    """One display row per master video."""
    return reports.video_report(ChannelData(spark, root).master)


def sort_videos(
    spark: SparkSession, root: str, key: str = "views", descending: bool = True
) -> DataFrame:
    """A channel's video report in a chosen display order, numbered."""
    rep = reports.video_report(ChannelData(spark, root).master)
    return reports.sort_videos(rep, key, descending).select(
        "channel_id", "position", "video_id", "title", "views", "engagement_rate_pct"
    )


def search_titles(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Videos whose title contains ``term``, with matched and total counts per channel."""
    return reports.search_titles(reports.video_report(ChannelData(spark, root).master), term)


def flag_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Each video flagged when its engagement percent beats its channel's mean."""
    m = ChannelData(spark, root).master
    return reports.flag_above_average(reports.video_report(m), engagement.video_kpis(m))


def duration_engagement_points(spark: SparkSession, root: str) -> DataFrame:
    """Duration against engagement percent per video, for a scatter plot."""
    return reports.duration_engagement_points(reports.video_report(ChannelData(spark, root).master))


def explore_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed videos per channel from the raw export alone.

    Uses the exploratory like-based engagement percent (likes / views x 100,
    unrounded, 0 when it cannot be computed) rather than the master rate.
    """
    x = ChannelData(spark, root).video_exports.drop("valid").dropDuplicates()
    pct = F.coalesce(
        F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")), F.lit(0.0)
    ) * F.lit(100.0)
    rows = x.where(F.col("views").isNotNull()).withColumn("like_engagement_pct", pct)
    top = top_k(rows, 10, [F.desc("views"), F.asc("video_id")])
    return top.select("channel_id", "rank", "video_id", "title", "views", "likes", "like_engagement_pct")


def tag_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Tags that videos carry together, and the views they go with."""
    d = ChannelData(spark, root)
    return tag_sets.tag_combinations(ingest.video_tags(d.table("video_items"), d.table("upload_pages")))
