"""Queries over a channel's audience: countries, traffic sources and comment authors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import audience, rankings
from reelstats.plans.data import ChannelData
from reelstats.session import saved


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the ten countries with the most views."""
    return rankings.top_countries(ChannelData(spark, root).countries)


def top_traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the three traffic sources with the most views."""
    return rankings.top_traffic_sources(ChannelData(spark, root).traffic)


def leading_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the leading country and traffic source with their shares."""
    d = ChannelData(spark, root)
    return rankings.leading_segments(d.countries, d.traffic)


def rank_segments_by_views(spark: SparkSession, root: str) -> DataFrame:
    """All of a channel's countries and traffic sources from most to least viewed, with their shares."""
    d = ChannelData(spark, root)
    return rankings.ranked_segments(d.countries, d.traffic)


def country_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, top-country share and Herfindahl index of viewer countries."""
    return audience.country_concentration(ChannelData(spark, root).table("country_exports"))


def channel_view_sources_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, one wide row of views by traffic source."""
    return audience.view_sources_matrix(ChannelData(spark, root).table("source_exports"))


def channel_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of channels with a common audience, how many comment authors they share."""
    d = ChannelData(spark, root)
    return audience.audience_overlap(saved(audience.audience_circles(d.comment_facts, d.video_keys), "audience-circles"))


def returning_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and month, how many comment authors come back from the month before."""
    d = ChannelData(spark, root)
    return audience.returning_commenters(d.all_comment_facts, d.video_keys)


def audience_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of channels held together by common commenters."""
    d = ChannelData(spark, root)
    circles = saved(audience.audience_circles(d.all_comment_facts, d.video_keys), "audience-circles")
    return audience.audience_communities(circles)


def channels_to_follow(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Three channels that each comment author is likely to comment on next, from the comments before ``as_of``."""
    d = ChannelData(spark, root)
    return audience.likely_channels(d.all_comment_facts.where(F.col("published_at") < F.lit(as_of)), d.video_keys)
