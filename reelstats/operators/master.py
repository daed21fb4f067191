"""Joining video metadata to the analytics export and deriving per-video features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (
    as_of_literal,
    days_since,
    iso_duration_seconds,
    ratio,
    rnd,
)

MASTER_COLUMNS = [
    "video_id",
    "channel_id",
    "title",
    "published_at",
    "category_id",
    "views",
    "likes",
    "comments",
    "duration_seconds",
    "duration_seconds_from_iso",
    "duration_mismatch",
    "days_since_publish",
    "views_per_day",
    "engagement_rate",
    "like_rate",
    "comment_rate",
    "duration_minutes",
]


def merge_videos(metadata: DataFrame, exports: DataFrame) -> DataFrame:
    """Inner join on ``video_id``; shared column names get ``_meta`` / ``_analytics``.

    Every matching pair is a row, so a video exported twice appears twice.
    Both sides are keyed by video id, an evenly spread key, so a plain
    shuffle join holds at any size.
    """
    shared = (set(metadata.columns) & set(exports.columns)) - {"video_id"}
    m = metadata.select(
        "video_id", *[F.col(c).alias(f"{c}_meta" if c in shared else c) for c in metadata.columns if c != "video_id"]
    )
    x = exports.select(
        "video_id",
        *[F.col(c).alias(f"{c}_analytics" if c in shared else c) for c in exports.columns if c != "video_id"],
    )
    return m.join(x, "video_id", "inner")


def _mismatch(a: Column, b: Column) -> Column:
    """True unless both sides are non-null and equal."""
    return F.coalesce(a != b, F.lit(True))


def with_video_features(merged: DataFrame, as_of=None) -> DataFrame:
    """Choose canonical columns and derive durations, age and engagement rates.

    Rates are fractions rounded to 5 dp, age to 1 dp and views per day to
    3 dp over the already rounded age, matching the published reports.  A
    zero denominator gives null, never an error.
    """
    now = as_of_literal(as_of)
    iso_seconds = iso_duration_seconds("duration_iso8601")
    age = rnd(days_since("published_at_meta", now), 1)
    views = F.col("views")
    return merged.select(
        "video_id",
        F.col("channel_id_meta").alias("channel_id"),
        F.col("title_meta").alias("title"),
        F.col("published_at_meta").alias("published_at"),
        F.col("category_id_meta").alias("category_id"),
        views.alias("views"),
        F.col("likes").alias("likes"),
        F.col("comments").alias("comments"),
        F.col("duration_seconds").alias("duration_seconds"),
        iso_seconds.alias("duration_seconds_from_iso"),
        _mismatch(iso_seconds, F.col("duration_seconds")).alias("duration_mismatch"),
        age.alias("days_since_publish"),
        rnd(ratio(views, age), 3).alias("views_per_day"),
        rnd(ratio(F.col("likes") + F.col("comments"), views), 5).alias("engagement_rate"),
        rnd(ratio(F.col("likes"), views), 5).alias("like_rate"),
        rnd(ratio(F.col("comments"), views), 5).alias("comment_rate"),
        rnd(F.col("duration_seconds") / F.lit(60.0), 2).alias("duration_minutes"),
    )


def master_video(metadata: DataFrame, exports: DataFrame, as_of=None) -> DataFrame:
    """The master video table: metadata joined to metrics with derived features."""
    return with_video_features(merge_videos(metadata, exports), as_of)


def source_mismatches(metadata: DataFrame, exports: DataFrame) -> DataFrame:
    """Per metadata channel, how often the two sources disagree on a matched video.

    A null on either side counts as a disagreement.
    """
    merged = merge_videos(metadata, exports)
    iso_seconds = iso_duration_seconds("duration_iso8601")
    return merged.groupBy(F.col("channel_id_meta").alias("channel_id")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(_mismatch(F.col("published_at_meta"), F.col("published_at_analytics"))).alias(
            "published_at_mismatches"
        ),
        F.count_if(_mismatch(F.col("category_id_meta"), F.col("category_id_analytics"))).alias(
            "category_mismatches"
        ),
        F.count_if(_mismatch(iso_seconds, F.col("duration_seconds"))).alias("duration_mismatches"),
    )
