"""Incremental queries: each runs its job over the landed table, then reads the result.

The landed table is read as a stream (a single file is one micro-batch,
a folder of landed files is split by ``max_files``), and the merge table
and checkpoint go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ingest
from reelstats.session import scratch_path
from reelstats.sources.tables import read_table, table_path
from reelstats.streaming import jobs


def _landed(root: str, name: str) -> str:
    # A glob, so the table may be one Parquet file or a folder of part files.
    return table_path(root, name) + "*"


def upsert_comments(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The flat comments table kept current by merging landed thread pages."""
    work = scratch_path(spark, "upsert-comments")
    table = jobs.merge_comment_pages(
        spark, _landed(root, "thread_pages"), f"{work}/table", f"{work}/checkpoint", max_files
    )
    return ingest.comment_table(table.current())


def refresh_video_details_upsert(
    spark: SparkSession, root: str, max_files: int | None = None
) -> DataFrame:
    """The video metadata table kept current by merging re-fetched video resources."""
    work = scratch_path(spark, "refresh-video-details")
    table = jobs.merge_video_fetches(
        spark, _landed(root, "video_items"), f"{work}/table", f"{work}/checkpoint", max_files
    )
    listed = ingest.listed_video_ids(read_table(spark, root, "upload_pages"))
    return (
        table.current()
        .join(listed, "video_id", "left_semi")
        .select(
            "video_id",
            "channel_id",
            "title",
            "published_at",
            "category_id",
            "duration_iso8601",
            "view_count",
            "like_count",
            "comment_count",
            "thumbnail_url",
            "privacy_status",
        )
    )


def stream_comment_counts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Per-video comment counts maintained from thread pages arriving as a stream."""
    work = scratch_path(spark, "comment-counts")
    table = jobs.stream_comment_counts(
        spark, _landed(root, "thread_pages"), f"{work}/table", f"{work}/checkpoint", max_files
    )
    return table.select(
        "video_id",
        "n_comments",
        "n_top_level",
        "n_replies",
        "last_published_at",
    )


def stream_weekly_views(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Weekly channel totals maintained from daily exports arriving as a stream."""
    work = scratch_path(spark, "weekly-views")
    table = jobs.stream_weekly_views(
        spark, _landed(root, "daily_exports"), f"{work}/table", f"{work}/checkpoint", max_files
    )
    return table.select(
        "channel_id", "week_end", "views", "subscribersGained", "subscribersLost"
    ).where(F.col("channel_id").isNotNull())


def comment_bursts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Bursts of comments on each video, found while thread pages arrive as a stream."""
    work = scratch_path(spark, "comment-bursts")
    return jobs.stream_comment_bursts(
        spark, _landed(root, "thread_pages"), f"{work}/table", f"{work}/checkpoint", max_files
    )
