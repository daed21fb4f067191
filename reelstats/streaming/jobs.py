"""Incremental jobs over landed pages and exports.

All of them read a folder (or glob) of landed Parquet files as a stream,
so new files are picked up as they land, progress is recorded in the
streaming checkpoint, and a stopped job resumes where it stopped.  Runs
use the ``availableNow`` trigger: process everything landed so far, in
micro-batches of at most ``max_files`` files, then stop.

* comment and video-detail jobs add each micro-batch's newest rows to a table
  that is read as the newest row per id;
* comment counts are taken from the stored comments and the set of videos
  seen, since a comment's newest crawl decides the video it counts for;
* weekly views are summed from the stored newest export of each day, so a
  late revision replaces the day's numbers instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import comment_timing, exports, ingest, trends
from reelstats.session import configure
from reelstats.sources.schemas import EXPORT_SCHEMAS, LANDED_SCHEMAS
from reelstats.streaming.store import NewestRows

VIDEO_ROW_FIELDS = [
    "fetched_at",
    "channel_id",
    "title",
    "description",
    "published_at",
    "tags",
    "category_id",
    "duration_iso8601",
    "view_count",
    "like_count",
    "comment_count",
    "thumbnail_url",
    "privacy_status",
]


def read_landed_stream(
    spark: SparkSession, source: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Landed Parquet files under ``source`` (a folder or a glob) as a stream."""
    configure(spark)
    if table in LANDED_SCHEMAS:
        schema = LANDED_SCHEMAS[table]
    else:
        schema = ", ".join(f"{n} {t}" for n, t in EXPORT_SCHEMAS[table])
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, checkpoint: str, handle_batch) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_video_rows(rows: DataFrame) -> DataFrame:
    """Newest fetch per video id from flat rows (associative, idempotent)."""
    latest = rows.groupBy("video_id").agg(F.max(F.struct(*VIDEO_ROW_FIELDS)).alias("r"))
    return latest.select("video_id", *[F.col(f"r.{c}").alias(c) for c in VIDEO_ROW_FIELDS])


def flat_video_fetches(video_items: DataFrame) -> DataFrame:
    """Every fetched video resource flattened, with its fetch time."""
    return ingest.flatten_videos(video_items, keep=("fetched_at",))


def merge_comment_pages(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> NewestRows:
    """Add landed thread pages to the flat comments table, newest crawl per comment."""
    table = NewestRows(spark, table_path, ingest.latest_comment_crawls)
    pages = read_landed_stream(spark, source, "thread_pages", max_files)
    _run(pages, checkpoint, lambda batch, _: table.add(ingest.comment_crawls(batch)))
    return table


def merge_video_fetches(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> NewestRows:
    """Add re-fetched video resources to the metadata table, newest fetch per id."""
    table = NewestRows(spark, table_path, latest_video_rows)
    items = read_landed_stream(spark, source, "video_items", max_files)
    _run(items, checkpoint, lambda batch, _: table.add(flat_video_fetches(batch)))
    return table


def _distinct_videos(rows: DataFrame) -> DataFrame:
    return rows.select("video_id").distinct()


def comment_counts(latest: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video: comments (newest crawl decides a comment's video), top level, replies, latest time.

    Every video seen on a page is present; videos whose pages hold no
    comments have zero counts.
    """
    flat = ingest.comment_table(latest)
    counts = flat.groupBy("video_id").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("parent_id").isNull()).alias("n_top_level"),
        F.count_if(F.col("parent_id").isNotNull()).alias("n_replies"),
        F.max("published_at").alias("last_published_at"),
    )
    zero = F.lit(0).cast("bigint")
    return videos.join(counts, "video_id", "left").select(
        "video_id",
        F.coalesce("n_comments", zero).alias("n_comments"),
        F.coalesce("n_top_level", zero).alias("n_top_level"),
        F.coalesce("n_replies", zero).alias("n_replies"),
        "last_published_at",
    )


def stream_comment_counts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Maintain per-video comment counts from thread pages arriving as a stream.

    A comment id can be crawled on more than one video; its newest crawl
    decides where it counts, so a count can move between videos.  Each
    micro-batch therefore stores the newest crawl per comment id, without
    texts, and the videos seen; the counts are taken from both when read.  A
    page crawled twice adds nothing.
    """
    comments = NewestRows(spark, f"{table_path}/comments", ingest.latest_comment_crawls)
    seen = NewestRows(spark, f"{table_path}/videos", _distinct_videos)

    def handle(batch: DataFrame, _: int) -> None:
        comments.add(ingest.comment_crawls(batch, with_text=False))
        seen.add(batch)

    _run(read_landed_stream(spark, source, "thread_pages", max_files), checkpoint, handle)
    return comment_counts(comments.current(), seen.current())


def stream_comment_bursts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Maintain the bursts of comments on each video from thread pages arriving as a stream.

    No watermark closes a burst: a page can be landed at any time, and its comments
    may join two bursts or move to another time.  The stream therefore keeps the
    newest crawl per comment, without texts, and bursts are formed when read.
    """
    comments = NewestRows(spark, table_path, ingest.latest_comment_crawls)
    pages = read_landed_stream(spark, source, "thread_pages", max_files)
    _run(pages, checkpoint, lambda batch, _: comments.add(ingest.comment_crawls(batch, with_text=False)))
    return comment_timing.comment_bursts(ingest.comment_table(comments.current()))


def stream_weekly_views(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Maintain weekly channel totals from daily export rows arriving as a stream."""
    days = NewestRows(spark, table_path, exports.newest_daily_rows)
    rows = read_landed_stream(spark, source, "daily_exports", max_files)
    _run(rows, checkpoint, lambda batch, _: days.add(batch))
    return trends.weekly_totals(exports.daily_channel(days.current()))
