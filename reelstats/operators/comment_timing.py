"""When comments come: under which title of their video, and in bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Comments closer than this belong to one burst, and the fewest that make one.
BURST_GAP_SECONDS = 30 * 60
BURST_LEAST = 5


def comments_by_version(versions: DataFrame, scored: DataFrame) -> DataFrame:
    """Number and mean compound of the comments posted under each version of a video's title.

    ``versions`` has a row per ``video_id`` and ``version`` with ``title`` and
    ``valid_from``; ``scored`` holds comments with ``compound``.  A comment belongs
    to the newest version that was valid when it was posted, or to the first one if
    it is older than all.  A video's few dates travel in one row, so each comment
    finds its version in a plain join by video; with ``versions`` a written table,
    Spark splits the partition of a viral video.
    """
    dates = versions.groupBy("video_id").agg(F.array_sort(F.collect_list("valid_from")).alias("dates"))
    posted = scored.where(F.col("published_at").isNotNull()).select("video_id", "published_at", "compound")
    begun = F.size(F.filter("dates", lambda start: start <= F.col("published_at")))
    counts = (
        posted.join(dates, "video_id")
        .groupBy("video_id", F.greatest(begun, F.lit(1)).alias("version"))
        .agg(F.count("*").alias("n_comments"), F.avg("compound").alias("avg_compound"))
    )
    return versions.join(counts, ["video_id", "version"], "left").select(
        "video_id",
        "version",
        "title",
        "valid_from",
        F.coalesce("n_comments", F.lit(0).cast("bigint")).alias("n_comments"),
        "avg_compound",
    )


def comment_bursts(comments: DataFrame, gap_seconds: int = BURST_GAP_SECONDS, least: int = BURST_LEAST) -> DataFrame:
    """Runs of at least ``least`` comments on a video, each less than ``gap_seconds`` after the one before.

    Comments are first counted in slots as long as the gap, which none of them can
    break.  What is put in order is a video's slots, whose number the calendar
    bounds, and not the comments of a viral video.
    """
    gap = gap_seconds * 1_000_000
    posted = comments.where(F.col("published_at").isNotNull()).select(
        "video_id", "author", "published_at", F.floor(F.unix_micros("published_at") / gap).alias("slot")
    )
    slots = posted.groupBy("video_id", "slot").agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last"), F.count("*").alias("n")
    )
    in_order = Window.partitionBy("video_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = slots.withColumn("begins", F.coalesce((pause >= gap).cast("int"), F.lit(1)))
    runs = begun.withColumn("run", F.sum("begins").over(in_order))
    bursts = (
        runs.groupBy("video_id", "run")
        .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("n_comments"))
        .where(F.col("n_comments") >= least)
    )
    heard = posted.where(F.col("author").isNotNull()).select("video_id", "slot", "author").distinct()
    authors = (
        heard.join(runs.select("video_id", "slot", "run"), ["video_id", "slot"])
        .groupBy("video_id", "run")
        .agg(F.count_distinct("author").alias("n_authors"))
    )
    return bursts.join(authors, ["video_id", "run"], "left").select(
        "video_id",
        "burst_start",
        "burst_end",
        "n_comments",
        F.coalesce("n_authors", F.lit(0).cast("bigint")).alias("n_authors"),
    )
