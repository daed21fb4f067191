"""The derived tables every query starts from, built lazily from one data root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import exports, ingest, master, sentiment
from reelstats.session import configure, saved
from reelstats.sources import read_table


class ChannelData:
    """Lazy access to the cleaned tables under ``root``.

    Each property is a DataFrame plan, not a result: nothing runs until a
    query's result is consumed.  Properties are cached per instance so a
    query that uses, say, the master table twice builds one plan and Spark
    reuses the exchange.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        self.spark = configure(spark)
        self.root = root
        self.as_of = as_of

    def written_once(self) -> ChannelData:
        """Write the tables that a report reads many times, and go on from the written ones."""
        for name in ("master", "daily", "scored_with_channel"):
            setattr(self, name, saved(getattr(self, name), name.replace("_", "-")))
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def video_details(self) -> DataFrame:
        """Flat metadata of uploaded videos, newest fetch (``video_metadata``)."""
        return ingest.video_details(self.table("video_items"), self.table("upload_pages"))

    @cached_property
    def comments(self) -> DataFrame:
        """Flat comments, newest crawl per comment id."""
        return ingest.flat_comments(self.table("thread_pages"))

    @cached_property
    def comment_facts(self) -> DataFrame:
        """The flat comments without their texts, which are then never read."""
        return ingest.flat_comments(self.table("thread_pages"), with_text=False)

    @cached_property
    def all_thread_pages(self) -> DataFrame:
        """The thread pages of both comment crawls."""
        return self.table("thread_pages").unionByName(self.table("late_thread_pages"))

    @cached_property
    def all_comment_facts(self) -> DataFrame:
        """The flat comments of both crawls without their texts."""
        return ingest.flat_comments(self.all_thread_pages, with_text=False)

    @cached_property
    def video_exports(self) -> DataFrame:
        """The per-video analytics export, typed, every row kept."""
        return exports.typed_video_exports(self.table("video_exports"))

    @cached_property
    def daily(self) -> DataFrame:
        """Cleaned daily series per channel (``daily_channel``)."""
        return exports.daily_channel(self.table("daily_exports"))

    @cached_property
    def countries(self) -> DataFrame:
        return exports.country_shares(self.table("country_exports"))

    @cached_property
    def traffic(self) -> DataFrame:
        return exports.traffic_shares(self.table("source_exports"))

    @cached_property
    def master(self) -> DataFrame:
        """Metadata joined to metrics with derived features (``master_video``)."""
        return master.master_video(self.video_details, self.video_exports, self.as_of)

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon_terms")

    @cached_property
    def scored(self) -> DataFrame:
        """Every flat comment with compound and label (``comments_sentiment``)."""
        return sentiment.score_sentiment(self.comments, self.lexicon)

    @cached_property
    def video_keys(self) -> DataFrame:
        """Channel, category and publish time of each video, written once.

        Comments are joined to this table.  As a written table its side of
        the join is a plain shuffle, like the comments' side, so adaptive
        execution can split the partition that holds a viral video.
        """
        keys = self.video_details.select("video_id", "channel_id", "category_id", "published_at")
        return saved(keys, "video-keys")

    @cached_property
    def scored_with_channel(self) -> DataFrame:
        """Scored comments of videos that have metadata, with their channel."""
        return self.scored.join(self.video_keys.select("video_id", "channel_id"), "video_id", "inner")
