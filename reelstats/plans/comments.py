"""Queries over the flat comments and their sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import comment_stats, comment_timing, comment_topics as topics, ingest, reports, sentiment
from reelstats.operators.comment_search import CommentIndex
from reelstats.plans.data import ChannelData
from reelstats.session import saved, scratch_path


def score_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The ``comments_sentiment`` table: every comment's compound score and label."""
    scored = ChannelData(spark, root).scored.select("comment_id", "video_id", "is_reply", "compound", "label")
    return saved(scored, "comments_sentiment")


def video_sentiment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the comment-sentiment rollup alone."""
    return sentiment.video_sentiment(ChannelData(spark, root).scored)


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, count and percent of each sentiment label."""
    return comment_stats.sentiment_distribution(ChannelData(spark, root).scored_with_channel)


def sentiment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, positive, neutral and negative counts (always three rows)."""
    return comment_stats.sentiment_breakdown(ChannelData(spark, root).scored_with_channel)


def category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and video category, comment sentiment summary."""
    d = ChannelData(spark, root)
    return comment_stats.category_sentiment(d.scored_with_channel, d.video_keys)


def weekly_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and week of posting, comment volume and mean sentiment."""
    return comment_stats.weekly_sentiment(ChannelData(spark, root).scored_with_channel)


def comment_report(spark: SparkSession, root: str) -> DataFrame:
    """One display row per scored comment."""
    return reports.comment_report(ChannelData(spark, root).scored)


def recent_comments(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the 25 newest scored comments at day precision."""
    return reports.recent_comments(ChannelData(spark, root).scored_with_channel)


def top_commenters(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most active comment authors across all channels."""
    return comment_stats.top_commenters(ChannelData(spark, root).comment_facts)


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    """Per video, threads, replies and how much of the discussion and its likes sit in replies."""
    return comment_stats.thread_structure(ChannelData(spark, root).comment_facts)


def reply_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per video, declared replies against replies fetched."""
    return comment_stats.reply_coverage(ChannelData(spark, root).comment_facts)


def repeated_comment_text(spark: SparkSession, root: str) -> DataFrame:
    """Comment texts repeated across videos (copy-paste or spam)."""
    return comment_stats.repeated_texts(ChannelData(spark, root).comments)


def emoji_usage(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lexicon emoji in comment text."""
    d = ChannelData(spark, root)
    return comment_stats.emoji_usage(d.comments, d.lexicon)


def comment_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per video and day, top-level comments and replies posted."""
    return comment_stats.activity_daily(ChannelData(spark, root).comment_facts)


def early_comment_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per video, comments in the first week after publishing and their share."""
    d = ChannelData(spark, root)
    return comment_stats.early_velocity(d.video_keys, d.comment_facts)


def approx_distinct_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Per video, an estimate of distinct comment authors."""
    return comment_stats.approx_distinct_authors(ChannelData(spark, root).comment_facts)


def comment_topics(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the topics its viewers raise in comments and how much of the discussion each takes.

    Topics are learned from all channels' comments together, so that channels can be compared.
    """
    d = ChannelData(spark, root)
    spoken = topics.comment_words(d.comments.select("video_id", "text"))
    channels = d.video_keys.select("video_id", "channel_id").where("channel_id is not null")
    words = saved(spoken.join(channels, "video_id"), "comment-words")
    learned = topics.learn_topics(words)
    if learned is None:
        return topics.unsorted(words).withColumn("share_of_discussion", F.lit(1.0))
    return topics.topic_shares(words, *learned)


def comments_by_title_version(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment and volume of comments under each version of a video's title, to judge whether a new title helped."""
    d = ChannelData(spark, root)
    titles = ingest.metadata_history(d.table("video_items"), d.table("upload_pages"), ["title"])
    titles = saved(titles.select("video_id", "version", "title", "valid_from"), "title-versions")
    comments = ingest.flat_comments(d.all_thread_pages)
    return comment_timing.comments_by_version(titles, sentiment.score_sentiment(comments, d.lexicon))


def search_comments_ranked(spark: SparkSession, root: str, query: str = "camera light sound") -> DataFrame:
    """The twenty comments that best match several search words, from a saved index of all comments."""
    comments = ChannelData(spark, root).comments
    return CommentIndex.build(comments, scratch_path(spark, "comment-index")).search(query)
