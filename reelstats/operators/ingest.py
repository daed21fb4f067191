"""Landed API responses to flat tables.

The API is paged: channel lookups name the uploads playlist, playlist
pages list video ids, video resources carry metadata and counters, and
comment-thread pages carry top-level comments with up to five embedded
replies.  Pages can be landed twice or crawled again later, so each flat
table keeps the newest crawl per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import (
    best_thumbnail,
    join_tags,
    parse_instant,
    whole_number,
)

VIDEO_METADATA_COLUMNS = [
    "video_id",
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

# What a video's owner can edit; a change starts a new version of its metadata.
EDITABLE_COLUMNS = ["title", "description", "tags", "category_id", "privacy_status"]

COMMENT_COLUMNS = [
    "video_id",
    "comment_id",
    "parent_id",
    "author",
    "text",
    "like_count",
    "published_at",
    "reply_count",
    "is_reply",
]


def uploads_playlists(channel_pages: DataFrame) -> DataFrame:
    """Each requested channel's uploads playlist id, from its newest lookup.

    The id is ``relatedPlaylists.uploads`` of the first item; an empty
    response gives null.  Among lookups tied at the newest ``fetched_at`` the
    smallest non-null id wins.  One partial-aggregating pass: the minimum of
    (newest first, nulls last, id) per channel.
    """
    uploads = F.get(F.col("items"), 0).getField("contentDetails").getField(
        "relatedPlaylists"
    ).getField("uploads")
    ranked = channel_pages.select(
        "channel_id",
        F.struct(
            (-F.unix_micros("fetched_at")).alias("newest_first"),
            uploads.isNull().alias("missing"),
            uploads.alias("uploads"),
        ).alias("k"),
    )
    return (
        ranked.groupBy("channel_id")
        .agg(F.min("k").getField("uploads").alias("uploads_playlist_id"))
        .withColumn("found", F.col("uploads_playlist_id").isNotNull())
    )


def playlist_listings(upload_pages: DataFrame) -> DataFrame:
    """One row per video listing on a playlist page; identical pages count once."""
    pages = upload_pages.dropDuplicates()
    return (
        pages.select("playlistId", F.explode("items").alias("item"))
        .select(
            F.col("playlistId").alias("playlist_id"),
            F.col("item.contentDetails.videoId").alias("video_id"),
            F.col("item.contentDetails.videoPublishedAt").alias("video_published_at"),
        )
        .where(F.col("video_id").isNotNull())
    )


def playlist_video_ids(upload_pages: DataFrame) -> DataFrame:
    """Every video on each playlist with how often it was listed and its newest publish time."""
    return (
        playlist_listings(upload_pages)
        .groupBy("playlist_id", "video_id")
        .agg(
            F.count("*").alias("listings"),
            F.max(parse_instant("video_published_at")).alias("video_published_at"),
        )
    )


def listed_video_ids(upload_pages: DataFrame) -> DataFrame:
    """Distinct video ids listed on any uploads-playlist page."""
    return (
        upload_pages.select(F.explode("items.contentDetails.videoId").alias("video_id"))
        .where(F.col("video_id").isNotNull())
        .distinct()
    )


def newest_fetches(videos: DataFrame) -> DataFrame:
    """The newest fetch of each flat video row (rows tied on fetch time are copies).

    Each column is picked by an aggregate of its own, so Spark drops those
    that a query never uses, down to the scan.
    """
    columns = [c for c in videos.columns if c not in ("video_id", "fetched_at")]
    return videos.groupBy("video_id").agg(*[F.max_by(c, "fetched_at").alias(c) for c in columns])


def flatten_videos(items: DataFrame, keep=()) -> DataFrame:
    """Nested video resources to the flat metadata columns.

    Only ``id`` is required; a missing branch gives nulls.  Counters are
    whole-number text; anything else becomes null.  Columns in ``keep``
    (such as ``fetched_at``) are carried along.
    """
    sn, st = F.col("snippet"), F.col("statistics")
    return items.select(
        *keep,
        F.col("id").alias("video_id"),
        sn.getField("channelId").alias("channel_id"),
        sn.getField("title").alias("title"),
        sn.getField("description").alias("description"),
        parse_instant(sn.getField("publishedAt")).alias("published_at"),
        join_tags(sn.getField("tags")).alias("tags"),
        whole_number(sn.getField("categoryId"), "int").alias("category_id"),
        F.col("contentDetails").getField("duration").alias("duration_iso8601"),
        whole_number(st.getField("viewCount")).alias("view_count"),
        whole_number(st.getField("likeCount")).alias("like_count"),
        whole_number(st.getField("commentCount")).alias("comment_count"),
        best_thumbnail(sn.getField("thumbnails")).alias("thumbnail_url"),
        F.col("status").getField("privacyStatus").alias("privacy_status"),
    )


def video_details(video_items: DataFrame, upload_pages: DataFrame) -> DataFrame:
    """One typed metadata row per uploaded video, from its newest fetch."""
    listed = listed_video_ids(upload_pages).withColumnRenamed("video_id", "id")
    uploaded = video_items.join(listed, "id", "left_semi")
    return newest_fetches(flatten_videos(uploaded, keep=("fetched_at",)))


def video_tags(video_items: DataFrame, upload_pages: DataFrame) -> DataFrame:
    """The tags as they are and the view count of each uploaded video, from its newest fetch."""
    listed = listed_video_ids(upload_pages).withColumnRenamed("video_id", "id")
    fetches = video_items.join(listed, "id", "left_semi").select(
        F.col("id").alias("video_id"),
        "fetched_at",
        F.col("snippet").getField("tags").alias("tags"),
        whole_number(F.col("statistics").getField("viewCount")).alias("view_count"),
    )
    return newest_fetches(fetches)


def unpack_video_pages(video_pages: DataFrame) -> DataFrame:
    """Response pages to one row per video resource; pages without items add nothing."""
    return video_pages.select("fetched_at", F.inline("items"))


def metadata_history(video_items: DataFrame, upload_pages: DataFrame, editable=EDITABLE_COLUMNS) -> DataFrame:
    """Every version of each uploaded video's editable metadata, oldest first.

    A version is a run of successive fetches that agree on all ``editable``
    columns, null equal to null; a value that comes back later starts another.
    Copies of a fetch follow each other in time order, so they neither start a
    version nor count again, and one shuffle by video id serves every step.
    """
    listed = listed_video_ids(upload_pages).withColumnRenamed("video_id", "id")
    fetches = flatten_videos(video_items.join(listed, "id", "left_semi"), keep=("fetched_at",))
    by_time = Window.partitionBy("video_id").orderBy("fetched_at")
    content = F.struct(*editable)
    marked = fetches.select(
        "video_id",
        "fetched_at",
        *editable,
        "view_count",
        (~content.eqNullSafe(F.lag(content).over(by_time))).cast("int").alias("_edited"),
        (~F.col("fetched_at").eqNullSafe(F.lag("fetched_at").over(by_time))).cast("int").alias("_fetched"),
    )
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (
        marked.withColumn("version", F.sum("_edited").over(so_far).cast("int"))
        .groupBy("video_id", "version")
        .agg(
            *[F.first(c).alias(c) for c in editable],
            F.min("fetched_at").alias("valid_from"),
            F.sum("_fetched").alias("n_fetches"),
            F.min_by("view_count", "fetched_at").alias("first_view_count"),
            F.max_by("view_count", "fetched_at").alias("last_view_count"),
        )
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("video_id").orderBy("version"))
    return versions.select(
        "video_id",
        "version",
        *editable,
        "valid_from",
        next_start.alias("valid_to"),
        "n_fetches",
        "first_view_count",
        "last_view_count",
    )


def _comment_struct(c: Column, parent: Column, replies: Column, with_text: bool) -> Column:
    s = c.getField("snippet")
    text = [s.getField("textDisplay").alias("text")] if with_text else []
    return F.struct(
        c.getField("id").alias("comment_id"),
        parent.alias("parent_id"),
        s.getField("authorDisplayName").alias("author"),
        *text,
        s.getField("likeCount").alias("like_count"),
        s.getField("publishedAt").alias("published_at"),
        replies.alias("reply_count"),
    )


def comment_crawls(thread_pages: DataFrame, with_text: bool = True) -> DataFrame:
    """Every comment occurrence on every landed page, with the page's fetch time.

    A thread gives its top-level comment (declared reply total, 0 when
    missing) plus one row per embedded reply (parent is the top comment,
    reply total 0).  Replies that were not embedded are never seen.  Pages
    with null or empty ``items`` add nothing.  Top comment and replies are
    assembled into one array per thread so the page array is exploded once.
    Without ``with_text`` the texts are not even read.
    """
    threads = thread_pages.select(
        "video_id", "fetched_at", F.explode("items").alias("t")
    )
    top = F.col("t.snippet.topLevelComment")
    top_id = top.getField("id")
    all_comments = F.concat(
        F.array(
            _comment_struct(
                top,
                F.lit(None).cast("string"),
                F.coalesce(F.col("t.snippet.totalReplyCount"), F.lit(0).cast("bigint")),
                with_text,
            )
        ),
        F.transform(
            F.coalesce(F.col("t.replies.comments"), F.array()),
            lambda r: _comment_struct(r, top_id, F.lit(0).cast("bigint"), with_text),
        ),
    )
    return threads.select(
        "video_id", "fetched_at", F.explode(all_comments).alias("c")
    ).select("video_id", "fetched_at", "c.*")


COMMENT_CRAWL_FIELDS = [
    "fetched_at",
    "like_count",
    "video_id",
    "parent_id",
    "author",
    "text",
    "published_at",
    "reply_count",
]


def latest_comment_crawls(crawls: DataFrame) -> DataFrame:
    """The newest crawl of each comment id, raw fields and ``fetched_at`` kept.

    The maximum of a struct led by ``fetched_at`` picks the newest crawl and
    breaks exact ties on the remaining fields, so the result never depends
    on file order, and taking it again over its own output plus new crawls
    gives the same answer as over all crawls at once (merges are
    associative and idempotent).  The aggregate is keyed by comment id,
    which is spread evenly even when one video holds a large share of the
    pages.  Null ids are dropped.
    """
    fields = [c for c in COMMENT_CRAWL_FIELDS if c in crawls.columns]
    latest = (
        crawls.where(F.col("comment_id").isNotNull())
        .groupBy("comment_id")
        .agg(F.max(F.struct(*fields)).alias("r"))
    )
    return latest.select("comment_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def comment_table(latest: DataFrame) -> DataFrame:
    """Typed flat comment columns from newest-crawl rows; without texts if those have none."""
    return latest.select(
        "video_id",
        "comment_id",
        "parent_id",
        "author",
        *[c for c in ("text",) if c in latest.columns],
        "like_count",
        parse_instant("published_at").alias("published_at"),
        "reply_count",
        F.col("parent_id").isNotNull().alias("is_reply"),
    )


def newest_comments(crawls: DataFrame) -> DataFrame:
    """One typed row per comment id from its newest crawl."""
    return comment_table(latest_comment_crawls(crawls))


def flat_comments(thread_pages: DataFrame, with_text: bool = True) -> DataFrame:
    """The flat comments table: one row per comment id, newest crawl."""
    return newest_comments(comment_crawls(thread_pages, with_text))


def _by_posting_time(a: Column, b: Column) -> Column:
    """Compares two comments for sorting: older first, those without a time last, then by id."""

    def order(x: Column, y: Column, equal: Column) -> Column:
        return F.when(x < y, -1).when(x > y, 1).otherwise(equal)

    first, second = a.getField("published_at"), b.getField("published_at")
    by_id = order(a.getField("comment_id"), b.getField("comment_id"), F.lit(0))
    by_time = order(first, second, by_id)
    return F.when(first.isNotNull() & second.isNotNull(), by_time).when(first.isNotNull(), -1).when(second.isNotNull(), 1).otherwise(by_id)


def comments_by_video(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Nest each video's comments under it, oldest first; no comments gives an empty list.

    The nested list holds every comment of one video, so a very popular
    video makes one large row; the flat comments table stays the scalable
    form.  That row is built once: comments are matched to videos before they
    are nested, have their final form from the start and are sorted by
    reference, as every later join or change would copy the whole list.
    """
    listed = videos.select("video_id")
    comment = F.struct("comment_id", "parent_id", "author", "text", "like_count", "published_at")
    found = comments.join(listed, "video_id", "left_semi").select("video_id", comment.alias("comment"))
    rows = found.unionByName(listed, allowMissingColumns=True)
    return rows.groupBy("video_id").agg(
        F.count("comment").alias("n_comments"),
        F.array_sort(F.collect_list("comment"), _by_posting_time).alias("comments"),
    )
