"""Declared schemas for landed JSON and exported CSV files.

JSON and CSV scans get these instead of inference, so a file missing a
branch still yields the full column set (as nulls) and types never drift
between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("authorDisplayName", T.StringType()),
                    T.StructField("textDisplay", T.StringType()),
                    T.StructField("likeCount", T.LongType()),
                    T.StructField("publishedAt", T.StringType()),
                    T.StructField("updatedAt", T.StringType()),
                    T.StructField("parentId", T.StringType()),
                ]
            ),
        ),
    ]
)

THREAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("videoId", T.StringType()),
                    T.StructField("totalReplyCount", T.LongType()),
                    T.StructField("canReply", T.BooleanType()),
                    T.StructField("topLevelComment", COMMENT),
                ]
            ),
        ),
        T.StructField(
            "replies", T.StructType([T.StructField("comments", T.ArrayType(COMMENT))])
        ),
    ]
)

THREAD_PAGE = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("pageToken", T.StringType()),
        T.StructField("nextPageToken", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(THREAD)),
    ]
)

VIDEO_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("channelId", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("description", T.StringType()),
                    T.StructField("publishedAt", T.StringType()),
                    T.StructField("tags", T.ArrayType(T.StringType())),
                    T.StructField("categoryId", T.StringType()),
                    T.StructField(
                        "thumbnails",
                        T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())),
                    ),
                ]
            ),
        ),
        T.StructField(
            "statistics",
            T.StructType(
                [
                    T.StructField("viewCount", T.StringType()),
                    T.StructField("likeCount", T.StringType()),
                    T.StructField("commentCount", T.StringType()),
                ]
            ),
        ),
        T.StructField("contentDetails", T.StructType([T.StructField("duration", T.StringType())])),
        T.StructField("status", T.StructType([T.StructField("privacyStatus", T.StringType())])),
    ]
)

# One API response: up to 50 video resources fetched together.
VIDEO_PAGE = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(T.StructType([f for f in VIDEO_ITEM if f.name != "fetched_at"]))),
    ]
)

UPLOAD_PAGE = T.StructType(
    [
        T.StructField("playlistId", T.StringType()),
        T.StructField("pageToken", T.StringType()),
        T.StructField("nextPageToken", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "contentDetails",
                            T.StructType(
                                [
                                    T.StructField("videoId", T.StringType()),
                                    T.StructField("videoPublishedAt", T.StringType()),
                                ]
                            ),
                        )
                    ]
                )
            ),
        ),
    ]
)

CHANNEL_PAGE = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField(
                            "contentDetails",
                            T.StructType(
                                [
                                    T.StructField(
                                        "relatedPlaylists",
                                        T.StructType(
                                            [
                                                T.StructField("uploads", T.StringType()),
                                                T.StructField("likes", T.StringType()),
                                            ]
                                        ),
                                    )
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

LANDED_SCHEMAS = {
    "channel_pages": CHANNEL_PAGE,
    "upload_pages": UPLOAD_PAGE,
    "video_items": VIDEO_ITEM,
    "video_pages": VIDEO_PAGE,
    "thread_pages": THREAD_PAGE,
}

# Analytics exports after typing.  Columns are bound by header name.
EXPORT_SCHEMAS = {
    "video_exports": [
        ("channel_id", "string"),
        ("video_id", "string"),
        ("title", "string"),
        ("published_at", "string"),
        ("category_id", "bigint"),
        ("duration_seconds", "double"),
        ("views", "bigint"),
        ("likes", "bigint"),
        ("comments", "bigint"),
    ],
    "daily_exports": [
        ("channel_id", "string"),
        ("day", "string"),
        ("views", "bigint"),
        ("estimatedMinutesWatched", "bigint"),
        ("averageViewDuration", "double"),
        ("subscribersGained", "bigint"),
        ("subscribersLost", "bigint"),
        ("exported_at", "timestamp"),
    ],
    "country_exports": [
        ("channel_id", "string"),
        ("country", "string"),
        ("views", "bigint"),
        ("estimatedMinutesWatched", "bigint"),
    ],
    "source_exports": [
        ("channel_id", "string"),
        ("insightTrafficSourceType", "string"),
        ("views", "bigint"),
        ("estimatedMinutesWatched", "bigint"),
    ],
}

# Text columns where "NA" and friends are real values, never missing.
NULL_TOKEN_EXEMPT = {
    "channel_id",
    "video_id",
    "comment_id",
    "parent_id",
    "country",
    "title",
    "description",
    "text",
    "author",
}
