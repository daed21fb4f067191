"""View spikes, metadata versions, shared audiences, topics and archived pages, on rows with known results."""

import datetime as dt
import json

from reelstats.operators import audience, ingest
from reelstats.operators.video_trends import spike_drivers, spike_video_traits
from reelstats.sources.schemas import UPLOAD_PAGE, VIDEO_ITEM

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(n)


def test_a_day_at_three_times_the_baseline_spikes(spark):
    # 28 views over the 28 days before: a baseline of 1, though most days have no row.
    rows = [("a", "c", day(0), 14), ("a", "c", day(27), 14), ("b", "c", day(28), 1), ("a", "c", day(28), 1), ("z", "c", day(28), 1)]
    rows += [("a", "c", day(29), 1), ("n", None, day(28), 900), ("e", "early", day(0), 1), ("e", "early", day(27), 900)]
    daily = spark.createDataFrame(rows, "video_id string, channel_id string, date date, views bigint").selectExpr("*", "5 age_days")
    channel = spark.createDataFrame([("c", day(28), 7, 2)], "channel_id string, date date, subscribersGained bigint, subscribersLost bigint")
    spikes = spike_drivers(daily, channel)
    assert [tuple(r) for r in spikes.collect()] == [("c", day(28), 3, 1.0, "a", 1, 5, 1 / 3, 7, 2)]

    monday = dt.datetime(2024, 1, 1, 23)
    videos = [("c", "a", 10, 59.0, monday), ("c", "a", 10, 60.0, monday), ("c", "b", 10, None, None), ("q", "x", None, None, monday)]
    videos = spark.createDataFrame(videos, "channel_id string, video_id string, category_id int, duration_seconds double, published_at timestamp")
    assert sorted(tuple(r) for r in spike_video_traits(videos, spikes).collect()) == [
        ("c", "category", "Music", 2, 1, 0.5, 1.0),
        ("c", "duration_class", "medium", 1, 1, 1.0, 2.0),
        ("c", "duration_class", "short", 1, 1, 1.0, 2.0),
        ("c", "weekday", "1", 1, 1, 1.0, 2.0),
        ("q", "weekday", "1", 1, 0, 0.0, None),
    ]


def item(id, fetched, title, views):
    snippet = {"channelId": "c", "title": title, "tags": ["x", "y"]}
    return {"id": id, "fetched_at": fetched, "snippet": snippet, "statistics": {"viewCount": views}}


def uploads(spark, *ids):
    page = {"playlistId": "p", "items": [{"contentDetails": {"videoId": i}} for i in ids]}
    return spark.createDataFrame([page], UPLOAD_PAGE)


def test_a_title_that_comes_back_is_a_new_version(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    items = [
        item("v", t[4], None, "9"), item("v", t[0], "old", None), item("v", t[1], "old", "2"), item("v", t[1], "old", "2"),
        item("v", t[2], None, "3"), item("v", t[3], "old", "4"), item("unlisted", t[0], "x", "1"),
    ]
    got = ingest.metadata_history(spark.createDataFrame(items, VIDEO_ITEM), uploads(spark, "v"))
    columns = ("version", "title", "valid_from", "valid_to", "n_fetches", "first_view_count", "last_view_count")
    assert [tuple(r[c] for c in columns) for r in got.orderBy("version").collect()] == [
        (1, "old", t[0], t[2], 2, None, 2), (2, None, t[2], t[3], 1, 3, 3), (3, "old", t[3], t[4], 1, 4, 4), (4, None, t[4], None, 1, 9, 9),
    ]


def test_authors_shared_by_channels(spark):
    videos = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "B"), ("4", None)], "video_id string, channel_id string")
    comments = [("1", "x"), ("1", "x"), ("2", "x"), ("3", "x"), ("1", "y"), ("2", "y"), ("2", "Y"), ("4", "y"), ("1", None), ("2", None), ("9", "y")]
    circles = audience.audience_circles(spark.createDataFrame(comments, "video_id string, author string"), videos)
    assert sorted(tuple(r) for r in audience.audience_overlap(circles).collect()) == [
        ("B", "a", 1, 1, 2, 0.5), ("B", "b", 1, 1, 3, 1 / 3), ("a", "b", 2, 2, 3, 2 / 3),
    ]
