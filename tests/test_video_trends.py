"""Video trends, ranked segments and saved tables, on rows with known results."""

import datetime as dt
import os
from reelstats.operators.video_trends import first_week_by_publish_hour, video_daily
from reelstats.plans import quality
from reelstats.session import checkpoint_root
from reelstats.sources import published

DAY = dt.date(2024, 1, 1)


def test_video_daily_and_first_week(spark):
    day = lambda n: DAY + dt.timedelta(n)
    views = [
        ("a", day(0), 10), ("a", day(0), 12), ("a", day(2), 5), ("a", day(7), 100), ("a", day(-1), 1), ("a", None, 9),
        ("a", day(3), -1), ("a", day(4), None), ("late", day(7), 50), ("gone", day(1), 3),
    ]
    videos = [("a", "c", dt.datetime(2024, 1, 1, 13, 30)), ("late", "c", dt.datetime(2024, 1, 8, 13, 0))]
    views = spark.createDataFrame(views, "video_id string, date date, views bigint")
    videos = spark.createDataFrame(videos, "video_id string, channel_id string, published_at timestamp")
    daily = video_daily(views, videos)
    got = [tuple(r)[3:] for r in daily.where("video_id = 'a'").orderBy("date").collect()]
    assert got == [(-1, 1, 1.0, 1), (0, 12, 6.5, 13), (2, 5, 6.0, 18), (7, 100, 29.5, 118)]
    assert tuple(daily.where("video_id = 'gone'").first()) == ("gone", day(1), None, None, 3, 3.0, 3)
    assert [tuple(r) for r in first_week_by_publish_hour(daily, videos).collect()] == [("c", 1, 13, 1, 17, 17.0, 17.0)]


def test_clean_tables_are_saved(spark, data_root):
    got = {r.table_name: r for r in quality.publish_clean_tables(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert len(got) == 5
    for name, row in got.items():
        assert published(spark, f"{checkpoint_root(spark)}/clean-tables", name).count() == row.saved_rows > 0
