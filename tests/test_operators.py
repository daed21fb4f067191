"""Edge cases of the DataFrame operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators import  exports, ingest, quality
from reelstats.operators.master import source_mismatches

D = dt.date


def daily(spark, rows):
    return spark.createDataFrame(
        [("c1", d, v, 0, 0.0, g, l) for d, v, g, l in rows],
        "channel_id string, date date, views bigint, estimatedMinutesWatched bigint, "
        "averageViewDuration double, subscribersGained bigint, subscribersLost bigint",
    )


def test_rolling_mean_counts_rows_and_skips_nulls(spark):
    df = daily(spark, [(D(2024, 1, 1), None, 0, 0), (D(2024, 1, 5), 1, 0, 0),
                       (D(2024, 1, 6), None, 0, 0), (D(2024, 2, 1), 4, 0, 0)])
    got = [r["views_7d_avg"] for r in exports.rolling_mean(df).orderBy("date").collect()]
    assert got == [None, 1.0, 1.0, 2.5]


def test_latest_daily_export_wins_and_bad_days_drop(spark):
    raw = spark.createDataFrame(
        [("c1", "2024-01-01", 5, dt.datetime(2024, 1, 2)),
         ("c1", "2024-01-01", 7, dt.datetime(2024, 3, 1)),
         ("c1", "2024-01-01", None, dt.datetime(2024, 3, 1)),
         ("c1", "2023-02-30", 9, dt.datetime(2024, 3, 1)),
         ("c1", "NA", 9, dt.datetime(2024, 3, 1))],
        "channel_id string, day string, views bigint, exported_at timestamp",
    )
    for c in ("estimatedMinutesWatched", "subscribersGained", "subscribersLost"):
        raw = raw.withColumn(c, F.lit(None).cast("bigint"))
    raw = raw.withColumn("averageViewDuration", F.lit(None).cast("double"))
    got = exports.latest_daily_rows(raw).collect()
    assert [(r["date"], r["views"]) for r in got] == [(D(2024, 1, 1), 7)]


def videos(spark, rows):
    return spark.createDataFrame(
        rows,
        "channel_id string, video_id string, title string, category_id int, views bigint, "
        "likes bigint, comments bigint, engagement_rate double, duration_seconds double, "
        "views_per_day double, duration_minutes double, days_since_publish double, "
        "published_at timestamp",
    )


def vrow(vid, rate, views=10, cat=22, ch="c1", dur=100.0):
    return (ch, vid, f"t{vid}", cat, views, 1, 0, rate, dur, 1.0, dur / 60, 5.0, dt.datetime(2024, 1, 1))


def thread_pages(spark, pages):
    from reelstats.sources.schemas import THREAD_PAGE

    return spark.createDataFrame(pages, THREAD_PAGE)


def comment(cid, text, likes=0, when="2024-01-02T00:00:00Z", author="a"):
    return (cid, (author, text, likes, when, when, None))


def test_threads_give_top_level_and_embedded_replies(spark):
    thread = ("t1", ("v1", 7, True, comment("top", "hi")), ([comment("r1", "x"), comment("r2", "y")],))
    pages = [
        ("v1", None, None, dt.datetime(2024, 1, 5), [thread]),
        ("v2", None, None, dt.datetime(2024, 1, 5), None),
        ("v3", None, None, dt.datetime(2024, 1, 5), []),
    ]
    got = {r["comment_id"]: r for r in ingest.flat_comments(thread_pages(spark, pages)).collect()}
    assert set(got) == {"top", "r1", "r2"}
    assert (got["top"]["reply_count"], got["top"]["parent_id"], got["top"]["is_reply"]) == (7, None, False)
    assert (got["r1"]["reply_count"], got["r1"]["parent_id"], got["r1"]["is_reply"]) == (0, "top", True)


def test_newest_crawl_wins(spark):
    old = ("t1", ("v1", None, True, comment("top", "hi", likes=1)), None)
    new = ("t1", ("v1", None, True, comment("top", "hi", likes=5)), None)
    pages = [("v1", None, None, dt.datetime(2024, 1, 5), [old]),
             ("v1", None, None, dt.datetime(2024, 2, 5), [new]),
             ("v1", None, None, dt.datetime(2024, 2, 5), [new])]
    rows = ingest.flat_comments(thread_pages(spark, pages)).collect()
    assert [(r["like_count"], r["reply_count"]) for r in rows] == [(5, 0)]


def test_comments_by_video_orders_and_keeps_empty_lists(spark):
    vids = spark.createDataFrame([("v1",), ("v2",)], "video_id string")
    cs = spark.createDataFrame(
        [("v1", "b", None, "x", "t", 1, dt.datetime(2024, 1, 2)),
         ("v1", "a", None, "x", "t", 1, dt.datetime(2024, 1, 2)),
         ("v1", "c", None, "x", "t", 1, None),
         ("v1", "d", None, "x", "t", 1, dt.datetime(2024, 1, 1)),
         ("v9", "z", None, "x", "t", 1, None)],
        "video_id string, comment_id string, parent_id string, author string, text string, "
        "like_count bigint, published_at timestamp",
    )
    got = {r["video_id"]: r for r in ingest.comments_by_video(vids, cs).collect()}
    assert [c["comment_id"] for c in got["v1"]["comments"]] == ["d", "a", "b", "c"]
    assert got["v2"]["n_comments"] == 0 and got["v2"]["comments"] == []
    assert "v9" not in got


def test_long_comment_lists_are_built_once_and_in_order(spark):
    # A viral video's list fills much of a task's memory: no step may follow that copies it.
    cs = spark.range(3000).selectExpr(
        "'v1' AS video_id", "format_string('c%04d', id) AS comment_id", "string(null) AS parent_id", "'x' AS author", "'t' AS text",
        "id AS like_count", "if(id % 7 = 0, null, timestamp_seconds(id * 37 % 500)) AS published_at",
    )
    made = ingest.comments_by_video(spark.createDataFrame([("v1",)], "video_id string"), cs)
    assert made._jdf.queryExecution().optimizedPlan().nodeName() == "Aggregate"
    row = made.first()
    times = [(c.published_at is None, c.published_at or dt.datetime.min, c.comment_id) for c in row.comments]
    assert row.n_comments == len(set(times)) == 3000 and times == sorted(times)


def test_non_negative_counts_nulls_and_unique_trims_ids(spark):
    df = spark.createDataFrame(
        [("c1", "a", 1), ("c1", " a\t", -1), ("c1", "b", None), ("c2", "x", 3)],
        "channel_id string, video_id string, views bigint",
    )
    nn = {r["channel_id"]: r["violations"] for r in quality.non_negative_violations(df, "t", ["views"]).collect()}
    assert nn == {"c1": 2, "c2": 0}
    uq = {r["channel_id"]: r["violations"] for r in quality.unique_violations(df, "t", "video_id").collect()}
    assert uq == {"c1": 1, "c2": 0}


def test_source_mismatch_treats_null_as_disagreement(spark):
    meta = spark.createDataFrame(
        [("v1", "c1", None, None, "PT1S"), ("v2", "c1", 1, None, "PT2S"), ("v3", "c1", None, None, None)],
        "video_id string, channel_id string, category_id int, published_at timestamp, duration_iso8601 string",
    )
    x = spark.createDataFrame(
        [("c1", "v1", None, 1.0), ("c1", "v2", 1, 2.0), ("c1", "v3", 2, None)],
        "channel_id string, video_id string, category_id int, duration_seconds double",
    ).withColumn("published_at", F.lit(None).cast("timestamp"))
    r = source_mismatches(meta, x).first()
    assert (r["n_pairs"], r["category_mismatches"], r["duration_mismatches"]) == (3, 2, 1)


def test_shares_use_each_channels_own_total(spark):
    df = spark.createDataFrame(
        [("c1", "NA", 8681), ("c1", "US", 682), ("c1", None, None), ("c2", "DE", 0)],
        "channel_id string, country string, views bigint",
    )
    got = {(r["channel_id"], r["country"]): r["pct_of_total_views"] for r in exports.with_share_of_total(df).collect()}
    assert got[("c1", "NA")] == 92.72 and got[("c1", None)] is None and got[("c2", "DE")] is None


def test_combine_parts_matches_left_joins_onto_all_keys(spark):
    from reelstats.operators.common import combine_parts

    a = spark.createDataFrame([("c1", 1), ("c2", None), (None, 3)], "channel_id string, x int")
    b = spark.createDataFrame([("c2", ["p"]), ("c3", ["q", "r"])], "channel_id string, tags array<string>")
    c = spark.createDataFrame([(None, {"k": 1.5})], "channel_id string, m map<string,double>")
    out = combine_parts([a, b, c], ["channel_id"])
    assert out.columns == ["channel_id", "x", "tags", "m"]
    got = {r["channel_id"]: (r["x"], r["tags"], r["m"]) for r in out.collect()}
    assert got == {
        "c1": (1, None, None),
        "c2": (None, ["p"], None),
        "c3": (None, ["q", "r"], None),
        None: (3, None, {"k": 1.5}),
    }
