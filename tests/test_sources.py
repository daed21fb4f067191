"""Readers and writers: awkward CSV survives a round trip, nested JSON flattens."""

import datetime as dt
import json
import os

from reelstats.operators import ingest
from reelstats.operators.quality import profile_columns
from reelstats.sources import read_export_csv, read_folder, read_landed_json, write_table


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up export rows with hard-to-quote text
    rows = [
        ("c1", "NA", 5, 7),
        ("c1", 'a, "quoted"\nline \\ back  ', 3, None),
        ("c1", "", None, 1),
    ]
    df = spark.createDataFrame(rows, "channel_id string, country string, views bigint, estimatedMinutesWatched bigint")
    path = str(tmp_path / "country.csv")
    write_table(df, path, fmt="csv")
    back = read_export_csv(spark, path, "country_exports").collect()
    got = sorted((r["country"] or "", r["views"]) for r in back)
    assert ("NA", 5) in got
    assert ('a, "quoted"\nline \\ back  ', 3) in got
    # an empty string comes back as missing
    assert any(r["country"] is None for r in back)


def test_null_tokens_are_missing_except_in_exempt_columns(spark, tmp_path):
    folder = tmp_path / "exports"
    os.makedirs(folder)
    (folder / "daily.csv").write_text("channel_id,day,views\nNA,NA,1\nc2,missing,N/A\n")
    tables = read_folder(spark, str(folder))
    rows = sorted(tables["daily"].collect(), key=lambda r: r["channel_id"])
    assert [(r["channel_id"], r["day"], r["views"]) for r in rows] == [("NA", None, 1), ("c2", None, None)]
    assert dict(tables["daily"].dtypes) == {"channel_id": "string", "day": "string", "views": "bigint"}


def test_a_written_folder_is_typed_and_profiled(spark, tmp_path):
    folder = str(tmp_path / "exports")
    rows = [(" NA ", "1", 1.0, None, "NaN"), ("NA", "2", -0.0, None, "x"), ("NA", "N/A", 0.0, None, "X"), ("", "2", float("nan"), None, "x")]
    table = spark.createDataFrame(rows, "title string, `Some Count` string, rate double, nothing string, text_or_so string")
    write_table(table, f"{folder}/a.csv", fmt="csv")
    write_table(table.limit(0), f"{folder}/b.csv", fmt="csv")
    got = [tuple(r) for r in profile_columns(read_folder(spark, folder)).orderBy("table_name", "column_name").collect()]
    assert got[:5] == [
        ("a", "nothing", "string", 4, 0, None, None), ("a", "rate", "double", 1, 2, 0.0, 1.0),
        ("a", "some_count", "bigint", 1, 2, 1.0, 2.0), ("a", "text_or_so", "string", 1, 2, None, None),
        ("a", "title", "string", 1, 2, None, None),
    ]
    assert {r[2:5] for r in got[5:]} == {("string", 0, 0)} and len(got) == 10


def test_write_skips_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "a int")
    assert write_table(empty, str(tmp_path / "none"), skip_empty=True) is False
    assert not os.path.exists(tmp_path / "none")


def test_landed_json_pages_flatten(spark, tmp_path):
    # a made-up comment page as the API would return it
    page = {
        "video_id": "v1", "fetched_at": "2024-01-05T00:00:00Z",
        "items": [{"id": "t1", "snippet": {"totalReplyCount": 2, "topLevelComment": {
            "id": "c1", "snippet": {"authorDisplayName": "a", "textDisplay": "hi &#39;x&#39;",
                                    "likeCount": 3, "publishedAt": "2024-01-02T10:00:00Z"}}},
                   "replies": {"comments": [{"id": "c1.r", "snippet": {"textDisplay": "yo",
                                                                        "publishedAt": "2024-01-03T00:00:00Z"}}]}}],
    }
    broken = "{not json"
    path = tmp_path / "pages.jsonl"
    path.write_text(json.dumps(page) + "\n" + broken + "\n")
    pages = read_landed_json(spark, str(path), "thread_pages")
    got = {r["comment_id"]: r for r in ingest.flat_comments(pages).collect()}
    assert set(got) == {"c1", "c1.r"}
    assert got["c1"]["text"] == "hi &#39;x&#39;" and got["c1"]["reply_count"] == 2
    assert got["c1.r"]["parent_id"] == "c1"
    assert got["c1"]["published_at"] == dt.datetime(2024, 1, 2, 10)
