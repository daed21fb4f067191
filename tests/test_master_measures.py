"""The master video table's measures, on rows worked out by hand."""

import datetime as dt

from reelstats.operators.master import master_video

NOW = dt.datetime(2026, 7, 1)
META = "video_id string, channel_id string, title string, published_at timestamp, category_id int, duration_iso8601 string"
EXPORT = (
    "channel_id string, video_id string, title string, published_at timestamp, category_id bigint, "
    "duration_seconds double, views bigint, likes bigint, comments bigint"
)

# Hours before NOW, ISO duration; seconds, views, likes, comments in the export; and the measures: mismatch,
# age in days, views a day, engagement, like and comment rate, minutes.
CASES = {
    "rounding ties go to the even digit": ((6, "PT27S"), (27.0, 64, 1, 2), (False, 0.2, 320.0, 0.04688, 0.01562, 0.03125, 0.45)),
    "no views": ((24, "PT1M"), (60.0, 0, 0, 0), (False, 1.0, 0.0, None, None, None, 1.0)),
    "published right now": ((0, "PT1M"), (61.0, 8, 1, None), (True, 0.0, None, None, 0.125, None, 1.02)),
    "published in the future": ((-24, "P0D"), (0.0, 10, None, 1), (False, -1.0, -10.0, None, None, 0.1, 0.0)),
    "nothing known": ((None, None), (None, None, None, None), (True, None, None, None, None, None, None)),
}


def test_measures_of_the_master_table(spark):
    meta, exports = [], []
    for name, ((hours, duration), (seconds, *counts), _) in CASES.items():
        published = None if hours is None else NOW - dt.timedelta(hours=hours)
        meta.append((name, "c", "kept title", published, 10, duration))
        exports.append(("other", name, "export title", NOW, 99, seconds, *counts))
    exports.append(exports[0])
    table = master_video(spark.createDataFrame(meta, META), spark.createDataFrame(exports, EXPORT), NOW)
    measures = (
        "duration_mismatch", "days_since_publish", "views_per_day", "engagement_rate", "like_rate", "comment_rate", "duration_minutes"
    )
    rows = table.collect()
    assert {r.video_id: tuple(r[m] for m in measures) for r in rows} == {name: want for name, (*_, want) in CASES.items()}
    assert len(rows) == len(CASES) + 1
    assert {(r.channel_id, r.title, r.category_id) for r in rows} == {("c", "kept title", 10)}
