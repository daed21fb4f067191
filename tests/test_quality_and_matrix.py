"""Data-quality counts and the traffic-source matrix against plain-Python versions."""

import os
from collections import defaultdict

import pytest

from reelstats.operators.audience import TRAFFIC_SOURCES
from reelstats.plans import audience, quality
from reelstats.plans.data import ChannelData

FOLDERS = ["sf0.01", "odd"]
NON_NEGATIVE = {
    "video_exports": ["views", "likes", "comments"],
    "daily_exports": [
        "views", "estimatedMinutesWatched", "averageViewDuration", "subscribersGained", "subscribersLost",
    ],
    "country_exports": ["views"],
    "source_exports": ["views"],
}


def quality_by_hand(tables):
    out = {}
    for table, cols in NON_NEGATIVE.items():
        rows = tables[table]
        for c in {r["channel_id"] for r in rows}:
            mine = [r for r in rows if r["channel_id"] == c]
            for col in cols:
                out[(c, table, col, "non_negative")] = sum(
                    1 for r in mine if r[col] is None or r[col] < 0
                )
    seen = defaultdict(int)
    for r in tables["video_exports"]:
        vid = r["video_id"]
        key = None if vid is None else str(vid).strip()
        seen[(r["channel_id"], key)] += 1
    for c in {r["channel_id"] for r in tables["video_exports"]}:
        out[(c, "video_exports", "video_id", "unique")] = sum(
            1 for (ch, _), n in seen.items() if ch == c and n > 1
        )
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_counts_match_plain_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    d = ChannelData(spark, root)
    tables = {t: [r.asDict() for r in d.table(t).collect()] for t in NON_NEGATIVE}
    got = {
        (r["channel_id"], r["table_name"], r["column_name"], r["check"]): r["violations"]
        for r in quality.data_quality_counts(spark, root).collect()
    }
    assert got == quality_by_hand(tables)


@pytest.mark.parametrize("folder", FOLDERS)
def test_view_sources_matrix_sums_every_row(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = ChannelData(spark, root).table("source_exports").collect()
    want = defaultdict(lambda: defaultdict(int))
    for r in rows:
        want[r["channel_id"]]  # every channel gets a row, even with no usable views
        src, views = r["insightTrafficSourceType"], r["views"]
        if src is None or views is None:
            continue
        want[r["channel_id"]][src if src in TRAFFIC_SOURCES else "OTHER"] += views
    got = {r["channel_id"]: r.asDict() for r in audience.channel_view_sources_matrix(spark, root).collect()}
    assert set(got) == set(want)
    for c, sums in want.items():
        for s in [*TRAFFIC_SOURCES, "OTHER"]:
            assert got[c][s] == sums.get(s, 0), (c, s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_profiles_match_plain_python(spark, data_root, folder):
    from reelstats.functions.text import NULL_TOKENS
    from reelstats.operators.quality import NULL_TOKEN_EXEMPT

    root = os.path.join(data_root, folder)
    d = ChannelData(spark, root)
    got = {r["table_name"]: r.asDict() for r in quality.explore_exports_profile(spark, root).collect()}
    assert set(got) == set(NON_NEGATIVE)
    for t in NON_NEGATIVE:
        df = d.table(t)
        text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        rows = df.collect()

        def cell(name, v):
            if name in text_cols and name not in NULL_TOKEN_EXEMPT and v in NULL_TOKENS:
                return None
            return v

        distinct = {repr(tuple(cell(c, r[c]) for c in df.columns)) for r in rows}
        names = ",".join(c.strip().lower().replace(" ", "_") for c in df.columns)
        assert got[t] == {
            "table_name": t,
            "n_columns": len(df.columns),
            "rows_raw": len(rows),
            "rows_distinct": len(distinct),
            "column_names": names,
        }
