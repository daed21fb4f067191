"""Estimating and exploring queries against plain-Python versions over whole tables.

Approximate results are held to their stated error bounds against exact
counts and ranks; the exploring series is compared row for row.
"""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest

from reelstats.plans import comments, trends, videos
from reelstats.plans.data import ChannelData

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_commenter_estimates_within_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    authors = defaultdict(set)
    seen = set()
    for r in ChannelData(spark, root).comments.select("video_id", "author").collect():
        seen.add(r["video_id"])
        if r["author"] is not None:
            authors[r["video_id"]].add(r["author"])
    got = {r["video_id"]: r["est_authors"] for r in comments.approx_distinct_commenters(spark, root).collect()}
    assert set(got) == seen
    for v in seen:
        exact = len(authors[v])
        if exact < 20:
            assert abs(got[v] - exact) <= 1, (v, got[v], exact)
        else:
            assert abs(got[v] - exact) <= 0.05 * exact, (v, got[v], exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_engagement_quartiles_within_rank_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    values = defaultdict(list)
    for r in videos.video_report(spark, root).select("channel_id", "engagement_rate_pct").collect():
        if r["engagement_rate_pct"] is not None:
            values[r["channel_id"]].append(r["engagement_rate_pct"])
    got = {r["channel_id"]: r for r in videos.approx_engagement_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c]["n_videos"] == n
        slack = max(1, 0.01 * n)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = math.ceil(q * n)
            # ranks (1-based) at which the returned value sits in the sorted list
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[c][name]]
            assert ranks, (c, name, got[c][name])
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (c, name)


DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def valid_day(text):
    if text is None or not DAY.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_explore_daily_trend_matches_plain_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    raw = ChannelData(spark, root).table("daily_exports")
    cols = ["channel_id", "day", "views", "subscribersGained", "subscribersLost", "exported_at"]
    rows = {tuple(r[c] for c in raw.columns) for r in raw.collect()}
    kept = defaultdict(list)
    for r in rows:
        d = dict(zip(raw.columns, r))
        day = valid_day(d["day"])
        if day is None:
            continue
        kept[d["channel_id"]].append((day, d["exported_at"], d["views"], d))

    def order(t):
        # day, then exported_at, then views, nulls first
        return (t[0], t[1] is not None, t[1] or dt.datetime.min, t[2] is not None, t[2] or 0)

    want = set()
    for c, ts in kept.items():
        ts.sort(key=order)
        for i, (day, exported_at, views, d) in enumerate(ts, start=1):
            want.add((c, i, day, views, d["subscribersGained"], d["subscribersLost"], exported_at))
    got_df = trends.explore_daily_trend(spark, root)
    assert got_df.columns == ["channel_id", "position"] + cols[1:]
    got = {tuple(r) for r in got_df.collect()}
    # every row kept once; positions run 1..n per channel in the stated order
    # (rows that tie on every ordering column may swap positions)
    strip = lambda s: sorted(repr((t[0], t[2], t[3], t[4], t[5], t[6])) for t in s)
    assert strip(got) == strip(want)
    by_channel = defaultdict(list)
    for t in got:
        by_channel[t[0]].append(t)
    for c, ts in by_channel.items():
        ts.sort(key=lambda t: t[1])
        assert [t[1] for t in ts] == list(range(1, len(ts) + 1))
        keys = [order((t[2], t[6], t[3])) for t in ts]
        assert keys == sorted(keys), c
