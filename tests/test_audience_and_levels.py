"""Returning authors, communities, half-lives, level shifts and subtotals against plain-Python versions."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from reelstats.operators import audience, level_shifts, video_trends

DAY = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def talk(spark):
    """Comments by made-up authors on the videos of nine channels; two videos have no channel."""
    rng = random.Random(6)
    channel = {f"v{k}": f"ch{k // 3}" for k in range(27)} | {"lost": None}
    rows = []
    for _ in range(900):
        author = rng.choice([None, *(f"a{k}" for k in range(150))])
        home = int(author[1:]) % 3 * 9 if author else 0
        video = f"v{home + rng.randint(0, 8)}" if rng.random() < 0.97 else rng.choice(["lost", "unseen"])
        when = dt.datetime(2022 + rng.randint(0, 1), rng.choice([1, 2, 11, 12]), rng.randint(1, 28))
        rows.append((video, author, rng.choice([when] * 9 + [None])))
    comments = spark.createDataFrame(rows, "video_id string, author string, published_at timestamp")
    videos = spark.createDataFrame(list(channel.items()), "video_id string, channel_id string")
    return rows, channel, comments, videos


def test_returning_commenters(talk):
    rows, channel, comments, videos = talk
    active = defaultdict(set)
    for video, author, when in rows:
        if author and when and channel.get(video):
            active[channel[video], when.year * 12 + when.month - 1].add(author)
    want = {
        (c, f"{m // 12}-{m % 12 + 1:02d}", len(own), len(active.get((c, m - 1), ())), len(own & active.get((c, m - 1), set())))
        for (c, m), own in active.items()
    }
    assert {tuple(r) for r in audience.returning_commenters(comments, videos).collect()} == want


def test_audience_communities(talk):
    rows, channel, comments, videos = talk
    heard = defaultdict(set)
    for video, author, _ in rows:
        if author and channel.get(video):
            heard[channel[video]].add(author)
    for one_in in (50, 4):
        links = {(a, b) for a, b in itertools.permutations(heard, 2) if len(heard[a] & heard[b]) * one_in >= min(len(heard[a]), len(heard[b]))}
        group = {c: c for c in heard}
        for _ in heard:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        want = set()
        for c in heard:
            own = [x for x in heard if group[x] == group[c]]
            want.add((c, group[c], len(own), sum(a == c for a, _ in links), len(set().union(*(heard[x] for x in own)))))
        circles = audience.audience_circles(comments, videos)
        assert {tuple(r) for r in audience.audience_communities(circles, one_in).collect()} == want


def test_long_chains_become_one_group(spark):
    nodes = spark.createDataFrame([(f"n{k:03d}",) for k in range(60)], "node string")
    links = spark.createDataFrame([(f"n{k:03d}", f"n{k + 1:03d}") for k in range(49)], "a string, b string")
    got = {r.node: r.group_id for r in audience.joined_groups(nodes, links).collect()}
    assert got == {f"n{k:03d}": "n000" if k < 50 else f"n{k:03d}" for k in range(60)}


@pytest.fixture(scope="module")
def watched(spark):
    """Daily views of videos of two channels, some of them young, one never watched, one unknown."""
    rng = random.Random(7)
    rows = []
    for k in range(40):
        published = DAY + dt.timedelta(days=rng.randint(0, 500))
        for age in sorted(rng.sample(range(-1, 420), 60)):
            day = published + dt.timedelta(days=age)
            if day < DAY + dt.timedelta(days=600):
                rows.append((f"v{k}", day, None if k == 39 else f"c{k % 2}", None if k == 39 else age, 0 if k == 7 else rng.randint(0, 900) // (abs(age) + 1)))
    return rows, spark.createDataFrame(rows, "video_id string, date date, channel_id string, age_days int, views long")


def test_half_lives(watched):
    rows, daily = watched
    last = max(r[1] for r in rows)
    videos = defaultdict(list)
    for video, day, channel, age, views in rows:
        if channel and 0 <= age <= 364:
            videos[channel, video].append((age, views, day))
    halves = defaultdict(list)
    for (channel, _), days in videos.items():
        total, seen = sum(v for _, v, _ in days), 0
        for age, views, day in sorted(days):
            seen += views
            if total and 2 * seen >= total:
                halves[channel].append((age, day - dt.timedelta(days=age) + dt.timedelta(days=364) <= last))
                break
    want = set()
    for channel, own in halves.items():
        ahead, found = 1.0, None
        for t in sorted({age for age, done in own if done}):
            ahead *= 1 - sum(age == t and done for age, done in own) / sum(age >= t for age, _ in own)
            if found is None and ahead <= 0.5 + 1e-9:
                found = t
        want.add((channel, len(own), sum(done for _, done in own), found))
    assert {tuple(r) for r in video_trends.half_lives(daily).collect()} == want


def test_views_subtotals(spark, watched):
    rows, daily = watched
    category = {f"v{k}": k % 3 or None for k in range(35)}
    want = defaultdict(lambda: [0, set()])
    for video, day, channel, _, views in rows:
        keys = (channel, category.get(video), day.strftime("%Y-%m"))
        for by in itertools.product((True, False), repeat=3):
            cell = want[(*(k if b else None for k, b in zip(keys, by)), *by)]
            cell[0] += views
            cell[1].add(video)
    videos = spark.createDataFrame([(v, c, "x") for v, c in category.items()], "video_id string, category_id int, channel_id string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in video_trends.views_subtotals(daily, videos).collect()}
    assert got == {k: (n, len(v)) for k, (n, v) in want.items()}


def cost(x, cuts, price):
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(x, cuts)) + price * len(cuts)


def test_cuts_cost_least_of_all_ways(spark):
    rng = np.random.default_rng(9)
    for levels in ([5, 5], [5, 7], [5, 7, 6]):
        x = np.concatenate([rng.normal(m, 0.4, 7) for m in levels])
        price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(len(x))
        ways = [c for k in range(5) for c in itertools.combinations(range(4, len(x) - 3), k) if all(b - a >= 4 for a, b in zip(c, c[1:]))]
        assert tuple(level_shifts.best_cuts(x, shortest=4)) == min(ways, key=lambda c: cost(x, list(c), price))
    assert level_shifts.best_cuts(np.full(200, 3.0)) == []
    assert level_shifts.best_cuts(np.r_[np.zeros(27), np.ones(28)]) == []


def test_level_shifts_are_no_spikes(spark):
    rng = np.random.default_rng(1)
    views = np.r_[rng.integers(90, 110, 60), rng.integers(900, 1100, 50)]
    views[20] = 5000
    rows = [("a", DAY + dt.timedelta(days=k), int(v)) for k, v in enumerate(views)] + [("b", DAY, 5), ("a", DAY + dt.timedelta(days=300), None)]
    daily = spark.createDataFrame(rows, "channel_id string, date date, views long")
    (shift,) = level_shifts.level_shifts(daily).collect()
    assert (shift.channel_id, shift.date) == ("a", DAY + dt.timedelta(days=60))
    assert (shift.views_before, shift.views_after) == pytest.approx((views[:60].mean(), views[60:].mean()))
