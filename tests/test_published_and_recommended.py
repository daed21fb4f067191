"""Published editions, tag combinations, recommended channels and comments without topics."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from reelstats.operators import audience, tag_sets
from reelstats.plans import quality
from reelstats.session import scratch_path
from reelstats.sources import publish, published


def test_readers_see_the_newest_complete_edition(spark, monkeypatch):
    path = scratch_path(spark, "editions")
    with pytest.raises(LookupError):
        published(spark, path, "t")
    for n in (3, 5):
        publish({"t": spark.range(n), "u": spark.range(1)}, path)
        assert published(spark, path, "t").count() == n
    # The second table of this run fails, so nobody gets to see the first one.
    broken = spark.range(1).selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up for the test"):
        publish({"t": spark.range(9), "u": broken}, path)
    assert published(spark, path, "t").count() == 5


def test_a_second_run_replaces_the_clean_tables(spark, data_root):
    path = scratch_path(spark, "clean")
    reports = [sorted(map(tuple, quality.publish_clean_tables(spark, f"{data_root}/odd", path).collect())) for _ in range(2)]
    assert reports[0] == reports[1]
    for name, _, rows in reports[1]:
        assert published(spark, path, name).count() == rows


def test_tag_combinations_like_all_subsets(spark):
    rng = random.Random(2)
    tags = [" Ab", "ab\t", "cd", "Éf", "ef", "gh", "", None, "ij", "kl"]
    rows = [(f"v{k}", rng.sample(tags, rng.randint(0, 8)), rng.choice([None, 0, 5, 90])) for k in range(60)] + [("n", None, 7)]
    sets = {v: sorted({t.strip().lower() for t in own or [] if t and t.strip()}) for v, own, _ in rows}
    views = {v: n for v, _, n in rows}
    mean = lambda vs: (lambda known: sum(known) / len(known) if known else None)([views[v] for v in vs if views[v] is not None])
    overall = mean([v for v in sets if sets[v]])
    for one_in in (200, 4):
        counts = Counter(c for own in sets.values() for k in range(2, len(own) + 1) for c in itertools.combinations(own, k))
        needed = max(3, sum(map(bool, sets.values())) / one_in)
        want = {}
        for c, n in counts.items():
            if n >= needed:
                average = mean([v for v, own in sets.items() if set(c) <= set(own)])
                want[c] = (n, average, None if average is None else average / overall)
        made = tag_sets.tag_combinations(spark.createDataFrame(rows, "video_id string, tags array<string>, view_count long"), one_in=one_in)
        got = {tuple(r.tags): (r.n_videos, r.avg_views, r.views_index) for r in made.collect()}
        assert got.keys() == want.keys() and len(got) > 3
        assert all(got[c] == pytest.approx(want[c]) for c in want)


def test_recommended_channels_are_new_and_alike(spark):
    # Made-up authors: two circles of four channels, and a popular channel apart from both.
    rows = [(f"a{k}", f"{'xy'[k % 2]}{c}") for k in range(40) for c in range(4) if (k // 2 + c) % 4]
    rows += [("new", "x0"), ("new", "x0"), (None, "x1"), ("all", "big")] + [("all", f"{s}{c}") for s in "xy" for c in range(4)]
    rows += [(f"b{k}", "big") for k in range(90)]
    comments = spark.createDataFrame([(a, v) for a, v in rows], "author string, video_id string")
    videos = spark.createDataFrame([(v, v) for v in {v for _, v in rows}], "video_id string, channel_id string")
    got = {}
    for r in sorted(audience.likely_channels(comments, videos).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.author, []).append((r.channel_id, r.score))
    known = {a: {v for b, v in rows if b == a} for a, _ in rows if a}
    assert {c for c, _ in got["new"]} == {"x1", "x2", "x3"}
    assert "all" not in got and set(got) == set(known) - {"all"}
    for author, found in got.items():
        assert len(found) == 3 and not known[author] & {c for c, _ in found}
        assert sorted((s for _, s in found), reverse=True) == [s for _, s in found]


def test_only_the_nearest_channels_of_a_well_known_one_are_summed(spark):
    # Channel 0 is similar to all others; most of its similarities are small, and some are equal.
    rng = random.Random(3)
    alike = {(0, b): round(0.5 / b**0.5, 2) for b in range(1, 600)}
    alike |= {(a, b): rng.choice([0.05, 0.1, 0.4]) for a in range(1, 600) for b in rng.sample(range(a, 600), min(4, 600 - a)) if a < b}
    alike |= {(b, a): s for (a, b), s in alike.items()}
    circles = {n: {0, *rng.sample(range(1, 600), n % 4)} for n in range(200)} | {200: {7}, 201: set(range(0, 600, 9)), 202: set(range(600))}
    members = spark.createDataFrame([(n, len(c), a) for n, c in circles.items() for a in c], "circle long, size int, a long")
    similar = spark.createDataFrame([(a, b, s) for (a, b), s in alike.items()], "a long, b long, alike double")
    got = {n: {} for n in circles}
    for r in audience.nearest_channels(members, similar, 3).collect():
        got[r.circle][r.b] = r.score
    for n, own in circles.items():
        sums = {b: sum(alike.get((a, b), 0) for a in own) for b in set(range(600)) - own}
        best = lambda found: sorted((-round(s, 9), b) for b, s in found.items() if s)[:3]
        assert best(got[n]) == best(sums)
        assert got[n] == pytest.approx({b: sums[b] for b in got[n]})
    assert sum(len(got[n]) for n in range(200)) < 200 * 600 / 5
