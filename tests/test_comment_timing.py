"""Comments by title version, bursts and ranked search on hand-built rows (texts and names are made up)."""

import datetime as dt
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from reelstats.operators.comment_search import CommentIndex
from reelstats.operators.comment_timing import comment_bursts, comments_by_version
from reelstats.plans import comments as plans, incremental
from reelstats.plans.data import ChannelData
from reelstats.session import scratch_path

START = dt.datetime(2024, 1, 1)


def at(minutes, seconds=0):
    return START + dt.timedelta(minutes=minutes, seconds=seconds)


def test_comments_belong_to_the_newest_title_before_them(spark):
    versions = spark.createDataFrame(
        [("a", 1, "old", at(0)), ("a", 2, None, at(60)), ("a", 3, "old", at(120)), ("b", 1, "x", at(0))],
        "video_id string, version int, title string, valid_from timestamp",
    )
    scored = spark.createDataFrame(
        [("a", at(-5), 1.0), ("a", at(59), 0.5), ("a", at(60), -1.0), ("a", at(999), 0.25), ("a", at(999), 0.75), ("a", None, 1.0), ("c", at(1), 1.0)],
        "video_id string, published_at timestamp, compound double",
    )
    got = {(r.video_id, r.version): (r.title, r.n_comments, r.avg_compound) for r in comments_by_version(versions, scored).collect()}
    assert got == {("a", 1): ("old", 2, 0.75), ("a", 2): (None, 1, -1.0), ("a", 3): ("old", 2, 0.5), ("b", 1): ("x", 0, None)}


def plain_bursts(rows):
    by_video = defaultdict(list)
    for video, author, time in rows:
        if time is not None:
            by_video[video].append((time, author))
    found = set()
    for video, posted in by_video.items():
        posted.sort(key=lambda p: p[0])
        run = []
        for p in [*posted, None]:
            if run and (p is None or p[0] - run[-1][0] >= dt.timedelta(minutes=30)):
                if len(run) >= 5:
                    found.add((video, run[0][0], run[-1][0], len(run), len({a for _, a in run} - {None})))
                run = []
            run.append(p)
    return found


def test_bursts_like_a_walk_through_all_comments(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice(["x", "X", "y", None]), at(rng.randint(0, 9000))) for _ in range(700)]
    rows += [("c", "x", at(30 * k)) for k in range(6)] + [("d", None, at(29 * k, 59)) for k in range(6)] + [("d", "x", None)]
    comments = spark.createDataFrame(rows, "video_id string, author string, published_at timestamp")
    got = {tuple(r) for r in comment_bursts(comments).collect()}
    assert got == plain_bursts(rows)
    assert {v for v, *_ in got} >= {"a", "d"} and "c" not in {v for v, *_ in got}


def test_streamed_bursts_do_not_depend_on_batches(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    pages = spark.read.parquet(f"{root}/thread_pages.parquet")
    pages.repartition(4).write.parquet(str(tmp_path / "thread_pages.parquet"))
    want = plain_bursts([(r.video_id, r.author, r.published_at) for r in ChannelData(spark, root).comment_facts.collect()])
    for landed, files in ((root, None), (f"{tmp_path}/thread_pages.parquet/..", 1)):
        assert {tuple(r) for r in incremental.comment_bursts(spark, landed, files).collect()} == want


def plain_words(text):
    words, word = [], ""
    for c in (text or "").lower() + " ":
        if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            word += c
        elif word:
            words.append(word)
            word = ""
    return words


def plain_search(texts, query):
    docs = {i: Counter(plain_words(t)) for i, t in texts.items() if plain_words(t)}
    mean = sum(sum(c.values()) for c in docs.values()) / len(docs)
    scores = {}
    for i, c in docs.items():
        for w in set(plain_words(query)) & set(c):
            n = sum(w in d for d in docs.values())
            idf = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
            length = sum(c.values())
            scores[i] = scores.get(i, 0) + idf * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * length / mean))
    return sorted((-round(s, 6), i) for i, s in scores.items())[:20]


@pytest.mark.parametrize("query", ["light CAMERA  light", "été नमस्ते 42", "unheard", "..."])
def test_search_ranks_like_scores_of_all_comments(spark, query):
    rng = random.Random(5)
    words = ["light", "Camera", "sound", "été", "नमस्ते", "42", "so", "it's", "🎥"]
    texts = {f"c{k}": " ".join(rng.choice(words) for _ in range(rng.randint(1, 12))) for k in range(60)} | {"n": None, "e": "", "p": "!?"}
    comments = spark.createDataFrame([(i, "v", t) for i, t in texts.items()], "comment_id string, video_id string, text string")
    index = CommentIndex.build(comments, scratch_path(spark, "index"))
    got = sorted(CommentIndex(spark, index.path).search(query).collect())
    want = plain_search(texts, query)
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [(r.comment_id, r.text) for r in got] == [(i, texts[i]) for _, i in want]
    assert [r.score for r in got] == pytest.approx([-s for s, _ in want], abs=2e-6)


def test_words_are_indexed_where_their_comments_lie(spark):
    comments = spark.range(0, 400, 1, 4).selectExpr("string(id) AS comment_id", "'v' AS video_id", "concat('b a B ', id % 9, ' a b') AS text")
    index = CommentIndex.build(comments, scratch_path(spark, "index"))
    rows = spark.read.parquet(f"{index.path}/postings").selectExpr("*", "input_file_name() AS file").collect()
    files = defaultdict(set)
    for r in rows:
        files[r.number].add(r.file)
    assert len(files) == 400 and all(len(f) == 1 for f in files.values())
    assert {(r.word, r.times, r.length) for r in rows} == {("a", 2, 6), ("b", 3, 6)} | {(str(d), 1, 6) for d in range(9)}
    assert [r.comment_id for r in sorted(index.search("a").collect())] == sorted(map(str, range(400)))[:20]


def test_title_versions_cover_all_comments(spark, data_root):
    root = f"{data_root}/odd"
    rows = plans.comments_by_title_version(spark, root).collect()
    d = ChannelData(spark, root)
    listed = {r.video_id for r in d.video_details.collect()}
    posted = Counter(r.video_id for r in d.all_comment_facts.collect() if r.published_at and r.video_id in listed)
    counted = Counter()
    for r in rows:
        counted[r.video_id] += r.n_comments
    assert +counted == posted and set(counted) == listed
