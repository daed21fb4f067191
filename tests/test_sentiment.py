"""Lexicon sentiment scoring against a plain-Python scorer of the same rules."""

import math
import re
import string
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.operators.sentiment import score_sentiment, video_sentiment

# A small lexicon made up for the tests.
LEXICON = [
    ("good", 1.9, "word"),
    ("great", 3.1, "word"),
    ("nice", 1.8, "word"),
    ("bad", -2.5, "word"),
    ("sad", -2.1, "word"),
    ("thank", 1.5, "word"),
    ("lovely", 2.8, "word"),
    ("wonderful", 2.7, "word"),
    ("very", 0.293, "booster"),
    ("kinda", -0.293, "booster"),
    ("not", -0.74, "negation"),
    ("don't", -0.74, "negation"),
    ("❤", 3.0, "emoji"),
    ("😢", -2.0, "emoji"),
    ("👍", 1.6, "emoji"),
    ("😭", -0.9, "emoji"),
]


def reference_score(text):
    if text is None:
        return 0.0
    words = {t: Decimal(str(v)) for t, v, k in LEXICON if k == "word"}
    mods = {t: (k, Decimal(str(v))) for t, v, k in LEXICON if k in ("booster", "negation")}
    emoji = {t: Decimal(str(v)) for t, v, k in LEXICON if k == "emoji"}
    toks = [p.strip(string.punctuation) for p in text.lower().split()]
    s = Decimal(0)
    for i, tok in enumerate(toks):
        if tok not in words:
            continue
        v = words[tok]
        sign = (v > 0) - (v < 0)
        boost, neg = Decimal(0), Decimal(1)
        for k, decay in ((1, "1"), (2, "0.95"), (3, "0.9")):
            if i - k >= 0 and toks[i - k] in mods:
                kind, val = mods[toks[i - k]]
                if kind == "booster":
                    boost += val * Decimal(decay)
                else:
                    neg *= val
        s += (v + sign * boost) * neg
    for ch in text:
        if ch in emoji:
            s += emoji[ch]
    if s == 0:
        return 0.0
    s += ((s > 0) - (s < 0)) * min(text.count("!"), 4) * Decimal("0.292")
    x = float(s)
    c = x / math.sqrt(x * x + 15)
    return float(Decimal(repr(c * 10000)).quantize(Decimal(1), ROUND_HALF_EVEN)) / 10000


def score(spark, texts):
    comments = spark.createDataFrame(
        [(f"c{i}", "v1", False, t) for i, t in enumerate(texts)],
        "comment_id string, video_id string, is_reply boolean, text string",
    )
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    rows = score_sentiment(comments, lexicon).collect()
    by_id = {r["comment_id"]: r for r in rows}
    return [by_id[f"c{i}"] for i in range(len(texts))]


CASES = [
    None,
    "",
    "   \t ",
    "Thank you",
    "Nice....",
    "Very nice video",
    "very kinda nice",
    "not good",
    "not very good at all",
    "don't don't bad",
    "Lovely video!!",
    "LOVELY!!!!!!!",
    "❤❤❤❤",
    "Thank you ❤️",
    "so sad😢",
    "good 😢",
    "great great bad bad sad",
    "nice 👍 nice",
    "nice sad 👍😢!!!",
    "words without any lexicon terms",
    "&quot;good&quot; &#39;bad&#39;",
]


def test_scores_match_reference_rules(spark):
    rows = score(spark, CASES)
    for text, row in zip(CASES, rows):
        assert row["compound"] == pytest.approx(reference_score(text), abs=1e-12), text


def test_known_scores_and_labels(spark):
    rows = score(spark, [None, "   ", "Thank you", "Nice....", "❤❤❤❤", "Thank you ❤️"])
    assert [r["compound"] for r in rows[:2]] == [0.0, 0.0]
    assert [r["label"] for r in rows[:2]] == ["neutral", "neutral"]
    assert rows[2]["compound"] == 0.3612
    assert rows[3]["compound"] == 0.4215
    assert rows[4]["compound"] == pytest.approx(12 / math.sqrt(144 + 15), abs=5e-5)
    # U+FE0F after the heart changes nothing
    assert rows[5]["compound"] == reference_score("Thank you ❤")


def test_cancelling_valences_score_zero_without_exclamation_bonus(spark):
    # 2.7 - 3 x 0.9 is exactly zero, but a float sum leaves about 2e-16,
    # which would wrongly earn the exclamation bonus.
    row = score(spark, ["wonderful for!!!!😭😭😭"])[0]
    assert row["compound"] == 0.0
    assert row["label"] == "neutral"


def test_label_thresholds(spark):
    from pyspark.sql import functions as F

    from reelstats.operators.sentiment import label_sentiment

    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,), (-0.0499,)], "c double")
    got = [r[0] for r in df.select(label_sentiment(F.col("c"))).collect()]
    assert got == ["positive", "neutral", "negative", "neutral"]


def test_video_rollup_counts_replies_and_percents(spark):
    scored = spark.createDataFrame(
        [("v1", 0.5, "positive"), ("v1", -0.5, "negative"), ("v1", 0.0, "neutral"), ("v2", 0.2, "positive")],
        "video_id string, compound double, label string",
    )
    got = {r["video_id"]: r for r in video_sentiment(scored).collect()}
    assert got["v1"]["n_comments_scored"] == 3
    assert got["v1"]["avg_compound"] == pytest.approx(0.0)
    assert got["v1"]["pct_positive"] == pytest.approx(100 / 3)
    assert got["v2"]["pct_negative"] == 0.0


WORDS = [t for t, _, k in LEXICON if k != "emoji"] + ["video", "the", "!!", "..."]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(WORDS + ["❤", "😢👍", "Good!", "NOT"]), max_size=12))
def test_random_texts_match_reference(spark, parts):
    text = " ".join(parts)
    row = score(spark, [text])[0]
    assert row["compound"] == pytest.approx(reference_score(text), abs=1e-12)
    assert re.fullmatch(r"positive|negative|neutral", row["label"])
