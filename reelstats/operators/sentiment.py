"""Lexicon-based comment sentiment (VADER-style), computed as a Spark job.

Scoring rules, per comment:

* the text is lower-cased and split on white space; each piece, stripped
  of outer ASCII punctuation, is looked up among ``word``, ``booster`` and
  ``negation`` terms;
* a word's valence ``v`` moves by a booster's valence in ``v``'s direction
  when the booster is one (x1), two (x0.95) or three (x0.9) tokens before
  it; each negation up to three tokens before multiplies it by the
  negation's factor;
* every occurrence of an ``emoji`` term anywhere in the text adds its
  valence (no spaces needed; U+FE0F adds nothing);
* the sum ``s`` gains 0.292 per ``!`` (at most four) in its own direction
  when non-zero, and ``compound = s / sqrt(s^2 + 15)`` to 4 dp;
* null, blank or unmatched text scores 0.0.

Physical shape: tokens carry their three predecessors by array index, so a
single ``explode`` feeds broadcast lookups of the (small, fixed) lexicon
with no window and no self join.  Word and emoji contributions are summed
per comment id (pre-aggregated map-side) and joined back to the comments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import rnd
from reelstats.functions.text import SYMBOL_CLASS, WS_CLASS

BOOSTER_DECAY = ("1", "0.95", "0.9")
EXCLAMATION_STEP = "0.292"
EXCLAMATION_CAP = 4
NORMALIZER = 15.0
POSITIVE_AT = 0.05

_PUNCT_EDGES = r"^\p{Punct}+|\p{Punct}+$"

# Valences carry at most three decimals; scores are summed as exact
# decimals so that contributions which cancel give exactly zero (and no
# exclamation bonus), whatever order the sum runs in.
VALENCE_TYPE = "decimal(9,3)"


def _dec(x: str) -> F.Column:
    return F.lit(Decimal(x))


def _sign(c: F.Column) -> F.Column:
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1)).otherwise(F.lit(0))


def _lexicon_parts(lexicon: DataFrame):
    lex = lexicon.select("token", F.col("valence").cast(VALENCE_TYPE).alias("valence"), "kind")
    words = lex.where(F.col("kind") == "word").select(
        F.col("token").alias("tok"), F.col("valence").alias("v")
    )
    emoji = lex.where(F.col("kind") == "emoji").select(
        F.col("token").alias("sym"), F.col("valence").alias("v")
    )
    modifiers = lex.where(F.col("kind").isin("booster", "negation"))
    return words, emoji, modifiers


def word_contributions(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(comment_id, x): the adjusted valence of every lexicon word occurrence."""
    words, _, modifiers = _lexicon_parts(lexicon)
    pieces = comments.select(
        "comment_id",
        F.transform(
            F.filter(F.split(F.lower("text"), rf"{WS_CLASS}+"), lambda p: p != ""),
            lambda p: F.regexp_replace(p, _PUNCT_EDGES, ""),
        ).alias("toks"),
    )
    toks = F.col("toks")
    with_context = pieces.select(
        "comment_id",
        F.explode(
            F.transform(
                toks,
                lambda t, i: F.struct(
                    t.alias("tok"),
                    F.get(toks, i - 1).alias("p1"),
                    F.get(toks, i - 2).alias("p2"),
                    F.get(toks, i - 3).alias("p3"),
                ),
            )
        ).alias("t"),
    ).select("comment_id", "t.*")
    hits = with_context.join(words, "tok", "inner")
    for k in (1, 2, 3):
        m = modifiers.select(
            F.col("token").alias(f"p{k}"),
            F.col("kind").alias(f"kind{k}"),
            F.col("valence").alias(f"val{k}"),
        )
        hits = hits.join(m, f"p{k}", "left")
    boost = None
    negate = None
    for k, decay in zip((1, 2, 3), BOOSTER_DECAY):
        kind, val = F.col(f"kind{k}"), F.col(f"val{k}")
        b = F.when(kind == "booster", val * _dec(decay)).otherwise(_dec("0"))
        n = F.when(kind == "negation", val).otherwise(_dec("1"))
        boost = b if boost is None else boost + b
        negate = n if negate is None else negate * n
    adjusted = (F.col("v") + _sign(F.col("v")) * boost) * negate
    return hits.select("comment_id", adjusted.alias("x"))


def emoji_contributions(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(comment_id, x): the valence of every emoji occurrence in the text."""
    _, emoji, _ = _lexicon_parts(lexicon)
    symbols = comments.select(
        "comment_id",
        F.explode(F.regexp_extract_all("text", F.lit(SYMBOL_CLASS), 0)).alias("sym"),
    )
    return symbols.join(emoji, "sym", "inner").select("comment_id", F.col("v").alias("x"))


def compound_score(s, n_exclaim):
    """Normalise a valence sum (with its exclamation bonus) into [-1, 1], 4 dp.

    The bonus is added exactly; only the final normalisation is in floating
    point.
    """
    bonus = _sign(s) * F.least(n_exclaim, F.lit(EXCLAMATION_CAP)) * _dec(EXCLAMATION_STEP)
    boosted = (s + bonus).cast("double")
    return rnd(boosted / F.sqrt(boosted * boosted + F.lit(NORMALIZER)), 4)


def label_sentiment(compound, threshold: float = POSITIVE_AT):
    """positive at >= threshold, negative at <= -threshold, neutral otherwise."""
    return (
        F.when(compound >= F.lit(threshold), F.lit("positive"))
        .when(compound <= F.lit(-threshold), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def score_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every comment with its ``compound`` score and ``label``, other columns kept.

    Input needs ``comment_id`` and ``text``.  Contributions are summed per
    comment id in a numeric hash aggregate and joined back on the comment
    id; the flat comments table is already partitioned by that id, so the
    join adds no shuffle of the comments themselves.
    """
    contributions = word_contributions(comments, lexicon).unionByName(
        emoji_contributions(comments, lexicon)
    )
    sums = contributions.groupBy("comment_id").agg(F.sum("x").alias("_s"))
    n_exclaim = F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit("")))
    s = F.coalesce(F.col("_s"), _dec("0"))
    compound = F.when(s != 0, compound_score(s, F.coalesce(n_exclaim, F.lit(0)))).otherwise(
        F.lit(0.0)
    )
    return (
        comments.join(sums, "comment_id", "left")
        .withColumn("compound", compound)
        .withColumn("label", label_sentiment(F.col("compound")))
        .drop("_s")
    )


def video_sentiment(scored: DataFrame, by: str = "video_id") -> DataFrame:
    """Per video: comments scored, mean compound and percent positive / negative (unrounded)."""
    return scored.groupBy(by).agg(
        F.count("*").alias("n_comments_scored"),
        F.avg("compound").alias("avg_compound"),
        (F.avg((F.col("label") == "positive").cast("double")) * F.lit(100.0)).alias("pct_positive"),
        (F.avg((F.col("label") == "negative").cast("double")) * F.lit(100.0)).alias("pct_negative"),
    )
