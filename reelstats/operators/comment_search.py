"""A saved word index of comments, and ranked answers from it.

The index is a table with a row per word and comment.  Each of its files covers some
of the comments and is sorted by word, so a search reads only the pages that can hold
its words, and building it never sends words from task to task.  Rows name a comment
by a number, which takes less room than its id.  Beside the index lie the comments
themselves and the totals that ranking needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import rnd
from reelstats.session import written

#: A word in a comment: letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How soon repeated words stop to count, and how much length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text) -> F.Column:
    """The words of a text column in lower case, in order and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def counted_words(comments: DataFrame) -> DataFrame:
    """A row per comment (``number``, ``text``) and distinct word: how often it occurs (``times``) among ``length`` words.

    A comment's words are sorted and its runs of equal words measured where the comment lies.
    """
    split = comments.select("number", F.sort_array(words_of("text")).alias("words")).where(F.size("words") > 0)
    is_start = lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))
    runs = split.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("words") - 1), is_start))
    run = lambda start, k: F.struct(
        F.get("words", start).alias("word"), (F.coalesce(F.get("starts", k + 1), F.size("words")) - start).alias("times")
    )
    return runs.select("number", F.size("words").alias("length"), F.inline(F.transform("starts", run)))


class CommentIndex:
    """An index under ``path``; ``build`` writes it, any session that sees the folder can search it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def build(cls, comments: DataFrame, path: str) -> CommentIndex:
        """Index the comments that have a word (``comment_id``, ``video_id``, ``text``) in a new folder."""
        index = cls(comments.sparkSession, path)
        numbered = comments.select(F.monotonically_increasing_id().alias("number"), "comment_id", "video_id", "text")
        texts = written(numbered, f"{index.path}/comments")
        written(counted_words(texts).sortWithinPartitions("word", "number"), f"{index.path}/postings")
        lengths = texts.select(F.size(words_of("text")).alias("length")).where("length > 0")
        written(lengths.agg(F.count("*").alias("comments"), F.avg("length").alias("mean_length")), f"{index.path}/totals")
        return index

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def search(self, query: str, k: int = 20) -> DataFrame:
        """The ``k`` comments that best match the words of ``query``, best first (BM25; ties: smaller id).

        Case, order and repetition of the query's words don't matter.  A comment
        with none of them is never returned.
        """
        asked = self.spark.range(1).select(F.array_distinct(words_of(F.lit(query))).alias("words")).first().words
        totals = self._table("totals").first()
        hits = self._table("postings").where(F.col("word").isin(asked))
        holders = {r.word: r["count"] for r in hits.groupBy("word").count().collect()}
        rarity = F.lit(0.0)
        for word, n in holders.items():
            rarity = F.when(F.col("word") == word, F.log1p(F.lit((totals.comments - n + 0.5) / (n + 0.5)))).otherwise(rarity)
        length = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(totals.mean_length)
        gain = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
        # One column per word, so that the sum always runs in the same order.
        parts = [F.coalesce(F.max(F.when(F.col("word") == w, gain)), F.lit(0.0)) for w in sorted(holders)]
        score = rnd(reduce(lambda a, b: a + b, parts, F.lit(0.0)), 6)
        scores = hits.groupBy("number").agg(score.alias("score"))
        # Comments that tie with the last place are compared by id.
        least = scores.orderBy(F.desc("score")).limit(k).agg(F.min("score")).first()[0]
        comments = self._table("comments")
        tied = comments.select("number", "comment_id").join(scores.where(F.col("score") >= F.lit(least)), "number")
        best = tied.orderBy(F.desc("score"), "comment_id").limit(k)
        ranked = best.select("number", "score", F.row_number().over(Window.orderBy(F.desc("score"), "comment_id")).alias("rank"))
        return comments.join(F.broadcast(ranked), "number").select("rank", "comment_id", "video_id", "score", "text")
