"""Toxicity as a severity grade: cumulative-link regression on the words of a text.

Grades run from 0 (harmless) to 3.  One weight per word pushes a text up the
scale, and ordered thresholds cut the scale into grades, so all grades share what
is learned about a word: P(grade > k) = 1 / (1 + exp(threshold_k - weights * words)).
The result is the expected grade.

Features are the words of a text and the beginnings of longer words, which stand
for all forms and compounds of a stem.  Only those that set toxic and harmless
texts apart in the labelled sample get a weight, rare ones too; Spark counts them, so
that only they reach the fit.  Labels say toxic or not; a toxic
text's grade follows from how many different toxic features it has, in thirds of
the toxic texts of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.labelled import labelled_sample
from reelstats.llm.tables import documents, saved, texts_of
from reelstats.llm.words import MARKS, buffer_of, hashes, slices, spans

#: Labelled documents learned from at most.
MOST = 6000
GRADES = 4
#: Standard errors by which a feature must be more frequent in toxic texts, and the number of toxic texts it must be in.
APART, LEAST = 6.0, 5
#: Bytes of a word's beginning that count as a feature of their own.
BEGINNINGS = (5, 6, 7, 8)
STEPS, RATE, SHRINK = 800, 0.05, 1e-5


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and beginnings of words, without case and marks, and the text of each."""
    raw, at = buffer_of(texts)
    starts, ends, first = spans(raw, at, MARKS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    found, owners = [hashes(raw, starts, ends, fold=True)], [owner]
    for size in BEGINNINGS:
        long = ends - starts > size
        begun = hashes(raw, starts[long], starts[long] + size, fold=True)
        found.append(begun ^ np.uint64(size))
        owners.append(owner[long])
    return np.concatenate(found), np.concatenate(owners)


class Scale(NamedTuple):
    """Words (sorted hashes) with their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """For each of ``n`` texts, the chances that its grade is above 0, 1 and 2."""
        pushes = np.zeros(n)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, features), len(self.words) - 1)
            hit = self.words[at] == features
            text, word = np.divmod(np.unique(owner[hit] * len(self.words) + at[hit]), len(self.words))
            pushes = np.bincount(text, self.weights[word], n)
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - pushes[:, None], -50, 50)))


def telling_features(sets: DataFrame) -> DataFrame:
    """Of the features in ``sets`` (``toxic``, ``words``), those that set toxic texts apart, as ``word``."""
    n = sets.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("harmless")).first()
    toxic, harmless = max(1, n.toxic), max(1, n.harmless)
    counts = (
        sets.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("h"))
    )
    share = (F.col("t") + F.col("h")) / F.lit(toxic + harmless)
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / toxic + 1 / harmless))
    apart = F.col("t") / F.lit(toxic) - F.col("h") / F.lit(harmless) >= APART * error
    return counts.where(apart & (F.col("t") >= LEAST)).select("word")


def fit_scale(sets: list[np.ndarray], toxic: np.ndarray) -> Scale:
    """Climb the likelihood of the grades, given each text's telling features.

    Without both kinds of text everything is harmless.
    """
    if not toxic.any() or toxic.all():
        return Scale(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 50.0))
    words, at = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    found = np.array([len(s) for s in sets])
    owner, rows = np.repeat(np.arange(len(sets)), found), np.arange(len(sets))
    thirds = np.quantile(found[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic, np.searchsorted(thirds, found) + 1, 0)
    values = np.concatenate([np.zeros(len(words)), [2.0], np.zeros(GRADES - 2)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, first, gaps = values[: len(words)], values[len(words)], values[len(words) + 1 :]
        # Gaps between thresholds are powers of e, so the thresholds stay in order.
        thresholds = first + np.concatenate(([0], np.cumsum(np.exp(gaps))))
        pushes = np.bincount(owner, weights[at], len(sets))
        over = 1 / (1 + np.exp(np.clip(thresholds - pushes[:, None], -50, 50)))
        edge = np.column_stack([np.ones(len(sets)), over, np.zeros(len(sets))])
        slope = edge * (1 - edge)
        chance = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9)
        push = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        # A threshold pulls down the grade above it and lifts the one below.
        pull = np.zeros_like(edge)
        pull[rows, grade] -= slope[rows, grade] / chance
        pull[rows, grade + 1] += slope[rows, grade + 1] / chance
        pull = pull[:, 1:GRADES].mean(0)
        later = np.cumsum(pull[::-1])[::-1]
        lift = np.bincount(at, push[owner], len(words)) / len(sets) - SHRINK * weights
        climb = np.concatenate([lift, [later[0]], later[1:] * np.exp(gaps)])
        mean, spread = 0.9 * mean + 0.1 * climb, 0.99 * spread + 0.01 * climb**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        values[len(words) + 1 :] = np.clip(values[len(words) + 1 :], -5, 5)
    return Scale(words, weights, first + np.concatenate(([0], np.cumsum(np.exp(gaps)))))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            features, owner = word_features(batch.column("text"))
            order = np.argsort(owner, kind="stable")
            parts = np.split(features[order], np.searchsorted(owner[order], np.arange(1, batch.num_rows)))
            rows = pa.array([np.unique(x).view(np.int64) for x in parts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), rows], ["toxic", "words"])


def learn_scale(sample: DataFrame) -> Scale:
    """Fit the scale to a bounded labelled sample (``text``, ``label``: 1 for toxic).

    What is collected are the telling features and, for each text, those it has: their
    number follows from the size of the sample, not from the length of its texts.
    """
    toxic = F.coalesce(F.col("label") == 1, F.lit(False)).alias("toxic")
    sets = saved(sample.select(toxic, "text").mapInArrow(_set_rows, "toxic boolean, words array<long>"), "word-sets")
    telling = np.sort(np.array([r.word for r in telling_features(sets).collect()], np.int64))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.intersect1d(x.values.to_numpy(), telling, assume_unique=True) for x in batch.column("words")]
            yield batch.set_column(1, "words", pa.array(rows, pa.list_(pa.int64())))

    rows = sets.mapInArrow(keep, sets.schema).collect()
    return fit_scale([np.array(r.words, np.int64).view(np.uint64) for r in rows], np.array([r.toxic for r in rows], bool))


def severity_grades(docs: DataFrame, scale: Scale) -> DataFrame:
    """Grade the texts of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``severity`` (the expected
    grade, 0 to 3), ``grade`` (the likeliest) and ``toxic`` (a grade above 0 is
    likelier than not).  A null or empty text is graded like one without telling
    words.  Further columns are ignored; an empty table gives an empty result.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                above = scale.above(*word_features(batch.column("text")), batch.num_rows)
                edge = np.column_stack([np.ones(len(above)), above, np.zeros(len(above))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(above.sum(1)),
                        pa.array((edge[:, :-1] - edge[:, 1:]).argmax(1), pa.int64()),
                        pa.array(above[:, 0] > 0.5),
                    ],
                    ["doc_id", "severity", "grade", "toxic"],
                )

    return texts_of(docs).mapInArrow(grade, "doc_id long, severity double, grade long, toxic boolean")


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected toxicity grade."""
    docs = documents(spark, root)
    return severity_grades(docs, learn_scale(labelled_sample(spark, root, docs, "toxic", MOST)))
