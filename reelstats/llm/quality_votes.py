"""Quality scores by the votes of the nearest labelled documents.

Texts become frequencies of byte-class runs (how they look, not what they say),
weighted by how rare a run is, and a singular value decomposition of a bounded
labelled sample gives the latent space.  The sample's vectors there, at most
``MOST`` of ``DIMENSIONS`` numbers, travel with the tasks; each document is
compared with every one of them by exact cosines, a block of documents at a time.
The ``VOTERS`` nearest vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.labelled import held_out, labelled_sample
from reelstats.llm.shapes import class_runs, echoes
from reelstats.llm.tables import documents, texts_of
from reelstats.llm.words import SPAN, buffer_of, slices

#: Labelled documents that vote at most, latent dimensions, voters for each document.
MOST, DIMENSIONS, VOTERS = 4000, 48, 15
#: Votes weigh as this power of the cosine.
SHARPNESS = 8


def appearance(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of three-class runs and of repeated words."""
    raw, at = buffer_of(texts)
    return np.sqrt(np.column_stack([class_runs(raw, at, 3), echoes(raw, at)])).astype(np.float32)


def _appearances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            rows = pa.array([x.tobytes() for x in appearance(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "terms"])


class Voters:
    """Labelled vectors in latent space; ``terms`` has a row of term weights for each label."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        # Without any label nothing speaks for either side.
        self.prior = float(self.labels.mean()) if len(labels) else 0.5
        self.rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 0.1
        _, _, axes = np.linalg.svd(terms * self.rarity, full_matrices=False)
        self.axes = (self.rarity[:, None] * axes[:DIMENSIONS].T).astype(np.float32)
        self.vectors = self._latent(terms)

    def _latent(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest; without any similar voter, the share of all."""
        if not len(self.labels):
            return np.full(len(terms), self.prior)
        near = np.maximum(self._latent(terms) @ self.vectors.T, 0)
        k = min(VOTERS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(near, best, 1).astype(float) ** SHARPNESS
        total = weight.sum(1)
        votes = (weight * self.labels[best]).sum(1)
        return np.where(total > 0, votes / np.where(total > 0, total, 1), self.prior)


def learn_voters(sample: DataFrame) -> Voters:
    """Gather the vectors of a bounded labelled sample (``text``, ``label``)."""
    rows = sample.select("label", "text").mapInArrow(_appearances, "label int, terms binary").collect()
    terms = np.frombuffer(b"".join(r.terms for r in rows), np.float32).reshape(len(rows), -1)
    if not len(rows):
        terms = np.zeros((0, appearance(pa.array([""])).shape[1]), np.float32)
    return Voters(terms, np.array([r.label for r in rows]))


def quality_scores(docs: DataFrame, voters: Voters) -> DataFrame:
    """Score the texts of ``docs`` (``doc_id``, ``text``): 0 for the look of label 0, 1 for that of label 1.

    Returns ``doc_id``, ``score`` and ``predicted`` (1 from a score of one half).
    A null or empty text looks like nothing and gets the share of label 1 in the
    sample.  Further columns are ignored; an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, most=SPAN):
                scores = np.clip(voters.score(appearance(batch.column("text"))), 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = texts_of(docs).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_poor(docs: DataFrame, voters: Voters) -> DataFrame:
    """The rows of ``docs`` whose text scores at least one half, with all columns; ids play no part."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, most=SPAN):
                yield batch.filter(pa.array(voters.score(appearance(batch.column("text"))) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from labelled documents outside the held-out third."""
    docs = documents(spark, root)
    scored = quality_scores(docs, learn_voters(labelled_sample(spark, root, docs, "quality", MOST)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
