"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import texts_of
from reelstats.sources.tables import read_table


def held_out() -> F.Column:
    """A third of all documents, by a checksum of the id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def labelled_sample(spark: SparkSession, root: str, docs: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled rows of ``docs``, drawn by a hash of the id.

    The drawn ids are at most ``most`` rows, so they are broadcast: texts are read where they lie.
    Of rows that share an id, in either table, one is learned from: the first text in order.
    """
    drawn = (
        read_table(spark, root, "labels")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(~held_out() & F.col("label").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    found = texts_of(docs).join(F.broadcast(drawn), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
