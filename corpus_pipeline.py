"""Prepares a training corpus: quality, duplicates, secrets, packing.

Each stage takes the documents that the one before has kept and written, and the
folder of the tables.  All but the last return the columns of ``documents`` and
``row_id``, each row's own key: duplicates are decided by it, so rows that repeat an
id or have none are rows like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.exact_duplicates import exact_duplicates
from reelstats.llm.labelled import labelled_sample
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.packing import packed_sequences, vocabulary_text
from reelstats.llm.quality_votes import MOST, learn_voters, without_poor
from reelstats.llm.secret_scan import without_secrets
from reelstats.llm.tables import saved
from reelstats.sources.tables import read_table


KEY = "row_id"


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps, told apart by their keys.

    The keys to drop are written first: Spark then knows their size, and while they
    are few it reads the texts where they lie instead of shuffling them.
    """
    if KEY not in docs.columns:
        docs = saved(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")
    decided = decide(docs.select(F.col(KEY).alias("doc_id"), "text"))
    dropped = saved(decided.where("NOT kept").select(F.col("doc_id").alias(KEY)), "dropped")
    return docs.join(dropped, KEY, "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like the poor ones among the labelled."""
    voters = learn_voters(labelled_sample(spark, sf_dir, read_table(spark, sf_dir, "documents"), "quality", MOST))
    return without_poor(docs, voters).withColumn(KEY, F.monotonically_increasing_id())


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _kept(docs, exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return _kept(docs, near_duplicates)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    clean = without_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_sequences(docs, vocabulary_text())


STAGES = [
    ("quality", drop_poor_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
