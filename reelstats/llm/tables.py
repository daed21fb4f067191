"""Reading documents and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import saved
from reelstats.sources.tables import read_table

__all__ = ["buckets", "documents", "saved", "texts_of"]


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The id and whole text of every document; a missing text reads as empty."""
    return texts_of(read_table(spark, root, "documents"))


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so that further columns never reach an operator."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def buckets(df: DataFrame, rows_each: int) -> int:
    """How many hash buckets keep about ``rows_each`` rows of ``df`` together, four a shuffle partition at least."""
    least = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() // rows_each))
