"""A table that incremental jobs add to and readers reduce to its newest rows.

Every micro-batch appends its own rows as new Parquet files; nothing is
rewritten.  Readers keep the newest row per key, a reduction that gives the
same answer for rows in any order and number of copies.  So a replayed batch, a
restarted job and a job with a fresh checkpoint all end in the same table: at
worst they add rows that the reduction ignores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class NewestRows:
    """The rows appended under ``path``, seen through ``newest``."""

    def __init__(self, spark: SparkSession, path: str, newest: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.newest = newest

    def add(self, batch: DataFrame) -> None:
        """Append the newest rows of one micro-batch."""
        self.newest(batch).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame | None:
        """The newest row of every key, or None before the first batch."""
        try:
            rows = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return self.newest(rows)

    def compact(self, path: str) -> NewestRows:
        """Write the newest rows alone to a new folder, which then takes this one's place.

        Run it between jobs, when outdated rows slow the readers down.
        """
        self.current().write.parquet(path)
        return NewestRows(self.spark, path, self.newest)
