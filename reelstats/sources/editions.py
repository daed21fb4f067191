"""Saved tables that each run replaces as a whole.

A run writes its tables to a folder of its own and, once all are complete, adds a
line that names the folder to the record beside them.  Readers open the newest
folder on record, so they never see half a run, two runs at once or a run that
failed, and those still reading an earlier one are not disturbed.  Folders of
earlier runs stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelstats.session import written

RECORD = "edition bigint, folder string"


def _newest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete edition under ``path``, 0 and None before the first."""
    try:
        record = spark.read.schema(RECORD).json(f"{path}/editions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    row = record.orderBy("edition", "folder", ascending=False).first()
    return (row.edition, row.folder) if row else (0, None)


def publish(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Save ``tables`` by name as the new edition under ``path`` and return them read back."""
    path = path.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    folder = f"run-{uuid.uuid4().hex[:12]}"
    saved = {name: written(table, f"{path}/{folder}/{name}") for name, table in tables.items()}
    record = spark.createDataFrame([(_newest(spark, path)[0] + 1, folder)], RECORD)
    record.coalesce(1).write.mode("append").json(f"{path}/editions")
    return saved


def published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the newest complete edition under ``path``."""
    path = path.rstrip("/")
    folder = _newest(spark, path)[1]
    if folder is None:
        raise LookupError(f"nothing has been published under {path}")
    return spark.read.parquet(f"{path}/{folder}/{name}")
