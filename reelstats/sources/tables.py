"""Reading the landed tables.

Every table lives at ``{root}/{name}.parquet`` (a file or a folder of
part files).  Parquet keeps the nested API structure, so column pruning
reaches into the structs and filters are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import configure

# Landed API responses (nested) and analytics exports (flat).
LANDED_TABLES = ("channel_pages", "upload_pages", "video_items", "thread_pages")
EXPORT_TABLES = ("video_exports", "daily_exports", "country_exports", "source_exports")
LOOKUP_TABLES = ("lexicon_terms",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under ``root``."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))
