"""Data-quality and profiling queries over the analytics exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ingest, master, quality
from reelstats.operators.master import MASTER_COLUMNS
from reelstats.plans.data import ChannelData
from reelstats.session import checkpoint_root
from reelstats.sources.editions import publish
from reelstats.sources.tables import EXPORT_TABLES

log = logging.getLogger(__name__)


def data_quality_counts(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Per channel, non-negativity and uniqueness violations in the exports.

    With ``fail`` the run raises when any count is above zero.
    """
    d = ChannelData(spark, root)
    counts = quality.data_quality_counts({t: d.table(t) for t in EXPORT_TABLES})
    if fail:
        quality.assert_clean(counts)
    return counts


def explore_exports_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each export's column count, raw and distinct rows and normalised column names."""
    d = ChannelData(spark, root)
    return quality.profile_tables({t: d.table(t) for t in EXPORT_TABLES})


def publish_clean_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save the five cleaned tables in place of an earlier run's and report rows in and out.

    ``folder`` is where readers find them with ``reelstats.sources.published``; by
    default ``clean-tables`` under the checkpoint root.  Logs how often the two
    video sources disagree.
    """
    d = ChannelData(spark, root)
    folder = folder or f"{checkpoint_root(spark)}/clean-tables"
    tables = {
        "master_video": ("video_exports", d.master.select(*MASTER_COLUMNS)),
        "daily_channel": ("daily_exports", d.daily),
        "geography_clean": ("country_exports", d.countries),
        "traffic_sources_clean": ("source_exports", d.traffic),
        "comments_clean": ("thread_pages", d.comments.select(*ingest.COMMENT_COLUMNS)),
    }
    clean = publish({name: table for name, (_, table) in tables.items()}, folder)
    report = [(name, d.table(raw).count(), clean[name].count()) for name, (raw, _) in tables.items()]
    mismatches = master.source_mismatches(d.video_details, d.video_exports)
    kinds = [c for c in mismatches.columns if c.endswith("_mismatches")]
    log.info("source mismatches in %s: %s", folder, mismatches.agg(*[F.sum(c).alias(c) for c in kinds]).first().asDict())
    return spark.createDataFrame(report, "table_name string, raw_rows bigint, saved_rows bigint")
