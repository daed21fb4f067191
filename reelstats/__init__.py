"""reelstats: video-channel analytics as Spark DataFrame jobs.

Landed API responses (channel lookups, uploads-playlist pages, video
resources, comment-thread pages) and analytics exports (per video, per
day, per country, per traffic source) are flattened, cleaned and
reconciled into typed tables, then turned into engagement metrics,
trends, audience shares, rankings, lexicon sentiment and report
documents.  Every operator is a function from DataFrames to a DataFrame
built from Spark's own column functions, so one job covers one channel or
thousands of them in parallel.

Layout:

* ``functions``  column expressions (rounding, parsing, text helpers)
* ``sources``    readers and writers (parquet tables, CSV exports, JSON)
* ``operators``  DataFrame transformations grouped by subject
* ``plans``      whole queries: ``(spark, root) -> DataFrame``
* ``streaming``  incremental jobs (merges and streaming aggregates)
"""

from reelstats.session import configure

__all__ = ["configure"]
