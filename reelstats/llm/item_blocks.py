"""A table of queries in blocks that fit into every task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import saved

#: Characters of query text that tasks get at once.
BLOCK = 1_000_000


def item_blocks(items: DataFrame, characters: int = BLOCK) -> Iterator[dict[str, list[str]]]:
    """The texts of ``items`` (``item_id``, ``text``) by id, about ``characters`` at a time.

    Blocks are dealt by a hash of the id, so each holds its share of a table of
    any size, and rows that repeat an id stay together.  A missing id reads as
    empty and a missing text is left out.
    """
    rows = items.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    rows = saved(rows, "items")
    n = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // characters)
    for block in range(n):
        texts: dict[str, list[str]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block).distinct().collect():
            texts.setdefault(row.item_id, []).append(row.text)
        yield texts
