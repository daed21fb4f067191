"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``) the smallest id it can reach.

    Returns ``node`` and ``component``.  Each round a node takes the smallest
    label among its neighbours and then the label of that label, so the number
    of rounds follows the logarithm of the longest path.  Both sides of every
    join are written tables: a node with very many links is then an ordinary
    skewed key, whose partition Spark splits.  Without links the result is empty.
    """
    links = saved(
        links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links"
    )
    labels = saved(
        links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = saved(
            labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("component")),
            "labels",
        )
        above = hooked.select(F.col("node").alias("component"), F.col("component").alias("above"))
        jumped = saved(hooked.join(above, "component").select("node", F.col("above").alias("component")), "labels")
        changed = jumped.join(labels.withColumnRenamed("component", "old"), "node").where("component <> old")
        if changed.isEmpty():
            return jumped
        labels = jumped
