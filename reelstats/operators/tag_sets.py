"""Tags that videos carry together, and the views that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import strip_ws
from reelstats.session import saved

#: A set counts if this many videos carry it, and at least one in ``ONE_IN`` tagged videos.
LEAST, ONE_IN = 3, 200


def clean_tags(tags) -> F.Column:
    """Distinct tags in lower case without outer white space, in order; null and empty ones are none."""
    bare = F.transform(tags, lambda t: strip_ws(F.lower(t)))
    return F.array_sort(F.array_distinct(F.filter(bare, lambda t: t != "")))


def tag_combinations(videos: DataFrame, least: int = LEAST, one_in: int = ONE_IN) -> DataFrame:
    """Every set of two or more tags that enough of ``videos`` (``video_id``, ``tags``, ``view_count``) carry.

    Returns ``tags``, ``n_videos``, ``avg_views`` and ``views_index``, the mean views
    against those of all tagged videos.  Sets grow by one tag a round, and only from
    sets that are frequent themselves, as no larger set can be more frequent.  A
    video takes part with the sets it carries, so its views need no second look.
    """
    tagged = videos.select("video_id", "view_count", clean_tags("tags").alias("tags")).where(F.size("tags") > 0)
    tagged = saved(tagged, "tagged-videos")
    total = tagged.agg(F.count("*").alias("n"), F.avg("view_count").alias("views")).first()
    needed = max(least, -(-total.n // one_in))
    carried = tagged.select(F.array().cast("array<string>").alias("carried"), F.col("tags").alias("further"), "view_count")
    found = []
    while True:
        grown = carried.select("carried", "further", "view_count", F.posexplode("further").alias("at", "tag")).select(
            F.array_append("carried", F.col("tag")).alias("carried"),
            F.slice("further", F.col("at") + 2, F.size("further")).alias("further"),
            "view_count",
        )
        frequent = saved(
            grown.groupBy("carried")
            .agg(F.count("*").alias("n_videos"), F.avg("view_count").alias("avg_views"))
            .where(F.col("n_videos") >= needed),
            "frequent-tags",
        )
        found.append(frequent)
        if frequent.isEmpty():
            break
        carried = saved(grown.join(frequent, "carried", "left_semi"), "carried-tags")
    together = found[-1]
    for frequent in found[1:-1]:
        together = together.unionByName(frequent)
    return together.select(
        F.col("carried").alias("tags"),
        "n_videos",
        "avg_views",
        F.try_divide("avg_views", F.lit(total.views).cast("double")).alias("views_index"),
    )
