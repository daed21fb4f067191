"""Audience composition: viewer countries and traffic sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import ratio, rnd
from reelstats.operators.common import join_groups, top_k
from reelstats.session import saved

BY = ("channel_id",)

# Traffic source codes the analytics API reports (insightTrafficSourceType).
TRAFFIC_SOURCES = (
    "ADVERTISING",
    "ANNOTATION",
    "CAMPAIGN_CARD",
    "END_SCREEN",
    "EXT_URL",
    "HASHTAGS",
    "LIVE_REDIRECT",
    "NO_LINK_EMBEDDED",
    "NO_LINK_OTHER",
    "NOTIFICATION",
    "PLAYLIST",
    "PRODUCT_PAGE",
    "PROMOTED",
    "RELATED_VIDEO",
    "SHORTS",
    "SHORTS_CONTENT_LINKS",
    "SOUND_PAGE",
    "SUBSCRIBER",
    "VIDEO_REMIXES",
    "YT_CHANNEL",
    "YT_OTHER_PAGE",
    "YT_PLAYLIST_PAGE",
    "YT_SEARCH",
)


def country_concentration(country_exports: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """How concentrated each channel's audience is across countries.

    Views of repeated rows for one country add up first; then
    ``top_share`` is the largest country's share and ``hhi`` the
    Herfindahl index (sum of squared shares), both 4 dp.  Channels whose
    total is not positive are absent.
    """
    per_country = (
        country_exports.where(F.col("country").isNotNull() & F.col("views").isNotNull())
        .groupBy(*by, "country")
        .agg(F.sum("views").alias("v"))
    )
    totals = per_country.groupBy(*by).agg(
        F.sum("v").alias("_t"), F.count("*").alias("n_countries"), F.max("v").alias("_max")
    )
    shares = join_groups(per_country, totals.where(F.col("_t") > 0), by, "inner")
    return shares.groupBy(*by).agg(
        F.first("n_countries").alias("n_countries"),
        rnd(ratio(F.first("_max"), F.first("_t")), 4).alias("top_share"),
        rnd(F.sum(F.pow(ratio("v", "_t"), 2)), 4).alias("hhi"),
    )


def view_sources_matrix(
    source_exports: DataFrame, sources: Sequence[str] = TRAFFIC_SOURCES, by: Sequence[str] = BY
) -> DataFrame:
    """One wide row per channel with total views per known traffic source.

    The source list is fixed, so the pivot needs no extra job to discover
    values; a source the channel never reports is 0, and views under codes
    outside the list are summed in ``OTHER``.  Rows with a null source or
    null views add nothing.
    """
    rows = source_exports.where(
        F.col("insightTrafficSourceType").isNotNull() & F.col("views").isNotNull()
    ).withColumn(
        "_src",
        F.when(F.col("insightTrafficSourceType").isin(*sources), F.col("insightTrafficSourceType")).otherwise(
            F.lit("OTHER")
        ),
    )
    wide = rows.groupBy(*by).pivot("_src", [*sources, "OTHER"]).agg(F.sum("views"))
    channels = source_exports.select(*by).distinct()
    out = join_groups(channels, wide, by, "left")
    return out.select(
        *by,
        *[F.coalesce(F.col(s), F.lit(0).cast("bigint")).alias(s) for s in [*sources, "OTHER"]],
    )


def audience_circles(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Sets of channels that share authors, with the number of authors who comment on exactly those.

    An author counts once per video before the join, so a busy author or a
    viral video sends little.
    """
    heard = comments.where(F.col("author").isNotNull()).select("video_id", "author").distinct()
    channels = videos.where(F.col("channel_id").isNotNull()).select("video_id", "channel_id")
    return (
        heard.join(channels, "video_id")
        .groupBy("author")
        .agg(F.sort_array(F.collect_set("channel_id")).alias("channels"))
        .groupBy("channels")
        .agg(F.count("*").alias("n_authors"))
    )


def audience_overlap(circles: DataFrame) -> DataFrame:
    """Authors shared by each pair of channels that has any, and their Jaccard similarity.

    ``circles`` is the result of ``audience_circles``: channel pairs are
    formed once per set of channels, not once per author.
    """
    first = circles.select("n_authors", "channels", F.posexplode("channels").alias("i", "channel_a"))
    later = F.slice("channels", F.col("i") + 2, F.size("channels"))
    pairs = (
        first.select("n_authors", "channel_a", F.explode(later).alias("channel_b"))
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("n_authors").alias("shared_authors"))
    )
    sizes = circles.select("n_authors", F.explode("channels").alias("channel")).groupBy("channel").agg(F.sum("n_authors").alias("n"))
    both = pairs.join(sizes.toDF("channel_a", "authors_a"), "channel_a").join(sizes.toDF("channel_b", "authors_b"), "channel_b")
    union = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return both.select(
        "channel_a", "channel_b", "shared_authors", "authors_a", "authors_b", (F.col("shared_authors") / union).alias("jaccard")
    )


def returning_commenters(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and month, active comment authors and how many were active the month before.

    Authors shrink to the set of months in which they comment on a channel, which
    the calendar bounds; no month is joined to another one by author.
    """
    posted = comments.where(F.col("author").isNotNull() & F.col("published_at").isNotNull())
    month = F.year("published_at") * 12 + F.month("published_at") - 1
    active = posted.select("video_id", "author", month.alias("month")).distinct()
    channels = videos.where(F.col("channel_id").isNotNull()).select("video_id", "channel_id")
    monthly = (
        active.join(channels, "video_id")
        .groupBy("channel_id", "author")
        .agg(F.collect_set("month").alias("months"))
        .select("channel_id", "months", F.explode("months").alias("month"))
        .groupBy("channel_id", "month")
        .agg(F.count("*").alias("n_authors"), F.count_if(F.array_contains("months", F.col("month") - 1)).alias("n_returning"))
    )
    before = Window.partitionBy("channel_id").orderBy("month").rangeBetween(-1, -1)
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return monthly.select(
        "channel_id",
        label.alias("month"),
        "n_authors",
        F.coalesce(F.sum("n_authors").over(before), F.lit(0).cast("bigint")).alias("n_before"),
        "n_returning",
    )


def joined_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest node that ``links`` (``a``, ``b``) lead to, itself included, as ``group_id``.

    In each round a node takes the smallest name among its neighbours' and then
    the name of that node, so long chains shorten by half.  Every round is written:
    the plan stays short and a lost executor costs one round at most.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = saved(nodes.select("node", F.col("node").alias("group_id")), "groups")
    while True:
        near = both.join(groups, both.b == groups.node).groupBy("a").agg(F.min("group_id").alias("near"))
        taken = groups.join(near, groups.node == near.a, "left").select(
            "node", F.col("group_id").alias("old"), F.least("group_id", "near").alias("group_id")
        )
        taken = saved(taken, "groups")
        above = taken.select(F.col("node").alias("group_id"), F.col("group_id").alias("above"))
        moved = saved(taken.join(above, "group_id").select("node", "old", F.col("above").alias("group_id")), "groups")
        groups = moved.select("node", "group_id")
        if moved.where("old <> group_id").isEmpty():
            return groups


def audience_communities(circles: DataFrame, one_in: int = 50) -> DataFrame:
    """Groups of channels joined by common authors, directly or through other channels.

    ``circles`` is the result of ``audience_circles``.  Two channels are linked if
    they share at least one in ``one_in`` authors of the smaller audience.
    """
    shared = F.col("shared_authors") * one_in >= F.least("authors_a", "authors_b")
    links = saved(audience_overlap(circles).where(shared).select(F.col("channel_a").alias("a"), F.col("channel_b").alias("b")), "audience-links")
    channels = circles.select(F.explode("channels").alias("node")).distinct()
    groups = joined_groups(channels, links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    # Authors of one circle count once in each community that the circle touches.
    heard = (
        circles.select("channels", "n_authors", F.explode("channels").alias("node"))
        .join(groups, "node")
        .select("channels", "n_authors", "group_id")
        .distinct()
        .groupBy("group_id")
        .agg(F.sum("n_authors").alias("n_authors"))
    )
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_channels"))
    return groups.join(sizes, "group_id").join(heard, "group_id").join(degrees, "node", "left").select(
        F.col("node").alias("channel_id"),
        F.col("group_id").alias("community_id"),
        "n_channels",
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        "n_authors",
    )


def nearest_channels(members: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """For each circle, the summed similarity of channels outside it, with its ``k`` most similar ones among them.

    ``members`` holds each ``circle`` with its channels (``a``) and their number
    (``size``), ``similar`` each pair of similar channels (``a``, ``b``, ``alike``) both ways
    round.  A well-known channel is similar to nearly all others, so only the upper part of
    its list is read.  If one member alone has enough neighbours of at least some similarity,
    the ``k`` best sums reach that too, and one of the ``size`` terms of such a sum is at
    least its ``size``-th part.  Channels found so are then summed over all members.
    """
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("alike"), "b"))
    # Level n holds the places from 2 ** n up to the next level.
    similar = saved(similar.withColumn("level", F.floor(F.log2(place))), "similar-channels")
    levels = similar.groupBy("a", "level").agg(F.max("alike").alias("top"))
    # So many neighbours that k remain when the other members are left out.
    enough = F.col("level") == F.ceil(F.log2(F.col("size") + k - 1))
    sure = F.max(F.when(enough, F.col("top"))).over(Window.partitionBy("circle"))
    # A little less, as sums are rounded.
    least = F.coalesce(sure / F.col("size") * (1 - 1e-9), F.lit(0.0))
    wanted = members.join(levels, "a").withColumn("least", least).where("top >= least").select("circle", "a", "level", "least")
    found = wanted.join(similar, ["a", "level"]).where("alike >= least").select("circle", "b").distinct()
    found = found.join(members.select("circle", F.col("a").alias("b")), ["circle", "b"], "left_anti")
    return found.join(members, "circle").join(similar, ["a", "b"]).groupBy("circle", "b").agg(F.sum("alike").alias("score"))


def likely_channels(comments: DataFrame, videos: DataFrame, k: int = 3) -> DataFrame:
    """For each comment author, ``k`` channels they don't know yet, the likeliest to interest them first.

    A channel is likely if its authors also comment on those the author knows: the
    score sums the cosine similarity of its audience with each known one's.  What is
    known decides the answer, so it is worked out once for each set of channels and
    not for each author.  Where too few channels share authors with the known ones,
    those with most authors follow, scored by their audience as a negative rank.
    """
    heard = comments.where(F.col("author").isNotNull()).select("video_id", "author").distinct()
    channels = videos.where(F.col("channel_id").isNotNull()).select("video_id", "channel_id")
    # Numbers sort like the names and take less room.
    names = channels.select("channel_id").distinct().orderBy("channel_id").withColumn("b", F.monotonically_increasing_id())
    names = saved(names, "channel-numbers")
    known = heard.join(channels.join(names, "channel_id"), "video_id").groupBy("author").agg(F.sort_array(F.collect_set("b")).alias("channels"))
    known = saved(known, "known-channels")
    circles = known.groupBy("channels").agg(F.count("*").alias("n_authors")).withColumn("circle", F.monotonically_increasing_id())
    circles = saved(circles, "audience-circles")
    members = circles.select("circle", F.size("channels").alias("size"), F.explode("channels").alias("a"))
    pairs = audience_overlap(circles)
    alike = F.col("shared_authors") / F.sqrt(F.col("authors_a") * F.col("authors_b"))
    both = F.array(F.struct(F.col("channel_a").alias("a"), F.col("channel_b").alias("b")), F.struct(F.col("channel_b").alias("a"), F.col("channel_a").alias("b")))
    near = nearest_channels(members, pairs.select(alike.alias("alike"), F.inline(both)), k)
    sizes = circles.select("n_authors", F.explode("channels").alias("b")).groupBy("b").agg(F.sum("n_authors").alias("n"))
    place = F.row_number().over(Window.orderBy(F.desc("n"), "b"))
    popular = saved(sizes.select("b", place.alias("place")), "popular-channels")
    # Among as many popular channels as an author knows and k more, k are new.
    spare = (
        circles.select("circle", "channels", F.explode(F.sequence(F.lit(1), F.size("channels") + k)).alias("place"))
        .join(popular, "place")
        .where(~F.array_contains("channels", F.col("b")))
        .select("circle", "b", (-F.col("place")).cast("double").alias("score"))
    )
    best = near.unionByName(spare).groupBy("circle", "b").agg(F.max("score").alias("score"))
    best = top_k(best, k, [F.desc("score"), F.col("b")], by=["circle"]).join(names, "b")
    best = circles.select("circle", "channels").join(best, "circle")
    return known.join(best, "channels").select("author", "rank", "channel_id", "score")
