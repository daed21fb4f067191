"""Daily views of single videos, and what they say about publish times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import category_name
from reelstats.operators.engagement import duration_class
from reelstats.operators.exports import rolling_mean

#: Days after publishing that make up a video's first week, the first one included.
FIRST_WEEK_DAYS = 7

#: A day spikes when its views reach this many times the mean of the days before it.
SPIKE_FACTOR = 3
BASELINE_DAYS = 28


def video_daily(video_daily_views: DataFrame, videos: DataFrame) -> DataFrame:
    """Each video's daily series with its age, seven-row mean and running total of views.

    Rows without a date or with missing or negative views are dropped; of
    several rows for a day the greatest views count.  Videos without metadata
    stay, without channel and age.  A video has one row a day at most, so its
    window is bounded by the calendar.
    """
    days = (
        video_daily_views.where(F.col("date").isNotNull() & (F.col("views") >= 0))
        .groupBy("video_id", "date")
        .agg(F.max("views").alias("views"))
    )
    so_far = Window.partitionBy("video_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    series = rolling_mean(days, by=("video_id",)).withColumn("cumulative_views", F.sum("views").over(so_far))
    known = videos.select("video_id", "channel_id", F.to_date("published_at").alias("_published"))
    return series.join(known, "video_id", "left").select(
        "video_id",
        "date",
        "channel_id",
        F.date_diff("date", "_published").alias("age_days"),
        "views",
        "views_7d_avg",
        "cumulative_views",
    )


def first_week_by_publish_hour(daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel, publish weekday (1 is Monday) and hour: videos and their first-week views.

    ``daily`` is the result of ``video_daily``.  Videos whose first week is not
    over on the last date of the whole table are left out.
    """
    last = daily.agg(F.max("date")).first()[0]
    per_video = (
        daily.where(F.col("channel_id").isNotNull() & F.col("age_days").isNotNull())
        .groupBy("video_id")
        .agg(F.coalesce(F.sum(F.when(F.col("age_days").between(0, FIRST_WEEK_DAYS - 1), F.col("views"))), F.lit(0)).alias("week"))
    )
    published = videos.select("video_id", "channel_id", "published_at").where(
        F.date_add(F.to_date("published_at"), FIRST_WEEK_DAYS - 1) <= F.lit(last)
    )
    return (
        per_video.join(published, "video_id")
        .groupBy(
            "channel_id", (F.weekday("published_at") + 1).alias("weekday"), F.hour("published_at").alias("hour")
        )
        .agg(
            F.count("*").alias("n_videos"),
            F.sum("week").alias("total_first_week_views"),
            F.avg("week").alias("avg_first_week_views"),
            F.median("week").alias("median_first_week_views"),
        )
    )


def spike_drivers(daily: DataFrame, daily_channel: DataFrame) -> DataFrame:
    """Each channel's spike days with the video that drove them and that day's subscribers.

    ``daily`` is the result of ``video_daily``.  Days without a row count as
    zero views in the baseline.  Videos are summed per channel and day first,
    so the window sees at most one row a day, however large the channel.  The
    comparison is in whole numbers, so a day exactly at the factor is a spike.
    """
    leader = F.min(F.struct((-F.col("views")).alias("order"), "video_id", "views", "age_days"))
    totals = (
        daily.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id", "date")
        .agg(F.sum("views").alias("channel_views"), leader.alias("top"))
        .withColumn("_day", F.unix_date("date"))
    )
    by_day = Window.partitionBy("channel_id").orderBy("_day")
    spikes = (
        totals.withColumn("_before", F.sum("channel_views").over(by_day.rangeBetween(-BASELINE_DAYS, -1)))
        .withColumn("_age", F.col("_day") - F.min("_day").over(by_day))
        .where(
            (F.col("_age") >= BASELINE_DAYS)
            & (F.col("_before") > 0)
            & (F.col("channel_views") * BASELINE_DAYS >= F.col("_before") * SPIKE_FACTOR)
        )
    )
    subscribers = daily_channel.select(
        "channel_id",
        "date",
        F.col("subscribersGained").alias("subscribers_gained"),
        F.col("subscribersLost").alias("subscribers_lost"),
    )
    return spikes.join(subscribers, ["channel_id", "date"], "left").select(
        "channel_id",
        "date",
        "channel_views",
        (F.col("_before") / BASELINE_DAYS).alias("baseline"),
        "top.video_id",
        F.col("top.views").alias("video_views"),
        "top.age_days",
        (F.col("top.views") / F.col("channel_views")).alias("video_share"),
        "subscribers_gained",
        "subscribers_lost",
    )


def spike_video_traits(videos: DataFrame, spikes: DataFrame) -> DataFrame:
    """Per channel and trait value, how often its videos drive spikes, against all the channel's videos.

    ``videos`` is the master table, ``spikes`` the result of ``spike_drivers``.
    A video counts once per value.  Each video also carries an empty trait,
    whose counts are the channel's own, so one aggregate gives both.
    """
    def trait(name, value):
        return F.struct(F.lit(name).alias("trait"), value.cast("string").alias("value"))

    traits = F.array(
        trait("", F.lit("")),
        trait("category", F.when(F.col("category_id").isNotNull(), category_name("category_id"))),
        trait("duration_class", F.when(F.col("duration_seconds").isNotNull(), duration_class(F.col("duration_seconds")))),
        trait("weekday", F.weekday("published_at") + 1),
    )
    held = (
        videos.select("channel_id", "video_id", F.inline(traits))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    drivers = spikes.select("video_id").distinct().withColumn("_drove", F.lit(1))
    counts = (
        held.join(drivers, "video_id", "left")
        .groupBy("channel_id", "trait", "value")
        .agg(F.count("*").alias("n_videos"), F.count("_drove").alias("n_spike_videos"))
        .withColumn("spike_rate", F.col("n_spike_videos") / F.col("n_videos"))
    )
    overall = F.max(F.when(F.col("trait") == "", F.col("spike_rate"))).over(Window.partitionBy("channel_id"))
    return (
        counts.withColumn("lift", F.try_divide("spike_rate", overall))
        .where(F.col("trait") != "")
        .select("channel_id", "trait", "value", "n_videos", "n_spike_videos", "spike_rate", "lift")
    )


def half_lives(daily: DataFrame, days: int = 365) -> DataFrame:
    """Per channel, the age at which half of a video's views of its first ``days`` days are in.

    ``daily`` is the result of ``video_daily``.  A video that is still younger only
    tells that its half-life is its present one or more.  The share of videos whose
    half-life is still ahead is therefore estimated from those at risk at each age
    (Kaplan-Meier), and the channel's half-life is where it falls to one half.
    """
    last = daily.agg(F.max("date")).first()[0]
    young = daily.where(F.col("channel_id").isNotNull() & F.col("age_days").between(0, days - 1))
    video = Window.partitionBy("channel_id", "video_id")
    so_far = F.sum("views").over(video.orderBy("age_days"))
    halves = (
        young.withColumn("half_in", (so_far * 2 >= F.sum("views").over(video)) & (F.sum("views").over(video) > 0))
        .where("half_in")
        .groupBy("channel_id", "video_id")
        .agg(F.min("age_days").alias("age"), F.min(F.date_sub("date", F.col("age_days"))).alias("published"))
    )
    complete = F.date_add("published", days - 1) <= F.lit(last)
    ages = halves.groupBy("channel_id", "age").agg(F.count("*").alias("n"), F.count_if(complete).alias("done"))
    channel = Window.partitionBy("channel_id")
    at_risk = ages.withColumn("at_risk", F.sum("n").over(channel.orderBy(F.desc("age"))))
    ahead = F.product(1 - F.col("done") / F.col("at_risk")).over(channel.orderBy("age"))
    return (
        at_risk.withColumn("ahead", ahead)
        .groupBy("channel_id")
        .agg(
            F.sum("n").alias("n_videos"),
            F.sum("done").alias("n_complete"),
            F.min(F.when((F.col("done") > 0) & (F.col("ahead") <= 0.5 + 1e-9), F.col("age"))).alias("half_life_days"),
        )
    )


def views_subtotals(daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Views and videos by channel, category and month, with every subtotal down to the grand total.

    ``by_channel``, ``by_category`` and ``by_month`` tell a row for one value, which
    may be unknown (null), from a row that sums over all.  Days are added up per
    video and month before they are spread over the eight groupings.
    """
    categories = videos.select("video_id", "category_id")
    monthly = daily.groupBy("video_id", "channel_id", F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("views").alias("views"))
    keys = ("channel_id", "category_id", "month")
    return (
        monthly.join(categories, "video_id", "left")
        .cube(*keys)
        .agg(
            *[(F.grouping(k) == 0).alias(f"by_{k.removesuffix('_id')}") for k in keys],
            F.sum("views").alias("views"),
            F.count_distinct("video_id").alias("n_videos"),
        )
    )
