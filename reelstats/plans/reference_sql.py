"""Reference SQL (DuckDB dialect) stating what each query returns.

The statements run over the landed tables registered as views under
their own names, in a UTC session.  They are written independently of the
Spark plans, row by row and in plain SQL, so a test can compare the two.
Float results are compared after rounding, since summation order differs.

Each constant is a full statement: the shared cleaned tables (``BASE``)
are common table expressions placed in front of the query's own SELECT.
"""

from __future__ import annotations

# White space as Python's str.strip sees it, and the emoji candidate class.
WS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"
SYMBOL = r"[^\p{L}\p{M}\p{N}\p{P}\p{Z}\s]"
ISO_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?(?:Z|[+-]\d{2}:?\d{2})?$"
)
ISO_DURATION = r"^P(?:(\d+)D)?T?(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$"
AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _instant(x: str) -> str:
    s = _strip(f"CAST({x} AS VARCHAR)")
    return (
        f"(CASE WHEN regexp_matches({s}, '{ISO_INSTANT}') "
        f"THEN (try_cast({s} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def _day(x: str) -> str:
    return rf"(CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_cast({x} AS DATE) END)"


def _rnd(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10**d}.0, 0) / {10**d}.0)"


def _whole(x: str, t: str) -> str:
    return rf"(CASE WHEN regexp_matches({x}, '^[+-]?\d+$') THEN try_cast({x} AS {t}) END)"


def _round_ratio(num: str, den: str) -> str:
    """Integer nearest to num / den (whole numbers, den > 0), ties to even, exactly."""
    r = f"((({num}) % ({den}) + ({den})) % ({den}))"
    q = f"((({num}) - {r}) // ({den}))"
    return (
        f"({q} + CASE WHEN 2 * {r} > ({den}) THEN 1 WHEN 2 * {r} < ({den}) THEN 0 "
        f"ELSE (({q}) % 2 + 2) % 2 END)"
    )


def _scaled(num: str, den: str, e: int) -> tuple[str, str]:
    if e >= 0:
        return f"(CAST({num} AS HUGEINT) * {10**e})", f"CAST({den} AS HUGEINT)"
    return f"CAST({num} AS HUGEINT)", f"(CAST({den} AS HUGEINT) * {10**(-e)})"


def _exact_mean(x: str, src: int, out: int, s: int = 0) -> str:
    total = f"sum(CAST(round({x} * {10**src}.0) AS HUGEINT))"
    num, den = _scaled(total, f"count({x})", out + s - src)
    return f"(CASE WHEN count({x}) > 0 THEN {_round_ratio(num, den)} / {10**out}.0 END)"


def _exact_ratio(a: str, b: str, out: int, s: int = 0) -> str:
    num, den = _scaled(a, b, out + s)
    return f"(CASE WHEN ({b}) > 0 THEN {_round_ratio(num, den)} / {10**out}.0 END)"


def _exact_median(x: str, src: int, out: int, s: int = 0) -> str:
    twice = f"CAST(round(median({x}) * {2 * 10**src}.0) AS HUGEINT)"
    num, den = _scaled(twice, "2", out + s - src)
    return f"({_round_ratio(num, den)} / {10**out}.0)"


def _ratio(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def _duration(x: str) -> str:
    s = _strip(x)
    parts = " + ".join(
        f"coalesce(try_cast(NULLIF(regexp_extract({s}, '{ISO_DURATION}', {g}), '') AS DOUBLE), 0) * {w}"
        for g, w in ((1, 86400), (2, 3600), (3, 60), (4, 1))
    )
    return f"(CASE WHEN regexp_matches({s}, '{ISO_DURATION}') THEN {parts} END)"


def _week_end(x: str) -> str:
    return f"CAST(date_trunc('week', {x}) + INTERVAL 6 DAY AS DATE)"


def _thumb(t: str) -> str:
    sizes = ("maxres", "standard", "high", "medium", "default")
    whens = " ".join(
        f"WHEN cardinality({t}['{k}']) > 0 THEN {t}['{k}']['url']" for k in sizes
    )
    return f"(CASE {whens} END)"


CATEGORY_NAME = """(CASE {c} WHEN 10 THEN 'Music' WHEN 17 THEN 'Sports' WHEN 19 THEN 'Travel & Events'
 WHEN 20 THEN 'Gaming' WHEN 22 THEN 'People & Blogs' WHEN 23 THEN 'Comedy' WHEN 24 THEN 'Entertainment'
 WHEN 25 THEN 'News & Politics' WHEN 26 THEN 'Howto & Style' WHEN 27 THEN 'Education'
 WHEN 28 THEN 'Science & Technology' ELSE CAST({c} AS VARCHAR) END)"""


BASE = f"""
listed_ids AS (
  SELECT DISTINCT it.contentDetails.videoId AS video_id
  FROM (SELECT unnest(items) AS it FROM upload_pages)
  WHERE it.contentDetails.videoId IS NOT NULL
),
newest_items AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM video_items v WHERE id IN (SELECT video_id FROM listed_ids)
  ) WHERE rn = 1
),
video_metadata AS (
  SELECT id AS video_id,
    snippet.channelId AS channel_id,
    snippet.title AS title,
    snippet.description AS description,
    {_instant("snippet.publishedAt")} AS published_at,
    coalesce(array_to_string(snippet.tags, '|'), '') AS tags,
    {_whole("snippet.categoryId", "INTEGER")} AS category_id,
    contentDetails.duration AS duration_iso8601,
    {_whole("statistics.viewCount", "BIGINT")} AS view_count,
    {_whole("statistics.likeCount", "BIGINT")} AS like_count,
    {_whole("statistics.commentCount", "BIGINT")} AS comment_count,
    {_thumb("snippet.thumbnails")} AS thumbnail_url,
    status.privacyStatus AS privacy_status
  FROM newest_items
),
threads AS (
  SELECT video_id, fetched_at, unnest(items) AS t FROM thread_pages
),
comment_crawls AS (
  SELECT video_id, fetched_at,
    t.snippet.topLevelComment.id AS comment_id,
    CAST(NULL AS VARCHAR) AS parent_id,
    t.snippet.topLevelComment.snippet.authorDisplayName AS author,
    t.snippet.topLevelComment.snippet.textDisplay AS text,
    t.snippet.topLevelComment.snippet.likeCount AS like_count,
    t.snippet.topLevelComment.snippet.publishedAt AS published_at,
    coalesce(t.snippet.totalReplyCount, 0) AS reply_count
  FROM threads
  UNION ALL
  SELECT video_id, fetched_at, r.id, parent, r.snippet.authorDisplayName, r.snippet.textDisplay,
    r.snippet.likeCount, r.snippet.publishedAt, 0
  FROM (SELECT video_id, fetched_at, t.snippet.topLevelComment.id AS parent,
               unnest(t.replies.comments) AS r FROM threads)
),
comments AS (
  SELECT video_id, comment_id, parent_id, author, text, like_count,
    {_instant("published_at")} AS published_at, reply_count, parent_id IS NOT NULL AS is_reply
  FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC,
      like_count DESC NULLS LAST, video_id DESC NULLS LAST, parent_id DESC NULLS LAST,
      author DESC NULLS LAST, text DESC NULLS LAST, published_at DESC NULLS LAST,
      reply_count DESC NULLS LAST) AS rn
    FROM comment_crawls WHERE comment_id IS NOT NULL
  ) WHERE rn = 1
),
exports_typed AS (
  SELECT channel_id, {_strip("CAST(video_id AS VARCHAR)")} AS video_id, title,
    {_instant("published_at")} AS published_at,
    CAST(category_id AS INTEGER) AS category_id,
    CAST(duration_seconds AS DOUBLE) AS duration_seconds,
    views, likes, comments,
    length({_strip("CAST(video_id AS VARCHAR)")}) > 0 AS valid
  FROM video_exports
),
daily_latest AS (
  SELECT channel_id, date, views, estimatedMinutesWatched, averageViewDuration,
    subscribersGained, subscribersLost
  FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, date ORDER BY exported_at DESC,
      views DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST,
      averageViewDuration DESC NULLS LAST, subscribersGained DESC NULLS LAST,
      subscribersLost DESC NULLS LAST) AS rn
    FROM (SELECT *, {_day("day")} AS date FROM daily_exports) WHERE date IS NOT NULL
  ) WHERE rn = 1
),
daily_channel AS (
  SELECT *, {_rnd("avg(views) OVER (PARTITION BY channel_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)", 2)} AS views_7d_avg
  FROM daily_latest
),
country_shares AS (
  SELECT c.channel_id, country, views, estimatedMinutesWatched,
    {_rnd(_ratio("views", "t.total") + " * 100", 2)} AS pct_of_total_views
  FROM country_exports c LEFT JOIN (SELECT channel_id, sum(views) AS total FROM country_exports GROUP BY 1) t
    ON c.channel_id = t.channel_id
),
traffic_shares AS (
  SELECT c.channel_id, insightTrafficSourceType, views, estimatedMinutesWatched,
    {_rnd(_ratio("views", "t.total") + " * 100", 2)} AS pct_of_total_views
  FROM source_exports c LEFT JOIN (SELECT channel_id, sum(views) AS total FROM source_exports GROUP BY 1) t
    ON c.channel_id = t.channel_id
),
merged AS (
  SELECT m.video_id, m.channel_id, m.title, m.published_at AS published_at_meta,
    x.published_at AS published_at_analytics, m.category_id AS category_id_meta,
    x.category_id AS category_id_analytics, m.duration_iso8601, x.views, x.likes, x.comments,
    x.duration_seconds,
    {_rnd(f"(epoch_us({AS_OF}) - epoch_us(m.published_at)) / 86400000000.0", 1)} AS age
  FROM video_metadata m JOIN exports_typed x ON m.video_id = x.video_id
),
master_video AS (
  SELECT video_id, channel_id, title, published_at_meta AS published_at,
    category_id_meta AS category_id, views, likes, comments, duration_seconds,
    {_duration("duration_iso8601")} AS duration_seconds_from_iso,
    coalesce({_duration("duration_iso8601")} <> duration_seconds, true) AS duration_mismatch,
    age AS days_since_publish,
    {_rnd(_ratio("views", "age"), 3)} AS views_per_day,
    {_rnd(_ratio("likes + comments", "views"), 5)} AS engagement_rate,
    {_rnd(_ratio("likes", "views"), 5)} AS like_rate,
    {_rnd(_ratio("comments", "views"), 5)} AS comment_rate,
    {_rnd("duration_seconds / 60.0", 2)} AS duration_minutes
  FROM merged
),
comment_tokens AS (
  SELECT comment_id, list_transform(
      list_filter(regexp_split_to_array(lower(text), '{WS}+'), lambda p: p <> ''),
      lambda p: regexp_replace(p, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS toks
  FROM comments
),
token_ctx AS (
  SELECT comment_id, toks[i] AS tok,
    CASE WHEN i > 1 THEN toks[i - 1] END AS p1,
    CASE WHEN i > 2 THEN toks[i - 2] END AS p2,
    CASE WHEN i > 3 THEN toks[i - 3] END AS p3
  FROM (SELECT comment_id, toks, unnest(range(1, len(toks) + 1)) AS i FROM comment_tokens)
),
lexicon AS (
  SELECT token, kind, CAST(valence AS DECIMAL(9, 3)) AS valence FROM lexicon_terms
),
word_x AS (
  SELECT c.comment_id,
    (w.valence + sign(w.valence) * (
        CASE WHEN m1.kind = 'booster' THEN m1.valence ELSE 0 END
      + CASE WHEN m2.kind = 'booster' THEN m2.valence * 0.95 ELSE 0 END
      + CASE WHEN m3.kind = 'booster' THEN m3.valence * 0.9 ELSE 0 END))
    * (CASE WHEN m1.kind = 'negation' THEN m1.valence ELSE 1 END)
    * (CASE WHEN m2.kind = 'negation' THEN m2.valence ELSE 1 END)
    * (CASE WHEN m3.kind = 'negation' THEN m3.valence ELSE 1 END) AS x
  FROM token_ctx c
  JOIN lexicon w ON w.kind = 'word' AND w.token = c.tok
  LEFT JOIN lexicon m1 ON m1.kind IN ('booster', 'negation') AND m1.token = c.p1
  LEFT JOIN lexicon m2 ON m2.kind IN ('booster', 'negation') AND m2.token = c.p2
  LEFT JOIN lexicon m3 ON m3.kind IN ('booster', 'negation') AND m3.token = c.p3
),
emoji_x AS (
  SELECT s.comment_id, CAST(e.valence AS DECIMAL(38, 12)) AS x
  FROM (SELECT comment_id, unnest(regexp_extract_all(text, '{SYMBOL}')) AS sym FROM comments) s
  JOIN lexicon e ON e.kind = 'emoji' AND e.token = s.sym
),
valence_sums AS (
  SELECT comment_id, sum(x) AS s
  FROM (SELECT comment_id, CAST(x AS DECIMAL(38, 12)) AS x FROM word_x UNION ALL SELECT * FROM emoji_x)
  GROUP BY comment_id
),
comment_scores AS (
  SELECT c.*, coalesce(v.s, 0) AS s0,
    CAST(coalesce(v.s, 0) + sign(coalesce(v.s, 0))
      * least(coalesce(length(c.text) - length(replace(c.text, '!', '')), 0), 4) * 0.292 AS DOUBLE) AS s1
  FROM comments c LEFT JOIN valence_sums v ON c.comment_id = v.comment_id
),
comment_sentiment AS (
  SELECT video_id, comment_id, parent_id, author, text, like_count, published_at, reply_count,
    is_reply, compound,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
      ELSE 'neutral' END AS label
  FROM (SELECT *, CASE WHEN s0 <> 0 THEN {_rnd("s1 / sqrt(s1 * s1 + 15.0)", 4)} ELSE 0.0 END AS compound
        FROM comment_scores)
),
scored_channel AS (
  SELECT s.*, m.channel_id FROM comment_sentiment s JOIN video_metadata m ON s.video_id = m.video_id
),
video_report AS (
  SELECT channel_id, video_id, title, strftime(published_at, '%Y-%m-%d') AS published_at, category_id,
    CASE WHEN category_id IS NOT NULL THEN {CATEGORY_NAME.format(c="category_id")} END AS category_name,
    duration_minutes, views, likes, comments, views_per_day,
    {_rnd("engagement_rate * 100", 2)} AS engagement_rate_pct
  FROM master_video
),
video_kpis AS (
  SELECT channel_id, count(*) AS n_videos,
    coalesce(sum(views), 0) AS total_views, coalesce(sum(likes), 0) AS total_likes,
    coalesce(sum(comments), 0) AS total_comments,
    {_exact_mean("engagement_rate", 5, 2, 2)} AS avg_engagement_rate_pct,
    {_exact_median("engagement_rate", 5, 2, 2)} AS median_engagement_rate_pct,
    {_exact_mean("views_per_day", 3, 3)} AS avg_views_per_day,
    {_exact_mean("duration_minutes", 2, 2)} AS avg_duration_minutes
  FROM master_video GROUP BY channel_id
),
category_perf AS (
  SELECT channel_id, category_id, {CATEGORY_NAME.format(c="category_id")} AS category_name,
    count(*) AS n_videos, avg(views) AS avg_views, avg(engagement_rate) AS avg_engagement,
    count(*) >= 3 AS reliable, {_exact_mean("views", 0, 1)} AS avg_views_1dp
  FROM master_video WHERE category_id IS NOT NULL GROUP BY channel_id, category_id
)
"""


def _q(body: str) -> str:
    return f"WITH {BASE.strip()}\n{body.strip()}\n"


INGEST_VIDEO_DETAILS = _q("SELECT * FROM video_metadata")
INGEST_COMMENTS = _q("SELECT * FROM comments")
LOAD_VIDEO_EXPORTS = _q("SELECT * FROM exports_typed")
CLEAN_DAILY_CHANNEL = _q("SELECT * FROM daily_channel")
CLEAN_COUNTRY_SHARES = _q("SELECT * FROM country_shares")
CLEAN_TRAFFIC_SHARES = _q("SELECT * FROM traffic_shares")
BUILD_MASTER_VIDEO = _q("SELECT * FROM master_video")
SCORE_COMMENT_SENTIMENT = _q(
    "SELECT comment_id, video_id, is_reply, compound, label FROM comment_sentiment"
)
VIDEO_SENTIMENT_ROLLUP = _q(
    """
SELECT video_id, count(*) AS n_comments_scored, avg(compound) AS avg_compound,
  avg(CASE WHEN label = 'positive' THEN 1.0 ELSE 0.0 END) * 100 AS pct_positive,
  avg(CASE WHEN label = 'negative' THEN 1.0 ELSE 0.0 END) * 100 AS pct_negative
FROM comment_sentiment GROUP BY video_id
"""
)
BUILD_VIDEO_ANALYSIS = _q(
    """
SELECT m.video_id, m.channel_id, m.title, m.views, m.engagement_rate, r.n_comments_scored,
  r.avg_compound, r.pct_positive, r.pct_negative
FROM master_video m LEFT JOIN (
  SELECT video_id, count(*) AS n_comments_scored, avg(compound) AS avg_compound,
    avg(CASE WHEN label = 'positive' THEN 1.0 ELSE 0.0 END) * 100 AS pct_positive,
    avg(CASE WHEN label = 'negative' THEN 1.0 ELSE 0.0 END) * 100 AS pct_negative
  FROM comment_sentiment GROUP BY video_id) r ON m.video_id = r.video_id
"""
)
CHANNEL_UPLOADS_PLAYLISTS = _q(
    """
SELECT channel_id, uploads AS uploads_playlist_id, uploads IS NOT NULL AS found FROM (
  SELECT channel_id, items[1].contentDetails.relatedPlaylists.uploads AS uploads,
    row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC,
      (items[1].contentDetails.relatedPlaylists.uploads) ASC NULLS LAST) AS rn
  FROM channel_pages) WHERE rn = 1
"""
)
PLAYLIST_VIDEO_IDS = _q(
    f"""
SELECT playlistId AS playlist_id, it.contentDetails.videoId AS video_id, count(*) AS listings,
  max({_instant("it.contentDetails.videoPublishedAt")}) AS video_published_at
FROM (SELECT playlistId, unnest(items) AS it FROM (SELECT DISTINCT * FROM upload_pages))
WHERE it.contentDetails.videoId IS NOT NULL
GROUP BY 1, 2
"""
)
CATEGORY_PERFORMANCE = _q(
    "SELECT channel_id, category_id, category_name, n_videos, avg_views, avg_engagement, reliable"
    " FROM category_perf"
)
TOP_CATEGORY = _q(
    f"""
SELECT c.channel_id, b.category_id, b.category_name, b.avg_views_1dp AS avg_views, b.n_videos
FROM (SELECT DISTINCT channel_id FROM master_video) c LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id
      ORDER BY avg_views DESC, category_id ASC) AS rn FROM category_perf WHERE reliable)
  WHERE rn = 1) b ON c.channel_id IS NOT DISTINCT FROM b.channel_id
"""
)
VIDEO_KPIS = _q("SELECT * FROM video_kpis")


def _pearson(x: str, y: str) -> str:
    return f"(regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0))"


ENGAGEMENT_CORRELATIONS = _q(
    f"""
SELECT channel_id,
  {_rnd(_pearson("duration_seconds", "engagement_rate"), 3)} AS corr_duration_engagement,
  {_rnd(_pearson("duration_seconds", "views"), 3)} AS corr_duration_views,
  {_rnd(_pearson("days_since_publish", "views_per_day"), 3)} AS corr_recency_views_per_day
FROM master_video GROUP BY channel_id
"""
)
PUBLISH_CADENCE = _q(
    """
SELECT channel_id, strftime(published_at, '%Y-%m') AS publish_month, count(*) AS n_videos
FROM master_video WHERE published_at IS NOT NULL GROUP BY 1, 2
"""
)
ENGAGEMENT_BY_DURATION_CLASS = _q(
    f"""
SELECT channel_id,
  CASE WHEN duration_seconds < 60 THEN 'short' WHEN duration_seconds < 1200 THEN 'medium'
    ELSE 'long' END AS duration_class,
  count(*) AS n_videos, coalesce(sum(views), 0) AS total_views,
  {_exact_mean("engagement_rate", 5, 2, 2)} AS avg_engagement_rate_pct
FROM master_video WHERE duration_seconds IS NOT NULL GROUP BY 1, 2
"""
)
PERIOD_GROWTH_90D = _q(
    f"""
SELECT channel_id, views_last_90d, views_prior_90d,
  {_rnd(_ratio("views_last_90d - views_prior_90d", "views_prior_90d") + " * 100", 1)} AS pct_change_90d,
  CASE WHEN {_rnd(_ratio("views_last_90d - views_prior_90d", "views_prior_90d") + " * 100", 1)} >= 0 THEN 'up'
       WHEN {_rnd(_ratio("views_last_90d - views_prior_90d", "views_prior_90d") + " * 100", 1)} < 0 THEN 'down'
  END AS trend
FROM (
  SELECT channel_id,
    coalesce(sum(views) FILTER (WHERE rn <= 90), 0) AS views_last_90d,
    CASE WHEN count(*) >= 180 THEN coalesce(sum(views) FILTER (WHERE rn > 90 AND rn <= 180), 0) END
      AS views_prior_90d
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY date DESC) AS rn
        FROM daily_channel)
  GROUP BY channel_id)
"""
)
SUBSCRIBER_TOTALS = _q(
    """
SELECT channel_id, coalesce(sum(subscribersGained), 0) AS total_subs_gained,
  coalesce(sum(subscribersLost), 0) AS total_subs_lost,
  coalesce(sum(subscribersGained), 0) - coalesce(sum(subscribersLost), 0) AS net_subs
FROM daily_channel GROUP BY channel_id
"""
)
DAILY_DATE_RANGE = _q(
    """
SELECT channel_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
FROM daily_channel GROUP BY channel_id
"""
)
_WEEKLY = f"""
SELECT cal.channel_id, cal.week_end, coalesce(s.views, 0) AS views,
  coalesce(s.subscribersGained, 0) AS subscribersGained,
  coalesce(s.subscribersLost, 0) AS subscribersLost
FROM (
  SELECT channel_id, CAST(unnest(generate_series(min(we), max(we), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM (SELECT channel_id, {_week_end("date")} AS we FROM daily_channel) GROUP BY channel_id
) cal LEFT JOIN (
  SELECT channel_id, {_week_end("date")} AS week_end, coalesce(sum(views), 0) AS views,
    coalesce(sum(subscribersGained), 0) AS subscribersGained,
    coalesce(sum(subscribersLost), 0) AS subscribersLost
  FROM daily_channel GROUP BY 1, 2
) s ON cal.channel_id = s.channel_id AND cal.week_end = s.week_end
"""
WEEKLY_TOTALS = _q(_WEEKLY)
TRAILING_YEAR_DAILY = _q(
    """
SELECT d.* FROM daily_channel d JOIN (SELECT channel_id, max(date) AS latest FROM daily_channel GROUP BY 1) l
  ON d.channel_id = l.channel_id
WHERE d.date >= l.latest - INTERVAL 365 DAY
"""
)
MONTHLY_CHANNEL_VIEWS = _q(
    f"""
SELECT a.channel_id, strftime(a.m, '%Y-%m') AS month, a.views,
  {_rnd(_ratio("a.views - b.views", "b.views") + " * 100", 1)} AS pct_change
FROM (SELECT channel_id, date_trunc('month', date) AS m, coalesce(sum(views), 0) AS views
      FROM daily_channel GROUP BY 1, 2) a
LEFT JOIN (SELECT channel_id, date_trunc('month', date) AS m, coalesce(sum(views), 0) AS views
      FROM daily_channel GROUP BY 1, 2) b
  ON a.channel_id = b.channel_id AND b.m = a.m - INTERVAL 1 MONTH
"""
)
SUBSCRIBER_CHURN_MONTHLY = _q(
    f"""
SELECT channel_id, month, gained, lost, {_rnd(_ratio("lost", "gained"), 3)} AS churn_ratio
FROM (SELECT channel_id, strftime(date, '%Y-%m') AS month,
        coalesce(sum(subscribersGained), 0) AS gained, coalesce(sum(subscribersLost), 0) AS lost
      FROM daily_channel GROUP BY 1, 2)
"""
)
DAILY_VIEW_ANOMALIES = _q(
    """
SELECT channel_id, date, views, baseline, views / baseline AS ratio FROM (
  SELECT channel_id, date, views,
    avg(views) OVER (PARTITION BY channel_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline,
    row_number() OVER (PARTITION BY channel_id ORDER BY date) AS rn
  FROM daily_channel)
WHERE rn > 28 AND views IS NOT NULL AND baseline IS NOT NULL AND baseline <> 0
  AND views >= 3 * baseline
"""
)
LATE_REVISION_AUDIT = _q(
    f"""
SELECT channel_id, day, n_exports, first_views, latest_views, latest_views - first_views AS delta FROM (
  SELECT channel_id, {_day("day")} AS day, count(DISTINCT exported_at) AS n_exports,
    first(views ORDER BY exported_at ASC, views ASC NULLS FIRST) AS first_views,
    first(views ORDER BY exported_at DESC, views DESC NULLS LAST) AS latest_views
  FROM daily_exports WHERE {_day("day")} IS NOT NULL GROUP BY 1, 2)
WHERE n_exports > 1
"""
)


def _top(table: str, order: str, k: int, cols: str, where: str = "TRUE") -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY {order}) AS INTEGER) AS rank
  FROM {table} WHERE {where})
WHERE rank <= {k}
"""


TOP_BY_ENGAGEMENT = _q(
    _top(
        "master_video",
        "engagement_rate DESC, video_id ASC",
        5,
        "channel_id, rank, video_id, title, engagement_rate, views, likes, comments",
        "engagement_rate IS NOT NULL",
    )
)
TOP_BY_VIEWS = _q(
    _top(
        "master_video",
        "views DESC, video_id ASC",
        5,
        "channel_id, rank, video_id, title, views, engagement_rate",
        "views IS NOT NULL",
    )
)
BOTTOM_BY_ENGAGEMENT = _q(
    _top(
        "master_video",
        "engagement_rate ASC, video_id ASC",
        5,
        "channel_id, rank, video_id, title, engagement_rate, views",
        "engagement_rate IS NOT NULL",
    )
)
TOP_VIDEOS_SERIES = _q(
    f"""
SELECT channel_id,
  CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views ASC, video_id DESC) AS INTEGER) AS position,
  video_id,
  CASE WHEN length(title) > 35 THEN substring(title, 1, 35) || '…' ELSE title END AS short_title,
  views
FROM ({_top("master_video", "views DESC, video_id ASC", 10, "*", "views IS NOT NULL")})
"""
)
TOP_COUNTRIES = _q(
    _top(
        "country_shares",
        "views DESC, country ASC",
        10,
        "channel_id, rank, country, views, pct_of_total_views",
        "country IS NOT NULL AND views IS NOT NULL",
    )
)
TOP_TRAFFIC_SOURCES = _q(
    f"""
SELECT *, {_rnd("pct_of_total_views", 0)} AS share_whole_pct FROM ({_top(
        "traffic_shares",
        "views DESC, insightTrafficSourceType ASC",
        3,
        "channel_id, rank, insightTrafficSourceType, views, pct_of_total_views",
        "insightTrafficSourceType IS NOT NULL AND views IS NOT NULL",
    )})
"""
)
LEADING_SEGMENTS = _q(
    f"""
SELECT ch.channel_id, c.country AS top_country, c.pct_of_total_views AS top_country_pct,
  t.insightTrafficSourceType AS top_traffic_source, t.pct_of_total_views AS top_traffic_source_pct
FROM (SELECT channel_id FROM country_exports UNION SELECT channel_id FROM source_exports) ch
LEFT JOIN ({_top("country_shares", "views DESC, country ASC", 1, "*", "country IS NOT NULL AND views IS NOT NULL")}) c
  ON ch.channel_id = c.channel_id
LEFT JOIN ({_top("traffic_shares", "views DESC, insightTrafficSourceType ASC", 1, "*", "insightTrafficSourceType IS NOT NULL AND views IS NOT NULL")}) t
  ON ch.channel_id = t.channel_id
"""
)
VIDEO_REPORT = _q("SELECT * FROM video_report")
COMMENT_REPORT = _q(
    """
SELECT video_id, CASE WHEN length(text) > 240 THEN substring(text, 1, 240) ELSE text END AS text,
  like_count, strftime(published_at, '%Y-%m-%d') AS published_at, compound, label
FROM comment_sentiment
"""
)
SORT_VIDEOS = _q(
    """
SELECT channel_id,
  CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views DESC NULLS LAST, video_id ASC) AS INTEGER)
    AS position,
  video_id, title, views, engagement_rate_pct
FROM video_report
"""
)
SEARCH_TITLES = _q(
    """
SELECT r.channel_id, r.video_id, r.title, c.n_matched, c.n_total
FROM video_report r JOIN (
  SELECT channel_id, count(*) FILTER (WHERE coalesce(contains(lower(title), 'guide'), false)) AS n_matched,
    count(*) AS n_total FROM video_report GROUP BY channel_id) c
  ON r.channel_id IS NOT DISTINCT FROM c.channel_id
WHERE coalesce(contains(lower(r.title), 'guide'), false)
"""
)
FLAG_ABOVE_AVERAGE = _q(
    """
SELECT r.channel_id, r.video_id, r.engagement_rate_pct, k.avg_engagement_rate_pct AS channel_avg_pct,
  coalesce(r.engagement_rate_pct > k.avg_engagement_rate_pct, false) AS above_average
FROM video_report r LEFT JOIN video_kpis k ON r.channel_id IS NOT DISTINCT FROM k.channel_id
"""
)
DURATION_ENGAGEMENT_POINTS = _q(
    """
SELECT channel_id, video_id, duration_minutes, engagement_rate_pct FROM video_report
WHERE duration_minutes IS NOT NULL AND engagement_rate_pct IS NOT NULL
"""
)
RECENT_COMMENTS = _q(
    _top(
        """(SELECT channel_id, comment_id, video_id,
             CASE WHEN length(text) > 240 THEN substring(text, 1, 240) ELSE text END AS text,
             strftime(published_at, '%Y-%m-%d') AS published_at, compound, label FROM scored_channel)""",
        "published_at DESC NULLS LAST, comment_id ASC",
        25,
        "channel_id, rank, comment_id, video_id, text, published_at, compound, label",
    )
)
CHANNEL_LEADERBOARD = _q(
    """
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel_id ASC) AS INTEGER) AS rank,
  channel_id, n_videos, total_views, median_engagement_rate_pct FROM video_kpis
"""
)
SENTIMENT_DISTRIBUTION = _q(
    f"""
SELECT channel_id, label, n, {_exact_ratio("n", "t", 1, 2)} AS pct
FROM (SELECT channel_id, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY channel_id) AS t
      FROM scored_channel GROUP BY 1, 2)
"""
)
SENTIMENT_BREAKDOWN = _q(
    """
SELECT c.channel_id, l.label, count(s.comment_id) AS n
FROM (SELECT DISTINCT channel_id FROM scored_channel) c
CROSS JOIN (VALUES ('positive'), ('neutral'), ('negative')) l(label)
LEFT JOIN scored_channel s ON s.channel_id IS NOT DISTINCT FROM c.channel_id AND s.label = l.label
GROUP BY 1, 2
"""
)
CATEGORY_SENTIMENT = _q(
    f"""
SELECT s.channel_id, m.category_id, count(*) AS n_comments, {_exact_mean("compound", 4, 4)} AS avg_compound,
  {_exact_ratio("count(*) FILTER (WHERE label = 'positive')", "count(*)", 1, 2)} AS pct_positive,
  {_exact_ratio("count(*) FILTER (WHERE label = 'negative')", "count(*)", 1, 2)} AS pct_negative
FROM scored_channel s JOIN video_metadata m ON s.video_id = m.video_id
WHERE m.category_id IS NOT NULL GROUP BY 1, 2
"""
)
WEEKLY_COMMENT_SENTIMENT = _q(
    f"""
SELECT channel_id, {_week_end("published_at")} AS week_end, count(*) AS n_comments,
  count(*) FILTER (WHERE label = 'negative') AS n_negative, {_exact_mean("compound", 4, 4)} AS avg_compound
FROM scored_channel WHERE published_at IS NOT NULL GROUP BY 1, 2
"""
)
TOP_COMMENTERS = _q(
    """
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, author ASC) AS INTEGER) AS rank, * FROM (
  SELECT author, count(*) AS n_comments, count(DISTINCT video_id) AS n_videos,
    coalesce(sum(like_count), 0) AS total_likes
  FROM comments WHERE author IS NOT NULL GROUP BY author
  ORDER BY n_comments DESC, author ASC LIMIT 100)
"""
)
REPLY_COVERAGE = _q(
    """
SELECT video_id, count(*) FILTER (WHERE parent_id IS NULL) AS n_top_level,
  coalesce(sum(reply_count) FILTER (WHERE parent_id IS NULL), 0) AS declared_replies,
  count(*) FILTER (WHERE parent_id IS NOT NULL) AS fetched_replies,
  coalesce(sum(reply_count) FILTER (WHERE parent_id IS NULL), 0)
    - count(*) FILTER (WHERE parent_id IS NOT NULL) AS missing_replies
FROM comments GROUP BY video_id
"""
)
REPEATED_COMMENT_TEXT = _q(
    f"""
SELECT norm_text, count(DISTINCT comment_id) AS n_comments, count(DISTINCT video_id) AS n_videos,
  count(DISTINCT author) AS n_authors
FROM (SELECT lower(regexp_replace({_strip("text")}, '{WS}+', ' ', 'g')) AS norm_text, comment_id,
        video_id, author FROM comments)
WHERE norm_text IS NOT NULL AND norm_text <> ''
GROUP BY norm_text HAVING count(DISTINCT comment_id) >= 5 AND count(DISTINCT video_id) >= 2
"""
)
EMOJI_USAGE = _q(
    f"""
SELECT e.token, coalesce(u.occurrences, 0) AS occurrences, coalesce(u.n_comments, 0) AS n_comments
FROM (SELECT token FROM lexicon_terms WHERE kind = 'emoji') e LEFT JOIN (
  SELECT sym AS token, count(*) AS occurrences, count(DISTINCT comment_id) AS n_comments
  FROM (SELECT comment_id, unnest(regexp_extract_all(text, '{SYMBOL}')) AS sym FROM comments)
  GROUP BY sym) u ON e.token = u.token
"""
)
COMMENT_ACTIVITY_DAILY = _q(
    """
SELECT video_id, CAST(published_at AS DATE) AS day,
  count(*) FILTER (WHERE parent_id IS NULL) AS n_top_level,
  count(*) FILTER (WHERE parent_id IS NOT NULL) AS n_replies
FROM comments WHERE published_at IS NOT NULL GROUP BY 1, 2
"""
)
EARLY_COMMENT_VELOCITY = _q(
    f"""
SELECT video_id, n_comments, n_first_week, {_rnd(_ratio("n_first_week", "n_comments"), 4)} AS first_week_share
FROM (
  SELECT v.video_id, count(c.comment_id) AS n_comments,
    count(c.comment_id) FILTER (WHERE c.published_at >= v.published_at
      AND c.published_at < v.published_at + INTERVAL 7 DAY) AS n_first_week
  FROM video_metadata v LEFT JOIN comments c ON c.video_id = v.video_id
  WHERE v.published_at IS NOT NULL GROUP BY v.video_id)
"""
)
COUNTRY_CONCENTRATION = _q(
    f"""
SELECT channel_id, count(*) AS n_countries, {_rnd("max(v) / sum(v)", 4)} AS top_share,
  {_rnd("sum((v / t) * (v / t))", 4)} AS hhi
FROM (SELECT channel_id, country, CAST(sum(views) AS DOUBLE) AS v,
        CAST(sum(sum(views)) OVER (PARTITION BY channel_id) AS DOUBLE) AS t
      FROM country_exports WHERE country IS NOT NULL AND views IS NOT NULL GROUP BY 1, 2)
WHERE t > 0 GROUP BY channel_id
"""
)
UPLOADS_COVERAGE = _q(
    """
SELECT p.channel_id, count(l.video_id) AS n_listed,
  count(l.video_id) FILTER (WHERE l.video_id IN (SELECT id FROM video_items)) AS n_with_details,
  count(l.video_id) FILTER (WHERE l.video_id IN (SELECT video_id FROM exports_typed)) AS n_in_export,
  count(l.video_id) FILTER (WHERE l.video_id IN (SELECT video_id FROM comments)) AS n_with_comments
FROM (SELECT channel_id, uploads FROM (
        SELECT channel_id, items[1].contentDetails.relatedPlaylists.uploads AS uploads,
          row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC,
            (items[1].contentDetails.relatedPlaylists.uploads) ASC NULLS LAST) AS rn
        FROM channel_pages) WHERE rn = 1 AND uploads IS NOT NULL) p
LEFT JOIN (SELECT DISTINCT playlistId, it.contentDetails.videoId AS video_id
           FROM (SELECT playlistId, unnest(items) AS it FROM upload_pages)
           WHERE it.contentDetails.videoId IS NOT NULL) l ON l.playlistId = p.uploads
GROUP BY p.channel_id
"""
)
VIDEO_SOURCE_MISMATCHES = _q(
    f"""
SELECT channel_id, count(*) AS n_pairs,
  count(*) FILTER (WHERE coalesce(published_at_meta <> published_at_analytics, true)) AS published_at_mismatches,
  count(*) FILTER (WHERE coalesce(category_id_meta <> category_id_analytics, true)) AS category_mismatches,
  count(*) FILTER (WHERE coalesce({_duration("duration_iso8601")} <> duration_seconds, true)) AS duration_mismatches
FROM merged GROUP BY channel_id
"""
)
EXPLORE_TOP_VIDEOS = _q(
    _top(
        """(SELECT *, coalesce(CAST(likes AS DOUBLE) / NULLIF(CAST(views AS DOUBLE), 0), 0) * 100
               AS like_engagement_pct
             FROM (SELECT DISTINCT channel_id, video_id, title, published_at, category_id,
                     duration_seconds, views, likes, comments FROM exports_typed))""",
        "views DESC, video_id ASC",
        10,
        "channel_id, rank, video_id, title, views, likes, like_engagement_pct",
        "views IS NOT NULL",
    )
)
STREAM_COMMENT_COUNTS = _q(
    """
SELECT p.video_id, coalesce(c.n, 0) AS n_comments, coalesce(c.top, 0) AS n_top_level,
  coalesce(c.rep, 0) AS n_replies, c.last AS last_published_at
FROM (SELECT DISTINCT video_id FROM thread_pages) p LEFT JOIN (
  SELECT video_id, count(*) AS n, count(*) FILTER (WHERE parent_id IS NULL) AS top,
    count(*) FILTER (WHERE parent_id IS NOT NULL) AS rep, max(published_at) AS last
  FROM comments GROUP BY video_id) c ON p.video_id = c.video_id
"""
)

REFRESH_VIDEO_DETAILS = _q(
    """
SELECT video_id, channel_id, title, published_at, category_id, duration_iso8601, view_count,
  like_count, comment_count, thumbnail_url, privacy_status FROM video_metadata
"""
)

# Query name -> reference statement.
VIDEO_METADATA_HISTORY = _q(
    f"""
, fetches AS (
  SELECT DISTINCT id AS video_id, fetched_at, snippet.title AS title, snippet.description AS description,
    coalesce(array_to_string(snippet.tags, '|'), '') AS tags,
    {_whole("snippet.categoryId", "INTEGER")} AS category_id, status.privacyStatus AS privacy_status,
    {_whole("statistics.viewCount", "BIGINT")} AS view_count
  FROM video_items WHERE id IN (SELECT video_id FROM listed_ids)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at) AS n FROM fetches
),
runs AS (
  SELECT a.*, sum(CASE WHEN b.video_id IS NOT NULL AND a.title IS NOT DISTINCT FROM b.title
      AND a.description IS NOT DISTINCT FROM b.description AND a.tags = b.tags
      AND a.category_id IS NOT DISTINCT FROM b.category_id
      AND a.privacy_status IS NOT DISTINCT FROM b.privacy_status THEN 0 ELSE 1 END)
    OVER (PARTITION BY a.video_id ORDER BY a.n) AS version
  FROM numbered a LEFT JOIN numbered b ON a.video_id = b.video_id AND a.n = b.n + 1
)
SELECT video_id, CAST(version AS INTEGER) AS version, any_value(title) AS title,
  any_value(description) AS description, any_value(tags) AS tags, any_value(category_id) AS category_id,
  any_value(privacy_status) AS privacy_status, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY video_id ORDER BY version) AS valid_to, count(*) AS n_fetches,
  list(view_count ORDER BY n)[1] AS first_view_count, list(view_count ORDER BY n)[-1] AS last_view_count
FROM runs GROUP BY video_id, version
"""
)
CHANNEL_AUDIENCE_OVERLAP = _q(
    """
, heard AS (
  SELECT DISTINCT m.channel_id, c.author FROM comments c JOIN video_metadata m USING (video_id)
  WHERE c.author IS NOT NULL AND m.channel_id IS NOT NULL
),
sizes AS (SELECT channel_id, count(*) AS n FROM heard GROUP BY 1)
SELECT p.*, a.n AS authors_a, b.n AS authors_b, p.shared_authors / (a.n + b.n - p.shared_authors) AS jaccard
FROM (
  SELECT x.channel_id AS channel_a, y.channel_id AS channel_b, count(*) AS shared_authors
  FROM heard x JOIN heard y ON x.author = y.author AND x.channel_id < y.channel_id GROUP BY 1, 2
) p JOIN sizes a ON a.channel_id = channel_a JOIN sizes b ON b.channel_id = channel_b
"""
)
_VIDEO_DAILY = f"""
, video_days AS (
  SELECT video_id, date, max(views) AS views FROM video_daily_views
  WHERE date IS NOT NULL AND views >= 0 GROUP BY 1, 2
),
video_daily AS (
  SELECT d.video_id, d.date, m.channel_id, CAST(d.date - CAST(m.published_at AS DATE) AS INTEGER) AS age_days, d.views,
    {_rnd("avg(d.views) OVER (PARTITION BY d.video_id ORDER BY d.date ROWS 6 PRECEDING)", 2)} AS views_7d_avg,
    sum(d.views) OVER (PARTITION BY d.video_id ORDER BY d.date) AS cumulative_views
  FROM video_days d LEFT JOIN video_metadata m USING (video_id)
)"""
VIDEO_DAILY_TREND = _q(_VIDEO_DAILY + " SELECT * FROM video_daily")
_SPIKES = (
    _VIDEO_DAILY
    + """,
channel_days AS (
  SELECT channel_id, date, sum(views) AS total FROM video_daily WHERE channel_id IS NOT NULL GROUP BY 1, 2
),
with_baseline AS (
  SELECT t.channel_id, t.date, t.total, t.date - (SELECT min(f.date) FROM channel_days f WHERE f.channel_id = t.channel_id) AS age,
    (SELECT sum(b.total) FROM channel_days b WHERE b.channel_id = t.channel_id
      AND b.date BETWEEN t.date - 28 AND t.date - 1) AS before
  FROM channel_days t
),
spikes AS (
  SELECT s.channel_id, s.date, s.total AS channel_views, s.before / 28 AS baseline, v.video_id, v.views AS video_views,
    v.age_days, v.views / s.total AS video_share, c.subscribersGained AS subscribers_gained,
    c.subscribersLost AS subscribers_lost
  FROM with_baseline s JOIN video_daily v ON v.channel_id = s.channel_id AND v.date = s.date
  LEFT JOIN daily_channel c ON c.channel_id = s.channel_id AND c.date = s.date
  WHERE s.age >= 28 AND s.before > 0 AND s.total * 28 >= s.before * 3
  QUALIFY row_number() OVER (PARTITION BY s.channel_id, s.date ORDER BY v.views DESC, v.video_id) = 1
)"""
)
SPIKE_DRIVERS = _q(_SPIKES + " SELECT * FROM spikes")
SPIKE_VIDEO_TRAITS = _q(
    _SPIKES
    + f""",
held AS (
  SELECT channel_id, video_id, 'category' AS trait, {CATEGORY_NAME.format(c="category_id")} AS value FROM master_video
  UNION SELECT channel_id, video_id, 'duration_class', CASE WHEN duration_seconds < 60 THEN 'short'
    WHEN duration_seconds < 1200 THEN 'medium' WHEN duration_seconds >= 1200 THEN 'long' END FROM master_video
  UNION SELECT channel_id, video_id, 'weekday', CAST(isodow(published_at) AS VARCHAR) FROM master_video
),
channels AS (
  SELECT channel_id, count(DISTINCT video_id) AS n,
    count(DISTINCT video_id) FILTER (WHERE video_id IN (SELECT video_id FROM spikes)) AS s
  FROM master_video GROUP BY 1
),
counted AS (
  SELECT channel_id, trait, value, count(*) AS n_videos,
    count(*) FILTER (WHERE video_id IN (SELECT video_id FROM spikes)) AS n_spike_videos
  FROM held WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT k.*, n_spike_videos / n_videos AS spike_rate,
  CASE WHEN c.s > 0 THEN (n_spike_videos / n_videos) / (c.s / c.n) END AS lift
FROM counted k JOIN channels c ON c.channel_id IS NOT DISTINCT FROM k.channel_id
"""
)

REFERENCE_SQL = {
    "channel_audience_overlap": CHANNEL_AUDIENCE_OVERLAP,
    "video_daily_trend": VIDEO_DAILY_TREND,
    "spike_drivers": SPIKE_DRIVERS,
    "spike_video_traits": SPIKE_VIDEO_TRAITS,
    "build_master_video": BUILD_MASTER_VIDEO,
    "score_comment_sentiment": SCORE_COMMENT_SENTIMENT,
    "video_sentiment_rollup": VIDEO_SENTIMENT_ROLLUP,
    "build_video_analysis": BUILD_VIDEO_ANALYSIS,
    "category_performance": CATEGORY_PERFORMANCE,
    "top_category": TOP_CATEGORY,
    "video_kpis": VIDEO_KPIS,
    "engagement_correlations": ENGAGEMENT_CORRELATIONS,
    "publish_cadence": PUBLISH_CADENCE,
    "engagement_by_duration_class": ENGAGEMENT_BY_DURATION_CLASS,
    "period_growth_90d": PERIOD_GROWTH_90D,
    "subscriber_totals": SUBSCRIBER_TOTALS,
    "daily_date_range": DAILY_DATE_RANGE,
    "weekly_totals": WEEKLY_TOTALS,
    "trailing_year_daily": TRAILING_YEAR_DAILY,
    "monthly_channel_views": MONTHLY_CHANNEL_VIEWS,
    "subscriber_churn_monthly": SUBSCRIBER_CHURN_MONTHLY,
    "daily_view_anomalies": DAILY_VIEW_ANOMALIES,
    "late_revision_audit": LATE_REVISION_AUDIT,
    "top_by_engagement": TOP_BY_ENGAGEMENT,
    "top_by_views": TOP_BY_VIEWS,
    "bottom_by_engagement": BOTTOM_BY_ENGAGEMENT,
    "top_videos_series": TOP_VIDEOS_SERIES,
    "top_countries": TOP_COUNTRIES,
    "top_traffic_sources": TOP_TRAFFIC_SOURCES,
    "leading_segments": LEADING_SEGMENTS,
    "video_report": VIDEO_REPORT,
    "comment_report": COMMENT_REPORT,
    "sort_videos": SORT_VIDEOS,
    "search_titles": SEARCH_TITLES,
    "flag_above_average": FLAG_ABOVE_AVERAGE,
    "duration_engagement_points": DURATION_ENGAGEMENT_POINTS,
    "recent_comments": RECENT_COMMENTS,
    "channel_leaderboard": CHANNEL_LEADERBOARD,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION,
    "sentiment_breakdown": SENTIMENT_BREAKDOWN,
    "category_sentiment": CATEGORY_SENTIMENT,
    "weekly_comment_sentiment": WEEKLY_COMMENT_SENTIMENT,
    "top_commenters": TOP_COMMENTERS,
    "reply_coverage": REPLY_COVERAGE,
    "repeated_comment_text": REPEATED_COMMENT_TEXT,
    "emoji_usage": EMOJI_USAGE,
    "comment_activity_daily": COMMENT_ACTIVITY_DAILY,
    "early_comment_velocity": EARLY_COMMENT_VELOCITY,
    "country_concentration": COUNTRY_CONCENTRATION,
    "video_source_mismatches": VIDEO_SOURCE_MISMATCHES,
    "explore_top_videos": EXPLORE_TOP_VIDEOS,
    "upsert_comments": INGEST_COMMENTS,
    "refresh_video_details_upsert": REFRESH_VIDEO_DETAILS,
    "stream_weekly_views": WEEKLY_TOTALS,
    "stream_comment_counts": STREAM_COMMENT_COUNTS,
}
