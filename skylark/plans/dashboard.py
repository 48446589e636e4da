"""Dashboard jobs: the home page panels, summaries, cross-tabs and hourly top lists.

Every panel takes `now` as a parameter (default: the end of the landed span)
and reads the enriched posts, so Spark prunes each panel to the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.operators import panels, regions, reports, scoring
from skylark.operators.panels import DEFAULT_NOW, in_range
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir

DEFAULT_VIEWPORT = (-60.0, -120.0, 20.0, -30.0)


def post_timeline(spark: SparkSession, folder: str, now=DEFAULT_NOW, series=None) -> DataFrame:
    """Scored posts per minute per country series over two hours, zeros filled."""
    inp = Inputs(spark, folder)
    return panels.post_timeline(spark, inp.timed_recent(now), list(series or inp.series), now)


def post_timeline_any_field(spark: SparkSession, folder: str, now=DEFAULT_NOW, series=None) -> DataFrame:
    """Per-minute series counts matching any series word in the text or country."""
    inp = Inputs(spark, folder)
    return panels.post_timeline_any_field(spark, inp.timed_recent(now), list(series or inp.series), now)


def emoji_timeline(spark: SparkSession, folder: str, now=DEFAULT_NOW, series=None) -> DataFrame:
    """Emoji posts per minute per country series over two hours, zeros filled."""
    inp = Inputs(spark, folder)
    emoji_posts = inp.timed_recent(now).where(F.col("emoji").isNotNull())
    return panels.post_timeline(spark, emoji_posts, list(series or inp.series), now)


def geo_heatmap(spark: SparkSession, folder: str, now=DEFAULT_NOW, precision: int = 2) -> DataFrame:
    """Scored posts of the last two hours per geohash cell with the cell's mean point."""
    return panels.geo_heatmap(Inputs(spark, folder).timed_recent(now), now, precision)


def viewport_heatmap(spark: SparkSession, folder: str, now=DEFAULT_NOW, precision: int = 2,
                     viewport=DEFAULT_VIEWPORT) -> DataFrame:
    """The heat map limited to the posts whose point lies in the visible viewport."""
    south, west, north, east = viewport
    p = G.parse_location(F.col("location"))
    posts = Inputs(spark, folder).timed_recent(now).where(
        regions.in_viewport(p["lat"], p["lon"], south, west, north, east)
    )
    return panels.geo_heatmap(posts, now, precision)


def text_sentiment_share(spark: SparkSession, folder: str, now=DEFAULT_NOW, size: int = 5) -> DataFrame:
    """Top text labels of the last two hours with counts and shares."""
    posts = Inputs(spark, folder).enriched_recent(now).where(in_range(F.col("created_at"), now))
    return panels.top_share(posts, "text_sentiment", size)


def emoji_sentiment_share(spark: SparkSession, folder: str, now=DEFAULT_NOW, size: int = 5) -> DataFrame:
    """Top emoji labels of the last two hours with counts and shares."""
    posts = Inputs(spark, folder).enriched_recent(now).where(in_range(F.col("created_at"), now))
    return panels.top_share(posts, "emoji_sentiment", size)


def emoji_cloud(spark: SparkSession, folder: str, now=DEFAULT_NOW, size: int = 50) -> DataFrame:
    """Top whole emoji strings of the last two hours with display weights."""
    return panels.emoji_cloud(Inputs(spark, folder).timed_recent(now), now, size)


def country_emoji_share(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Per country, each emoji label's count and share of the country's emoji posts in the last two hours."""
    posts = Inputs(spark, folder).enriched_recent(now).where(
        F.col("emoji").isNotNull() & F.col("country").isNotNull() & in_range(F.col("created_at"), now)
    )
    counts = posts.groupBy("country", F.col("emoji_sentiment").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "country", "label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("country"))).alias("share")
    )


def region_sentiment_summary(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Per country over the last two hours: labels, shares, emoji posts and top emoji."""
    return reports.region_sentiment_summary(Inputs(spark, folder).enriched_recent(now), now)


def country_sentiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Scored posts per country, UTC hour and label over all time."""
    return reports.country_sentiment_timeline(Inputs(spark, folder).enriched())


def emoji_sentiment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Text label against emoji label for all emoji posts."""
    posts = Inputs(spark, folder).enriched().where(F.col("emoji").isNotNull())
    return reports.crosstab_share(posts, "text_sentiment", "emoji_sentiment")


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon text label against word-list label for all scored posts."""
    inp = Inputs(spark, folder)
    labelled = scoring.with_wordlist_label(inp.enriched(), inp.word_lists)
    return reports.crosstab_share(labelled, "text_sentiment", "wordlist_sentiment")


def hourly_top_emoji(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three most used single emoji per country and UTC hour."""
    return reports.hourly_top_emoji(Inputs(spark, folder).timed(), k)


def hourly_top_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten most frequent content terms per UTC hour."""
    inp = Inputs(spark, folder)
    return reports.hourly_top_terms(inp.timed(), inp.stop_words, k)


def home_dashboard(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Every home-page panel refreshed from one pass over the posts.

    The last two hours of enriched posts are scored once and written to the
    shared folder (cutting the lineage, so a lost executor does not redo the
    scoring); every panel reads that table. The headline totals read all posts.
    The panels are returned as one long table: panel name, key, minute, n and
    a value (share, weight or mean point).
    """
    inp = Inputs(spark, folder)
    enriched = inp.enriched_recent(now)
    recent_path = f"{new_run_dir(spark, 'home_dashboard')}/recent"
    (
        enriched.where(in_range(F.col("created_at"), now))
        .select("post_id", "created_at", "country", "location", "emoji", "text_sentiment", "emoji_sentiment")
        .write.parquet(recent_path)
    )
    recent = spark.read.parquet(recent_path)
    series = inp.series

    def rows(df, panel, key, minute=None, n="n", value=None, value2=None):
        return df.select(
            F.lit(panel).alias("panel"),
            F.col(key).cast("string").alias("key") if key else F.lit(None).cast("string").alias("key"),
            (F.col(minute) if minute else F.lit(None).cast("timestamp")).alias("minute"),
            F.col(n).cast("long").alias("n"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
            (F.col(value2) if value2 else F.lit(None)).cast("double").alias("value2"),
        )

    totals = panels.headline_totals(inp.posts)
    out = (
        rows(totals.select(F.lit("raw_posts").alias("k"), F.col("raw_posts").alias("n")), "headline", "k")
        .unionByName(rows(totals.select(F.lit("scored_posts").alias("k"), F.col("scored_posts").alias("n")), "headline", "k"))
        .unionByName(rows(totals.select(F.lit("emoji_posts").alias("k"), F.col("emoji_posts").alias("n")), "headline", "k"))
        .unionByName(rows(panels.post_timeline(spark, recent, series, now), "post_timeline", "country", "minute"))
        .unionByName(rows(panels.post_timeline(spark, recent.where(F.col("emoji").isNotNull()), series, now),
                          "emoji_timeline", "country", "minute"))
        .unionByName(rows(panels.geo_heatmap(recent, now), "geo_heatmap", "geohash", value="lat", value2="lon"))
        .unionByName(rows(panels.emoji_cloud(recent, now), "emoji_cloud", "emoji", value="weight"))
        .unionByName(rows(panels.top_share(recent, "text_sentiment"), "text_sentiment_share", "label", value="share"))
        .unionByName(rows(panels.top_share(recent, "emoji_sentiment"), "emoji_sentiment_share", "label", value="share"))
    )
    return out


# Reference SQL (DuckDB, tables registered as views by name), for now = 2026-05-06T00:00:00Z.
_TIMED = f"SELECT country, {Q.parse_ts('created_at')} AS created_at, text FROM ({Q.SCORED})"
_GRID = """
SELECT s.country, m.minute FROM (SELECT DISTINCT country FROM geo_regions) s,
  (SELECT unnest(generate_series(TIMESTAMP '2026-05-05 22:00:00', TIMESTAMP '2026-05-06 00:00:00', INTERVAL 1 MINUTE)) AS minute) m
"""
POST_TIMELINE_SQL = f"""
WITH p AS ({_TIMED}),
c AS (SELECT country, date_trunc('minute', created_at) AS minute, count(*) AS n FROM p WHERE {Q.recent()} GROUP BY ALL)
SELECT g.country, g.minute, coalesce(c.n, 0) AS n FROM ({_GRID}) g LEFT JOIN c ON c.country = g.country AND c.minute = g.minute
"""
EMOJI_TIMELINE_SQL = f"""
WITH p AS (SELECT * FROM ({_TIMED}) WHERE len({Q.emojis('text')}) > 0),
c AS (SELECT country, date_trunc('minute', created_at) AS minute, count(*) AS n FROM p WHERE {Q.recent()} GROUP BY ALL)
SELECT g.country, g.minute, coalesce(c.n, 0) AS n FROM ({_GRID}) g LEFT JOIN c ON c.country = g.country AND c.minute = g.minute
"""


def _share_sql(label: str) -> str:
    return f"""
WITH e AS ({Q.ENRICHED}),
r AS (
  SELECT {label} AS label, count(*) AS n FROM e WHERE {Q.recent()} AND {label} IS NOT NULL
  GROUP BY 1 ORDER BY n DESC, label LIMIT 5
)
SELECT label, n, n / sum(n) OVER () AS share FROM r
"""


TEXT_SENTIMENT_SHARE_SQL = _share_sql("text_sentiment")
EMOJI_SENTIMENT_SHARE_SQL = _share_sql("emoji_sentiment")
EMOJI_CLOUD_SQL = f"""
WITH e AS ({Q.ENRICHED}),
r AS (SELECT emoji, count(*) AS n FROM e WHERE {Q.recent()} AND emoji IS NOT NULL GROUP BY 1 ORDER BY n DESC, emoji LIMIT 50)
SELECT emoji, n,
  CASE WHEN max(n) OVER () = min(n) OVER () THEN 18.0
       ELSE 18 + 54 * (ln(n) - ln(min(n) OVER ())) / (ln(max(n) OVER ()) - ln(min(n) OVER ())) END AS weight
FROM r
"""
COUNTRY_SENTIMENT_TIMELINE_SQL = f"""
SELECT country, date_trunc('hour', created_at) AS hour, text_sentiment AS label, count(*) AS n
FROM ({Q.ENRICHED}) WHERE country IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""
EMOJI_SENTIMENT_AGREEMENT_SQL = f"""
SELECT text_sentiment, emoji_sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({Q.ENRICHED}) WHERE emoji IS NOT NULL GROUP BY ALL
"""
SCORER_AGREEMENT_SQL = f"""
SELECT t.text_sentiment, w.wordlist_sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({Q.TEXT_SENTIMENT}) t JOIN ({Q.WORDLIST_SCORES}) w ON w.post_id = t.post_id GROUP BY ALL
"""
HOURLY_TOP_EMOJI_SQL = f"""
WITH p AS (
  SELECT country, date_trunc('hour', created_at) AS hour, unnest({Q.emojis('text')}) AS emoji
  FROM ({_TIMED}) WHERE country IS NOT NULL AND created_at IS NOT NULL
),
c AS (SELECT country, hour, emoji, count(*) AS n FROM p GROUP BY ALL)
SELECT country, hour, CAST(rk AS INTEGER) AS rank, emoji, n
FROM (SELECT *, row_number() OVER (PARTITION BY country, hour ORDER BY n DESC, emoji) AS rk FROM c) WHERE rk <= 3
"""
REGION_SENTIMENT_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM ({Q.ENRICHED}) WHERE country IS NOT NULL AND {Q.recent()}),
base AS (
  SELECT country, count(*) AS posts,
    count(*) FILTER (WHERE text_sentiment = 'pos') AS pos,
    count(*) FILTER (WHERE text_sentiment = 'neg') AS neg,
    count(*) FILTER (WHERE text_sentiment = 'neu') AS neu,
    count(*) FILTER (WHERE emoji IS NOT NULL) AS emoji_posts
  FROM r GROUP BY country
),
ic AS (SELECT country, e, count(*) AS n FROM (SELECT country, unnest({Q.emojis('text')}) AS e FROM r) GROUP BY ALL),
top AS (SELECT country, e AS top_emoji FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, e) AS rk FROM ic) WHERE rk = 1)
SELECT b.country, b.posts, b.pos, b.neg, b.neu, b.pos / b.posts AS pos_share, b.neg / b.posts AS neg_share,
  b.emoji_posts, t.top_emoji
FROM base b LEFT JOIN top t ON t.country = b.country
"""
POST_TIMELINE_ANY_FIELD_SQL = f"""
WITH p AS (SELECT {Q.tokens('text')} || {Q.tokens("coalesce(country, '')")} AS tk, created_at FROM ({_TIMED})),
s AS (SELECT DISTINCT country AS series, {Q.tokens('country')} AS st FROM geo_regions),
c AS (
  SELECT s.series AS country, date_trunc('minute', p.created_at) AS minute, count(*) AS n
  FROM p, s WHERE {Q.recent()} AND len(s.st) > 0 AND list_has_any(p.tk, s.st) GROUP BY ALL
)
SELECT g.country, g.minute, coalesce(c.n, 0) AS n FROM ({_GRID}) g LEFT JOIN c ON c.country = g.country AND c.minute = g.minute
"""
_HEAT_POINTS = f"""
SELECT post_id, text, created_at, {Q.parse_point('location')} AS point FROM ({Q.ENRICHED})
"""


def _heatmap_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {Q.geohash('point.lat', 'point.lon', 2)} AS geohash, count(*) AS n, avg(point.lat) AS lat, avg(point.lon) AS lon
FROM ({_HEAT_POINTS}) WHERE point IS NOT NULL AND {Q.recent()} AND {where} GROUP BY 1
"""


GEO_HEATMAP_SQL = _heatmap_sql()
VIEWPORT_HEATMAP_SQL = _heatmap_sql("point.lat BETWEEN -60 AND 20 AND point.lon BETWEEN -120 AND -30")
PHRASE_HEATMAP_SQL = _heatmap_sql(
    f"contains(chr(1) || array_to_string({Q.tokens('text')}, chr(1)) || chr(1), chr(1) || 'hello' || chr(1) || 'world' || chr(1))"
)
COUNTRY_EMOJI_SHARE_SQL = f"""
SELECT country, emoji_sentiment AS label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM ({Q.ENRICHED}) WHERE emoji IS NOT NULL AND country IS NOT NULL AND {Q.recent()} GROUP BY country, emoji_sentiment
"""
