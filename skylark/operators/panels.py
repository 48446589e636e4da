"""Dashboard panels over enriched posts: timelines, heat maps, shares, emoji cloud.

Each panel reads the enriched posts (see scoring.enrich), filters to the
trailing two-hour range and aggregates. Aggregations are partial + final hash
aggregates, so a hot country or label is absorbed by map-side combining.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.functions.emoji import extract_emojis
from skylark.functions import text as X
from skylark.functions import times as TM
from skylark.functions.core import bind

DEFAULT_NOW = "2026-05-06T00:00:00Z"
TWO_HOURS = _dt.timedelta(hours=2)


def in_range(ts: Column, now, span: _dt.timedelta = TWO_HOURS) -> Column:
    """ts within [now - span, now], both ends included."""
    end = TM.to_instant(now)
    return ts.between(TM.ts_literal(end - span), TM.ts_literal(end))


# Date partition column of a landed posts table (the UTC date of created_at).
PARTITION_DATE = "event_date"


def prune_to_range(posts: DataFrame, now, span: _dt.timedelta = TWO_HOURS) -> DataFrame:
    """Keep only the date partitions that can hold posts of [now - span, now].

    When the posts table is partitioned by event_date, Spark turns this into
    partition filters and lists only those folders; on an unpartitioned table
    it is a no-op. Posts without a readable time (null event_date) cannot be
    in the range anyway.
    """
    if PARTITION_DATE not in posts.columns:
        return posts
    end = TM.to_instant(now)
    start = end - span
    return posts.where(F.col(PARTITION_DATE).between(F.lit(start.date()), F.lit(end.date())))


def timeline_grid(spark, series: list[str], now, span: _dt.timedelta = TWO_HOURS) -> DataFrame:
    """One row per (series, UTC minute) from the minute of now - span to the minute of now."""
    end = TM.to_instant(now)
    start = end - span
    first = start.replace(second=0, microsecond=0)
    last = end.replace(second=0, microsecond=0)
    return (
        spark.createDataFrame([(s,) for s in series], "country string")
        .select(
            "country",
            F.explode(
                F.sequence(TM.ts_literal(first), TM.ts_literal(last), F.expr("INTERVAL 1 MINUTE"))
            ).alias("minute"),
        )
    )


def _fill(grid: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        grid.join(counts, ["country", "minute"], "left")
        .select("country", "minute", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def post_timeline(spark, enriched: DataFrame, series: list[str], now) -> DataFrame:
    """Posts per minute per series (exact country match) with zero-filled minutes."""
    counts = (
        enriched.where(in_range(F.col("created_at"), now) & F.col("country").isin(series))
        .groupBy("country", TM.truncate_utc(F.col("created_at"), 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _fill(timeline_grid(spark, series, now), counts)


def post_timeline_any_field(spark, enriched: DataFrame, series: list[str], now) -> DataFrame:
    """Per-minute series counts where any series token is among the text or country tokens.

    Series names are a short, bounded list, so each post carries the array of
    series it matches (a native array filter) and is exploded once per match:
    no join and no pairing of posts with each other.
    """
    spec = F.array(*[
        F.struct(F.lit(s).alias("name"), X.tokenize(F.lit(s)).alias("tokens")) for s in series
    ])
    post_tokens = F.array_union(
        X.tokenize(F.col("text")), F.coalesce(X.tokenize(F.col("country")), F.array().cast("array<string>"))
    )
    matched = bind(post_tokens, lambda toks: F.transform(
        F.filter(spec, lambda s: (F.size(s["tokens"]) > 0) & F.arrays_overlap(toks, s["tokens"])),
        lambda s: s["name"],
    ))
    counts = (
        enriched.where(in_range(F.col("created_at"), now))
        .select(TM.truncate_utc(F.col("created_at"), 60).alias("minute"), F.explode(matched).alias("country"))
        .groupBy("country", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _fill(timeline_grid(spark, series, now), counts)


def geo_heatmap(enriched: DataFrame, now, precision: int = 2) -> DataFrame:
    """Posts of the range per geohash cell with the mean point of the cell."""
    pts = enriched.where(in_range(F.col("created_at"), now)).select(
        G.parse_location(F.col("location")).alias("p")
    ).where(F.col("p").isNotNull())
    return (
        pts.groupBy(G.geohash(F.col("p.lat"), F.col("p.lon"), precision).alias("geohash"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("p.lat").alias("lat"),
            F.avg("p.lon").alias("lon"),
        )
    )


def top_share(df: DataFrame, label: str, size: int = 5) -> DataFrame:
    """The size most frequent non-null labels (ties by label) with n and share of those rows."""
    return shares(df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")), size)


def shares(counts: DataFrame, size: int = 5) -> DataFrame:
    """The size largest of counted labels (label, n) with their share of those."""
    top = counts.orderBy(F.desc("n"), F.asc("label")).limit(size)
    return top.select("label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def emoji_cloud(enriched: DataFrame, now, size: int = 50) -> DataFrame:
    """Top whole emoji strings of the range with weights log-scaled from 18 to 72."""
    recent = enriched.where(F.col("emoji").isNotNull() & in_range(F.col("created_at"), now))
    return cloud_weights(recent.groupBy("emoji").agg(F.count(F.lit(1)).alias("n")), size)


def cloud_weights(counts: DataFrame, size: int = 50) -> DataFrame:
    """The size largest of counted emoji strings (emoji, n) with their display weight."""
    top = counts.orderBy(F.desc("n"), F.asc("emoji")).limit(size)
    w = Window.partitionBy()
    lo, hi = F.ln(F.min("n").over(w)), F.ln(F.max("n").over(w))
    weight = F.when(hi == lo, F.lit(18.0)).otherwise(F.lit(18.0) + F.lit(54.0) * (F.ln("n") - lo) / (hi - lo))
    return top.select("emoji", "n", weight.alias("weight"))


def headline_totals(posts: DataFrame) -> DataFrame:
    """All-time raw posts, scored posts and scored posts with at least one emoji."""
    is_scored = X.is_scored(F.col("text"))
    return posts.agg(
        F.count(F.lit(1)).alias("raw_posts"),
        F.count_if(is_scored).alias("scored_posts"),
        F.count_if(is_scored & (F.size(extract_emojis(F.col("text"))) > 0)).alias("emoji_posts"),
    )
