"""Reports over landed and enriched posts: quality, lateness, reposts, cross-tabs, top-k.

All are grouped aggregates (partial + final), so hot countries, labels or
repeated contents are combined map-side before the shuffle. Top-k per group
first aggregates to one row per (group, item) and then ranks; Spark applies the
rank limit on the map side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions import emoji as E
from skylark.functions import geo as G
from skylark.functions import text as X
from skylark.functions import times as TM
from skylark.operators.panels import in_range
from skylark.operators.terms import distinct_term_rows, term_rows


def post_quality_report(posts: DataFrame) -> DataFrame:
    """Per country (null its own row): rows, missing or URL-only text, bad times and locations."""
    text, created, loc = F.col("text"), F.col("created_at"), F.col("location")
    return posts.groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text.isNotNull() & ~X.is_scored(text)).alias("unscored"),
        F.count_if(created.isNotNull() & TM.parse_created_at(created).isNull()).alias("bad_created_at"),
        F.count_if(created.isNull()).alias("null_created_at"),
        F.count_if(loc.isNotNull() & G.parse_location(loc).isNull()).alias("bad_location"),
        F.count_if(loc.isNull()).alias("null_location"),
    )


def late_arrival_report(posts: DataFrame) -> DataFrame:
    """Per landing hour: rows, readable times, landed >10 min late, landed early, max delay."""
    created = TM.parse_created_at(F.col("created_at"))
    delay_us = F.unix_micros("landed_at") - F.unix_micros(created)
    return (
        posts.select(TM.truncate_utc(F.col("landed_at"), 3600).alias("hour"), delay_us.alias("_d"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("_d").isNotNull()).alias("timed"),
            F.count_if(F.col("_d") > 600_000_000).alias("late_10m"),
            F.count_if(F.col("_d") < 0).alias("early"),
            F.max("_d").alias("_max"),
        )
        .select(
            "hour", "posts", "timed", "late_10m", "early",
            F.when(F.col("_max").isNotNull(), (F.col("_max") / F.lit(1_000_000)).cast("long")).alias("max_delay_s"),
        )
    )


def dedupe_reposts(posts: DataFrame) -> DataFrame:
    """One row per distinct (created_at, text, country, location) with earliest id and copy count."""
    return posts.groupBy("created_at", "text", "country", "location").agg(
        F.min("post_id").alias("first_post_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max("landed_at").alias("last_landed_at"),
    ).select("first_post_id", "created_at", "text", "country", "location", "copies", "last_landed_at")


def country_sentiment_timeline(enriched: DataFrame) -> DataFrame:
    """Scored posts per country, UTC hour and text label over all time."""
    return (
        enriched.where(F.col("country").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(
            "country",
            TM.truncate_utc(F.col("created_at"), 3600).alias("hour"),
            F.col("text_sentiment").alias("label"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def region_sentiment_summary(enriched: DataFrame, now) -> DataFrame:
    """Per country over the last two hours: label counts and shares, emoji posts, top emoji."""
    recent = enriched.where(F.col("country").isNotNull() & in_range(F.col("created_at"), now))
    base = recent.groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("text_sentiment") == "pos").alias("pos"),
        F.count_if(F.col("text_sentiment") == "neg").alias("neg"),
        F.count_if(F.col("text_sentiment") == "neu").alias("neu"),
        F.count_if(F.col("emoji").isNotNull()).alias("emoji_posts"),
    )
    per_emoji = (
        recent.select("country", F.explode("emojis").alias("e"))
        .groupBy("country", "e")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_emoji.groupBy("country").agg(
        F.min_by("e", F.struct((-F.col("n")).alias("k"), F.col("e").alias("t"))).alias("top_emoji")
    )
    return base.join(top, "country", "left").select(
        "country", "posts", "pos", "neg", "neu",
        (F.col("pos") / F.col("posts")).alias("pos_share"),
        (F.col("neg") / F.col("posts")).alias("neg_share"),
        "emoji_posts", "top_emoji",
    )


def crosstab_share(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows per occurring (a, b) pair with the share of all rows."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(a, b, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def emoji_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each single emoji code point over scored posts."""
    return (
        posts.where(X.is_scored(F.col("text")))
        .select(F.explode(E.extract_emojis(F.col("text"))).alias("emoji"))
        .groupBy("emoji")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hourly_top_emoji(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The k most used single emoji per (country, UTC hour), ties by code point."""
    counts = (
        enriched.where(F.col("country").isNotNull() & F.col("created_at").isNotNull())
        .select("country", TM.truncate_utc(F.col("created_at"), 3600).alias("hour"), F.explode("emojis").alias("emoji"))
        .groupBy("country", "hour", "emoji")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("country", "hour").orderBy(F.desc("n"), F.asc("emoji"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "hour", "rank", "emoji", "n")
    )


def hourly_top_terms(enriched: DataFrame, stop_words, k: int = 10) -> DataFrame:
    """The k most frequent English content terms per UTC hour, ties by term."""
    timed = enriched.where(F.col("created_at").isNotNull()).select(
        TM.truncate_utc(F.col("created_at"), 3600).alias("hour"), "text"
    )
    counts = (
        term_rows(timed, stop_words, ["hour"])
        .groupBy("hour", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("hour").orderBy(F.desc("n"), F.asc("term"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("hour", "rank", "term", "n")
    )


def country_term_counts(scored_posts: DataFrame, stop_words) -> DataFrame:
    """Posts per country and distinct content term of their URL-free text."""
    clean = scored_posts.withColumn("text", X.strip_urls(F.col("text")))
    return distinct_term_rows(clean, stop_words, ["country"]).groupBy("country", "term").agg(F.count(F.lit(1)).alias("posts"))


def distinctive_terms(term_counts: DataFrame, country_posts: DataFrame, size: int = 10, min_posts: int = 3) -> DataFrame:
    """The terms whose share of a country's posts most exceeds their share of all posts.

    `term_counts` holds country, term, posts; `country_posts` holds every
    country's number of posts (country, posts). With p the share of the
    country's posts that have the term and q that of all posts, the score is
    (p - q) * p / q, so a term must be both typical and unusual to rank high.
    """
    totals = country_posts.select(
        "country", F.col("posts").alias("in_country"), F.sum("posts").over(Window.partitionBy()).alias("in_all")
    )
    everywhere = term_counts.groupBy("term").agg(F.sum("posts").alias("with_term"))
    p = F.col("posts") / F.col("in_country")
    q = F.col("with_term") / F.col("in_all")
    found = (
        term_counts.where(F.col("posts") >= min_posts)
        .join(everywhere, "term")
        .join(totals, "country")
        .select("country", "term", "posts", F.round((p - q) * p / q, 9).alias("score"))
        .where("score > 0")
    )
    best = Window.partitionBy("country").orderBy(F.desc("score"), F.asc("term"))
    return (
        found.withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= size)
        .select("country", "rank", "term", "posts", "score")
    )


def emoji_moods(enriched: DataFrame) -> DataFrame:
    """Each single emoji's posts by text label, with a score from -1 to 1 and the label of its sign.

    A post counts once for each distinct emoji it has, however often it repeats it.
    """
    label, n = F.col("text_sentiment"), F.count_if
    counts = (
        enriched.where(F.size("emojis") > 0)
        .select("text_sentiment", F.explode(F.array_distinct("emojis")).alias("emoji"))
        .groupBy("emoji")
        .agg(F.count(F.lit(1)).alias("posts"), *(n(label == x).alias(x) for x in ("pos", "neg", "neu")))
    )
    lead = F.col("pos") - F.col("neg")
    return counts.select(
        "*", (lead / F.col("posts")).alias("score"),
        F.when(lead > 0, "pos").when(lead < 0, "neg").otherwise("neu").alias("label"),
    )
