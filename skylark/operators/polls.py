"""The collector's per-poll selection rules restated as distributed aggregates.

A poll's results are selected by keyword and date filters, capped to the first
n candidates by rank, then walked in rank order up to and including the first
stale result. None of this needs a poll's rows in one task:

* the n-th candidate's rank comes from per-(poll, rank block) counts, so a
  huge poll is split into blocks of bounded size;
* the first stale rank is a grouped minimum, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions import text as X
from skylark.functions import times as TM

COLLECT_KEYWORDS = ("and", "の", "y")
RANK_BLOCK = 4096


def age_seconds(polled_at, created_at):
    """Whole seconds of polled_at minus whole seconds of created_at."""
    return TM.whole_seconds(polled_at) - TM.whole_seconds(created_at)


def filter_fresh(polls: DataFrame, seconds: int = 50) -> DataFrame:
    """Results at most `seconds` old at poll time; future-dated results dropped."""
    age = age_seconds(F.col("polled_at"), F.col("created_at"))
    return polls.select("poll_id", "result_rank", "status_id", age.alias("age_s")).where(
        F.col("age_s").between(0, seconds)
    )


def is_candidate(keywords=COLLECT_KEYWORDS) -> Column:
    """True for a result of the poll's UTC day whose text has a keyword."""
    midnight = F.timestamp_micros(
        F.floor(F.unix_micros("polled_at") / F.lit(86_400_000_000)) * F.lit(86_400_000_000)
    )
    return (F.col("created_at") >= midnight) & X.any_token(X.tokenize(F.col("text")), list(keywords))


def candidates(polls: DataFrame, keywords=COLLECT_KEYWORDS) -> DataFrame:
    """Results passing the keyword filter and created on or after UTC midnight of the poll date."""
    return polls.where(is_candidate(keywords))


def first_n_candidates(cands: DataFrame, n: int = 3000) -> DataFrame:
    """The first n candidates of each poll by result_rank, without a per-poll window.

    Candidates are counted per (poll, block of ranks); a running sum over the
    few blocks of each poll gives every block's starting ordinal; a window
    inside one block (bounded size) gives each candidate's ordinal.
    """
    blocked = cands.withColumn("_block", F.floor((F.col("result_rank") - 1) / RANK_BLOCK).cast("long"))
    per_block = blocked.groupBy("poll_id", "_block").agg(F.count(F.lit(1)).alias("_cnt"))
    starts = per_block.withColumn(
        "_before",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy("poll_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).where(F.col("_before") < n)
    ordered = blocked.join(starts.select("poll_id", "_block", "_before"), ["poll_id", "_block"])
    ordinal = F.col("_before") + F.row_number().over(
        Window.partitionBy("poll_id", "_block").orderBy("result_rank")
    )
    return ordered.withColumn("_ordinal", ordinal).where(F.col("_ordinal") <= n).drop("_block", "_before")


def published(polls: DataFrame, n: int = 3000, seconds: int = 50) -> DataFrame:
    """Results the collector emits: fresh candidates up to and including the first stale one."""
    firsts = first_n_candidates(candidates(polls), n)
    age = age_seconds(F.col("polled_at"), F.col("created_at"))
    firsts = firsts.withColumn("fresh", age.between(0, seconds))
    stale = firsts.where(~F.col("fresh")).groupBy("poll_id").agg(F.min("result_rank").alias("_stale_rank"))
    return (
        firsts.join(stale, "poll_id", "left")
        .where(F.col("_stale_rank").isNull() | (F.col("result_rank") <= F.col("_stale_rank")))
        .drop("_stale_rank")
    )


def collect_poll_posts(polls: DataFrame, regions: DataFrame, n: int = 3000, seconds: int = 50) -> DataFrame:
    """Wire records of the emitted results with the region's country and map point."""
    out = published(polls, n, seconds)
    return out.join(regions.select("region_id", "country", "location"), "region_id", "left").select(
        "poll_id",
        "result_rank",
        "status_id",
        TM.format_utc(F.col("created_at")).alias("created_at"),
        "text",
        "country",
        "location",
    )


def poll_processing_counts(polls: DataFrame, n: int = 3000, seconds: int = 50) -> DataFrame:
    """Per poll: results, capped candidates, emitted results and fresh emitted results.

    One pass over the results: each block of ranks is reduced to its number of
    candidates and those up to its first stale one; a poll adds up its blocks
    until the first that has a stale candidate.
    """
    rank = F.col("result_rank")
    flagged = polls.select(
        "poll_id", "region_id", "polled_at", F.floor((rank - 1) / RANK_BLOCK).alias("block"),
        F.when(is_candidate(), F.struct(rank.alias("rank"), age_seconds(F.col("polled_at"), F.col("created_at")).between(0, seconds).alias("fresh"))).alias("found"),
    )
    blocks = flagged.groupBy("poll_id", "block").agg(
        F.min("region_id").alias("region_id"),
        F.min("polled_at").alias("polled_at"),
        F.count(F.lit(1)).alias("results"),
        F.min(F.when(~F.col("found.fresh"), F.col("found.rank"))).alias("stale"),
        F.collect_list("found.rank").alias("ranks"),
    )
    earlier = Window.partitionBy("poll_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.min("stale").over(earlier).isNotNull()
    stale = F.col("stale")
    counted = blocks.select(
        "poll_id", "region_id", "polled_at", "results", F.size("ranks").alias("candidates"),
        F.when(stopped, 0).otherwise(F.size(F.filter("ranks", lambda r: stale.isNull() | (r <= stale)))).alias("published"),
        F.when(stopped, 0).otherwise(F.size(F.filter("ranks", lambda r: stale.isNull() | (r < stale)))).alias("fresh"),
    )
    return counted.groupBy("poll_id").agg(
        F.min("region_id").alias("region_id"),
        F.min("polled_at").alias("polled_at"),
        F.sum("results").alias("n_results"),
        *(F.least(F.sum(c), F.lit(n)).cast("long").alias(f"n_{c}") for c in ("candidates", "published", "fresh")),
    )


def poll_refetch_counts(polls: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: polls, results, distinct statuses and statuses returned by 2+ polls.

    Statuses are first reduced to (region, status) with their distinct poll
    count, a grouped aggregate that combines map-side.
    """
    per_status = polls.groupBy("region_id", "status_id").agg(
        F.countDistinct("poll_id").alias("_polls"), F.count(F.lit(1)).alias("_rows")
    )
    by_status = per_status.groupBy("region_id").agg(
        F.sum("_rows").alias("results"),
        F.count(F.lit(1)).alias("distinct_statuses"),
        F.count_if(F.col("_polls") >= 2).alias("refetched"),
    )
    by_poll = polls.groupBy("region_id").agg(F.countDistinct("poll_id").alias("polls"))
    return (
        regions.select("region_id", "country")
        .join(by_poll, "region_id", "left")
        .join(by_status, "region_id", "left")
        .select(
            "region_id",
            "country",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("polls", "results", "distinct_statuses", "refetched")],
        )
    )
