"""Collector jobs over poll results: selection, publishing, freshness and refetch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.times import truncate_utc
from skylark.operators import approx, polls
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir
from skylark.sources import topics


def collect_poll_posts(spark: SparkSession, folder: str, n: int = 3000, seconds: int = 50,
                       sink_format: str = "json", sink_options: dict | None = None,
                       topic: str = "posts.wire") -> DataFrame:
    """Select each poll's published results and publish them as wire JSON messages.

    The selected rows are written once to a table in the shared folder (which
    also cuts the lineage), published from there as unkeyed JSON messages with
    explicit nulls, and returned.
    """
    inp = Inputs(spark, folder)
    rows = polls.collect_poll_posts(inp.table("poll_results"), inp.table("geo_regions"), n, seconds)
    run = new_run_dir(spark, "poll_posts")
    rows.write.parquet(f"{run}/rows")
    kept = spark.read.parquet(f"{run}/rows")
    options = dict(sink_options or {"path": f"{run}/messages"})
    topics.publish_posts(kept, sink_format, options, topic)
    return kept


def poll_processing_counts(spark: SparkSession, folder: str, n: int = 3000, seconds: int = 50) -> DataFrame:
    """Per poll: results, capped candidates, published and fresh published results."""
    return polls.poll_processing_counts(Inputs(spark, folder).table("poll_results"), n, seconds)


def poll_yield_by_hour(spark: SparkSession, folder: str, n: int = 3000, seconds: int = 50) -> DataFrame:
    """Per search circle and UTC hour of polling: polls, results, candidates, published and fresh results.

    Rolls up the per-poll processing counts, to tune the polling pause and
    the freshness cut together.
    """
    per_poll = polls.poll_processing_counts(Inputs(spark, folder).table("poll_results"), n, seconds)
    return per_poll.groupBy("region_id", truncate_utc(F.col("polled_at"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("n_results").cast("long").alias("results"),
        F.sum("n_candidates").cast("long").alias("candidates"),
        F.sum("n_published").cast("long").alias("published"),
        F.sum("n_fresh").cast("long").alias("fresh"),
    )


def poll_refetch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per search circle: how often polls return statuses already returned."""
    inp = Inputs(spark, folder)
    return polls.poll_refetch_counts(inp.table("poll_results"), inp.table("geo_regions"))


def filter_fresh(spark: SparkSession, folder: str, seconds: int = 50) -> DataFrame:
    """Poll results at most `seconds` whole seconds old at poll time."""
    return polls.filter_fresh(Inputs(spark, folder).table("poll_results"), seconds)


def approx_poll_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per search circle: results and approximate median and p95 age at poll time."""
    return approx.poll_age_quantiles(Inputs(spark, folder).table("poll_results"))


# Reference SQL (DuckDB, tables registered as views by name).
_AGE = "(CAST(floor(epoch_us(polled_at) / 1e6) AS BIGINT) - CAST(floor(epoch_us(created_at) / 1e6) AS BIGINT))"
FILTER_FRESH_SQL = f"""
SELECT poll_id, result_rank, status_id, {_AGE} AS age_s FROM poll_results WHERE {_AGE} BETWEEN 0 AND 50
"""
_PUBLISHED = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY result_rank) AS ord FROM poll_results
  WHERE list_has_any({Q.tokens('text')}, ['and', 'の', 'y']) AND created_at >= date_trunc('day', polled_at)
),
f AS (SELECT *, {_AGE} BETWEEN 0 AND 50 AS fresh FROM c WHERE ord <= 3000),
s AS (SELECT poll_id, min(result_rank) FILTER (WHERE NOT fresh) AS stale FROM f GROUP BY poll_id)
SELECT f.* FROM f JOIN s ON s.poll_id = f.poll_id WHERE s.stale IS NULL OR f.result_rank <= s.stale
"""
COLLECT_POLL_POSTS_SQL = f"""
SELECT p.poll_id, p.result_rank, p.status_id, strftime(p.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at, p.text,
  g.country, g.location
FROM ({_PUBLISHED}) p LEFT JOIN geo_regions g ON g.region_id = p.region_id
"""
POLL_PROCESSING_COUNTS_SQL = f"""
WITH base AS (SELECT poll_id, min(region_id) AS region_id, min(polled_at) AS polled_at, count(*) AS n_results FROM poll_results GROUP BY poll_id),
cand AS (
  SELECT poll_id, count(*) AS k FROM poll_results
  WHERE list_has_any({Q.tokens('text')}, ['and', 'の', 'y']) AND created_at >= date_trunc('day', polled_at) GROUP BY poll_id
),
pub AS (SELECT poll_id, count(*) AS n_published, count(*) FILTER (WHERE fresh) AS n_fresh FROM ({_PUBLISHED}) GROUP BY poll_id)
SELECT b.poll_id, b.region_id, b.polled_at, b.n_results, least(coalesce(c.k, 0), 3000) AS n_candidates,
  coalesce(p.n_published, 0) AS n_published, coalesce(p.n_fresh, 0) AS n_fresh
FROM base b LEFT JOIN cand c ON c.poll_id = b.poll_id LEFT JOIN pub p ON p.poll_id = b.poll_id
"""
POLL_REFETCH_COUNTS_SQL = """
WITH s AS (SELECT region_id, status_id, count(DISTINCT poll_id) AS polls, count(*) AS n FROM poll_results GROUP BY ALL),
a AS (SELECT region_id, sum(n) AS results, count(*) AS distinct_statuses, count(*) FILTER (WHERE polls >= 2) AS refetched FROM s GROUP BY region_id),
p AS (SELECT region_id, count(DISTINCT poll_id) AS polls FROM poll_results GROUP BY region_id)
SELECT g.region_id, g.country, coalesce(p.polls, 0) AS polls, coalesce(a.results, 0) AS results,
  coalesce(a.distinct_statuses, 0) AS distinct_statuses, coalesce(a.refetched, 0) AS refetched
FROM geo_regions g LEFT JOIN p ON p.region_id = g.region_id LEFT JOIN a ON a.region_id = g.region_id
"""
POLL_YIELD_BY_HOUR_SQL = f"""
SELECT region_id, date_trunc('hour', polled_at) AS hour, count(*) AS polls, sum(n_results) AS results,
  sum(n_candidates) AS candidates, sum(n_published) AS published, sum(n_fresh) AS fresh
FROM ({POLL_PROCESSING_COUNTS_SQL}) GROUP BY ALL
"""
