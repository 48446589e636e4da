"""Data quality, lateness, repost and approximate-count jobs, plus topic clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.operators import approx, clustering, reports, scoring, terms
from skylark.operators.panels import DEFAULT_NOW
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir


def post_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: rows with missing or URL-only text, unreadable times and locations."""
    return reports.post_quality_report(Inputs(spark, folder).posts)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour: how late posts land relative to their creation time."""
    return reports.late_arrival_report(Inputs(spark, folder).posts)


def dedupe_reposts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct post content with its earliest id and copy count."""
    return reports.dedupe_reposts(Inputs(spark, folder).posts)


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the estimated number of distinct texts."""
    return approx.approx_distinct_texts(Inputs(spark, folder).posts)


def approx_trending_terms(spark: SparkSession, folder: str, now=DEFAULT_NOW, k: int = 20) -> DataFrame:
    """The k most frequent content terms of the last two hours."""
    inp = Inputs(spark, folder)
    return approx.trending_terms(inp.timed_recent(now), inp.stop_words, now, k)


def cluster_posts(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Topic clusters of scored posts by their English content terms."""
    inp = Inputs(spark, folder)
    post_terms = terms.english_terms(scoring.scored(inp.posts), inp.stop_words)
    return clustering.cluster_posts(post_terms, f"{new_run_dir(spark, 'clusters')}/features", k=k)


# Reference SQL (DuckDB, tables registered as views by name).
POST_QUALITY_REPORT_SQL = f"""
SELECT country, count(*) AS posts,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) FILTER (WHERE text IS NOT NULL AND {Q.clean('text')} = '') AS unscored,
  count(*) FILTER (WHERE created_at IS NOT NULL AND {Q.parse_ts('created_at')} IS NULL) AS bad_created_at,
  count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
  count(*) FILTER (WHERE location IS NOT NULL AND {Q.parse_point('location')} IS NULL) AS bad_location,
  count(*) FILTER (WHERE location IS NULL) AS null_location
FROM posts GROUP BY country
"""
LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (
  SELECT date_trunc('hour', landed_at) AS hour, epoch_us(landed_at) - epoch_us({Q.parse_ts('created_at')}) AS us FROM posts
)
SELECT hour, count(*) AS posts, count(us) AS timed,
  count(*) FILTER (WHERE us > 600000000) AS late_10m, count(*) FILTER (WHERE us < 0) AS early,
  CAST(trunc(max(us) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY hour
"""
DEDUPE_REPOSTS_SQL = """
SELECT min(post_id) AS first_post_id, created_at, text, country, location, count(*) AS copies, max(landed_at) AS last_landed_at
FROM posts GROUP BY created_at, text, country, location
"""
