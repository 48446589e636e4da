"""Approximate aggregates with stated error bounds, for live panels and tuning.

Distinct counts use HyperLogLog++ sketches that merge map-side; small groups,
where a sketch's error is proportionally largest, are recounted exactly.
Quantiles use Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.operators.panels import in_range
from skylark.operators.polls import age_seconds
from skylark.operators.terms import term_rows

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 500
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_texts(posts: DataFrame) -> DataFrame:
    """Per country, estimated distinct texts (exact where the estimate is small)."""
    base = posts.where(F.col("country").isNotNull() & F.col("text").isNotNull())
    est = base.groupBy("country").agg(F.approx_count_distinct("text", DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select("country")
    exact = (
        base.join(small, "country", "left_semi")
        .groupBy("country")
        .agg(F.countDistinct("text").alias("_exact"))
    )
    return est.join(exact, "country", "left").select(
        "country", F.coalesce("_exact", "_est").cast("long").alias("distinct_texts")
    )


def trending_terms(enriched: DataFrame, stop_words, now, k: int = 20) -> DataFrame:
    """The k most frequent content terms of the last two hours with their counts.

    Terms are counted with a partial + final aggregate (map-side combining
    absorbs hot terms), so the reported counts carry no sketch error.
    """
    return (
        term_rows(enriched.where(in_range(F.col("created_at"), now)), stop_words, [])
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_est"))
        .orderBy(F.desc("n_est"), F.asc("term"))
        .limit(k)
    )


def poll_age_quantiles(polls: DataFrame) -> DataFrame:
    """Per region: result count and approximate median and 95th percentile age at poll time."""
    age = age_seconds(F.col("polled_at"), F.col("created_at"))
    return (
        polls.select("region_id", age.alias("age_s"))
        .groupBy("region_id")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.percentile_approx("age_s", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
        )
        .select(
            "region_id", "results",
            F.col("_q")[0].cast("long").alias("p50_age_s"),
            F.col("_q")[1].cast("long").alias("p95_age_s"),
        )
    )
