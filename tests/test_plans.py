"""Physical plans: no Python in the row path, filters in the scan, broadcast dimensions."""

from __future__ import annotations

import pytest

from skylark.plans import dashboard, geo, polls, posts, quality, search

BATCH_JOBS = [
    posts.tokenize_text, posts.split_sentences, posts.sentence_polarity, posts.text_sentiment,
    posts.extract_emojis, posts.emoji_sentiment, posts.wordlist_sentiment, posts.english_terms,
    posts.parse_created_at, posts.parse_location, posts.headline_totals, posts.emoji_counts,
    dashboard.post_timeline, dashboard.post_timeline_any_field, dashboard.geo_heatmap, dashboard.emoji_cloud,
    dashboard.text_sentiment_share, dashboard.region_sentiment_summary, dashboard.hourly_top_terms,
    dashboard.hourly_top_emoji, dashboard.scorer_agreement, search.search_hit_count, search.search_request_hits,
    search.search_emoji_posts, search.search_annotations, geo.assign_region, geo.location_outside_region,
    geo.with_geohash, polls.poll_processing_counts, polls.poll_refetch_counts, quality.post_quality_report,
    quality.late_arrival_report, quality.dedupe_reposts, quality.approx_distinct_texts,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_time_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = plan(dashboard.geo_heatmap(spark, small_dir))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "DataFilters: [isnotnull(text" in scan and "created_at" in scan
    assert "ReadSchema: struct<post_id:bigint,created_at:string,text:string,location:string>" in scan


def test_region_join_is_broadcast_on_grid_cells(spark, small_dir):
    text = plan(geo.assign_region(spark, small_dir))
    assert "BroadcastHashJoin [lat_cell" in text and "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_top_terms_limit_before_shuffle(spark, small_dir):
    text = plan(dashboard.hourly_top_terms(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
