"""Jobs on the landed tables against their reference SQL in DuckDB (sf0.001 and the odd tables)."""

from __future__ import annotations

import pytest

from conftest import duck
from helpers import duck_rows, same_rows, spark_rows
from skylark.plans import dashboard, geo, polls, posts, quality, search, serving
from skylark.streaming import enrich, events, search_index

CASES = {
    "country_distinctive_terms": (posts.country_distinctive_terms, posts.COUNTRY_DISTINCTIVE_TERMS_SQL),
    "learn_emoji_lexicon": (posts.learn_emoji_lexicon, posts.LEARN_EMOJI_LEXICON_SQL),
    "update_search_index": (search_index.update_search_index, search_index.UPDATE_SEARCH_INDEX_SQL),
    "tokenize_text": (posts.tokenize_text, posts.TOKENIZE_TEXT_SQL),
    "split_sentences": (posts.split_sentences, posts.SPLIT_SENTENCES_SQL),
    "sentence_polarity": (posts.sentence_polarity, posts.SENTENCE_POLARITY_SQL),
    "text_sentiment": (posts.text_sentiment, posts.TEXT_SENTIMENT_SQL),
    "extract_emojis": (posts.extract_emojis, posts.EXTRACT_EMOJIS_SQL),
    "explode_emojis": (posts.explode_emojis, posts.EXPLODE_EMOJIS_SQL),
    "emoji_sentiment": (posts.emoji_sentiment, posts.EMOJI_SENTIMENT_SQL),
    "emoji_sentiment_compat": (posts.emoji_sentiment_compat, posts.EMOJI_SENTIMENT_COMPAT_SQL),
    "wordlist_sentiment": (posts.wordlist_sentiment, posts.WORDLIST_SENTIMENT_SQL),
    "emoji_counts": (posts.emoji_counts, posts.EMOJI_COUNTS_SQL),
    "headline_totals": (posts.headline_totals, posts.HEADLINE_TOTALS_SQL),
    "parse_created_at": (posts.parse_created_at, posts.PARSE_CREATED_AT_SQL),
    "parse_location": (posts.parse_location, posts.PARSE_LOCATION_SQL),
    "english_terms": (posts.english_terms, posts.ENGLISH_TERMS_SQL),
    "post_timeline": (dashboard.post_timeline, dashboard.POST_TIMELINE_SQL),
    "emoji_timeline": (dashboard.emoji_timeline, dashboard.EMOJI_TIMELINE_SQL),
    "text_sentiment_share": (dashboard.text_sentiment_share, dashboard.TEXT_SENTIMENT_SHARE_SQL),
    "emoji_sentiment_share": (dashboard.emoji_sentiment_share, dashboard.EMOJI_SENTIMENT_SHARE_SQL),
    "emoji_cloud": (dashboard.emoji_cloud, dashboard.EMOJI_CLOUD_SQL),
    "country_sentiment_timeline": (dashboard.country_sentiment_timeline, dashboard.COUNTRY_SENTIMENT_TIMELINE_SQL),
    "emoji_sentiment_agreement": (dashboard.emoji_sentiment_agreement, dashboard.EMOJI_SENTIMENT_AGREEMENT_SQL),
    "scorer_agreement": (dashboard.scorer_agreement, dashboard.SCORER_AGREEMENT_SQL),
    "hourly_top_emoji": (dashboard.hourly_top_emoji, dashboard.HOURLY_TOP_EMOJI_SQL),
    "region_sentiment_summary": (dashboard.region_sentiment_summary, dashboard.REGION_SENTIMENT_SUMMARY_SQL),
    "post_quality_report": (quality.post_quality_report, quality.POST_QUALITY_REPORT_SQL),
    "late_arrival_report": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "dedupe_reposts": (quality.dedupe_reposts, quality.DEDUPE_REPOSTS_SQL),
    "filter_fresh": (polls.filter_fresh, polls.FILTER_FRESH_SQL),
    "collect_poll_posts": (polls.collect_poll_posts, polls.COLLECT_POLL_POSTS_SQL),
    "poll_processing_counts": (polls.poll_processing_counts, polls.POLL_PROCESSING_COUNTS_SQL),
    "poll_refetch_counts": (polls.poll_refetch_counts, polls.POLL_REFETCH_COUNTS_SQL),
    "search_hit_count": (search.search_hit_count, search.SEARCH_HIT_COUNT_SQL),
    "search_posts": (search.search_posts, search.SEARCH_POSTS_SQL),
    "search_emoji_posts": (search.search_emoji_posts, search.SEARCH_EMOJI_POSTS_SQL),
    "search_annotations": (search.search_annotations, search.SEARCH_ANNOTATIONS_SQL),
    "phrase_sentiment_share": (search.phrase_sentiment_share, search.PHRASE_SENTIMENT_SHARE_SQL),
    "search_request_hits": (search.search_request_hits, search.SEARCH_REQUEST_HITS_SQL),
    "assign_region": (geo.assign_region, geo.ASSIGN_REGION_SQL),
    "location_outside_region": (geo.location_outside_region, geo.LOCATION_OUTSIDE_REGION_SQL),
    "filter_viewport": (geo.filter_viewport, geo.FILTER_VIEWPORT_SQL),
    "enrich_posts": (enrich.enrich_posts, enrich.ENRICH_POSTS_SQL),
    "sync_post_index": (enrich.sync_post_index, enrich.SYNC_POST_INDEX_SQL),
    "sync_emoji_index": (enrich.sync_emoji_index, enrich.SYNC_EMOJI_INDEX_SQL),
    "stream_wordlist_labels": (enrich.stream_wordlist_labels, enrich.STREAM_WORDLIST_LABELS_SQL),
    "stream_label_counts": (enrich.stream_label_counts, enrich.STREAM_LABEL_COUNTS_SQL),
    "sync_count_index": (enrich.sync_count_index, enrich.SYNC_COUNT_INDEX_SQL),
    "stream_emoji_counts": (enrich.stream_emoji_counts, enrich.STREAM_EMOJI_COUNTS_SQL),
    "stream_late_posts": (events.stream_late_posts, events.STREAM_LATE_POSTS_SQL),
    "stream_timeline": (events.stream_timeline, events.STREAM_TIMELINE_SQL),
    "stream_trailing_counts": (events.stream_trailing_counts, events.STREAM_TRAILING_COUNTS_SQL),
    "stream_dedupe_posts": (events.stream_dedupe_posts, events.STREAM_DEDUPE_POSTS_SQL),
    "wordlist_label_snapshot": (serving.wordlist_label_snapshot, serving.WORDLIST_LABEL_SNAPSHOT_SQL),
    "label_count_snapshot": (serving.label_count_snapshot, serving.LABEL_COUNT_SNAPSHOT_SQL),
    "rebuild_post_index": (serving.rebuild_post_index, serving.REBUILD_POST_INDEX_SQL),
    "rebuild_emoji_index": (serving.rebuild_emoji_index, serving.REBUILD_EMOJI_INDEX_SQL),
    "read_posts_increment": (serving.read_posts_increment, serving.READ_POSTS_INCREMENT_SQL),
    "sync_text_envelopes": (serving.sync_text_envelopes, serving.SYNC_TEXT_ENVELOPES_SQL),
    "post_timeline_any_field": (dashboard.post_timeline_any_field, dashboard.POST_TIMELINE_ANY_FIELD_SQL),
    "build_term_postings": (search.build_term_postings, search.BUILD_TERM_POSTINGS_SQL),
    "hourly_top_terms": (dashboard.hourly_top_terms, posts.HOURLY_TOP_TERMS_SQL),
    "search_term_timeline": (search.search_term_timeline, search.SEARCH_TERM_TIMELINE_SQL),
    "geo_heatmap": (dashboard.geo_heatmap, dashboard.GEO_HEATMAP_SQL),
    "viewport_heatmap": (dashboard.viewport_heatmap, dashboard.VIEWPORT_HEATMAP_SQL),
    "phrase_heatmap": (search.phrase_heatmap, dashboard.PHRASE_HEATMAP_SQL),
    "with_geohash": (geo.with_geohash, geo.WITH_GEOHASH_SQL),
    "country_emoji_share": (dashboard.country_emoji_share, dashboard.COUNTRY_EMOJI_SHARE_SQL),
    "poll_yield_by_hour": (polls.poll_yield_by_hour, polls.POLL_YIELD_BY_HOUR_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = duck_rows(duck(folder).sql(sql), df.columns)
    got = spark_rows(df)
    assert same_rows(got, expected), f"{name}: spark {len(got)} rows, reference {len(expected)} rows"
