"""Phrase panels from stored word places: equal to reading the posts, and to answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duck
from helpers import duck_rows, same_rows, spark_rows
from skylark.plans import search


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_request_panels_equal_posts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = search.search_request_panels(spark, folder)
    assert same_rows(spark_rows(found), duck_rows(duck(folder).sql(search.SEARCH_REQUEST_PANELS_SQL), found.columns))


def test_panels_of_one_request_equal_the_search_page(spark, small_dir):
    row = search.search_request_panels(spark, small_dir).orderBy("posts", ascending=False).first()
    asked = spark.read.parquet(f"{small_dir}/search_requests.parquet").where(f"query_id = {row.query_id}").first()
    now = asked.asked_at.replace(tzinfo=dt.timezone.utc).isoformat() if asked.asked_at.tzinfo is None else asked.asked_at.isoformat()
    share = {r.label: r.n for r in search.phrase_sentiment_share(spark, small_dir, asked.query_text, now).collect()}
    assert (row.pos, row.neg, row.neu) == tuple(share.get(label, 0) for label in ("pos", "neg", "neu"))
    assert row.cells == search.phrase_heatmap(spark, small_dir, asked.query_text, now).count()
