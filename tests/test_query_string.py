"""Search strings: hand-worked matches, and plain words as in the search page's markers."""

from __future__ import annotations

import pytest
from conftest import duck
from helpers import duck_rows, same_rows, spark_rows
from pyspark.sql import functions as F

from skylark.functions.query_string import matching
from skylark.functions.text import tokenize
from skylark.plans import search

# Made-up posts: text and country.
POSTS = {1: ("Hello big world", "Peru"), 2: ("hello world", None), 3: ("good day", "World"), 4: ("Tomorrow 雨", "Peru"), 5: (None, None)}
CASES = {
    "hello": {1, 2}, "HELLO day": {1, 2, 3}, '"hello world"': {2}, '"day world"': set(), "hello AND peru": {1}, "hello AND NOT peru": {2},
    "hello OR day": {1, 2, 3}, "world NOT hello": {3}, "NOT hello": {3, 4, 5}, "good AND day hello": {3}, "NOT peru AND world": {2, 3},
    "(雨 OR day) AND to*": {4}, "*o*": {1, 2, 3, 4}, "h*o": {1, 2}, "to_*": set(), "hello-day": {1, 2, 3}, "and": set(), "(hello NOT big) day": {2, 3},
    "": set(), "()": set(), "() hello": {1, 2}, "AND hello": set(), "hello AND": set(), "hello OR AND day": set(), "NOT": set(), "NOT NOT hello": set(),
    "NOT AND hello": set(), "(hello": set(), "hello)": set(), ')hello(': set(), '"hello': set(), "!!!": set(), '""': set(),
}


def test_hand_worked_queries(spark):
    posts = spark.createDataFrame([(k, *v) for k, v in POSTS.items()], "post_id long, text string, country string")
    found = {q: set() for q in CASES}
    fields = [tokenize(F.col("text")), tokenize(F.col("country"))]
    for row in posts.select("post_id", F.explode(matching([*CASES, "hello"], fields)).alias("query")).collect():
        assert row.post_id not in found[row["query"]]
        found[row["query"]].add(row.post_id)
    assert found == CASES


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_markers_of_search_strings(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = search.search_query_string(spark, folder)
    assert same_rows(spark_rows(found), duck_rows(duck(folder).sql(search.SEARCH_QUERY_STRING_SQL), found.columns))
    plain = search.search_query_string(spark, folder, ["good day"]).drop("query")
    assert spark_rows(plain) == spark_rows(search.search_annotations(spark, folder, "good day"))


def test_recent_posts_are_dealt_out_before_matching(spark, small_dir):
    plan = search.search_query_string(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    matching, _, scoring = plan.partition("RepartitionByExpression [post_id")
    assert "explode" in matching and "round(polarity" in scoring
