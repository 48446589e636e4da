"""Learned abbreviations, and sentences that they keep whole."""

from __future__ import annotations

import math

from conftest import duck
from helpers import duck_rows, same_rows, spark_rows

from skylark.operators.abbreviations import score_abbreviations
from skylark.operators.scoring import split_sentences
from skylark.plans import posts


def _sentences(spark, text, abbreviations=()):
    rows = split_sentences(spark.createDataFrame([(1, text)], "post_id long, text string"), abbreviations)
    return [r.sentence for r in rows.orderBy("sentence_no").collect()]


def test_scores_equal_sql_and_feed_sentences(spark, small_dir, tmp_path):
    found = posts.learn_abbreviations(spark, small_dir, str(tmp_path / "words"))
    assert same_rows(spark_rows(found), duck_rows(duck(small_dir).sql(posts.LEARN_ABBREVIATIONS_SQL), found.columns))
    plain = posts.split_sentences(spark, small_dir)
    assert posts.split_sentences(spark, small_dir, str(tmp_path / "words")).count() <= plain.count()


def test_hand_worked_scores(spark):
    # Made-up posts: 8 words, of which 4 are followed by one full stop.
    rows = [(1, "Dr. Lee came. dr. e.g. this..."), (2, "3 came http://a.b"), (3, None)]
    found = {r.word: r for r in score_abbreviations(spark.createDataFrame(rows, "post_id long, text string")).collect()}
    p = 4 / 8
    assert set(found) == {"dr", "came", "e.g"}
    assert abs(found["dr"].score - 2 * 2 * math.log(0.99 / p) * math.exp(-2)) < 1e-8
    assert abs(found["e.g"].score - 2 * math.log(0.99 / p) * math.exp(-2) * 2) < 1e-8
    assert (found["came"].stopped, found["came"].other, found["came"].is_abbreviation) == (1, 1, False)


def test_sentences_with_abbreviations(spark):
    text = "Dr. Lee came. I saw xdr. Then, e.g. tea! DR.. No"
    assert _sentences(spark, text) == ["Dr.", "Lee came.", "I saw xdr.", "Then, e.", "g.", "tea!", "DR..", "No"]
    assert _sentences(spark, text, ["dr", "e.g"]) == ["Dr. Lee came.", "I saw xdr.", "Then, e.g. tea!", "DR..", "No"]
