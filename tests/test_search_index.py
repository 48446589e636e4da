"""The stored search index: equal to searching the posts, however they arrive."""

from __future__ import annotations

import math

from conftest import duck
from helpers import duck_rows, same_rows, spark_rows
from pyspark.sql import functions as F

from skylark.operators import reports
from skylark.plans import search
from skylark.sources.tables import read_table
from skylark.streaming import search_index
from skylark.streaming.common import BatchTable


def test_index_equals_posts_over_merged_batches_and_restarts(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE", 2)
    base, path = str(tmp_path / "tables"), str(tmp_path / "index")
    posts = read_table(spark, small_dir, "posts")
    for part in (3, 0, 4, 1, 2):  # one file per run, ids interleaved between them
        posts.where(F.pmod("post_id", F.lit(5)) == part).coalesce(1).write.mode("append").parquet(f"{base}/posts.parquet")
        terms = search_index.update_search_index(spark, base, path)
    assert same_rows(spark_rows(terms), duck_rows(duck(small_dir).sql(search_index.UPDATE_SEARCH_INDEX_SQL), terms.columns))
    index = search_index.SearchIndex(spark, path)
    for query in ("hello", "Hello, WORLD good", "", "nosuchword"):
        assert spark_rows(index.search_posts(query)) == spark_rows(search.search_posts(spark, small_dir, query))
        assert index.hit_counts(query).collect() == search.search_hit_count(spark, small_dir, query).collect()
    hits = index.request_hits(read_table(spark, small_dir, "search_requests"))
    assert spark_rows(hits) == spark_rows(search.search_request_hits(spark, small_dir))


def test_scores_of_a_hand_worked_corpus(spark, tmp_path):
    # Made-up posts: "cat" is in two of three, the mean length is 2.
    rows = [(1, "cat cat dog"), (2, "Cat"), (3, "a bird"), (4, "!!!"), (5, "http://x.y")]
    index = search_index.SearchIndex(spark, str(tmp_path))
    for _ in range(2):  # a replayed batch changes nothing
        index.add(spark.createDataFrame(rows, "post_id long, text string"), 0)
    assert index.corpus_size() == (3, 2.0)
    idf = math.log(1 + 1.5 / 2.5)
    expected = [(1, idf * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 1.5)), 1), (2, idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 0.5)), 2)]
    got = [tuple(r) for r in index.search_posts("CAT").orderBy("rank").collect()]
    expected.sort(key=lambda r: -r[1])
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert all(abs(g[1] - e[1]) < 1e-6 for g, e in zip(got, expected))


def test_folders_read_stay_few_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE", 4)
    table = BatchTable(str(tmp_path / "batches"))
    for batch_id in range(21):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
        table.compact(spark, batch_id)
        assert len(table._folders(spark)) <= 6
    table.write(spark.range(20, 21), 20)  # a replayed batch
    assert sorted(r["id"] for r in table.read(spark).collect()) == list(range(21))


def test_emoji_moods_count_a_post_once(spark):
    rows = [("pos", ["😀", "😀"]), ("neu", ["😀"]), ("neg", ["😢"]), ("pos", [])]
    moods = reports.emoji_moods(spark.createDataFrame(rows, "text_sentiment string, emojis array<string>"))
    assert sorted(map(tuple, moods.collect())) == [("😀", 2, 1, 0, 1, 0.5, "pos"), ("😢", 1, 0, 1, 0, -1.0, "neg")]
