"""Live panels equal their batch panels, however the stream is cut, stopped and restarted."""

from __future__ import annotations

from conftest import duck
from helpers import duck_rows, same_rows, spark_rows
from pyspark.sql import functions as F

from skylark.sources.tables import read_table
from skylark.streaming import live_panels
from skylark.streaming.common import BatchTable


def test_panels_equal_batch_across_restarts(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE", 2)
    base, out = str(tmp_path / "tables"), str(tmp_path / "panels")
    for name in ("polarity_lexicon", "emoji_lexicon"):
        read_table(spark, small_dir, name).write.parquet(f"{base}/{name}.parquet")
    for part in (2, 0, 1):  # posts land in any order, and the stream stops after each file
        read_table(spark, small_dir, "posts").where(F.pmod("post_id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{base}/posts.parquet")
        found = live_panels.live_home_panels(spark, base, out=out)
    assert same_rows(spark_rows(found), duck_rows(duck(small_dir).sql(live_panels.LIVE_HOME_PANELS_SQL), found.columns))


def test_panels_of_hand_worked_posts(spark, tmp_path):
    # Made-up posts: two at one cell, one late, one dated now.
    rows = [
        ("2026-05-05 22:00:00", "10.0,20.0", "pos", "😀", "pos"), ("2026-05-05 23:59:59", "11.0,21.0", "neg", None, None),
        ("2026-05-06 00:00:00", "10.0,20.0", "pos", "😀", "pos"), ("2026-05-05 21:59:59", "10.0,20.0", "pos", "😀", "pos"), (None, "10.0,20.0", "pos", "😀", "pos"),
    ]
    scored = spark.createDataFrame(rows, "created_at string, location string, text_sentiment string, emoji string, emoji_sentiment string")
    scored = scored.withColumn("created_at", F.to_timestamp("created_at"))
    live = live_panels.LivePanels(str(tmp_path / "minutes"))
    for _ in range(2):  # a replayed batch changes nothing
        live.add(scored, 0)
    found = {(r.panel, r.term): tuple(r)[2:] for r in live.at(spark, "2026-05-06T00:00:00Z").collect()}
    assert found == {
        ("map", "s3"): (2, 10.5, 20.5, None, None), ("cloud", "😀"): (1, None, None, 18.0, None),
        ("text_pie", "neg"): (1, None, None, None, 0.5), ("text_pie", "pos"): (1, None, None, None, 0.5), ("emoji_pie", "pos"): (1, None, None, None, 1.0),
    }
