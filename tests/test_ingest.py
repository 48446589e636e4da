"""The live path from messages to serving tables, and streams that run until stopped."""

from __future__ import annotations

import time
from pyspark.sql import functions as F

from skylark.operators import scoring
from skylark.sources.tables import read_table
from skylark.streaming import enrich


def copy_tables(spark, source, base, *names):
    for name in names:
        read_table(spark, source, name).write.parquet(f"{base}/{name}.parquet")


def test_a_live_stream_serves_posts_until_stopped(spark, small_dir, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    copy_tables(spark, small_dir, base, "polarity_lexicon", "emoji_lexicon")
    posts = read_table(spark, small_dir, "posts")
    served = enrich.post_index(f"{out}/post_index")

    def land(part):
        posts.where(F.pmod("post_id", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{base}/posts.parquet")

    def wait_for(rows):
        end = time.time() + 60
        while served.read(spark).count() != rows and time.time() < end:
            time.sleep(0.5)
        assert served.read(spark).count() == rows

    land(0)
    query = enrich.enrich_stream(spark, base, out, {"processingTime": "1 second"}, serving=[served])
    try:
        wait_for(scoring.scored(posts).where("post_id % 2 = 0").count())
        land(1)
        wait_for(scoring.scored(posts).count())
        assert query.isActive
    finally:
        query.stop()
    # Another serving table is filled from the stored scores, and again without change.
    for _ in range(2):
        emoji = enrich.sync_emoji_index(spark, base, str(tmp_path / "emoji"), scored=out)
        assert emoji.count() == enrich.scored_posts(spark, out).where("emoji is not null").count() > 0
