"""Streams over posts arriving in three files, stopped and restarted midway.

The final tables must equal the batch answers (reference SQL over all posts),
however the stream was cut into batches and restarted.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import duck_rows, same_rows, spark_rows
from skylark.streaming import enrich, events
from skylark.streaming.common import BatchTable

LEXICONS = ["polarity_lexicon", "emoji_lexicon", "word_lists", "stop_words", "geo_regions"]


@pytest.fixture(scope="module")
def staged(spark, small_dir, tmp_path_factory):
    """A table folder whose posts table is a folder of three files in landing order."""
    base = str(tmp_path_factory.mktemp("stream-tables"))
    for name in LEXICONS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet")
    bounds = posts.approxQuantile("post_id", [1 / 3, 2 / 3], 0.0)
    ordered = posts.orderBy("landed_at", "post_id")
    parts = [
        ordered.where(F.col("post_id") <= bounds[0]),
        ordered.where((F.col("post_id") > bounds[0]) & (F.col("post_id") <= bounds[1])),
        ordered.where(F.col("post_id") > bounds[1]),
    ]
    return base, parts


def add_part(base, part):
    """Land one more file of posts (file streams pick up new files in arrival order)."""
    part.coalesce(1).write.mode("append").parquet(f"{base}/posts.parquet")


STREAMS = {
    "enrich_posts": (enrich.enrich_posts, enrich.ENRICH_POSTS_SQL),
    "stream_wordlist_labels": (enrich.stream_wordlist_labels, enrich.STREAM_WORDLIST_LABELS_SQL),
    "stream_label_counts": (enrich.stream_label_counts, enrich.STREAM_LABEL_COUNTS_SQL),
    "stream_emoji_counts": (enrich.stream_emoji_counts, enrich.STREAM_EMOJI_COUNTS_SQL),
    "stream_late_posts": (events.stream_late_posts, events.STREAM_LATE_POSTS_SQL),
    "stream_timeline": (events.stream_timeline, events.STREAM_TIMELINE_SQL),
    "stream_trailing_counts": (events.stream_trailing_counts, events.STREAM_TRAILING_COUNTS_SQL),
    "stream_dedupe_posts": (events.stream_dedupe_posts, events.STREAM_DEDUPE_POSTS_SQL),
}


def test_streams_equal_batch_across_restart(spark, staged, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE", 2)  # batches are merged while the streams run
    base, parts = staged
    outs = {name: str(tmp_path / name) for name in STREAMS}
    # First run: two files have landed.
    add_part(base, parts[0])
    add_part(base, parts[1])
    for name, (job, _) in STREAMS.items():
        job(spark, base, out=outs[name], max_files_per_trigger=1)
    # Restart after the last file lands; a second restart with nothing new changes nothing.
    add_part(base, parts[2])
    con = duck(base)
    for name, (job, sql) in STREAMS.items():
        job(spark, base, out=outs[name], max_files_per_trigger=1)
        df = job(spark, base, out=outs[name], max_files_per_trigger=1)
        got = spark_rows(df)
        expected = duck_rows(con.sql(sql), df.columns)
        assert same_rows(got, expected), f"{name}: {len(got)} rows vs {len(expected)}"


def test_drop_recent_copies_two_levels(spark):
    import datetime as dt

    from skylark.streaming.events import drop_recent_copies

    t0 = dt.datetime(2026, 5, 5, 12, 0, 0)

    def m(x):
        return t0 + dt.timedelta(minutes=x)

    # Made-up posts: one content (with null fields) landing at minutes 0, 30, 95, 96 and 200, another once.
    rows = [(None, "a", None, None, 1, m(0)), (None, "a", None, None, 2, m(30)), (None, "a", None, None, 3, m(95)),
            (None, "a", None, None, 4, m(96)), (None, "a", None, None, 5, m(200)), ("x", "b", "c", "d", 6, m(31))]
    schema = "created_at string, text string, country string, location string"
    df = spark.createDataFrame(rows, schema + ", post_id long, landed_at timestamp")
    kept, _ = drop_recent_copies(df, None)
    assert sorted(r["post_id"] for r in kept.collect()) == [1, 3, 5, 6]
    state = spark.createDataFrame([(None, "a", None, None, m(-10))], schema + ", last_landed timestamp")
    kept, new_state = drop_recent_copies(df, state)
    assert sorted(r["post_id"] for r in kept.collect()) == [3, 5, 6]
    assert [r["last_landed"] for r in new_state.collect()] == [m(200)]


def test_replays_and_rebuilds_keep_one_copy_and_delete_nothing(spark, small_dir, tmp_path):
    import os

    from skylark.plans import serving
    from skylark.sources.versioned import VersionedTable

    table = BatchTable(str(tmp_path / "batches"))
    rows = spark.createDataFrame([(1,), (2,)], "x long")
    table.write(rows, 0)
    table.write(rows, 0)  # a replay of batch 0
    table.write(spark.createDataFrame([(3,)], "x long"), 1)
    assert sorted(r["x"] for r in table.read(spark).collect()) == [1, 2, 3]
    assert len(os.listdir(tmp_path / "batches" / "batch_id=0")) == 2
    assert [r["x"] for r in table.latest_before(spark, 1).collect()] in ([1, 2], [2, 1])

    snap = VersionedTable(str(tmp_path / "snap"))
    snap.write(rows)
    snap.write(spark.createDataFrame([(9,)], "x long"))
    assert [r["x"] for r in snap.read(spark).collect()] == [9]

    location = str(tmp_path / "index")
    first = serving.rebuild_emoji_index(spark, small_dir, name="emoji_index_test", location=location).count()
    second = serving.rebuild_emoji_index(spark, small_dir, name="emoji_index_test", location=location).count()
    assert first == second > 0
    assert len([d for d in os.listdir(location) if d.startswith("version=")]) == 2


def test_balanced_blocks_split_a_burst(spark):
    import datetime as dt

    from skylark.streaming.common import balanced_blocks

    t0 = dt.datetime(2026, 5, 5, 12, 0, 0)
    # Made-up arrivals: a burst of 2,000 posts inside one second, then 20 spread over an hour.
    rows = [(t0 + dt.timedelta(microseconds=i * 400),) for i in range(2000)]
    rows += [(t0 + dt.timedelta(minutes=3 * i + 1),) for i in range(20)]
    df = spark.createDataFrame(rows, "landed_at timestamp")
    blocks = df.select("landed_at", balanced_blocks(df, "landed_at", 8).alias("b")).collect()
    burst = [r["b"] for r in blocks if r["landed_at"] < t0 + dt.timedelta(seconds=1)]
    assert len(set(burst)) >= 6
    ordered = sorted(blocks, key=lambda r: r["landed_at"])
    assert all(a["b"] <= b["b"] for a, b in zip(ordered, ordered[1:]))


def test_high_water_marks_resume_without_repeats(spark, small_dir, tmp_path):
    from skylark.plans import serving

    mark = str(tmp_path / "mark")
    first = serving.read_posts_increment(spark, small_dir, mark_path=mark)
    total = first.count()
    assert total == spark.read.parquet(f"{small_dir}/posts.parquet").count()
    assert serving.read_posts_increment(spark, small_dir, mark_path=mark).count() == 0
    top = first.agg({"post_id": "max"}).first()[0]
    beyond = first.where(first.post_id > top - 5).count()
    assert serving.read_posts_increment(spark, small_dir, after=top - 5, mark_path=str(tmp_path / "m2")).count() == beyond

    out = str(tmp_path / "envelopes")
    env = serving.sync_text_envelopes(spark, small_dir, out=out)
    assert env.count() == total
    assert serving.sync_text_envelopes(spark, small_dir, out=out).count() == 0
    assert spark.read.parquet(f"{out}/table").count() == total
    for _ in range(2):  # a repeated call returns each post once and appends nothing
        assert serving.sync_text_envelopes(spark, small_dir, after=0, out=out).where("post_id > 0").count() == total - env.where("post_id <= 0").count()
    assert spark.read.parquet(f"{out}/table").count() == total


def test_posts_may_arrive_in_any_order_of_ids(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    for name in LEXICONS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet")
    jobs = {
        "enrich_posts": (enrich.enrich_posts, enrich.ENRICH_POSTS_SQL),
        "sync_post_index": (enrich.sync_post_index, enrich.SYNC_POST_INDEX_SQL),
        "sync_emoji_index": (enrich.sync_emoji_index, enrich.SYNC_EMOJI_INDEX_SQL),
    }
    for third in (2, 0, 1):  # ids interleave between the files; each run starts anew from its checkpoint
        add_part(base, posts.where(F.pmod("post_id", F.lit(3)) == third))
        tables = {name: job(spark, base, out=str(tmp_path / name)) for name, (job, _) in jobs.items()}
    con = duck(base)
    for name, (_, sql) in jobs.items():
        assert same_rows(spark_rows(tables[name]), duck_rows(con.sql(sql), tables[name].columns)), name


def test_watermark_boundaries(spark, small_dir, tmp_path):
    import datetime as dt

    base = str(tmp_path / "tables")
    spark.read.parquet(f"{small_dir}/word_lists.parquet").write.parquet(f"{base}/word_lists.parquet")
    t = dt.datetime(2026, 5, 5, 10, 0, 0)
    # Made-up posts in landing order: (post_id, created_at, landed minute offset).
    rows = [
        (1, "2026-05-05T10:00:00Z", 0),   # first arrival: no watermark yet
        (2, "2026-05-05T12:00:00Z", 1),   # raises W to 12:00, so W - 2 h = 10:00
        (3, "2026-05-05T10:00:30Z", 2),   # minute ends 10:01 > 10:00: counted, not late
        (4, "2026-05-05T09:59:59Z", 3),   # minute ends 10:00: dropped; 09:59:59 < 10:00: late
        (5, "2026-05-05T10:00:00Z", 4),   # exactly W - 2 h: counted, not late
    ]
    df = spark.createDataFrame(
        [(i, c, "hi", "X", "1,2", t + dt.timedelta(minutes=m)) for i, c, m in rows],
        "post_id long, created_at string, text string, country string, location string, landed_at timestamp",
    )
    df.coalesce(1).write.parquet(f"{base}/posts.parquet")
    timeline = {(r["country"], r["minute"]): r["n"] for r in events.stream_timeline(spark, base, out=str(tmp_path / "tl")).collect()}
    assert timeline == {("X", t): 3, ("X", t.replace(hour=12)): 1}
    late = events.stream_late_posts(spark, base, out=str(tmp_path / "late")).collect()
    assert [(r["post_id"], r["watermark"]) for r in late] == [(4, t)]


def test_dedupe_one_hour_boundary(spark):
    import datetime as dt

    from skylark.streaming.events import drop_recent_copies

    t0 = dt.datetime(2026, 5, 5, 12, 0, 0)
    # Made-up copies of one content: 60 min apart (dropped), then 60 min and 1 microsecond later (kept).
    rows = [("c", "same", "X", "1,2", 1, t0), ("c", "same", "X", "1,2", 2, t0 + dt.timedelta(hours=1)),
            ("c", "same", "X", "1,2", 3, t0 + dt.timedelta(hours=2, microseconds=1))]
    df = spark.createDataFrame(rows, "created_at string, text string, country string, location string, post_id long, landed_at timestamp")
    kept, _ = drop_recent_copies(df, None)
    assert sorted(r["post_id"] for r in kept.collect()) == [1, 3]


def test_posts_out_of_landing_order_stop_order_dependent_streams(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet")
    middle = posts.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    jobs = (events.stream_late_posts, events.stream_timeline, events.stream_dedupe_posts)
    add_part(base, posts.where(F.col("landed_at") >= middle))
    for job in jobs:
        job(spark, base, out=str(tmp_path / job.__name__))
    add_part(base, posts.where(F.col("landed_at") < middle))
    for job in jobs:
        with pytest.raises(Exception, match="add files in landing order"):
            job(spark, base, out=str(tmp_path / job.__name__))


def test_files_out_of_order_give_the_ordered_result(spark, small_dir, tmp_path, monkeypatch):
    """Files that hold four hours of landing time each arrive in pairs, the later one first."""
    monkeypatch.setattr(BatchTable, "MERGE", 2)
    base = str(tmp_path / "tables")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet").where("landed_at is not null")
    first = posts.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    piece = F.floor((F.unix_seconds("landed_at") - F.unix_seconds(F.lit(first))) / (4 * 3600))
    pieces = [posts.where(piece < 0), posts.where(piece == 1), posts.where(piece == 0), posts.where(piece == 3), posts.where(piece == 2), posts.where(piece >= 4)]
    names = ("stream_late_posts", "stream_timeline", "stream_dedupe_posts")
    for part in pieces:
        add_part(base, part)
        tables = {name: STREAMS[name][0](spark, base, out=str(tmp_path / name), max_disorder=dt.timedelta(hours=8)) for name in names}
    con = duck(base)
    for name in names:
        assert same_rows(spark_rows(tables[name]), duck_rows(con.sql(STREAMS[name][1]), tables[name].columns)), name


def test_long_word_lists_label_a_stream(spark, small_dir, tmp_path, monkeypatch):
    from skylark.operators import lexicons

    monkeypatch.setattr(lexicons.load_word_lists, "__defaults__", (10,))  # too long to embed in the plan
    labels = enrich.stream_wordlist_labels(spark, small_dir, out=str(tmp_path / "labels"))
    assert same_rows(spark_rows(labels), duck_rows(duck(small_dir).sql(enrich.STREAM_WORDLIST_LABELS_SQL), labels.columns))
    for job, sql in ((enrich.stream_label_counts, enrich.STREAM_LABEL_COUNTS_SQL), (enrich.sync_count_index, enrich.SYNC_COUNT_INDEX_SQL)):
        counts = job(spark, small_dir, out=str(tmp_path / job.__name__))
        assert same_rows(spark_rows(counts), duck_rows(duck(small_dir).sql(sql), counts.columns))
