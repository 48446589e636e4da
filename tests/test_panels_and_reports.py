"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skylark.operators import polls as poll_ops
from skylark.plans import dashboard, geo, polls, quality, search
from skylark.plans.inputs import Inputs
from test_functions import geohash_reference

NOW = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)


def enriched_rows(spark, folder):
    return Inputs(spark, folder).enriched().collect()


def in_range(ts):
    return ts is not None and NOW - dt.timedelta(hours=2) <= ts.replace(tzinfo=dt.timezone.utc) <= NOW


def brute_heatmap(rows, keep=lambda r: True, precision=2):

    cells = defaultdict(list)
    for r in rows:
        if not in_range(r["created_at"]) or not keep(r) or r["location"] is None:
            continue
        parts = r["location"].split(",")
        try:
            if len(parts) != 2:
                continue
            lat, lon = (p.strip(" ") for p in parts)
            import re

            if not all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", x) for x in (lat, lon)):
                continue
            lat, lon = float(lat), float(lon)
        except ValueError:
            continue
        if not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        cells[geohash_reference(lat, lon, precision)].append((lat, lon))
    return {g: (len(v), sum(a for a, _ in v) / len(v), sum(b for _, b in v) / len(v)) for g, v in cells.items()}


def _in_view(location):
    try:
        lat, lon = (float(x) for x in location.split(","))
    except (ValueError, AttributeError):
        return False
    return -60 <= lat <= 20 and -120 <= lon <= -30


def _has_run(text, phrase):
    import regex

    toks = regex.findall(r"[\p{Han}\p{Hiragana}]|[\p{L}\p{N}_--\p{Han}\p{Hiragana}]+(?:'[\p{L}\p{N}_--\p{Han}\p{Hiragana}]+)*", text.lower(), flags=regex.V1)
    return any(toks[i:i + len(phrase)] == phrase for i in range(len(toks) - len(phrase) + 1))


def test_with_geohash(spark, small_dir):
    got = {r["post_id"]: r["geohash"] for r in geo.with_geohash(spark, small_dir, precision=5).collect()}
    pts = Inputs(spark, small_dir).posts.select("post_id", F.col("location")).collect()
    from skylark.functions.geo import parse_location

    parsed = {r["post_id"]: r["p"] for r in Inputs(spark, small_dir).posts.select("post_id", parse_location(F.col("location")).alias("p")).collect()}
    want = {k: geohash_reference(p["lat"], p["lon"], 5) for k, p in parsed.items() if p is not None}
    assert got == want and len(pts) >= len(got)


def test_any_field_timeline_counts_each_series_once(spark, small_dir):
    df = dashboard.post_timeline_any_field(spark, small_dir).collect()
    exact = dashboard.post_timeline(spark, small_dir).collect()
    assert len(df) == len(exact) == 24 * 121
    a = {(r["country"], r["minute"]): r["n"] for r in df}
    b = {(r["country"], r["minute"]): r["n"] for r in exact}
    assert all(a[k] >= b[k] for k in b)


def test_first_n_candidates_blocks(spark, monkeypatch):
    # Poll results made up for the test.
    rows = [(1, r, r, dt.datetime(2026, 5, 5), dt.datetime(2026, 5, 5), 0, "and") for r in range(1, 40)]
    rows += [(2, r, r, dt.datetime(2026, 5, 5), dt.datetime(2026, 5, 5), 0, "y") for r in (3, 9, 10, 11, 30)]
    df = spark.createDataFrame(rows, "poll_id long, result_rank int, status_id long, polled_at timestamp, created_at timestamp, region_id int, text string")
    monkeypatch.setattr(poll_ops, "RANK_BLOCK", 4)
    got = sorted((r["poll_id"], r["result_rank"]) for r in poll_ops.first_n_candidates(df, n=7).collect())
    assert got == [(1, r) for r in range(1, 8)] + [(2, r) for r in (3, 9, 10, 11, 30)]


def test_collect_walk_stops_after_first_stale(spark):
    # Poll results made up for the test.
    polled = dt.datetime(2026, 5, 5, 12, 0, 0)
    ages = [0, 50, 51, 60, 10]  # rank order; the walk stops at the first stale result (age 51)
    rows = [(1, i + 1, 100 + i, polled, polled - dt.timedelta(seconds=a), 0, "this and that") for i, a in enumerate(ages)]
    df = spark.createDataFrame(rows, "poll_id long, result_rank int, status_id long, polled_at timestamp, created_at timestamp, region_id int, text string")
    regions = spark.createDataFrame([(0, "Chile", "-33.47,-70.62")], "region_id int, country string, location string")
    out = poll_ops.collect_poll_posts(df, regions).orderBy("result_rank").collect()
    assert [r["result_rank"] for r in out] == [1, 2, 3]
    assert out[0]["created_at"] == "2026-05-05T12:00:00Z" and out[0]["country"] == "Chile"
    fresh = poll_ops.filter_fresh(df).collect()
    assert sorted(r["age_s"] for r in fresh) == [0, 10, 50]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    est = {r["country"]: r["distinct_texts"] for r in quality.approx_distinct_texts(spark, folder).collect()}
    posts = Inputs(spark, folder).posts.where(F.col("country").isNotNull() & F.col("text").isNotNull())
    exact = {r["country"]: r["n"] for r in posts.groupBy("country").agg(F.countDistinct("text").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert est[c] == n if n < 100 else abs(est[c] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small_dir):
    got = {r["region_id"]: r for r in polls.approx_poll_age_quantiles(spark, small_dir).collect()}
    rows = Inputs(spark, small_dir).table("poll_results").collect()
    by = defaultdict(list)
    for r in rows:
        by[r["region_id"]].append(int(r["polled_at"].timestamp()) - int(r["created_at"].timestamp()))
    for region, ages in by.items():
        ages.sort()
        n = len(ages)
        assert got[region]["results"] == n
        for q, col in ((0.5, "p50_age_s"), (0.95, "p95_age_s")):
            v = got[region][col]
            lo = ages.index(v)
            hi = n - 1 - ages[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_trending_terms_exact_top(spark, small_dir):
    got = [(r["term"], r["n_est"]) for r in quality.approx_trending_terms(spark, small_dir).collect()]
    assert len(got) == 20
    inp = Inputs(spark, small_dir)
    counts = Counter()
    from skylark.functions import text as X

    for r in inp.enriched().select("created_at", X.english_terms(X.tokenize(F.col("text")), inp.stop_words).alias("t")).collect():
        if in_range(r["created_at"]):
            counts.update(r["t"])
    for term, n in got:
        assert counts[term] == n
    kth = sorted(counts.values(), reverse=True)[19]
    assert all(counts[t] >= kth for t, _ in got)


def test_cluster_posts_covers_posts_with_terms(spark, small_dir):
    out = quality.cluster_posts(spark, small_dir, k=4)
    rows = out.collect()
    assert len({r["post_id"] for r in rows}) == len(rows) > 0
    assert {r["cluster"] for r in rows} <= set(range(4))
    sizes = Counter(r["cluster"] for r in rows)
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in rows)


def test_home_dashboard_panels_agree(spark, small_dir):
    df = dashboard.home_dashboard(spark, small_dir)
    panels = {r["panel"] for r in df.collect()}
    assert panels == {"headline", "post_timeline", "emoji_timeline", "geo_heatmap", "emoji_cloud",
                      "text_sentiment_share", "emoji_sentiment_share"}
    timeline = {(r["key"], r["minute"]): r["n"] for r in df.where("panel = 'post_timeline'").collect()}
    alone = {(r["country"], r["minute"]): r["n"] for r in dashboard.post_timeline(spark, small_dir).collect()}
    assert timeline == alone


def test_search_page_parts(spark, small_dir):
    parts = {r["part"] for r in search.search_page(spark, small_dir).collect()}
    assert {"hit_count", "post_hits", "emoji_hits", "annotations"} <= parts


def test_two_hour_panels_prune_date_partitions(spark, small_dir, tmp_path):
    """A posts table partitioned by event_date gives the same panels and lists only recent partitions."""
    from skylark.functions import times as TM

    base = str(tmp_path / "tables")
    for name in ("polarity_lexicon", "emoji_lexicon", "word_lists", "stop_words", "geo_regions"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    posts = spark.read.parquet(f"{small_dir}/posts.parquet")
    posts.withColumn("event_date", TM.utc_date(TM.parse_created_at(F.col("created_at")))) \
        .write.partitionBy("event_date").parquet(f"{base}/posts.parquet")
    for job in (dashboard.post_timeline, dashboard.geo_heatmap, dashboard.emoji_cloud,
                dashboard.text_sentiment_share, dashboard.region_sentiment_summary, search.search_annotations):
        a, b = job(spark, small_dir), job(spark, base)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())), job.__name__
    plan = dashboard.geo_heatmap(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_region_grid_join_matches_all_pairs(spark):
    """Made-up circles at the antimeridian, near a pole and on the equator; random points."""
    import random

    from skylark.operators import regions as region_ops

    regions = spark.createDataFrame(
        [(1, 0.0, 179.5, 1500.0), (2, 85.0, 10.0, 1200.0), (3, -1.0, -0.5, 300.0), (4, -60.0, -170.0, 2500.0)],
        "region_id int, center_lat double, center_lon double, radius_km double",
    )
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(3000)]
    pts += [(10_000 + i, rnd.uniform(-15, 15), rnd.choice([-1, 1]) * rnd.uniform(165, 180)) for i in range(500)]
    pts += [(20_000 + i, rnd.uniform(75, 90), rnd.uniform(-180, 180)) for i in range(500)]
    points = spark.createDataFrame(pts, "post_id long, lat double, lon double").select(
        "post_id", F.struct("lat", "lon").alias("point"))
    got = {(r["post_id"], r["region_id"]) for r in region_ops.assign_region(points, regions).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))

    want = {(pid, rid) for pid, lat, lon in pts for rid, clat, clon, rad in
            [(1, 0.0, 179.5, 1500.0), (2, 85.0, 10.0, 1200.0), (3, -1.0, -0.5, 300.0), (4, -60.0, -170.0, 2500.0)]
            if hav(lat, lon, clat, clon) <= rad}
    assert got == want and len(want) > 100
