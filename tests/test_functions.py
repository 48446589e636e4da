"""Column functions on hand-built rows, including malformed and edge-case values.

All texts, timestamps and locations below are made up for the test; the
malformed ones are broken on purpose.
"""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from skylark.functions import emoji as E
from skylark.functions import geo as G
from skylark.functions import text as X
from skylark.functions import times as TM


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, tokens", [
    ("Don't STOP it's", ["don't", "stop", "it's"]),
    ("東京の空", ["東", "京", "の", "空"]),
    ("abc東def", ["abc", "東", "def"]),
    ("'quoted' x' HELLO_w0rld", ["quoted", "x", "hello_w0rld"]),
    ("https://t.example/AbC9", ["https", "t", "example", "abc9"]),
    ("😀 !! ...", []),
    ("World, hello", ["world", "hello"]),
])
def test_tokenize(spark, text, tokens):
    assert one(spark, X.tokenize, text) == tokens


@pytest.mark.parametrize("text, clean", [
    ("httpd HTTP://a http", " HTTP://a http"),
    ("http://a　空", "　空"),
    ("http://a http://b", " "),
    ("http://a😀", ""),
    ("x http://a y", "x  y"),
])
def test_strip_urls(spark, text, clean):
    assert one(spark, X.strip_urls, text) == clean


def test_is_scored(spark):
    rows = [("http://a",), ("",), ("http://a😀",), ("http://a http://b",), (" ",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(X.is_scored(F.col("t")).alias("s"))
    assert [r["s"] for r in df.collect()] == [False, False, False, True, True, False]


def test_sentences(spark):
    got = one(spark, lambda c: X.sentences(X.strip_urls(c)), "hello. . world!! 。 ok　 ")
    assert got == ["hello.", ".", "world!!", "。", "ok"]
    assert one(spark, lambda c: X.sentences(c), "   ") == []


@pytest.mark.parametrize("text, items", [
    ("a😀b😀😢", ["😀", "😀", "😢"]),
    ("👍🏽", ["\U0001F44D", "\U0001F3FD"]),
    ("1️⃣ 🇯🇵", []),
    ("👨‍👩‍👧", ["👨", "👩", "👧"]),
    ("©2024 ❤️", ["©", "❤"]),
    ("plain text", []),
])
def test_extract_emojis(spark, text, items):
    assert one(spark, E.extract_emojis, text) == items


@pytest.mark.parametrize("s, iso", [
    ("2026-05-04T01:02:03Z", "2026-05-04T01:02:03"),
    ("2026-05-04", "2026-05-04T00:00:00"),
    ("2026-05-04T01:02:03.4567891Z", "2026-05-04T01:02:03.456789"),
    ("2026-05-04T01:02:03+02:30", "2026-05-03T22:32:03"),
    ("2026-05-04T01:02:03-01:00", "2026-05-04T02:02:03"),
    ("2026-05-04T01:02", "2026-05-04T01:02:00"),
    ("2026-05-04 01:02:03", None),
    (" 2026-05-04", None),
    ("2026-13-04", None),
    ("2026-02-30", None),
    ("2026-05-04T01:02:60Z", None),
    ("2026-05-04T24:00:00Z", None),
    ("", None),
    (None, None),
])
def test_parse_created_at(spark, s, iso):
    got = one(spark, TM.parse_created_at, s)
    assert (got.isoformat() if got else None) == iso


def test_format_utc(spark):
    assert one(spark, lambda c: TM.format_utc(TM.parse_created_at(c)), "2026-05-04T01:02:03.9+01:00") == "2026-05-04T00:02:03Z"


@pytest.mark.parametrize("s, point", [
    ("40,-100", (40.0, -100.0)),
    (" 12.50 , 3.10 ", (12.5, 3.1)),
    ("-90,180", (-90.0, 180.0)),
    ("91,0", None), ("45,181", None), ("x", None), ("NaN,NaN", None), ("12.5;3.1", None),
    ("1,2,3", None), ("1e1,2", None), ("+1.5,2.", None), ("", None), (None, None),
])
def test_parse_location(spark, s, point):
    got = one(spark, G.parse_location, s)
    assert (tuple(got) if got else None) == point


def test_sentences_end_at_marks_only_and_are_trimmed(spark):
    blank = "".join(chr(c) for c in range(0x10000) if c in {*range(9, 14), *range(28, 32), 0x85} or unicodedata.category(chr(c))[0] == "Z")
    beside = "".join(chr(ord(m) + d) for m in X.SENTENCE_MARKS for d in (-1, 1)) + "\u200b\x00\U0010ffff"  # no marks and not blank
    text = f"{blank}a{blank}b{blank}.{blank}!{beside}?!。 ！"
    found = spark.createDataFrame([(text,), ("",), (None,)], "v string").select(X.sentences(F.col("v")).alias("s"))
    assert [r.s for r in found.collect()] == [[f"a{blank}b{blank}.", "!", f"{beside}?!。", "！"], [], None]


def test_sentences_need_no_slow_patterns(spark):
    plan = spark.createDataFrame([("a",)], "v string").select(X.sentences(F.col("v")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "[^" not in plan


def geohash_reference(lat, lon, precision):
    """Plain interval bisection, written out for the test."""
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_r, lon_r, bits, out, even = [-90.0, 90.0], [-180.0, 180.0], [], "", True
    while len(out) < precision:
        rng, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
        if len(bits) == 5:
            out += alphabet[int("".join(map(str, bits)), 2)]
            bits = []
    return out


def test_geohash_known_and_random(spark):
    import random

    rnd = random.Random(7)
    pts = [(57.64911, 10.40744), (90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (45.0, 22.5)]
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(200)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for precision in (2, 7, 11):
        got = [r["g"] for r in df.select(G.geohash(F.col("lat"), F.col("lon"), precision).alias("g")).collect()]
        assert got == [geohash_reference(a, b, precision) for a, b in pts]
    assert geohash_reference(57.64911, 10.40744, 11) == "u4pruydqqvj"


def test_geohash_at_edges_of_cells(spark):
    edges = [(90 * a / 64, 180 * b / 128) for a, b in ((0, 0), (1, -1), (-33, 77), (64, 128), (-64, -128), (63, -127))]
    near = lambda v: (math.nextafter(v, -math.inf), v, math.nextafter(v, math.inf))
    pts = [(a, b) for lat, lon in edges for a in near(lat) for b in near(lon)] + [(-1e-300, -1e-20), (1e-300, -5e-324), (1000.0, -1000.0)]
    df = spark.createDataFrame([*pts, (None, 1.0), (1.0, None)], "lat double, lon double")
    for precision in range(1, 13):
        got = [r["g"] for r in df.select(G.geohash(F.col("lat"), F.col("lon"), precision).alias("g")).collect()]
        assert got == [geohash_reference(a, b, precision) for a, b in pts] + [None, None]


def test_geohash_runs_as_compiled_code(spark):
    plan = spark.range(1).select(G.geohash(F.rand(1), F.rand(2), 5))._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(G.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("d")).first()["d"]
    assert abs(d - 111.195) < 0.01


def test_trailing_newline_is_malformed(spark):
    from skylark.functions.geo import parse_location
    from skylark.functions.times import parse_created_at

    rows = spark.createDataFrame([("2026-05-04T00:00:00Z\n", "1,2\n")], "t string, p string")
    assert rows.select(parse_created_at(rows.t), parse_location(rows.p)).first() == (None, None)
