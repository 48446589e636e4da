"""Topic decoding, landing, rejects and archiving against Python's json module."""

from __future__ import annotations

import json

import pytest


def expected_reason(value: bytes | None):
    """First failing test of a payload, by Python's json module (raw control characters allowed)."""
    if value is None:
        return "invalid_utf8"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text, strict=False)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "not_object"
    if not isinstance(obj.get("text"), str):
        return "missing_text"
    return None


# Made-up payloads for the test, including broken ones.
PAYLOADS = [
    b'{"created_at":"2026-05-04T01:02:03Z","text":"a\nb\tc","country":"Chile","location":"1,2"}',
    b'{"text":"ok","lang":"en"}', b'[]', b'42', b'null', b'{}', b'', b'{"text":',
    b'\xff\xfe{"text":"a"}', b'{"text":null}', b'{"text":5}', b' {"text":"pad"} ',
    b'{"text":"a"}{"text":"b"}', b'"str"', b'{"text":"\\u00e9\\ud83d\\ude00"}', None,
    b'{"text":"first","text":"last"}', b'{"text":"n","x":NaN}',
    b'{"text":"a"}]', b'{"text":"a"}] junk', b'{"text":"a"},"x"] junk', b"{'text':'a'}", b'1] [2', b'{"text":"a"},{}',
]


def messages(spark):
    rows = [(v, "posts.wire", 0, i, None) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def test_collected_poll_posts_are_published_as_wire_json(spark, small_dir, tmp_path):
    from skylark.plans import polls

    out = str(tmp_path / "published")
    rows = polls.collect_poll_posts(spark, small_dir, sink_format="parquet", sink_options={"path": out})
    msgs = spark.read.parquet(out).collect()
    assert len(msgs) == rows.count() > 0
    for m in msgs:
        obj = json.loads(m["value"])
        assert m["topic"] == "posts.wire" and sorted(obj) == ["country", "created_at", "location", "text"]
    expected = sorted((r["created_at"], r["text"], r["country"], r["location"]) for r in rows.collect())
    got = sorted((o["created_at"], o["text"], o["country"], o["location"]) for o in (json.loads(m["value"]) for m in msgs))
    assert got == expected
