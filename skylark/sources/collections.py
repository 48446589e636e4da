"""Whole post collections loaded from exports in common file formats.

Every column gets its declared type and every string is kept character by
character; a record that cannot be read stops the load instead of turning null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.session import prepare
from skylark.sources.tables import SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Reader options per format. In CSV an unquoted empty field is null and a
#: quoted one is an empty string; fields may hold line breaks, and a quote
#: inside a field is doubled.
READ_OPTIONS = {
    "json": {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT},
    "csv": {
        "mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT, "header": "true", "multiLine": "true",
        "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "maxCharsPerColumn": "-1",
    },
    "orc": {},
    "parquet": {},
}


def load_post_collection(spark: SparkSession, path: str, format: str = "json", options: dict | None = None) -> DataFrame:
    """Read an export of posts as the posts table's columns; `options` add to or replace the format's own.

    A CSV file that may hold line breaks is read by one task, so export a large
    collection as many files.
    """
    prepare(spark)
    return spark.read.format(format).options(**{**READ_OPTIONS.get(format, {}), **(options or {})}).schema(SCHEMAS["posts"]).load(path)
