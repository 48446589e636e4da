"""Readers for the landed tables, each with its declared schema.

Tables are Parquet, one folder or file per table under a base path. Reading
with a declared schema avoids inference and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "topic_messages": T.StructType([
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]),
    "poll_results": T.StructType([
        T.StructField("poll_id", T.LongType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("result_rank", T.IntegerType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]),
    "search_requests": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
    ]),
    "geo_regions": T.StructType([
        T.StructField("region_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("geocode", T.StringType()),
    ]),
    "word_lists": T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "polarity_lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("negator", T.BooleanType()),
    ]),
    "emoji_lexicon": T.StructType([
        T.StructField("emoji", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, format: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one table with its declared schema, from Parquet or any other format that Spark reads.

    Files of another format are expected under `base` with its name as suffix;
    `options` go to the reader, and a `path` among them replaces that place.
    """
    options = {"path": f"{base.rstrip('/')}/{name}.{format}", **(options or {})}
    reader = spark.read.format(format).options(**options)
    return (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).load()


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its parent folder, filtered to it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
