"""Tables replaced by writing new version folders instead of deleting old files.

A replacement (a snapshot refresh, a replayed micro-batch, a rebuilt serving
table) writes a new, uniquely named folder; readers take the newest folder
that Spark marked complete with _SUCCESS. Nothing is deleted, so a crash in
the middle of a write never loses the previous version, and paths given by the
caller are never cleared.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def new_version() -> str:
    """A folder-name-safe version that sorts in time order."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path (empty when path does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{SUCCESS}")


class VersionedTable:
    """A Parquet table whose current content is its newest complete version folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, compression: str | None = None) -> str:
        target = f"{self.path}/version={new_version()}"
        df.write.parquet(target, compression=compression)
        return target

    def latest(self, spark: SparkSession) -> str | None:
        for name in reversed(child_dirs(spark, self.path)):
            if name.startswith("version=") and is_complete(spark, f"{self.path}/{name}"):
                return f"{self.path}/{name}"
        return None

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        current = self.latest(spark)
        if current is None:
            if schema is None:
                raise FileNotFoundError(f"no complete version under {self.path}")
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(current)
