"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylark.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its running tasks and nothing is computed twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
