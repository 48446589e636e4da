"""Lexicon sources kept as plain text files, one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_list_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """The positive and negative word files as (list_name, line) rows, lines exactly as stored.

    The result feeds lexicons.load_word_lists like the word_lists table does.
    """
    pos = spark.read.text(positive_path).select(F.lit("positive").alias("list_name"), F.col("value").alias("line"))
    neg = spark.read.text(negative_path).select(F.lit("negative").alias("list_name"), F.col("value").alias("line"))
    return pos.unionByName(neg)
