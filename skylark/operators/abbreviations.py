"""Abbreviations learned from posts: words that a full stop follows more often than chance allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions import text as X
from skylark.operators.scoring import scored
from skylark.session import new_run_dir

#: How likely a full stop after an abbreviation is, and the least score of one.
STOPPED, LEAST_SCORE = 0.99, 0.3


def score_abbreviations(posts: DataFrame) -> DataFrame:
    """Score every word with a letter that a single full stop follows somewhere in the scored posts.

    Returns word; stopped and other, its occurrences with and without that stop;
    score; is_abbreviation. The score is a log-likelihood ratio between a
    stop that belongs to the word and one that ends a sentence by chance. Long
    words lose most of it, as do words often seen without a stop; full stops
    inside a word raise it.
    """
    found = scored(posts).select(F.explode(F.regexp_extract_all(F.lower(X.strip_urls(F.col("text"))), F.lit(X.DOTTED_WORD_PATTERN), 0)).alias("run"))
    words = found.select(F.rtrim("run", F.lit(".")).alias("word"), "run")
    single = F.length("run") == F.length("word") + 1
    counts = words.groupBy("word").agg(F.count_if(single).alias("stopped"), F.count_if(~single).alias("other"))
    path = new_run_dir(posts.sparkSession, "word_stops")  # read for the totals and for the scores
    counts.write.parquet(path)
    counts = posts.sparkSession.read.schema(counts.schema).parquet(path)
    p = F.lit(counts.agg(F.sum("stopped") / F.sum(F.col("stopped") + F.col("other"))).first()[0])
    other = F.col("other")
    stops = F.length("word") - F.length(F.replace("word", F.lit("."), F.lit("")))
    length = F.length("word") - stops
    without = F.when(other > 0, other * F.ln((1 - STOPPED) / (1 - p))).otherwise(0.0)
    ratio = 2 * (F.col("stopped") * F.ln(STOPPED / p) + without)
    score = F.round(ratio * F.exp(-length) * (stops + 1) / F.pow(length.cast("double"), other), 9)
    known = counts.where((F.col("stopped") > 0) & F.col("word").rlike(r"\p{L}"))
    scores = known.select("word", "stopped", "other", score.alias("score"))
    return scores.withColumn("is_abbreviation", F.col("score") >= LEAST_SCORE)
