"""English content terms of posts, with stop words embedded or joined.

A stop-word list small enough to embed is a literal set inside one native
array filter. A larger list stays a table: tokens are exploded with their
place, anti-joined with it, and (where a post's term list is needed) gathered
back per post in order; a post's list is bounded by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions import text as X
from skylark.operators.lexicons import StopWordTable


def _joined_terms(df: DataFrame, stops: StopWordTable, keep: list[str], with_place: bool) -> DataFrame:
    toks = df.select(*keep, F.posexplode(X.tokenize(F.col("text"))).alias("place", "tok"))
    terms = toks.select(*keep, "place", X.strip_possessive(F.col("tok")).alias("term"))
    terms = terms.where(~F.col("term").isin(list(X.EXTRA_STOP_WORDS)))
    out = terms.join(stops.df.select(F.col("word").alias("term")), "term", "left_anti")
    return out.select(*keep, "place", "term") if with_place else out.select(*keep, "term")


def term_rows(df: DataFrame, stops, keep: list[str]) -> DataFrame:
    """One row per content-term occurrence of each row's text, with the `keep` columns."""
    if isinstance(stops, StopWordTable):
        return _joined_terms(df, stops, keep, with_place=False)
    return df.select(*keep, F.explode(X.english_terms(X.tokenize(F.col("text")), stops)).alias("term"))


def distinct_term_rows(df: DataFrame, stops, keep: list[str]) -> DataFrame:
    """One row per distinct content term of each row's text, with the `keep` columns."""
    if isinstance(stops, StopWordTable):
        return _joined_terms(df, stops, ["post_id", *keep], with_place=False).distinct().select(*keep, "term")
    found = X.english_terms(X.tokenize(F.col("text")), stops)
    return df.select(*keep, F.explode(F.array_distinct(found)).alias("term"))


def english_terms(df: DataFrame, stops) -> DataFrame:
    """(post_id, terms): each row's content terms in text order, repeats kept, possibly empty."""
    if isinstance(stops, StopWordTable):
        per_post = (
            _joined_terms(df, stops, ["post_id"], with_place=True)
            .groupBy("post_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("_t"))
            .select("post_id", F.transform("_t", lambda x: x["term"]).alias("terms"))
        )
        return df.select("post_id").join(per_post, "post_id", "left").select(
            "post_id", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")
        )
    return df.select("post_id", X.english_terms(X.tokenize(F.col("text")), stops).alias("terms"))
