"""Shared inputs of the jobs: tables, reduced lexicons and the enriched posts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skylark.operators import scoring
from skylark.operators.lexicons import (
    load_emoji_lexicon,
    load_polarity_lexicon,
    load_stop_words,
    load_word_lists,
)
from skylark.operators.panels import TWO_HOURS, prune_to_range
from skylark.operators.sizing import bounded_values, spread
from skylark.session import prepare
from skylark.sources.tables import read_table


class Inputs:
    """Lazily read tables of one folder; lexicons are reduced and size-checked once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @cached_property
    def posts_spread(self) -> DataFrame:
        """Posts spread over all cores for CPU-heavy scoring (see sizing.spread)."""
        return spread(self.posts)

    @cached_property
    def polarity(self):
        return load_polarity_lexicon(self.table("polarity_lexicon"))

    @cached_property
    def emoji_lexicon(self):
        return load_emoji_lexicon(self.table("emoji_lexicon"))

    @cached_property
    def word_lists(self):
        return load_word_lists(self.table("word_lists"))

    @cached_property
    def stop_words(self):
        """Lower-cased stop words (a list, or a StopWordTable when too large to embed)."""
        return load_stop_words(self.table("stop_words"))

    @cached_property
    def series(self) -> list[str]:
        """Every distinct country of the search regions, sorted."""
        return sorted(v for v in bounded_values(self.table("geo_regions"), "country") if v is not None)

    def timed(self) -> DataFrame:
        """Scored posts with parsed time and emoji, no lexicon (see scoring.timed)."""
        return scoring.timed(self.posts_spread)

    def timed_recent(self, now, span=TWO_HOURS) -> DataFrame:
        """Timed posts of the date partitions that can hold [now - span, now]."""
        return scoring.timed(spread(prune_to_range(self.posts, now, span)))

    def enriched_recent(self, now, span=TWO_HOURS) -> DataFrame:
        """Enriched posts of the date partitions that can hold [now - span, now]."""
        return scoring.enrich(spread(prune_to_range(self.posts, now, span)), self.polarity, self.emoji_lexicon)

    def enriched(self, posts: DataFrame | None = None) -> DataFrame:
        """Scored posts with parsed time, text and emoji sentiment."""
        return scoring.enrich(self.posts_spread if posts is None else posts, self.polarity, self.emoji_lexicon)
