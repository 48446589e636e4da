"""Streaming enrichment and the serving tables and counters fed from it.

Each newly landed post is scored once. A micro-batch writes the text-sentiment
table, the emoji-sentiment table (without text) and the serving tables, the
latter from the stored scores. All of them keep one folder per batch, so a
replayed batch writes the same rows again and readers take them once. Which
posts were read is kept in the stream's checkpoint alone, so ids may arrive in
any order.

A `*_stream` function starts a query and returns its handle: with a
`processingTime` trigger it keeps running until the caller stops it, while the
tables can be read at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.functions.emoji import extract_emojis
from skylark.functions.text import is_scored
from skylark.operators import scoring
from skylark.operators.scoring import ENRICHED_COLUMNS
from skylark.operators.sizing import spread
from skylark.plans.inputs import Inputs
from skylark.plans import sql_fragments as Q
from skylark.session import new_run_dir, prepare
from skylark.sources.tables import read_stream_table
from skylark.sources.versioned import VersionedTable
from skylark.streaming.common import BATCH_COLUMN, BatchTable, run

ENRICHED_SCHEMA = (
    "post_id long, created_at timestamp, country string, location string, text string, "
    "polarity double, text_sentiment string, emoji string, emoji_sentiment string"
)
EMOJI_TABLE_COLUMNS = [c for c in ENRICHED_COLUMNS if c != "text"]


class ServingTable:
    """A create-only table of some columns of the scored posts."""

    def __init__(self, path: str, view: Callable[[DataFrame], DataFrame], schema: str):
        self._table, self._view, self._schema = BatchTable(path), view, schema

    def add(self, scored: DataFrame, batch_id: int) -> None:
        self._table.write(self._view(scored), batch_id)
        self._table.compact(scored.sparkSession, batch_id)

    def catch_up(self, spark: SparkSession, scored: BatchTable) -> None:
        """Add the batches of an existing table of scored posts that this one lacks."""
        for batch_id in sorted(set(scored.complete_ids(spark)) - set(self._table.complete_ids(spark))):
            self.add(scored.read_batch(spark, batch_id), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark, self._schema).drop(BATCH_COLUMN)


class ScoredTables:
    """The text-sentiment and emoji-sentiment tables under a folder, and the serving tables fed from them."""

    def __init__(self, out: str, inputs: Inputs, serving: Iterable[ServingTable] = ()):
        self.text, self.emoji = BatchTable(f"{out}/text_posts"), BatchTable(f"{out}/emoji_posts")
        self._lexicons = inputs.polarity, inputs.emoji_lexicon
        self._serving = list(serving)

    def add(self, posts: DataFrame, batch_id: int) -> None:
        """Score a batch of landed posts once and store it in every table."""
        scored = self.text.write(scoring.enrich(spread(posts), *self._lexicons).select(*ENRICHED_COLUMNS), batch_id)
        self.emoji.write(scored.where(F.col("emoji").isNotNull()).select(*EMOJI_TABLE_COLUMNS), batch_id)
        for table in self._serving:
            table.add(scored, batch_id)
        self.text.compact(posts.sparkSession, batch_id)
        self.emoji.compact(posts.sparkSession, batch_id)


def enrich_stream(spark: SparkSession, folder: str, out: str, trigger=None, max_files_per_trigger=None,
                  serving: Iterable[ServingTable] = ()):
    """Run the enrichment stream from the posts table into `out` (text_posts, emoji_posts); returns its query handle."""
    tables = ScoredTables(out, Inputs(spark, folder), serving)
    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(tables.add).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def scored_posts(spark: SparkSession, out: str) -> DataFrame:
    """The text-sentiment table that an enrichment stream keeps under `out`."""
    return BatchTable(f"{out}/text_posts").read(spark, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def enrich_posts(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Stream-enrich all landed posts and return the text-sentiment table."""
    out = out or new_run_dir(prepare(spark), "enrich")
    enrich_stream(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    return scored_posts(spark, out)


def post_serving_view(enriched: DataFrame) -> DataFrame:
    """Serving columns of a scored post: text, time, country, label and point."""
    return enriched.select(
        "post_id",
        F.col("text").cast("string"),
        F.col("created_at").cast("timestamp"),
        F.col("country").cast("string"),
        F.col("text_sentiment").cast("string"),
        G.parse_location(F.col("location")).alias("location"),
    )


def emoji_serving_view(emoji_posts: DataFrame) -> DataFrame:
    """Serving columns of an emoji post: time, emoji, country and emoji label."""
    return emoji_posts.where(F.col("emoji").isNotNull()).select(
        "post_id",
        F.col("created_at").cast("timestamp"),
        F.col("emoji").cast("string"),
        F.col("country").cast("string"),
        F.col("emoji_sentiment").cast("string"),
    )


POST_INDEX_SCHEMA = (
    "post_id long, text string, created_at timestamp, country string, text_sentiment string, "
    "location struct<lat:double,lon:double>"
)
EMOJI_INDEX_SCHEMA = "post_id long, created_at timestamp, emoji string, country string, emoji_sentiment string"


def post_index(path: str) -> ServingTable:
    """The serving table of scored posts at a path."""
    return ServingTable(path, post_serving_view, POST_INDEX_SCHEMA)


def emoji_index(path: str) -> ServingTable:
    """The serving table of emoji posts at a path."""
    return ServingTable(path, emoji_serving_view, EMOJI_INDEX_SCHEMA)


def _synced(spark: SparkSession, folder: str, out: str, table: ServingTable, scored: str | None) -> DataFrame:
    if scored is None:
        enrich_stream(spark, folder, f"{out}/enrich", serving=[table])
    else:
        table.catch_up(spark, BatchTable(f"{scored}/text_posts"))
    return table.read(spark)


def sync_post_index(spark: SparkSession, folder: str, out: str | None = None, scored: str | None = None) -> DataFrame:
    """Bring the post serving table up to date, create-only.

    `scored` names the folder of an enrichment stream whose stored scores are
    used; without it the landed posts are scored here.
    """
    out = out or new_run_dir(prepare(spark), "post_index")
    return _synced(spark, folder, out, post_index(f"{out}/index"), scored)


def sync_emoji_index(spark: SparkSession, folder: str, out: str | None = None, scored: str | None = None) -> DataFrame:
    """Bring the emoji serving table up to date, create-only; `scored` as for the post serving table."""
    out = out or new_run_dir(prepare(spark), "emoji_index")
    return _synced(spark, folder, out, emoji_index(f"{out}/index"), scored)


def stream_wordlist_labels(spark: SparkSession, folder: str, out: str | None = None, trigger=None,
                           max_files_per_trigger=None) -> DataFrame:
    """Label each newly landed post by word-list sentiment and append it (about every 10 s live)."""
    prepare(spark)
    out = out or new_run_dir(spark, "wordlist_labels")
    lists = Inputs(spark, folder).word_lists
    table = BatchTable(f"{out}/table")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Inside a batch, lists too long to embed in the plan can be joined.
        labelled = scoring.with_wordlist_label(batch.where(F.col("text").isNotNull()), lists)
        table.write(labelled.select("post_id", "wordlist_sentiment"), batch_id)
        table.compact(spark, batch_id)

    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return table.read(spark, "post_id long, wordlist_sentiment string").select("post_id", "wordlist_sentiment")


def label_count_stream(spark: SparkSession, folder: str, out: str, trigger=None, max_files_per_trigger=None):
    """Run the stream that keeps running word-list label counts under `out`; returns its query handle.

    Each batch stores the totals up to it, from those of the batch before.
    """
    lists = Inputs(spark, folder).word_lists
    totals = BatchTable(f"{out}/totals")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = scoring.with_wordlist_label(batch.where(F.col("text").isNotNull()), lists, "label")
        counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        before = totals.latest_before(spark, batch_id)
        if before is not None:
            counts = counts.unionByName(before.select("label", "n")).groupBy("label").agg(F.sum("n").alias("n"))
        totals.write(counts.coalesce(1), batch_id)

    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def label_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current label counts that a label-count stream keeps under `out`."""
    latest = BatchTable(f"{out}/totals").latest_before(spark, None)
    counts = spark.createDataFrame([], "label string, n long") if latest is None else latest.select("label", "n")
    return counts.orderBy(F.desc("n"), F.asc("label"))


def stream_label_counts(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Bring the running word-list label counts up to date and return them."""
    out = out or new_run_dir(prepare(spark), "label_counts")
    label_count_stream(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    return label_counts(spark, out)


def sync_count_index(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Publish the running label counts to the count serving table, replacing its rows."""
    out = out or new_run_dir(prepare(spark), "count_index")
    table = VersionedTable(f"{out}/table")
    counts = stream_label_counts(spark, folder, out, max_files_per_trigger)
    table.write(counts.select(F.col("label").alias("sentiment_label"), F.col("n").alias("count_sent")))
    return table.read(spark, "sentiment_label string, count_sent long")


def stream_emoji_counts(spark: SparkSession, folder: str, out: str | None = None, trigger=None,
                        max_files_per_trigger=None) -> DataFrame:
    """Insert-or-increment counters per single emoji as scored posts stream in.

    The running counts live in the streaming aggregation state (checkpointed);
    each trigger emits only changed counters (update mode), which are merged
    into a new version of the counter table keyed by batch id.
    """
    prepare(spark)
    out = out or new_run_dir(spark, "emoji_counts")
    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    counts = (
        stream.where(is_scored(F.col("text")))
        .select(F.explode(extract_emojis(F.col("text"))).alias("emoji"))
        .groupBy("emoji")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    versions = BatchTable(f"{out}/versions")

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        prior = versions.latest_before(spark, batch_id)
        if prior is not None:
            current = prior.drop("batch_id")
            merged = current.join(changed, "emoji", "left_anti").unionByName(changed)
        else:
            merged = changed
        versions.write(merged, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch).option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    run(writer, trigger)
    latest = versions.latest_before(spark, None)
    if latest is None:
        return spark.createDataFrame([], "emoji string, n long")
    return latest.select("emoji", "n")


# Reference SQL (DuckDB, tables registered as views by name): the final tables
# once every post has streamed through equal these batch answers.
ENRICH_POSTS_SQL = Q.ENRICHED
SYNC_POST_INDEX_SQL = f"""
SELECT post_id, text, created_at, country, text_sentiment, {Q.parse_point('location')} AS location FROM ({Q.ENRICHED})
"""
SYNC_EMOJI_INDEX_SQL = f"""
SELECT post_id, created_at, emoji, country, emoji_sentiment FROM ({Q.ENRICHED}) WHERE emoji IS NOT NULL
"""
STREAM_WORDLIST_LABELS_SQL = f"SELECT post_id, wordlist_sentiment FROM ({Q.WORDLIST_SCORES})"
STREAM_LABEL_COUNTS_SQL = f"SELECT wordlist_sentiment AS label, count(*) AS n FROM ({Q.WORDLIST_SCORES}) GROUP BY 1"
SYNC_COUNT_INDEX_SQL = f"""
SELECT wordlist_sentiment AS sentiment_label, count(*) AS count_sent FROM ({Q.WORDLIST_SCORES}) GROUP BY 1
"""
STREAM_EMOJI_COUNTS_SQL = f"""
SELECT emoji, count(*) AS n FROM (SELECT unnest({Q.emojis('text')}) AS emoji FROM ({Q.SCORED})) GROUP BY emoji
"""
