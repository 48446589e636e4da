"""The whole live path in one streaming query: topic messages to landed, scored and serving tables.

Every table keeps one folder per micro-batch, so a batch that is replayed after
a stop writes the same rows again and readers take them once. Messages may
arrive in any order and in batches of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir, prepare
from skylark.sources import topics
from skylark.streaming.common import BatchTable, run
from skylark.streaming.enrich import ENRICHED_SCHEMA, ScoredTables, emoji_index, post_index
from skylark.streaming.topic import message_file_source


def ingest_stream(messages: DataFrame, inputs: Inputs, out: str, trigger=None):
    """Start landing, scoring and serving a stream of post messages; returns the query handle.

    Under `out` it keeps the tables landed, rejects, text_posts, emoji_posts,
    post_index and emoji_index. With a `processingTime` trigger it runs until
    the caller stops it.
    """
    landed, rejects = BatchTable(f"{out}/landed"), BatchTable(f"{out}/rejects")
    scored = ScoredTables(out, inputs, [post_index(f"{out}/post_index"), emoji_index(f"{out}/emoji_index")])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = topics.classify(batch).persist()
        posts = landed.write(topics.landed_posts(classified), batch_id)
        rejects.write(topics.rejected_messages(classified), batch_id)
        classified.unpersist()
        scored.add(posts, batch_id)
        landed.compact(batch.sparkSession, batch_id)
        rejects.compact(batch.sparkSession, batch_id)

    return run(messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def served_posts(spark: SparkSession, out: str) -> DataFrame:
    """Every scored post that an ingest stream keeps under `out`, with its text and emoji sentiment."""
    schema = ENRICHED_SCHEMA.replace("post_id long", "post_id string")
    return BatchTable(f"{out}/text_posts").read(spark, schema).select(
        "post_id", "created_at", "text", "country", G.parse_location(F.col("location")).alias("location"),
        "text_sentiment", "emoji", "emoji_sentiment",
    )


def ingest_to_serving(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all post messages that have arrived since the last call with this `out`; returns the served posts."""
    out = out or new_run_dir(prepare(spark), "ingest")
    fmt, options = message_file_source(spark, folder)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    ingest_stream(topics.read_topic_stream(spark, fmt, options, [topics.POST_TOPIC]), Inputs(spark, folder), out)
    return served_posts(spark, out)
