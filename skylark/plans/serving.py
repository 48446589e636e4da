"""Snapshot, serving-table and incremental-copy jobs.

Snapshots are replaced by writing a new version folder that readers take as
current (nothing is deleted). Serving tables are catalog tables with a
declared schema: a rebuild drops the table entry, recreates it at a new
version folder under its location and backfills it from the full input. Incremental copies
keep a post-id high-water mark in a small versioned table, so a restart
continues from the last saved mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.functions import times as TM
from skylark.operators import scoring
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir
from skylark.sources import topics
from skylark.sources.versioned import VersionedTable, exists, new_version
from skylark.streaming.common import BATCH_COLUMN, BatchTable
from skylark.streaming.enrich import EMOJI_INDEX_SCHEMA, POST_INDEX_SCHEMA, emoji_serving_view, post_serving_view


def overwrite_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at path with df (a new current version) and return it as stored."""
    table = VersionedTable(path)
    return df.sparkSession.read.parquet(table.write(df))


def rebuild_serving_table(df: DataFrame, schema: str, name: str, location: str) -> DataFrame:
    """Drop the serving table if present, recreate it with the declared schema, backfill it."""
    spark = df.sparkSession
    typed = T.StructType.fromDDL(schema) if hasattr(T.StructType, "fromDDL") else spark.createDataFrame([], schema).schema
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=f"{location.rstrip('/')}/version={new_version()}", source="parquet", schema=typed)
    df.to(typed).write.insertInto(name)
    return spark.table(name)


def wordlist_label_snapshot(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Label every landed post by word-list sentiment and replace the snapshot table."""
    inp = Inputs(spark, folder)
    labelled = scoring.with_wordlist_label(inp.posts, inp.word_lists)
    return overwrite_snapshot(labelled, path or f"{new_run_dir(spark, 'wordlist_snapshot')}/table")


def label_count_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count labels of the word-list snapshot, replace the count table, publish the serving rows."""
    out = out or new_run_dir(spark, "label_counts")
    snapshot = wordlist_label_snapshot(spark, folder, f"{out}/snapshot")
    counts = (
        snapshot.where(F.col("wordlist_sentiment").isNotNull())
        .groupBy(F.col("wordlist_sentiment").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stored = overwrite_snapshot(counts.coalesce(1), f"{out}/counts")
    serving = stored.select(F.col("label").alias("sentiment_label"), F.col("n").cast("long").alias("count_sent"))
    rebuild_serving_table(serving, "sentiment_label string, count_sent bigint", "count_index", f"{out}/count_index")
    return stored.select("label", "n").orderBy(F.desc("n"), F.asc("label"))


def rebuild_post_index(spark: SparkSession, folder: str, name: str = "post_index", location: str | None = None) -> DataFrame:
    """Recreate the post serving table and backfill it from all scored posts."""
    inp = Inputs(spark, folder)
    view = post_serving_view(inp.enriched())
    return rebuild_serving_table(view, POST_INDEX_SCHEMA, name, location or new_run_dir(spark, name))


def rebuild_emoji_index(spark: SparkSession, folder: str, name: str = "emoji_index", location: str | None = None) -> DataFrame:
    """Recreate the emoji serving table and backfill it from all emoji posts."""
    inp = Inputs(spark, folder)
    view = emoji_serving_view(inp.enriched().where(F.col("emoji").isNotNull()))
    return rebuild_serving_table(view, EMOJI_INDEX_SCHEMA, name, location or new_run_dir(spark, name))


def wire_records(posts: DataFrame) -> DataFrame:
    """post_id and the wire JSON of each post, created_at normalised to UTC seconds."""
    recs = posts.select(
        "post_id",
        TM.format_utc(TM.parse_created_at(F.col("created_at"))).alias("created_at"),
        "text", "country", "location",
    )
    return recs.select("post_id", topics.wire_value(recs).alias("value"))


def publish_wire_posts(spark: SparkSession, folder: str, sink_format: str = "parquet",
                       sink_options: dict | None = None, topic: str = topics.POST_TOPIC) -> DataFrame:
    """Re-publish landed posts as unkeyed wire JSON messages; returns (post_id, value)."""
    inp = Inputs(spark, folder)
    run = new_run_dir(spark, "publish")
    recs = overwrite_snapshot(wire_records(inp.posts), f"{run}/records")
    msgs = recs.select(F.lit(topic).alias("topic"), F.col("value"))
    options = dict(sink_options or {"path": f"{run}/messages"})
    if sink_format == "kafka":
        msgs.write.format("kafka").options(**options).save()
    else:
        path = options.pop("path")
        msgs.write.mode("append").format(sink_format).options(**options).save(path)
    return recs


class HighWaterMark:
    """A durable post-id mark kept as versioned one-row files under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def get(self):
        if not exists(self.spark, self.path):
            return None
        row = self.spark.read.parquet(self.path).orderBy(F.desc("version")).select("mark").first()
        return row["mark"] if row else None

    def save(self, mark) -> None:
        version = F.unix_micros(F.current_timestamp())
        (
            self.spark.range(1)
            .select(F.lit(mark).cast("long").alias("mark"), version.alias("version"))
            .write.mode("append").parquet(self.path)
        )


def read_increment(posts: DataFrame, after) -> DataFrame:
    """Posts with post_id beyond the mark (all posts when the mark is None)."""
    return posts if after is None else posts.where(F.col("post_id") > F.lit(after))


def read_posts_increment(spark: SparkSession, folder: str, after=None, mark_path: str | None = None, save: bool = True) -> DataFrame:
    """Landed posts beyond the mark; the new mark (largest id returned, else the old one) is saved.

    A caller that must not miss posts if it stops midway passes save=False,
    and saves their largest id in its HighWaterMark once it has used them.
    """
    inp = Inputs(spark, folder)
    mark = HighWaterMark(spark, mark_path or f"{new_run_dir(spark, 'posts_mark')}")
    start = after if after is not None else mark.get()
    rows = read_increment(inp.posts, start)
    if save:
        top = rows.agg(F.max("post_id")).first()[0]
        mark.save(top if top is not None else start)
    return rows


def sync_text_envelopes(spark: SparkSession, folder: str, index: str = "post_envelopes", doc_type: str = "post",
                        after=None, out: str | None = None) -> DataFrame:
    """Append raw posts beyond the mark as envelopes nesting text and time under `source`.

    The mark is the largest id in the table, so rows and mark are committed
    together, and posts that the table has are not appended again. Returns the
    envelopes beyond `after`, or those just appended.
    """
    out = out or new_run_dir(spark, "envelopes")
    inp = Inputs(spark, folder)
    table = BatchTable(f"{out}/table")
    schema = "post_id long, index string, type string, source struct<text: string, timestamp: string>"
    saved = table.read(spark, schema).agg(F.max("post_id")).first()[0]
    start = after if after is not None else saved
    beyond = max((m for m in (after, saved) if m is not None), default=None)
    env = read_increment(inp.posts, beyond).select(
        "post_id",
        F.lit(index).alias("index"),
        F.lit(doc_type).alias("type"),
        F.struct(F.col("text").alias("text"), F.col("created_at").alias("timestamp")).alias("source"),
    )
    table.write(env, -1 if beyond is None else beyond)
    return read_increment(table.read(spark, schema).drop(BATCH_COLUMN), start)


# Reference SQL (DuckDB, tables registered as views by name).
WORDLIST_LABEL_SNAPSHOT_SQL = f"""
SELECT p.*, w.wordlist_sentiment FROM posts p LEFT JOIN ({Q.WORDLIST_SCORES}) w ON w.post_id = p.post_id
"""
LABEL_COUNT_SNAPSHOT_SQL = f"SELECT wordlist_sentiment AS label, count(*) AS n FROM ({Q.WORDLIST_SCORES}) GROUP BY 1"
REBUILD_POST_INDEX_SQL = f"""
SELECT post_id, text, created_at, country, text_sentiment, {Q.parse_point('location')} AS location FROM ({Q.ENRICHED})
"""
REBUILD_EMOJI_INDEX_SQL = f"""
SELECT post_id, created_at, emoji, country, emoji_sentiment FROM ({Q.ENRICHED}) WHERE emoji IS NOT NULL
"""
READ_POSTS_INCREMENT_SQL = "SELECT * FROM posts"
SYNC_TEXT_ENVELOPES_SQL = """
SELECT post_id, 'post_envelopes' AS index, 'post' AS type, {'text': text, 'timestamp': created_at} AS source FROM posts
"""
