"""Event-time streams over landed posts: live timeline, late posts, repost dedupe, trailing counts.

Posts are judged in landing order (landed_at, then post_id). The timeline and
the late-post report use a per-post watermark: the largest event time among
posts that landed strictly before it. That watermark is carried from batch to
batch in a small state table keyed by batch id, and computed inside a batch
with prior_max, so results do not depend on how the stream is cut into batches.
Files may come up to ten minutes of landing time out of order (see
ArrivalBuffer); posts that come later than that stop the stream.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.functions import times as TM
from skylark.functions.text import is_scored
from skylark.operators.panels import DEFAULT_NOW
from skylark.plans import sql_fragments as Q
from skylark.session import new_run_dir, prepare
from skylark.sources.tables import read_stream_table
from skylark.streaming.arrivals import MAX_DISORDER, OPEN_IN, ArrivalBuffer, Progress, current, landed, read_current
from skylark.streaming.common import BatchTable, balanced_blocks, prior_max, run

ARRIVAL_ORDER = ["landed_at", "post_id"]


def _with_watermark(posts: DataFrame, before: Progress) -> DataFrame:
    """Adds W, the largest t of posts that landed earlier.

    Posts are cut into blocks of similar row counts: the running max inside a
    block is a window over that block only, and earlier blocks contribute
    through a small per-block aggregate.
    """
    return prior_max(posts, "t", ARRIVAL_ORDER, balanced_blocks(posts, "landed_at"), before.max_t, out="W")


def _summed(counts: DataFrame) -> DataFrame:
    """Add up the counts n of equal keys."""
    return counts.groupBy(*(c for c in counts.columns if c != "n")).agg(F.sum("n").alias("n"))


def stream_late_posts(spark: SparkSession, folder: str, out: str | None = None, trigger=None,
                      max_files_per_trigger=None, max_disorder=MAX_DISORDER) -> DataFrame:
    """Posts more than two hours behind the watermark, written to a side table."""
    prepare(spark)
    out = out or new_run_dir(spark, "late_posts")
    late_table = BatchTable(f"{out}/late")
    buffer = ArrivalBuffer(out, max_disorder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select("post_id", "landed_at", TM.parse_created_at(F.col("created_at")).alias("t"))
        posts, before, now = buffer.take(timed, batch_id)
        marked = _with_watermark(posts, before).persist()
        limit = F.col("W") - F.expr("INTERVAL 2 HOURS")
        late = marked.where(F.col("t").isNotNull() & F.col("W").isNotNull() & (F.col("t") < limit)).select(
            "post_id", F.col("t").alias("created_at"), "landed_at", limit.alias("watermark"), now.open_in(batch_id)
        )
        late_table.write(late, batch_id)
        late_table.compact(spark, batch_id, lambda rows: current(rows, batch_id))
        buffer.save(marked.select(*posts.columns), now, batch_id)
        marked.unpersist()

    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return read_current(spark, late_table, "post_id long, created_at timestamp, landed_at timestamp, watermark timestamp")


def stream_timeline(spark: SparkSession, folder: str, out: str | None = None, trigger=None,
                    max_files_per_trigger=None, max_disorder=MAX_DISORDER) -> DataFrame:
    """Live one-minute counts per country; posts whose minute closed 2 h behind the watermark are dropped.

    Each trigger (about every 60 s live) writes the changed (country, minute)
    increments of its batch; the live table is their sum, and older increments
    are merged. State is the watermark and the posts landed within `max_disorder` of the latest.
    """
    prepare(spark)

    out = out or new_run_dir(spark, "timeline")
    deltas = BatchTable(f"{out}/deltas")
    buffer = ArrivalBuffer(out, max_disorder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(is_scored(F.col("text"))).select("post_id", "landed_at", "country", TM.parse_created_at(F.col("created_at")).alias("t"))
        posts, before, now = buffer.take(timed, batch_id)
        marked = _with_watermark(posts, before).persist()
        minute = TM.truncate_utc(F.col("t"), 60)
        minute_end = minute + F.expr("INTERVAL 1 MINUTE")
        kept = marked.where(
            F.col("t").isNotNull()
            & F.col("country").isNotNull()
            & (F.col("W").isNull() | (minute_end > F.col("W") - F.expr("INTERVAL 2 HOURS")))
        )
        deltas.write(kept.groupBy("country", minute.alias("minute"), now.open_in(batch_id)).agg(F.count(F.lit(1)).alias("n")), batch_id)
        deltas.compact(spark, batch_id, lambda rows: _summed(current(rows, batch_id)))
        buffer.save(marked.select(*posts.columns), now, batch_id)
        marked.unpersist()

    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return (
        read_current(spark, deltas, "country string, minute timestamp, n long")
        .groupBy("country", "minute")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def stream_trailing_counts(spark: SparkSession, folder: str, now=DEFAULT_NOW, key: str = "country",
                           out: str | None = None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Sliding two-hour counts per key from per-minute partial counts kept by the stream.

    Each trigger stores its batch's (key, minute) partial counts; the trailing
    totals at `now` add up the 120 whole minutes before it, [now - 120 min, now).
    """
    prepare(spark)

    out = out or new_run_dir(spark, "trailing")
    partials = BatchTable(f"{out}/partials")
    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    t = TM.parse_created_at(F.col("created_at"))
    minute_counts = (
        stream.where(is_scored(F.col("text")))
        .select(F.col(key).alias("key"), TM.truncate_utc(t, 60).alias("minute"))
        .where(F.col("key").isNotNull() & F.col("minute").isNotNull())
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        partials.write(batch.groupBy("key", "minute").agg(F.count(F.lit(1)).alias("n")), batch_id)
        partials.compact(spark, batch_id, _summed)

    run(minute_counts.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return trailing_totals(partials.read(spark, "key string, minute timestamp, n long"), now, key)


def trailing_totals(partials: DataFrame, now, key: str = "country", minutes: int = 120) -> DataFrame:
    """Sum of per-minute partial counts over the whole minutes in [now - minutes, now)."""
    end = TM.to_instant(now)
    start = end - _dt.timedelta(minutes=minutes)
    return (
        partials.where((F.col("minute") >= TM.ts_literal(start)) & (F.col("minute") < TM.ts_literal(end)))
        .groupBy(F.col("key").alias(key))
        .agg(F.sum("n").cast("long").alias("n"))
    )


DEDUPE_WINDOW = _dt.timedelta(hours=1)
CONTENT = ["created_at", "text", "country", "location"]
STATE_SCHEMA = "created_at string, text string, country string, location string, last_landed timestamp"


def drop_recent_copies(batch: DataFrame, state: DataFrame | None, now: Progress = Progress()) -> tuple[DataFrame, DataFrame]:
    """Kept posts of a batch and the new per-content state.

    Each content's last landing time from earlier batches enters as a
    pseudo-arrival. A post is dropped when the previous copy of its content
    (kept or dropped) landed at most one hour before it. The previous copy is
    found in two levels, so a repost storm of one content is not gathered in
    one task: a window inside each (content, landing block) pair, and for a
    block's first post the latest landing of the content's earlier blocks,
    from a small per-block aggregate. The new state keeps, per content, the
    latest settled landing, if it is within one hour of what is settled (by
    default, of the batch's last arrival).
    """
    rows = batch.select(*CONTENT, "post_id", "landed_at", F.lit(False).alias("_seen"))
    if state is not None:
        rows = rows.unionByName(
            state.select(*CONTENT, F.lit(None).cast("long").alias("post_id"),
                         F.col("last_landed").alias("landed_at"), F.lit(True).alias("_seen"))
        )
    rows = rows.withColumn("_blk", balanced_blocks(batch, "landed_at"))
    inside = Window.partitionBy(*CONTENT, "_blk").orderBy(F.col("landed_at"), F.col("post_id").asc_nulls_first())
    rows = rows.withColumn("_prev_in", F.lag("landed_at").over(inside))
    per_block = rows.groupBy(*CONTENT, "_blk").agg(F.max("landed_at").alias("_bmax"), F.max(F.when(now.covers(), F.col("landed_at"))).alias("_settled"))
    earlier = Window.partitionBy(*CONTENT).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*[F.col(c).alias(f"_c_{c}") for c in CONTENT], F.col("_blk").alias("_c_blk"),
                             F.max("_bmax").over(earlier).alias("_carry"))
    same = [rows[c].eqNullSafe(carry[f"_c_{c}"]) for c in CONTENT] + [rows["_blk"] == carry["_c_blk"]]
    marked = rows.join(carry, same).withColumn("_prev", F.coalesce("_prev_in", "_carry"))
    recent = F.col("_prev").isNotNull() & (
        F.unix_micros("landed_at") - F.unix_micros("_prev") <= F.lit(int(DEDUPE_WINDOW.total_seconds() * 1_000_000))
    )
    kept = marked.where(~F.col("_seen") & ~recent).select("post_id", "landed_at")
    horizon = now.settled_before or batch.agg(F.max(landed())).first()[0]
    new_state = per_block.groupBy(*CONTENT).agg(F.max("_settled").alias("last_landed"))
    if horizon is not None:
        new_state = new_state.where(F.unix_micros("last_landed") >= horizon - DEDUPE_WINDOW // _dt.timedelta(microseconds=1))
    return kept, new_state


def stream_dedupe_posts(spark: SparkSession, folder: str, out: str | None = None, trigger=None,
                        max_files_per_trigger=None, max_disorder=MAX_DISORDER) -> DataFrame:
    """Drop reposts whose same content landed within the previous hour; keep the rest.

    State is the last landing time per content, pruned to one hour of landing
    time, and the posts landed within `max_disorder` of the latest. It is saved per batch id beside the output, so a restart or a replayed
    batch recomputes the same rows from the same saved state.
    """
    prepare(spark)
    out = out or new_run_dir(spark, "dedupe")
    kept_table = BatchTable(f"{out}/kept")
    states = BatchTable(f"{out}/state")
    buffer = ArrivalBuffer(out, max_disorder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prior = states.latest_before(spark, batch_id)
        state = prior.drop("batch_id") if prior is not None else None
        posts, _, now = buffer.take(batch.select(*CONTENT, *ARRIVAL_ORDER), batch_id)
        kept, new_state = drop_recent_copies(posts, state, now)
        kept_table.write(kept.withColumn(OPEN_IN, now.open_in(batch_id)), batch_id)
        kept_table.compact(spark, batch_id, lambda rows: current(rows, batch_id))
        states.write(new_state, batch_id)
        buffer.save(posts, now, batch_id)

    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    run(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return read_current(spark, kept_table, "post_id long, landed_at timestamp")


# Reference SQL (DuckDB, tables registered as views by name): per-post
# watermark as a running max over arrival order.
STREAM_LATE_POSTS_SQL = f"""
WITH t AS (SELECT post_id, {Q.parse_ts('created_at')} AS t, landed_at FROM posts),
w AS (SELECT *, max(t) OVER (ORDER BY landed_at, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM t)
SELECT post_id, t AS created_at, landed_at, w - INTERVAL 2 HOUR AS watermark FROM w
WHERE t IS NOT NULL AND w IS NOT NULL AND t < w - INTERVAL 2 HOUR
"""
STREAM_TIMELINE_SQL = f"""
WITH t AS (SELECT post_id, country, {Q.parse_ts('created_at')} AS t, landed_at FROM ({Q.SCORED})),
w AS (SELECT *, max(t) OVER (ORDER BY landed_at, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM t)
SELECT country, date_trunc('minute', t) AS minute, count(*) AS n FROM w
WHERE t IS NOT NULL AND country IS NOT NULL
  AND (w IS NULL OR date_trunc('minute', t) + INTERVAL 1 MINUTE > w - INTERVAL 2 HOUR)
GROUP BY ALL
"""
STREAM_TRAILING_COUNTS_SQL = f"""
SELECT country, count(*) AS n FROM (SELECT country, {Q.parse_ts('created_at')} AS t FROM ({Q.SCORED}))
WHERE country IS NOT NULL AND t >= TIMESTAMP '2026-05-05 22:00:00' AND t < TIMESTAMP '2026-05-06 00:00:00'
GROUP BY country
"""
STREAM_DEDUPE_POSTS_SQL = """
SELECT post_id, landed_at FROM (
  SELECT post_id, landed_at,
    lag(landed_at) OVER (PARTITION BY created_at, text, country, location ORDER BY landed_at, post_id) AS prev
  FROM posts
) WHERE prev IS NULL OR epoch_us(landed_at) - epoch_us(prev) > 3600000000
"""
