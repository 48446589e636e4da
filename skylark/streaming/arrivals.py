"""Posts judged in landing order, although the files that hold them may come out of order."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.streaming.common import BATCH_COLUMN, BatchTable

#: How long after a post landed, posts that landed before it may still arrive.
MAX_DISORDER = dt.timedelta(minutes=10)
#: Batch in which a result was still open; null once it is settled.
OPEN_IN = "open_in"


def landed() -> Column:
    """Landing time in microseconds."""
    return F.unix_micros("landed_at")


class Progress(NamedTuple):
    """What is settled: posts landed before `settled_before` (in microseconds), and their largest event time."""

    max_t: dt.datetime | None = None
    settled_before: int | None = None

    def covers(self) -> Column:
        """Whether a post is settled; one without a landing time counts as landed first."""
        return F.lit(True) if self.settled_before is None else F.coalesce(landed() < self.settled_before, F.lit(True))

    def open_in(self, batch_id: int) -> Column:
        """Value of OPEN_IN for results of this batch."""
        return F.when(~self.covers(), F.lit(batch_id).cast("long")).alias(OPEN_IN)


class ArrivalBuffer:
    """Holds back the posts that a late file may still precede.

    Each batch is judged together with the posts that waited before it. Posts
    that landed `max_disorder` before the latest one are settled. The others
    give open results, which the next batch replaces, and wait in a table of
    their own. So the buffer holds the posts of that time alone.
    """

    def __init__(self, path: str, max_disorder: dt.timedelta = MAX_DISORDER):
        self._waiting, self._progress = BatchTable(f"{path}/waiting"), BatchTable(f"{path}/progress")
        self._disorder = max_disorder

    def take(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, Progress, Progress]:
        """The posts to judge with this batch, the progress before it, and which of the posts are settled now."""
        spark = batch.sparkSession
        saved = self._progress.latest_before(spark, batch_id)
        before = Progress() if saved is None else Progress(*saved.select(*Progress._fields).first())
        first, last = batch.agg(F.min(landed()), F.max(landed())).first()
        if before.settled_before is not None and first is not None and first < before.settled_before:
            raise ValueError(f"posts arrived over {self._disorder} after later ones had landed; add files in landing order")
        reached = None if last is None else last - self._disorder // dt.timedelta(microseconds=1)
        settled = max((x for x in (before.settled_before, reached) if x is not None), default=None)
        waiting = self._waiting.latest_before(spark, batch_id)
        posts = batch if waiting is None else batch.unionByName(waiting.drop(BATCH_COLUMN))
        return posts, before, Progress(before.max_t, settled)

    def save(self, posts: DataFrame, now: Progress, batch_id: int) -> None:
        """Keep the posts that are not settled, and the largest event time `t` (if they have one) of those that are."""
        self._waiting.write(posts.where(~now.covers()), batch_id)
        latest = posts.where(now.covers()).agg(F.max("t")).first()[0] if "t" in posts.columns else None
        max_t = max((x for x in (now.max_t, latest) if x is not None), default=None)
        self._progress.write(posts.sparkSession.createDataFrame([(max_t, now.settled_before)], "max_t timestamp, settled_before long"), batch_id)


def current(results: DataFrame, batch_id: int | None) -> DataFrame:
    """Settled results, and the open ones of the given batch, which is the newest."""
    return results.where(F.col(OPEN_IN).isNull() | (F.col(OPEN_IN) == F.lit(batch_id)))


def read_current(spark: SparkSession, table: BatchTable, schema: str) -> DataFrame:
    """Results as of the newest complete batch."""
    newest = next(iter(table.complete_ids(spark)), None)
    return current(table.read(spark, f"{schema}, {OPEN_IN} long", newest), newest).drop(OPEN_IN, BATCH_COLUMN)
