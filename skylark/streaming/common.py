"""Building blocks shared by the streaming jobs.

* run: start a query with a trigger (availableNow for catch-up runs,
  processingTime for live refresh) and wait when it is a catch-up run.
* BatchTable: a table written by foreachBatch into one folder per batch id;
  a replayed batch adds a new attempt and readers take one attempt per batch
  (idempotent, and nothing is deleted).
* prior_max: for each row, the largest value among rows strictly before it in
  arrival order, computed without gathering the batch into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.sources.versioned import child_dirs, is_complete, new_version

BATCH_COLUMN = "batch_id"


def start(writer, trigger: dict | None = None):
    """Start a streaming writer with a trigger; default: process what is available, then stop."""
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def run(writer, trigger: dict | None = None):
    """Start the query; for an availableNow trigger wait until it has caught up and stopped."""
    q = start(writer, trigger)
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    return q


class BatchTable:
    """A Parquet table with one folder per micro-batch id (batch_id=N).

    Each write of a batch goes to a new attempt folder under its batch id, so
    a replayed batch never deletes anything; readers take the newest complete
    attempt of every batch, which holds the same rows as any other attempt.

    `compact` merges every MERGE batches into one folder, and every MERGE of
    those again, so the folders that a read takes grow with the logarithm of
    the batches. A merged folder lies beside the attempts of its last batch.
    """

    MERGE = 16

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return it as stored."""
        target = f"{self.path}/{BATCH_COLUMN}={batch_id}/attempt={new_version()}"
        df.write.parquet(target)
        return df.sparkSession.read.schema(df.schema).parquet(target)

    def compact(self, spark: SparkSession, batch_id: int, combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge the batches up to this one when their number is due; `combine` may reduce the merged rows."""
        width = self.MERGE
        while (batch_id + 1) % width == 0:
            rows = self._read(spark, self._folders(spark, batch_id - width + 1, batch_id, width - 1)).drop(BATCH_COLUMN)
            merged = combine(rows) if combine else rows
            merged.write.parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}/attempt=w{width:012d}{new_version()}")
            width *= self.MERGE

    def ids(self, spark: SparkSession) -> list[int]:
        """Ids of the batches begun, newest first."""
        names = (n for n in child_dirs(spark, self.path) if n.startswith(f"{BATCH_COLUMN}="))
        return sorted((int(n.split("=", 1)[1]) for n in names), reverse=True)

    def complete_ids(self, spark: SparkSession) -> list[int]:
        """Ids of the batches fully written; as they are written in order, only the newest may not be."""
        found = self.ids(spark)
        return found if not found or self._folders(spark, found[0], found[0], 1) else found[1:]

    def _folders(self, spark: SparkSession, first: int | None = None, last: int | None = None,
                 widest: int | None = None) -> list[str]:
        """The fewest folders that hold the batches from first to last, none merging more than `widest`."""
        paths, covered = [], None
        for batch_id in self.ids(spark):
            if (first is not None and batch_id < first) or (last is not None and batch_id > last):
                continue
            if covered is not None and batch_id >= covered:
                continue
            folder = f"{self.path}/{BATCH_COLUMN}={batch_id}"
            done = [(_merged(a), a) for a in child_dirs(spark, folder)
                    if a.startswith("attempt=") and (widest is None or _merged(a) <= widest) and is_complete(spark, f"{folder}/{a}")]
            if done:
                width, name = max(done)
                paths.append(f"{folder}/{name}")
                covered = batch_id - width + 1
        return paths

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.option("basePath", self.path).parquet(*paths).drop("attempt")

    def read(self, spark: SparkSession, schema: str | None = None, last: int | None = None) -> DataFrame:
        """All batches, or those up to `last`; an empty table of `schema` when no batch has been written."""
        paths = self._folders(spark, last=last)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no batch written under {self.path}")
            return spark.createDataFrame([], schema + f", {BATCH_COLUMN} long")
        return self._read(spark, paths)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return self._read(spark, self._folders(spark, batch_id, batch_id, 1)).drop(BATCH_COLUMN)

    def latest_before(self, spark: SparkSession, batch_id: int | None) -> DataFrame | None:
        """Rows of the newest batch before batch_id (any batch when None), or None."""
        for found in self.ids(spark):
            if batch_id is None or found < batch_id:
                paths = self._folders(spark, found, found, 1)
                if paths:
                    return self._read(spark, paths)
        return None


def _merged(attempt: str) -> int:
    """How many batches an attempt folder holds."""
    return int(attempt[len("attempt=w"):][:12]) if attempt.startswith("attempt=w") else 1


def balanced_blocks(df: DataFrame, column: str, blocks: int | None = None) -> Column:
    """Block number rising with `column`, cut at approximate quantiles so blocks hold similar row counts.

    The cut points come from one approximate-quantile pass (at most `blocks`
    values reach the driver); a burst of rows in a short time span is cut into
    several blocks instead of landing in one. A row finds its block by binary
    search, so a larger cluster's additional blocks hardly cost it more.
    """
    n = blocks or max(2, 2 * df.sparkSession.sparkContext.defaultParallelism)
    key = F.unix_micros(F.col(column))
    cuts = df.select(key.alias("_k")).approxQuantile("_k", [i / n for i in range(1, n)], 0.001)
    cuts = sorted({int(c) for c in cuts})
    if not cuts:
        return F.lit(0)
    table = F.array(*map(F.lit, cuts))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def prior_max(df: DataFrame, value: str, order: list[str], block: Column, carry=None, out: str = "_prior") -> DataFrame:
    """Adds `out`: the max of `value` over rows strictly before each row in `order`.

    Rows are cut into ordered blocks (`block` must rise with `order`). A
    window inside each block gives the running max there; the maxima of
    earlier blocks come from a small per-block aggregate and its own running
    max; `carry` is the max of earlier batches. No step holds more than one
    block in a task.
    """
    tagged = df.withColumn("_blk", block)
    per_block = tagged.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    before = per_block.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    inside = Window.partitionBy("_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    carry_col = F.lit(carry) if carry is not None else F.lit(None)
    # One row per block: adaptive execution broadcasts it when it is small.
    joined = tagged.join(before, "_blk")
    return joined.withColumn(
        out,
        F.greatest(carry_col.cast(df.schema[value].dataType), F.col("_carry"), F.max(value).over(inside)),
    ).drop("_blk", "_carry")
