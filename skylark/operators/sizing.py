"""Size checks before a table is broadcast or embedded in a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is broadcast on an explicit hint.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that the table has at most max_rows rows.

    A larger table is returned unchanged, so the join falls back to a shuffle
    join that adaptive execution can still convert or split at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, column: str, max_rows: int = 100_000) -> list:
    """Distinct values of one column of a small table, after a size check."""
    rows = df.select(column).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} distinct values of {column}")
    return [r[0] for r in rows]


def spread(df: DataFrame, key: str = "post_id") -> DataFrame:
    """Redistribute a scan that has fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and are left alone (no extra
    shuffle); a few big splits are hash-partitioned on a unique key (no sort
    needed, unlike round-robin) so CPU-heavy text scoring uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key) if key in df.columns else df.repartition(cores)
    return df
