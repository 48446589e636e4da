"""Approximate nearest neighbours over small-world graphs, one per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.hnsw import SmallWorldGraph
from skylark.llm.storage import stored
from skylark.sources.tables import read_table

NEAREST = 20
#: Distinct vectors per graph, at least. A larger shard takes longer to build and less to search.
SHARD_VECTORS = 16_384
#: Every query visits every shard, so beyond this number of shards they grow instead, up to so many times the least size.
SHARDS, GROWTH = 64, 8
QUERY_BATCH = 2_048


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all zero, as doubles."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", numbers.alias("embedding")).where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def shard_count(vectors: int, shard_vectors: int) -> int:
    """Number of shards: as many as the least size gives, but over SHARDS only if shards would outgrow a task's memory."""
    return max(1, min(SHARDS, -(-vectors // shard_vectors)), -(-vectors // (GROWTH * shard_vectors)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For every row of `queries` find about the k rows of `vectors` with the largest inner product.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller
    vec_id, and a query's own id is no candidate. Rows without an id or whose
    vector is null, all zeros, or holds a null, NaN or infinity take no part,
    nor do vectors of another length than the query's.

    Equal vectors are indexed once, with the k + 1 smallest ids that hold them;
    no more of them can be in any answer. Every task has one shard: it streams first
    its vectors, from which it builds a graph, then all distinct queries.
    """
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = _usable(vectors).distinct().withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    distinct = stored(smallest.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = stored(_usable(queries).distinct().withColumn("vector", F.xxhash64("embedding")), "queries")
    shards = shard_count(distinct.count(), shard_vectors)

    own = distinct.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("long").alias("vector"), "embedding", "ids")
    sought = asked.select("vector", "embedding").distinct().select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vector", "embedding", F.lit(None).cast("array<long>").alias("ids"))
    streams = own.unionByName(sought).repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("vector").asc_nulls_first(), "ids")
    found = StructType.fromDDL("vector long, vec_id long, score double")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graphs = None, [], {}

        def answers(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for length, (graph, matrix, ids) in graphs.items():
                part = rows.filter(pa.compute.equal(pa.compute.list_value_length(rows["embedding"]), length))
                for at in range(0, len(part), QUERY_BATCH):
                    some = part.slice(at, QUERY_BATCH)
                    wanted = some["embedding"].flatten().to_numpy().reshape(-1, length)
                    near = graph.search(wanted, k + 1)
                    query, column = np.nonzero(near >= 0)
                    near = near[query, column]
                    scores = np.einsum("ij,ij->i", wanted[query], matrix[near])
                    copies = np.array([len(ids[n]) for n in near], np.int64)
                    out = [some["vector"].to_numpy()[query].repeat(copies), np.concatenate([ids[n] for n in near]), scores.repeat(copies)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), schema=to_arrow_schema(found))

        def build() -> None:
            rows = pa.Table.from_batches(held)
            lengths = pa.compute.list_value_length(rows["embedding"])
            for length in pa.compute.unique(lengths).to_pylist():
                part = rows.filter(pa.compute.equal(lengths, length)).combine_chunks()
                matrix = part["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length)
                graphs[length] = SmallWorldGraph(matrix, seed=shard), matrix, [np.array(i) for i in part["ids"].to_pylist()]
            held.clear()

        for batch in batches:
            numbers = batch["shard"].to_numpy()
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(numbers)) + 1):
                rows = batch.slice(part[0], len(part))
                if numbers[part[0]] != shard:
                    shard = int(numbers[part[0]])
                    held.clear()
                    graphs.clear()
                n_own = rows["vector"].null_count
                if n_own:
                    held.append(rows.slice(0, n_own))
                if n_own < len(rows):
                    if held:
                        build()
                    yield from answers(rows.slice(n_own))

    candidates = streams.mapInArrow(search, found)
    best = Window.partitionBy("vector").orderBy(F.desc("score"), "vec_id")
    candidates = candidates.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    lists = stored(candidates.groupBy("vector").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near")), "nearest")
    others = F.filter("near", lambda r: r.vec_id != F.col("query_id"))
    answered = asked.select(F.col("vec_id").alias("query_id"), "vector").join(lists, "vector").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "r"))
    return answered.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "r.vec_id", (-F.col("r.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
