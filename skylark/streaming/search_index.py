"""A stored search index kept current from the stream of landed posts.

The index holds the postings of every scored post so far, clustered by term,
and the size of the corpus beside them. Searches read only the postings of
their own terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import scoring, search
from skylark.plans import sql_fragments as Q
from skylark.session import new_run_dir, prepare
from skylark.sources.tables import read_stream_table
from skylark.streaming.common import BATCH_COLUMN, BatchTable, run

POSTINGS_SCHEMA = "term string, post_id long, tf int, doc_len int, has_emoji boolean"
CORPUS_SCHEMA = "posts long, tokens long"


def _total(corpus: DataFrame) -> DataFrame:
    return corpus.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("posts", "tokens")))


class SearchIndex:
    """Postings and corpus size under one folder, one part per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._postings = BatchTable(f"{path.rstrip('/')}/postings")
        self._corpus = BatchTable(f"{path.rstrip('/')}/corpus")

    def add(self, posts: DataFrame, batch_id: int) -> None:
        """Index a batch of landed posts; adding the same batch again changes nothing."""
        found = search.term_postings(scoring.with_emojis(posts), (F.size("emojis") > 0).alias("has_emoji"))
        stored = self._postings.write(search.clustered_by_term(found), batch_id)
        # A post's occurrences add up to its length, so each posting stands for tf / doc_len of a post.
        lengths = stored.groupBy("doc_len").agg(F.sum("tf").alias("tokens"))
        size = lengths.select((F.col("tokens") / F.col("doc_len")).cast("long").alias("posts"), "tokens")
        self._corpus.write(_total(size), batch_id)
        self._postings.compact(self.spark, batch_id, search.clustered_by_term)
        self._corpus.compact(self.spark, batch_id, _total)

    def postings(self) -> DataFrame:
        return self._postings.read(self.spark, POSTINGS_SCHEMA).drop(BATCH_COLUMN)

    def corpus_size(self) -> tuple[int, float]:
        """The number of scored posts with at least one token, and their mean token count."""
        row = _total(self._corpus.read(self.spark, CORPUS_SCHEMA)).first()
        return row["posts"], row["tokens"] / row["posts"] if row["posts"] else 0.0

    def hit_counts(self, query: str, cap: int = 10_000) -> DataFrame:
        """Capped text and emoji hit counts of one query, as over the posts."""
        tokens = search.query_tokens(self.spark, query)
        hits = self.postings().where(F.col("term").isin(tokens)).select("post_id", "has_emoji")
        if len(tokens) > 1:
            hits = hits.distinct()
        return search.capped_counts(hits.agg(F.count(F.lit(1)).alias("text_hits"), F.count_if("has_emoji").alias("emoji_hits")), cap)

    def request_hits(self, requests: DataFrame, cap: int = 10_000) -> DataFrame:
        """Capped hit counts of every logged request, as over the posts."""
        return search.request_hit_counts(self.postings(), requests, cap)

    def search_posts(self, query: str, limit: int = 10_000) -> DataFrame:
        """Best-ranked posts of one query by BM25, as over the posts."""
        tokens = search.query_tokens(self.spark, query)
        hits = self.postings().where(F.col("term").isin(tokens))
        n, avgdl = self.corpus_size()
        with_term = {r["term"]: r["n"] for r in hits.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not with_term:
            return self.spark.createDataFrame([], "post_id long, score double, rank int")
        matched = hits.groupBy("post_id").agg(
            F.max("doc_len").alias("dl"),
            *(F.coalesce(F.max(F.when(F.col("term") == t, F.col("tf"))), F.lit(0)).alias(f"tf{i}") for i, t in enumerate(tokens)),
        )
        stats = {"n": n, "avgdl": avgdl, "df": {t: with_term.get(t, 0) for t in tokens}}
        return search.best_matches(matched, stats, tokens, limit)


def index_stream(spark: SparkSession, folder: str, path: str, trigger=None, max_files_per_trigger=None):
    """Run the stream that adds newly landed posts to the index at `path`; returns its query handle."""
    index = SearchIndex(prepare(spark), path)
    stream = read_stream_table(spark, folder, "posts", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(index.add).option("checkpointLocation", f"{path}/checkpoint"), trigger)


def update_search_index(spark: SparkSession, folder: str, path: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Index all posts landed so far; returns each term's posts and occurrences."""
    path = path or new_run_dir(prepare(spark), "search_index")
    index_stream(spark, folder, path, max_files_per_trigger=max_files_per_trigger)
    return SearchIndex(spark, path).postings().groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("tf").alias("occurrences")
    )


# Reference SQL (DuckDB, tables registered as views by name).
UPDATE_SEARCH_INDEX_SQL = f"""
WITH t AS (SELECT post_id, unnest({Q.tokens('text')}) AS term FROM ({Q.SCORED}))
SELECT term, count(DISTINCT post_id) AS posts, count(*) AS occurrences FROM t GROUP BY term
"""
