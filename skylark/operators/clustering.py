"""Topic clusters of scored posts from their English content terms.

Hashed term frequencies weighted by inverse document frequency feed a
distributed k-means (Spark ML); each cluster is described by its most frequent
terms.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cluster_posts(terms: DataFrame, work_path: str, k: int = 8, num_features: int = 1 << 18, seed: int = 42,
                  top_terms: int = 5, max_iter: int = 20) -> DataFrame:
    """post_id, cluster and the cluster's top terms, for posts with at least one term.

    terms: post_id and terms array<string>. The feature vectors are written to
    work_path once, so each k-means iteration reads them instead of recomputing
    the features, and a lost executor does not restart from the text.
    """
    docs = terms.where(F.size("terms") > 0)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features).transform(docs)
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    Normalizer(inputCol="tfidf", outputCol="features").transform(idf).select("post_id", "terms", "features") \
        .write.parquet(work_path)
    vecs = terms.sparkSession.read.parquet(work_path)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs).select("post_id", "terms", F.col("cluster").cast("int"))
    term_counts = (
        assigned.select("cluster", F.explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("term"))
    described = (
        term_counts.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= top_terms)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("_t"))
        .select("cluster", F.transform("_t", lambda s: s["term"]).alias("top_terms"))
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        assigned.select("post_id", "cluster")
        .join(sizes, "cluster")
        .join(described, "cluster")
        .select("post_id", "cluster", "cluster_size", "top_terms")
    )
