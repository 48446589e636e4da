"""Operators that learn or approximate: held-out accuracy and recall; and the pipeline over tables with odd rows."""

from __future__ import annotations

import random

import numpy as np

from skylark.llm.language import document_evidence, identify_languages
from skylark.llm.neighbours import nearest_neighbours, shard_count
from skylark.llm.toxicity import document_toxicity
from skylark.llm.url_filter import judge_urls


def test_language_follows_text(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = identify_languages(document_evidence(documents)).join(documents, "doc_id")
    assert found.where("language = lang").count() >= 0.97 * documents.count()


def test_rare_languages_are_kept(spark):
    greek, english, finnish = ("και το που είναι στην από για με δεν θα", "the of and to in is that it for was", "ja on ei että se hän oli mutta kun niin")
    lines = [("en", english, 9000), ("el", greek, 30), ("fi", finnish, 30), ("hy", "և է որ մի ես չի այս նա", 2)]
    rows = [(name, " ".join(random.Random(k).choices(words.split(), k=40))) for name, words, n in lines for k in range(n)]
    rows += [("en", "\x01\x02\x03\x04" * 9), ("hy", "")]
    table = spark.createDataFrame([(k, t, name, None) for k, (name, t) in enumerate(rows)], "doc_id long, text string, declared string, host string")
    found = {r.doc_id: r.language for r in identify_languages(table).collect()}
    assert [found[k] for k in range(len(rows))] == [name for name, _ in rows[:-2]] + ["und", "und"]


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("score", "toxic").collect()
    toxic, harmless = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in harmless]) > 0.7


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:160] = vectors[3]  # a vector that many rows share
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_vectors=400).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        best = [k for k in np.lexsort((np.arange(1500), -scores)).tolist() if k != query][:20]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [r for r, _ in own] == list(range(1, 21))
        hits += len({v for _, v in own} & set(best))
    assert hits >= 0.9 * 20 * 75


def test_shards_grow_before_their_number():
    assert [shard_count(n, 100) for n in (0, 1, 101, 6_400, 51_200, 51_201)] == [1, 1, 2, 64, 64, 65]


def test_url_rules(spark):
    rules = spark.createDataFrame([("example.org", "/a", "allow"), ("org", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://www.Example.org/ab?x", "http://notexample.org/ab", "http://b.com/", "http://win.casino-x.com", None, "no address", None]
    rows = spark.createDataFrame([(min(k, 5), u) for k, u in enumerate(urls)], "page_id long, url string")
    got = sorted((r.page_id, r.rule or "", r.verdict) for r in judge_urls(rows, rules).collect())
    assert got == [(0, "example.org/a", "allow"), (1, "org/", "block"), (2, "", "allow"), (3, "", "block"), (4, "", "allow"), (5, "", "allow"), (5, "", "allow")]


def test_pipeline_keeps_one_of_each(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(docs.limit(20)).withColumn("spans", docs.source)  # repeated rows, and a name that an operator adds
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "kept")
    assert docs.count() == docs.select("doc_id").distinct().count() > 800
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), odd_dir).count() == 0
