"""Scorers that join a large lexicon instead of embedding it in the plan.

They give the same results as the literal-lexicon scorers: items (tokens,
space-separated pieces, emoji) are exploded with what they need from their
neighbours, joined to the lexicon on the item (Spark broadcasts the lexicon
when it is small enough at run time, otherwise shuffles both sides on the item
with skewed items split), and aggregated back per sentence and post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions import text as X
from skylark.functions.core import bind


def sentence_polarity(sentences: DataFrame, table: DataFrame) -> DataFrame:
    """(post_id, sentence_no, polarity) for every sentence; table: word, pol, inten, neg."""
    with_prev = sentences.select(
        "post_id", "sentence_no",
        F.explode(bind(X.tokenize(F.col("sentence")), lambda tk: F.transform(
            tk, lambda t, i: F.struct(t.alias("tok"), F.get(tk, i - 1).alias("p1"), F.get(tk, i - 2).alias("p2"))
        ))).alias("x"),
    ).select("post_id", "sentence_no", "x.tok", "x.p1", "x.p2")
    assessments = table.where(~F.col("neg") & (F.col("inten") == 1.0)).select(F.col("word").alias("tok"), "pol")
    modifiers = table.where(F.col("neg") | (F.col("inten") != 1.0))
    m1 = modifiers.select(F.col("word").alias("p1"), F.col("inten").alias("i1"), F.col("neg").alias("n1"))
    m2 = modifiers.select(F.col("word").alias("p2"), F.col("neg").alias("n2"))
    boosted = F.coalesce(F.col("i1"), F.lit(1.0)) != 1.0
    scaled = F.when(boosted, F.col("pol") * F.col("i1")).otherwise(F.col("pol"))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), scaled))
    negated = F.coalesce(F.col("n1"), F.lit(False)) | (boosted & F.coalesce(F.col("n2"), F.lit(False)))
    values = (
        with_prev.join(assessments, "tok")
        .join(m1, "p1", "left")
        .join(m2, "p2", "left")
        .select("post_id", "sentence_no", F.when(negated, clamped * -0.5).otherwise(clamped).alias("v"))
        .groupBy("post_id", "sentence_no")
        .agg(F.avg("v").alias("_avg"))
    )
    return sentences.select("post_id", "sentence_no").join(values, ["post_id", "sentence_no"], "left").select(
        "post_id", "sentence_no", F.coalesce("_avg", F.lit(0.0)).alias("polarity")
    )


def post_polarity(scored_posts: DataFrame, table: DataFrame) -> DataFrame:
    """(post_id, polarity): mean of sentence polarities per scored post, 0 without sentences."""
    sentences = scored_posts.select(
        "post_id", F.posexplode(X.sentences(X.strip_urls(F.col("text")))).alias("sentence_no", "sentence")
    )
    per_post = sentence_polarity(sentences, table).groupBy("post_id").agg(F.avg("polarity").alias("_p"))
    return scored_posts.select("post_id").join(per_post, "post_id", "left").select(
        "post_id", F.coalesce("_p", F.lit(0.0)).alias("polarity")
    )


def wordlist_scores(posts: DataFrame, table: DataFrame) -> DataFrame:
    """(post_id, score) for posts with text; table: word, weight."""
    pieces = posts.where(F.col("text").isNotNull()).select(
        "post_id", F.explode(F.split(F.col("text"), " ", -1)).alias("word")
    )
    return (
        pieces.join(table, "word", "left")
        .groupBy("post_id")
        .agg((F.sum(F.coalesce("weight", F.lit(0))) / F.count(F.lit(1))).alias("score"))
    )


def emoji_labels(posts_with_emojis: DataFrame, table: DataFrame) -> DataFrame:
    """(post_id, emoji_sentiment) for posts with at least one emoji item; table: emoji, label."""
    items = posts_with_emojis.select("post_id", F.explode("emojis").alias("emoji"))
    counts = items.join(table, "emoji", "left").groupBy("post_id").agg(
        F.count_if(F.col("label") == "pos").alias("pos"),
        F.count_if(F.col("label") == "neg").alias("neg"),
        F.count(F.lit(1)).alias("n"),
    )
    neu = F.col("n") - F.col("pos") - F.col("neg")
    label = (
        F.when((F.col("neg") >= neu) & (F.col("neg") >= F.col("pos")), "neg")
        .when(neu >= F.col("pos"), "neu")
        .otherwise("pos")
    )
    return counts.select("post_id", label.alias("emoji_sentiment"))
