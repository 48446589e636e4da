"""Post-level operators: cleaning, sentences, text and emoji sentiment, word lists.

With lexicons small enough to embed, all of them are narrow transformations
(projections, filters, explodes) over the posts table: no shuffle, so they
scale with the number of input splits. Lexicons kept as tables are joined
(see lexicon_joins) with the same results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from skylark.functions import emoji as E
from skylark.functions import sentiment as S
from skylark.functions import text as X
from skylark.functions import times as TM
from skylark.operators import lexicon_joins as J
from skylark.operators.lexicons import EmojiLexicon, EmojiTable, PolarityLexicon, PolarityTable, WordLists, WordTable


def scored(posts: DataFrame) -> DataFrame:
    """Posts kept for scoring: non-null text that is not empty once URLs are removed."""
    return posts.where(X.is_scored(F.col("text")))


def split_sentences(posts: DataFrame, abbreviations: Iterable[str] = ()) -> DataFrame:
    """One row per sentence of each scored post, numbered from 0 in text order.

    A full stop after one of the `abbreviations` (see operators.abbreviations) ends no sentence.
    """
    return scored(posts).select(
        "post_id",
        F.posexplode(X.sentences_with_abbreviations(X.strip_urls(F.col("text")), abbreviations)).alias("sentence_no", "sentence"),
    )


def sentence_polarity(posts: DataFrame, lex: PolarityLexicon | PolarityTable) -> DataFrame:
    """Polarity of every sentence of the scored posts."""
    if isinstance(lex, PolarityTable):
        return J.sentence_polarity(split_sentences(posts), lex.df)
    return split_sentences(posts).select(
        "post_id",
        "sentence_no",
        S.sentence_polarity(X.tokenize(F.col("sentence")), lex).alias("polarity"),
    )


def post_polarity(text, lex: PolarityLexicon):
    """Unweighted mean of the sentence polarities of a text; 0 without sentences."""
    sents = X.sentences(X.strip_urls(text))
    return S.mean_or_zero(F.transform(sents, lambda s: S.sentence_polarity(X.tokenize(s), lex)))


def text_sentiment(posts: DataFrame, lex: PolarityLexicon | PolarityTable) -> DataFrame:
    """Polarity and pos/neg/neu label of each scored post."""
    if isinstance(lex, PolarityTable):
        pol = J.post_polarity(scored(posts), lex.df)
    else:
        pol = scored(posts).select("post_id", post_polarity(F.col("text"), lex).alias("polarity"))
    return pol.withColumn("text_sentiment", S.label_from_score(F.col("polarity")))


def extract_emojis(posts: DataFrame) -> DataFrame:
    """Emoji code points of each post's original text (URLs included)."""
    return posts.where(F.col("text").isNotNull()).select(
        "post_id", E.extract_emojis(F.col("text")).alias("emojis")
    )


def explode_emojis(posts: DataFrame) -> DataFrame:
    """One row per emoji occurrence with its 0-based place; none for posts without."""
    return extract_emojis(posts).select(
        "post_id", F.posexplode("emojis").alias("pos", "emoji")
    )


def with_emojis(posts: DataFrame) -> DataFrame:
    """Scored posts with their emoji item array."""
    return scored(posts).withColumn("emojis", E.extract_emojis(F.col("text")))


def emoji_sentiment(posts: DataFrame, lex: EmojiLexicon | EmojiTable) -> DataFrame:
    """Emoji posts (scored, at least one item): concatenated emoji and majority label."""
    items = with_emojis(posts).where(F.size("emojis") > 0)
    if isinstance(lex, EmojiTable):
        return items.select("post_id", F.array_join("emojis", "").alias("emoji")).join(
            J.emoji_labels(items, lex.df), "post_id"
        )
    return items.select(
        "post_id",
        F.array_join("emojis", "").alias("emoji"),
        S.emoji_label(F.col("emojis"), lex).alias("emoji_sentiment"),
    )


def emoji_sentiment_compat(posts: DataFrame) -> DataFrame:
    """Emoji posts labelled 'neg' for one item and 'neu' for several."""
    return (
        with_emojis(posts)
        .where(F.size("emojis") > 0)
        .select(
            "post_id",
            F.array_join("emojis", "").alias("emoji"),
            S.emoji_label_compat(F.col("emojis")).alias("emoji_sentiment"),
        )
    )


def wordlist_sentiment(posts: DataFrame, lists: WordLists | WordTable) -> DataFrame:
    """Word-list score and label of every post with non-null text."""
    if isinstance(lists, WordTable):
        scores = J.wordlist_scores(posts, lists.df)
    else:
        scores = posts.where(F.col("text").isNotNull()).select(
            "post_id", S.wordlist_score(F.col("text"), lists).alias("score")
        )
    return scores.withColumn("wordlist_sentiment", S.label_from_score(F.col("score"), None))


def with_wordlist_label(posts: DataFrame, lists: WordLists | WordTable, column: str = "wordlist_sentiment") -> DataFrame:
    """All posts with a word-list label column, null where text is null."""
    if isinstance(lists, WordTable):
        labels = J.wordlist_scores(posts, lists.df).select(
            F.col("post_id").alias("_pid"), S.label_from_score(F.col("score"), None).alias(column)
        )
        return posts.join(labels, posts["post_id"] == labels["_pid"], "left").drop("_pid")
    label = S.label_from_score(S.wordlist_score(F.col("text"), lists), None)
    return posts.withColumn(column, F.when(F.col("text").isNotNull(), label))


def timed(posts: DataFrame) -> DataFrame:
    """Scored posts with parsed time, emoji items and the concatenated emoji; needs no lexicon.

    Panels that count posts or emoji (timelines, heat maps, the emoji cloud,
    top emoji and terms) read this frame, so they do not load any lexicon.
    """
    s = with_emojis(posts)
    has = F.size("emojis") > 0
    return s.select(
        "post_id",
        TM.parse_created_at(F.col("created_at")).alias("created_at"),
        "country",
        "location",
        "text",
        F.when(has, F.array_join("emojis", "")).alias("emoji"),
        "emojis",
    )


def _created_at(posts: DataFrame) -> Column:
    """The posts' time, parsed unless the table holds timestamps already."""
    column = F.col("created_at")
    return column if isinstance(posts.schema["created_at"].dataType, TimestampType) else TM.parse_created_at(column)


def enrich(posts: DataFrame, plex: PolarityLexicon | PolarityTable, elex: EmojiLexicon | EmojiTable) -> DataFrame:
    """Scored posts with parsed time, text polarity and label, emoji and emoji label.

    emoji and emoji_sentiment are null for posts without emoji. Extra columns
    (emojis, created_ts helpers) are dropped by column pruning when unused.
    With small lexicons everything is one projection; a lexicon kept as a
    table is joined and its per-post result joined back on post_id.
    """
    s = with_emojis(posts)
    has = F.size("emojis") > 0
    polarity = F.lit(None).cast("double") if isinstance(plex, PolarityTable) else post_polarity(F.col("text"), plex)
    emoji_label = F.lit(None).cast("string") if isinstance(elex, EmojiTable) else S.emoji_label(F.col("emojis"), elex)
    out = s.select(
        "post_id",
        _created_at(posts).alias("created_at"),
        "country",
        "location",
        "text",
        polarity.alias("polarity"),
        F.when(has, F.array_join("emojis", "")).alias("emoji"),
        F.when(has, emoji_label).alias("emoji_sentiment"),
        "emojis",
        F.col("created_at").alias("created_at_raw"),
    )
    if isinstance(plex, PolarityTable):
        pol = J.post_polarity(s.select("post_id", "text"), plex.df).withColumnRenamed("polarity", "_pol")
        out = out.join(pol, "post_id", "left").withColumn("polarity", F.col("_pol")).drop("_pol")
    if isinstance(elex, EmojiTable):
        labels = J.emoji_labels(s.where(has), elex.df).withColumnRenamed("emoji_sentiment", "_es")
        out = out.join(labels, "post_id", "left").withColumn("emoji_sentiment", F.col("_es")).drop("_es")
    return out.withColumn("text_sentiment", S.label_from_score(F.col("polarity")))


ENRICHED_COLUMNS = [
    "post_id", "created_at", "country", "location", "text",
    "polarity", "text_sentiment", "emoji", "emoji_sentiment",
]

