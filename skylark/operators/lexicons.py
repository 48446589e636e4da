"""Lexicon tables reduced with Spark and bounded before they enter a plan.

Scorers embed a lexicon in the query plan as literal sets and maps, which keeps
scoring a narrow projection with no shuffle. A lexicon is collected only after
Spark has reduced it and only when its size is under a checked bound. A larger
lexicon stays a DataFrame (PolarityTable, WordTable, EmojiTable) and the
scorers join it instead (see lexicon_joins), with the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lexicon (distinct entries) embedded in a plan. Planning takes longer with
# every entry, so larger ones are joined.
MAX_LEXICON_ENTRIES = 2_000


def bounded_collect(df: DataFrame, max_rows: int = MAX_LEXICON_ENTRIES, what: str = "table"):
    """Collect a small table after checking that it has at most max_rows rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; too large to embed in a plan")
    return rows


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when the table has at most max_rows rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


@dataclass(frozen=True)
class PolarityTable:
    """A polarity lexicon too large to embed: word, pol, inten, neg (one row per word)."""

    df: DataFrame


@dataclass(frozen=True)
class WordTable:
    """Word lists too large to embed: word, weight (+1 or -1; one row per word)."""

    df: DataFrame


@dataclass(frozen=True)
class EmojiTable:
    """An emoji lexicon too large to embed: emoji, label (one row per emoji)."""

    df: DataFrame


@dataclass(frozen=True)
class StopWordTable:
    """A stop-word list too large to embed: word (lower-cased, distinct)."""

    df: DataFrame


@dataclass(frozen=True)
class PolarityLexicon:
    """Per-word polarity, intensity and negator flag."""

    polarity: dict[str, float]
    intensity: dict[str, float]
    negators: frozenset[str]


@dataclass(frozen=True)
class WordLists:
    """Positive and negative words; a word on both lists is positive only."""

    positive: frozenset[str]
    negative: frozenset[str]


@dataclass(frozen=True)
class EmojiLexicon:
    """Emoji code points labelled positive or negative; the rest are neutral."""

    positive: frozenset[str]
    negative: frozenset[str]


def reduce_polarity_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per word: mean polarity, mean intensity, negator if any sense is."""
    return lexicon.groupBy("word").agg(
        F.avg("polarity").alias("polarity"),
        F.avg("intensity").alias("intensity"),
        F.max(F.col("negator").cast("int")).cast("boolean").alias("negator"),
    )


def load_polarity_lexicon(lexicon: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES):
    """Literal lexicon when small enough, else a PolarityTable for the join scorer."""
    reduced = reduce_polarity_lexicon(lexicon)
    if not fits(reduced, max_entries):
        return PolarityTable(reduced.select(
            "word", F.col("polarity").alias("pol"), F.col("intensity").alias("inten"), F.col("negator").alias("neg")
        ))
    rows = bounded_collect(reduced, max_entries, what="polarity lexicon")
    return PolarityLexicon(
        polarity={r["word"]: float(r["polarity"]) for r in rows},
        intensity={r["word"]: float(r["intensity"]) for r in rows},
        negators=frozenset(r["word"] for r in rows if r["negator"]),
    )


def wordlist_table(word_lists: DataFrame) -> DataFrame:
    """Distinct words with weight +1 or -1 from the raw list lines, positive winning."""
    return (
        word_lists.where(F.col("list_name").isin("positive", "negative"))
        .select(
            F.col("line").alias("word"),
            F.when(F.col("list_name") == "positive", 1).otherwise(-1).alias("weight"),
        )
        .groupBy("word")
        .agg(F.max("weight").alias("weight"))
    )


def load_word_lists(word_lists: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES):
    """Literal word sets when small enough, else a WordTable for the join scorer."""
    table = wordlist_table(word_lists)
    if not fits(table, max_entries):
        return WordTable(table)
    rows = bounded_collect(table, max_entries, what="word lists")
    return WordLists(
        positive=frozenset(r["word"] for r in rows if r["weight"] > 0),
        negative=frozenset(r["word"] for r in rows if r["weight"] < 0),
    )


def load_emoji_lexicon(lexicon: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES):
    """Literal emoji sets when small enough, else an EmojiTable for the join scorer."""
    table = lexicon.select("emoji", "label").distinct()
    if not fits(table, max_entries):
        return EmojiTable(table)
    rows = bounded_collect(table, max_entries, what="emoji lexicon")
    return EmojiLexicon(
        positive=frozenset(r["emoji"] for r in rows if r["label"] == "pos"),
        negative=frozenset(r["emoji"] for r in rows if r["label"] == "neg"),
    )


def load_stop_words(stop_words: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES):
    """Lower-cased stop words as a list when small enough, else a StopWordTable."""
    table = stop_words.where(F.col("word").isNotNull()).select(F.lower("word").alias("word")).distinct()
    if not fits(table, max_entries):
        return StopWordTable(table)
    return sorted(r["word"] for r in bounded_collect(table, max_entries, what="stop words"))
