"""Quality rules: a table of thresholds compiled into one projection over the text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.core import bind
from skylark.operators.sizing import spread
from skylark.sources.tables import read_table

#: What separates words besides the space.
OTHER_SPACE = "\t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
#: A letter of a script that no stop word is written in.
NOT_LATIN = r"[\p{L}&&[^\p{IsLatin}]]"
#: Words of a window whose repeats count as repeated text; a multiple of four.
WINDOW = 8
#: A text needs so many words, and no more than this per cent of them in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = sorted({
    *"a and are as at be by for from had has have he in is it not of on or that the they this to was were which with you".split(),
    *"au ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une".split(),
    *"al como con de del el en es la las lo los más no para por que se su un una y".split(),
    *"auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu".split(),
})


class Rule(NamedTuple):
    """Keep a text if `measure` lies between `least` and `most`, both included, or can't be told."""

    measure: str
    least: float
    most: float


#: Measures of MEASURES with their bounds.
RULES = (
    Rule("mean_word_chars", 3, 10),
    Rule("symbols_per_word", 0, 0.1),
    Rule("stop_word_share", 0.02, 1),
    Rule("repeated_line_share", 0, 0.5),
)

#: Each measure of a text with at least one word, from the text and the counts that _counts gives.
MEASURES = {
    "mean_word_chars": lambda text, c: c.word_chars / c.n_words,
    "symbols_per_word": lambda text, c: c.n_symbols / c.n_words,
    "stop_word_share": lambda text, c: F.when((c.n_stop_words > 0) | ~text.rlike(NOT_LATIN), c.n_stop_words / c.n_words),
    "repeated_line_share": lambda text, c: c.n_dup_lines / c.n_lines,
}


def _words(text: Column) -> Column:
    """The words of a text. Splitting at one plain character is cheaper than at a pattern."""
    for space in OTHER_SPACE:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that the text holds twice or more.

    Windows are compared as 64-bit hashes, each made of two hashes of half its
    width. Only a text that repeats half a window goes on to whole ones, and
    only one that repeats those sorts them.
    """
    wider = lambda hashes, width: F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - width, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + width))
    )
    recur = lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes)

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x,
        )

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: (w.hash == F.get(ordered, k - 1).hash) | (w.hash == F.get(ordered, k + 1).hash))
        return bind(F.sort_array(F.transform(same, lambda w: w.at)), covered)

    def counted(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(recur(windows), bind(ordered, repeated)).otherwise(0)

    pairs = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda single: wider(single, 1))
    halves = bind(pairs, lambda p: wider(p, WINDOW // 4))
    return bind(halves, lambda h: F.when(recur(h), bind(wider(h, WINDOW // 2), counted)).otherwise(0))


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    """What the rules are made of, as one struct of counts."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    known = sorted({form for w in stop_words for form in (w, w.capitalize())})

    def counted(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(words, lambda w: w.isin(known))).alias("n_stop_words"),
        )

    return bind(_words(text), lambda w: bind(lines, lambda l: counted(w, l)))


def judge_quality(documents: DataFrame, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Judge every whole text of `documents` (doc_id, text) by length, repetition and a table of `rules`.

    Returns one row per row: doc_id; n_words; word_chars, the characters in
    words; n_symbols; n_dup_lines, lines equal to an earlier one; n_repeat_words,
    words in windows that recur; base_failed, whether the text has too few words
    or too many repeated ones; kept, whether it passes that and all rules;
    failed_rules, the measures out of bounds, comma-joined in the order of the rules.

    Words are runs between white space. A null text is empty: no words, not
    kept. Rules take measures of MEASURES; one that can't be told, such as the
    share of stop words in a script they don't cover, fails no text. Other
    columns are left out, and rows that repeat an id are judged one by one.
    """
    texts = spread(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    counted = texts.select("doc_id", "text", _counts(F.col("text"), stop_words).alias("c"))
    text, c = F.col("text"), F.col("c")
    failed = F.array_compact(F.array(*(
        F.when((c.n_words > 0) & ~MEASURES[r.measure](text, c).between(r.least, r.most), r.measure) for r in rules
    )).cast("array<string>"))
    base_failed = (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEATED_PERCENT * c.n_words)
    return counted.select(
        "doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"), F.array_join(failed, ",").alias("failed_rules"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return judge_quality(read_table(spark, folder, "documents"))
