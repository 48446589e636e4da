"""Spelling variants: words that differ by one letter, joined over the pieces that one edit leaves whole."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.storage import stored
from skylark.operators.sizing import spread
from skylark.sources.tables import read_table

#: A run of Latin letters.
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word is a form of a near one that is so many times as frequent.
DOMINANCE = 2
#: Of so many runs of letters, one loses a letter, so that the collection holds misspellings of known words.
SLIP_ONE_IN = 97


def _lower(word: Column) -> Column:
    """Lower-case A-Z and leave every other letter."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def word_counts(documents: DataFrame) -> DataFrame:
    """Count the words (word, n) of whole texts (doc_id, text); the same runs of the same document slip everywhere.

    A run slips if the CRC-32 of its document's id, a colon and the run is a
    multiple of SLIP_ONE_IN; it then loses the letter at that number modulo its length.
    """
    runs = spread(documents.select("doc_id", "text"), "doc_id").select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("run"))
    runs = runs.select(_lower(F.col("run")).alias("run"), F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("id"))
    runs = runs.select("run", F.crc32(F.concat("id", "run")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    return runs.groupBy(F.when(F.col("h") % SLIP_ONE_IN == 0, slipped).otherwise(F.col("run")).alias("word")).agg(F.count("*").alias("n"))


def _pieces(word: Column, extra: int) -> Column:
    """Hashes of the pieces that a word one edit away shares, if that word is shorter by `extra` letters.

    The shorter word is cut into two disjoint chunks, of which an edit leaves
    one whole. In the longer word that chunk lies at the same place or `extra`
    letters on. The same holds for what remains beside it, which is cut again,
    so that words meet only if they have about three quarters in common.
    """
    length = F.length(word) - extra
    half = F.floor(length / 2).cast("int")
    first, last = F.floor(half / 2).cast("int"), F.floor((length - half) / 2).cast("int")

    def piece(start: Column | int, end: Column | int) -> Column:
        return F.substr(word, F.lit(start) + 1, F.lit(end) - start)

    head, tail = piece(0, half), piece(half + extra, length + extra)
    cuts = [
        (head, piece(half, half + last)), (head, piece(half + last + extra, length + extra)),
        (tail, piece(0, first)), (tail, piece(first + extra, half + extra)),
    ]
    return F.array(*(F.xxhash64(length, F.lit(k), chunk, rest) for k, (chunk, rest) in enumerate(cuts)))


def near_words(words: DataFrame) -> DataFrame:
    """Every two of `words` (word, n) that differ by one inserted, deleted or replaced letter, in both orders.

    Returns word, n, near, near_n. One word gives its chunks, the other what it
    has at their places, within a shift of one; who shares a piece is verified.
    """
    chunks = words.select("word", "n", F.explode(_pieces(F.col("word"), 0)).alias("piece"))
    grams = chunks.withColumn("extra", F.lit(0)).unionByName(
        words.select("word", "n", F.explode(_pieces(F.col("word"), 1)).alias("piece"), F.lit(1).alias("extra"))
    ).withColumnsRenamed({"word": "near", "n": "near_n"})
    met = chunks.join(grams, "piece").where((F.col("extra") == 1) | (F.col("word") < F.col("near")))
    found = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return found.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last; a step doubles the way, and forms grow in frequency, so few are needed."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while roots.where("moved").limit(1).count():
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stored(roots, "word-roots")
    return roots.select("word", "root")


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the spellings of a word around its most frequent one.

    `counts` has word and n, each word once. Words of fewer than `min_length`
    letters or `min_count` occurrences are left out, null words too. Returns
    one row per word: word; form, the most frequent word near it (the first in
    code-point order of several), if that is at least DOMINANCE times as
    frequent, else null; root, the word where its forms end; n; n_near, how many
    words are near; form_n, the form's n. Other columns are left out.
    """
    words = stored(counts.select("word", "n").where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most)
    known = (-F.col("most.less") >= DOMINANCE * F.col("n"))
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(known, F.col("most.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(known, -F.col("most.less")).alias("form_n"),
    ), "word-forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with its near words and the spelling it stems from."""
    return spelling_variants(word_counts(read_table(spark, folder, "documents")))
