"""Toxicity: insults found in any spelling close to a lexicon's, weighed by how they are used."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.storage import stored
from skylark.llm.words import blocks, map_texts, split_words, text_bytes
from skylark.operators.sizing import broadcast_if_small
from skylark.sources.tables import read_table

#: Insults in common use; stems that mark toxic training texts are added to them.
INSULTS = [
    "arschloch", "asshole", "bastard", "bitch", "clown", "connard", "coward", "crap", "creep", "degenerate", "dickhead", "disgusting",
    "dumb", "dumbass", "estúpido", "filth", "fool", "freak", "garbage", "gilipollas", "idiot", "idiota", "idiote", "imbecile", "jerk",
    "kill", "liar", "loser", "moron", "pathetic", "pig", "retard", "scum", "scumbag", "shit", "slut", "stupid", "trash", "ugly",
    "useless", "vermin", "whore", "worthless",
]
#: Shorter words must be spelled exactly: one letter off, they are other words.
MISSPELLED_FROM = 5
#: Labelled documents that the lexicon is completed and the score is fitted on, at most.
TRAINING_ROWS = 20_000
#: A word's beginning joins the lexicon if it is in this share of toxic training texts, and this share of texts with it is toxic.
LEAST_SHARE, LEAST_PRECISION = 0.02, 0.85
#: Words to each side of an insult that show whether it is quoted or meant.
CONTEXT_WORDS = 6
QUOTING = "called calls quote quoted quotes said say saying says term word wrote dijo dit sagte schrieb".split()
ADDRESSING = "you your youre are dich dir du eres es ihr tu usted vous".split()
QUOTE_MARKS = np.zeros(256, bool)
QUOTE_MARKS[[0x22, 0x27, 0x60]] = True
#: Bytes of a UTF-8 letter by its first one.
LETTER_BYTES = np.repeat(np.array([1, 2, 3, 4], np.int64), [0xC0, 0x20, 0x10, 0x10])
FEATURES = ["meant", "misspelled", "quoted", "addressed", "density"]


def letters_at(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the UTF-8 letters that start at the given bytes, and where the next ones start."""
    first = data[at].astype(np.int64)
    size = LETTER_BYTES[first]
    code = np.where(size > 1, first & (0x7F >> size), first)
    for k in range(1, int(size.max(initial=1))):
        longer = np.flatnonzero(size > k)
        code[longer] = code[longer] << 6 | data[np.minimum(at[longer] + k, len(data) - 1)] & 0x3F
    return code, at + size


class SpellingAutomaton:
    """Recognises every word within one edit of a lexicon's, all words of a text at a time.

    The lexicon is a trie of letters. A state of the automaton is the set of trie
    nodes that a word's beginning can stand for with no edit or with one
    (Levenshtein's insertions, deletions and replacements), so a word is read
    once, letter by letter, whatever the lexicon's size; most words reach the
    dead state 0 after two or three letters. `stems` match every word that
    begins with one, spelled exactly.
    """

    def __init__(self, lexicon: Iterable[str], stems: Iterable[str] = ()):
        children, exact_end, near_end, stem_end = [{}], set(), set(), set()
        words = {**dict.fromkeys(stems, stem_end), **dict.fromkeys(lexicon, exact_end)}
        for word, ends in words.items():
            node = 0
            for letter in word:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends.add(node)
            if ends is exact_end and len(word) >= MISSPELLED_FROM:
                near_end.add(node)
        letters = sorted({b for c in children for b in c})
        columns = {ord(c.upper()): k for k, c in enumerate(letters, 1) if len(c.upper()) == 1} | {ord(c): k for k, c in enumerate(letters, 1)}
        self.codes = np.array([-1, *sorted(columns)])  # any other letter is in column 0
        self.column = np.array([0, *(columns[c] for c in sorted(columns))])

        any_ending = frozenset({(-1, 0)})

        def closed(nodes: set[tuple[int, int]]) -> frozenset:
            if any(edits == 0 and node in stem_end for node, edits in nodes):
                return any_ending
            skipped = {(c, 1) for node, edits in nodes if edits == 0 for c in children[node].values()}
            return frozenset(nodes | skipped)

        states = {frozenset(): 0, closed({(0, 0)}): 1}
        rows, self.match = [], []
        for state in (queue := list(states)):
            row = []
            if state == any_ending:
                rows.append([states[state]] * (len(letters) + 1))
                self.match.append(1)
                continue
            for letter in [None, *letters]:
                after = set()
                for node, edits in state:
                    if letter in children[node]:
                        after.add((children[node][letter], edits))
                    if edits == 0:
                        after |= {(c, 1) for c in children[node].values()} | {(node, 1)}
                after = closed(after)
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row.append(states[after])
            rows.append(row)
            self.match.append(1 if any(e == 0 and n in exact_end for n, e in state) else 2 if any(n in near_end for n, _ in state) else 0)
        self.next, self.match = np.array(rows, np.int32), np.array(self.match, np.int8)

    def read(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each word data[start:end]: 1 if it is in the lexicon, 2 if one edit away, else 0."""
        found = np.zeros(len(start), np.int8)
        word, at, state = np.arange(len(start)), start, np.ones(len(start), np.int32)
        while len(word):
            code, at = letters_at(data, at)
            place = np.searchsorted(self.codes, code, "right") - 1
            state = self.next[state, np.where(self.codes[place] == code, self.column[place], 0)]
            done = at >= end[word]
            found[word[done]] = self.match[state[done]]
            on = ~done & (state > 0)
            word, at, state = word[on], at[on], state[on]
        return found


def use_of_insults(texts: pa.Array, automaton: SpellingAutomaton) -> np.ndarray:
    """Per text, how insults are used in it: one row of FEATURES.

    An insult is quoted if a quotation mark stands right at it or a quoting
    verb among the words before it, and addressed if a word for the reader is
    near. Counts are damped by logarithms, so long texts do not outweigh short ones.
    """
    data, _ = text_bytes(texts)
    words = split_words(texts)
    quoting, addressing = (np.sort(split_words(pa.array([" ".join(w)])).hash) for w in (QUOTING, ADDRESSING))
    match = automaton.read(data, words.start, words.end)
    hits = np.flatnonzero(match)
    owner = np.searchsorted(words.first, hits, "right") - 1
    marked = QUOTE_MARKS[data[np.maximum(words.start[hits] - 1, 0)]] & QUOTE_MARKS[data[np.minimum(words.end[hits], len(data) - 1)]] if len(hits) else np.zeros(0, bool)
    quoted, addressed = marked, np.zeros(len(hits), bool)
    for step in range(-CONTEXT_WORDS, CONTEXT_WORDS + 1):
        near = hits + step
        inside = (near >= words.first[owner]) & (near < words.first[owner + 1])
        near = words.hash[np.where(inside, near, hits)]
        addressed = addressed | inside & np.isin(near, addressing)
        if step < 0:
            quoted = quoted | inside & np.isin(near, quoting)
    count = lambda which: np.bincount(owner[which], minlength=len(texts))
    meant = count(~quoted & (match[hits] == 1))
    n_words = np.maximum(np.diff(words.first), 1)
    return np.stack([
        np.log1p(meant),
        np.log1p(count(~quoted & (match[hits] == 2))),
        np.log1p(count(quoted)),
        np.log1p(count(addressed & ~quoted)),
        np.minimum(100 * meant / n_words, 5),
    ], axis=1)


def _beginnings(texts: DataFrame) -> DataFrame:
    """Every distinct word beginning of each text, as rows (doc_id, stem)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]{4,}"), F.lit(0)))
    stems = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(4), F.least(F.length(w), F.lit(10))), lambda n: F.substring(w, F.lit(1), n))))
    return texts.select("doc_id", F.explode(F.array_distinct(stems)).alias("stem"))


def learned_stems(training: DataFrame) -> list[str]:
    """Word beginnings that mark the toxic texts of a bounded training sample (doc_id, text, toxic).

    Of all beginnings that occur almost only in toxic texts, the one that marks
    most texts is taken, then the one that marks most of the rest, and so on. So
    a text that was copied many times adds one stem, not all its words.
    """
    toxic = stored(_beginnings(training.where("toxic = 1")), "toxic-stems")
    least = max(3, LEAST_SHARE * training.where("toxic = 1").count())
    common = toxic.groupBy("stem").agg(F.count("*").alias("toxic")).where(F.col("toxic") >= least)
    harmless = _beginnings(training.where("toxic = 0")).join(broadcast_if_small(common), "stem").groupBy("stem").agg(F.count("*").alias("harmless"))
    marks = common.join(harmless, "stem", "left").where(F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.coalesce("harmless", F.lit(0))))
    texts: dict[str, set] = {}
    for r in toxic.join(marks, "stem").select("stem", "doc_id").collect():
        texts.setdefault(r.stem, set()).add(r.doc_id)
    stems = []
    while texts:
        best = max(texts, key=lambda s: (len(texts[s]), len(s), s))
        marked = texts.pop(best)
        if len(marked) < least:
            break
        stems.append(best)
        texts = {s: t - marked for s, t in texts.items()}
    return stems


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression; the last one is the intercept."""
    x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] * features.shape[1] + [1e-6])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - toxic) / len(x) + ridge @ weights
        curve = (x.T * (guess * (1 - guess) / len(x))) @ x + ridge
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, lexicon: list[str] = INSULTS) -> DataFrame:
    """Add score, from 0 to 1, to every document (doc_id, text); the text is left out.

    `labels` (doc_id, toxic) marks training documents; at most TRAINING_ROWS of
    them, chosen by a hash of doc_id, complete the lexicon and fit the score.
    The score rests on the text alone. A null or empty text has no insults and
    the score of a harmless one. Without labels of both classes the score is one half
    per insult found, at most one. A column named score is replaced.
    """
    spark, documents = documents.sparkSession, documents.drop("score")
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = stored(chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "toxicity-labels")
    training = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    automaton = spark.sparkContext.broadcast(SpellingAutomaton(lexicon, learned_stems(training)))

    carried = [c for c in documents.columns if c != "text"]
    schema = StructType([documents.schema[c] for c in carried] + StructType.fromDDL("uses array<double>").fields)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in blocks(batches):
            uses = pa.FixedSizeListArray.from_arrays(pa.array(use_of_insults(batch["text"], automaton.value).ravel()), len(FEATURES))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*(batch[c] for c in carried), uses], out, strict=True)], schema=out)

    found = stored(map_texts(documents, read, schema), "insults")
    rows = found.join(F.broadcast(chosen), "doc_id").select("uses", "toxic").limit(TRAINING_ROWS).collect()
    toxic = np.array([r.toxic for r in rows])
    weights = [0.5] * len(FEATURES) + [0.0]
    if 0 < toxic.sum() < len(toxic):
        weights = _fit(np.array([r.uses for r in rows]), toxic).tolist()
        total = sum((F.get("uses", F.lit(k)) * w for k, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        score = 1 / (1 + F.exp(-total))
    else:
        score = F.least(F.lit(1.0), F.get("uses", F.lit(0)) * 0.5)
    return found.select(*carried, score.alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of all ids is held out from training, to measure the score on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
