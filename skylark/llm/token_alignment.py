"""Cross-tokenizer alignment: where the tokens of two vocabularies end together, and how often each two do."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from skylark.llm.packing import Tokenizer
from skylark.llm.storage import stored
from skylark.llm.words import blocks, map_texts
from skylark.sources.tables import read_table

#: Parts that pairs are dealt to by their second id, and runs merged in one task at a time.
PARTS, FAN_IN = 64, 64


class Vocabulary:
    """The tokens of one side: their bytes, and their ids as decimal text with a separator."""

    def __init__(self, tokens: list[bytes], end_of_group: str):
        self.length = np.array(list(map(len, tokens)))
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.labels = np.array([f"{i}{separator}" for separator in (",", end_of_group) for i in range(len(tokens))], "S8")
        self.label_length = np.char.str_len(self.labels)

    def __len__(self) -> int:
        return len(self.length)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens in a row."""
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.data[np.arange(length.sum()) + np.repeat(shift, length)]


def byte_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The tokens of a rank file by id."""
    return [tokenizer.by_word.decode_single_token_bytes(i) for i in range(tokenizer.end_of_text)]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The pieces of a model by id; a mark stands for a space, and byte pieces for their byte."""
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in range(len(model)) for p in [model.id_to_piece(i)]]


class Aligned(NamedTuple):
    """The common ends of a block of texts."""

    groups: list[bytes]  #: per text `a1,a2|b1;a3|b2,b3`, the ids between common ends
    n_groups: np.ndarray  #: per text
    a: np.ndarray  #: per common end, the id that ends there on either side, and the text
    b: np.ndarray
    text: np.ndarray


def _same_bytes(vocabulary: Vocabulary, ids: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Which texts their tokens spell exactly."""
    same = np.array([int(vocabulary.length[i].sum()) == len(t) for i, t in zip(ids, texts, strict=True)], bool)
    held = np.flatnonzero(same)
    if len(held):
        spelled = vocabulary.spelled(np.concatenate([ids[k] for k in held]))
        wrong = np.flatnonzero(spelled != np.frombuffer(b"".join(texts[k] for k in held), np.uint8))
        same[held[np.searchsorted(np.cumsum([len(texts[k]) for k in held]), wrong, "right")]] = False
    return same


def align(one: Vocabulary, other: Vocabulary, ids: list[np.ndarray], other_ids: list[np.ndarray]) -> Aligned:
    """Cut the tokens of texts into groups at the places where both sides end. Both sides spell the same bytes."""
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (ids, other_ids))
    a_end, b_end = np.cumsum(one.length[a]), np.cumsum(other.length[b])
    ended = np.zeros((2, a_end[-1] + 1 if len(a) else 1), bool)
    ended[0, a_end] = ended[1, b_end] = True
    a_closes, b_closes = ended[1, a_end], ended[0, b_end]
    a_last, b_last = np.flatnonzero(a_closes), np.flatnonzero(b_closes)
    text = np.repeat(np.arange(len(ids)), [len(x) for x in ids])[a_last]

    # Both sides' labels in the order of groups, one side first in each.
    labels = np.empty(len(a) + len(b), one.labels.dtype)
    length = np.empty(len(labels), np.int64)
    b_before, a_before = np.concatenate([[0], b_last + 1]), a_last + 1
    for vocabulary, x, closes, at in (
        (one, a, a_closes, np.arange(len(a)) + b_before[np.cumsum(a_closes) - a_closes]),
        (other, b, b_closes, np.arange(len(b)) + a_before[np.cumsum(b_closes) - b_closes]),
    ):
        label = x + len(vocabulary) * closes
        labels[at], length[at] = vocabulary.labels[label], vocabulary.label_length[label]
    written = labels.tobytes().translate(None, b"\0")
    ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *(len(x) + len(y) for x, y in zip(ids, other_ids, strict=True))])]
    groups = [written[start : max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:], strict=True)]
    return Aligned(groups, np.bincount(text, minlength=len(ids)), a[a_last], b[b_last], text)


def _packed(*columns: np.ndarray) -> bytes:
    """Number columns as one zstd frame; the first one is in rising order and stored as steps."""
    steps = np.diff(columns[0], prepend=0)
    return zstandard.compress(np.concatenate([[len(c) for c in columns], steps, *columns[1:]]).astype("<i8").tobytes(), 1)


def _unpacked(run: bytes, n_columns: int) -> list[np.ndarray]:
    numbers = np.frombuffer(zstandard.decompress(run), "<i8")
    columns = np.split(numbers[n_columns:], np.cumsum(numbers[:n_columns])[:-1])
    return [np.cumsum(columns[0]), *columns[1:]]


def merged(runs: list[tuple[np.ndarray, np.ndarray]], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs of (pair, count) in rising order of pairs, and add up the counts of equal pairs.

    A pair is its second id times `width` plus its first id. A heap holds the
    next second id of every run, so all pairs of one second id come out together.
    """
    heap, cuts = [], []
    for k, (pairs, _) in enumerate(runs):
        sides, starts = np.unique(pairs // width, return_index=True)
        cuts.append((sides.tolist(), [*starts.tolist(), len(pairs)]))
        if len(pairs):
            heap.append((int(sides[0]), k, 0))
    heapq.heapify(heap)
    while heap:
        side, held = heap[0][0], []
        while heap and heap[0][0] == side:
            _, k, at = heap[0]
            sides, starts = cuts[k]
            held.append([column[starts[at] : starts[at + 1]] for column in runs[k]])
            if at + 1 < len(sides):
                heapq.heapreplace(heap, (sides[at + 1], k, at + 1))
            else:
                heapq.heappop(heap)
        pairs, counts = map(np.concatenate, zip(*held, strict=True))
        order = np.argsort(pairs, kind="stable")
        pairs, first = np.unique(pairs[order], return_index=True)
        yield pairs, np.add.reduceat(counts[order], first)


def _pair_counts(runs: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Merge the runs of every part into one, some at a time: part, and pairs with their count and whether no pair of the same second id has more."""

    def merge(table: pa.Table) -> pa.Table:
        found = list(merged([tuple(_unpacked(r, 3)[:2]) for r in table["pairs"].to_pylist()], width))
        best = [counts == counts.max() for _, counts in found]
        pairs, counts = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"part": table["part"][:1], "block": table["block"][:1], "pairs": pa.array([_packed(pairs, counts, np.concatenate(best))], pa.binary())})

    runs = runs.select("part", "block", "pairs")
    while True:
        n_blocks = -(-n_blocks // FAN_IN)
        group = F.pmod(F.xxhash64("block"), F.lit(max(n_blocks, 1)))
        runs = stored(runs.groupBy("part", group.alias("slice")).applyInArrow(merge, "part int, block long, pairs binary"), "pair-counts")
        if n_blocks <= 1:
            return runs


def align_tokenizers(documents: DataFrame, groups: Column | None = None, folder: str | None = None) -> DataFrame:
    """Align the tokens that two vocabularies cut every whole text of `documents` (doc_id, text) into.

    Sides are byte_bpe_50k.tiktoken (a) and piece_bpe_32k.model (b) in `folder`, by
    default the one that TOKENIZER_DIR names. A text gets a space in front, as b
    adds one; strings of special tokens are ordinary text. Returns one row per
    row: doc_id; n_a and n_b, its tokens; n_groups, the groups that places where
    both sides end cut them into; n_links, the tokens that end together there;
    n_best, how many of these links join an id of b to the id of a that it is
    linked with most often in all texts, ties included; count_sum, how often
    its links' pairs of ids occur in all texts, added up; and `groups`, an
    expression over the column of that name, by default the column itself:
    `a1,a2|b1;a3|b2,b3`.

    A text that is null, empty, or not spelled exactly by either side has no
    tokens: zeros and an empty string. Rows that repeat an id are counted one by
    one; other columns are left out.

    Every few megabytes of text give one run of sorted pairs for each of PARTS
    parts. Runs are merged some at a time until each part has one with all its
    pairs' counts, which then go back to the texts of every run.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    context = documents.sparkSession.sparkContext
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(context.broadcast(file.read()))
    width = len(files[0].value.splitlines())
    schema = StructType.fromDDL("block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups string, part int, pairs binary, postings binary")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, model = Tokenizer(files[0].value), SentencePieceProcessor(model_proto=files[1].value)
        one, other = Vocabulary(byte_tokens(tokenizer), "|"), Vocabulary(piece_tokens(model), ";")
        none, out = np.zeros(0, np.int64), to_arrow_schema(schema)
        for number, batch in enumerate(blocks(batches)):
            texts = [t or "" for t in batch["text"].to_pylist()]
            spaced = [f" {t}".encode() if t else b"" for t in texts]
            ids = [np.array(tokenizer.plain(f" {t}"), np.int64) if t else none for t in texts]
            other_ids = [np.array(x, np.int64) for x in model.encode(texts, num_threads=1)]
            exact = _same_bytes(other, other_ids, spaced)  # the other side's tokens spell any text
            ids, other_ids = ([x if e else none for x, e in zip(side, exact, strict=True)] for side in (ids, other_ids))
            found = align(one, other, ids, other_ids)
            n, block = len(texts), (TaskContext.get().partitionId() << 32) + number
            rows = {"block": [block] * n, "place": range(n), "doc_id": batch["doc_id"], "n_a": map(len, ids), "n_b": map(len, other_ids), "n_groups": found.n_groups, "groups": [g.decode() for g in found.groups]}
            yield _batch(out, n, rows)

            records, times = np.unique((found.b * width + found.a) * n + found.text, return_counts=True)
            part = records // (n * width) % PARTS
            runs = []
            for k in np.unique(part):
                own, own_times = records[part == k], times[part == k]
                pairs, first, holders = np.unique(own // n, return_index=True, return_counts=True)
                totals = np.add.reduceat(own_times, first)
                runs.append({"part": int(k), "pairs": _packed(pairs, totals, holders), "postings": zstandard.compress(np.concatenate([own % n, own_times]).astype("<i8").tobytes(), 1)})
            yield _batch(out, len(runs), {"block": [block] * len(runs), **{c: [r[c] for r in runs] for c in ("part", "pairs", "postings")}})

    rows = map_texts(documents.select(F.col("doc_id").cast("long"), "text"), read, schema)
    kept = F.coalesce(groups if groups is not None else F.col("groups"), F.lit("")).alias("groups")
    rows = stored(rows.select("block", "place", "doc_id", "n_a", "n_b", "n_groups", F.when(F.col("part").isNull(), kept).alias("groups"), "part", "pairs", "postings"), "aligned-tokens")
    runs, texts = rows.where("part is not null"), rows.where("part is null").drop("part", "pairs", "postings")
    n_blocks = texts.select("block").distinct().count()
    counts = _pair_counts(runs, n_blocks, width)

    def weigh(own: pa.Table, totals: pa.Table) -> pa.Table:
        pairs, counts, best = _unpacked(totals["pairs"][0].as_py(), 3)
        out = []
        for block, run, postings in zip(*(own[c].to_pylist() for c in ("block", "pairs", "postings")), strict=True):
            held, _, holders = _unpacked(run, 3)
            place, times = np.split(np.frombuffer(zstandard.decompress(postings), "<i8"), 2)
            at = np.repeat(np.searchsorted(pairs, held), holders)
            sums = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(sums[0], place, times * best[at])
            np.add.at(sums[1], place, times * counts[at])
            used = np.flatnonzero(sums[1])
            out.append(np.stack([np.full(len(used), block), used, sums[0][used], sums[1][used]]))
        block, place, n_best, count_sum = np.concatenate(out, axis=1)
        return pa.table({"block": block, "place": place.astype(np.int32), "n_best": n_best, "count_sum": count_sum})

    n_slices = max(1, -(-n_blocks // FAN_IN))
    own = runs.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(n_slices)).cast("int")).groupBy("part", "slice")
    totals = counts.select("part", "pairs", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"))
    totals = totals.join(runs.select("part", F.pmod(F.xxhash64("block"), F.lit(n_slices)).cast("int").alias("slice")).distinct(), ["part", "slice"])
    weights = own.cogroup(totals.groupBy("part", "slice")).applyInArrow(weigh, "block long, place int, n_best long, count_sum long")
    weights = weights.groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(weights, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups",
    )


def _batch(schema: pa.Schema, n: int, columns: dict) -> pa.RecordBatch:
    """Rows with null in every column that is not given."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment of two vocabularies' tokens, with a digest of its groups."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return align_tokenizers(read_table(spark, folder, "documents"), digest).withColumnRenamed("groups", "groups_sha256")
