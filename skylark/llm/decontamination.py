"""Benchmark decontamination: find test passages in training documents with an FM-index per shard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.fm_index import FmIndex
from skylark.llm.storage import stored
from skylark.llm.words import blocks, map_texts, split_words
from skylark.sources.tables import read_table

#: Words of one test window; a shorter item is a window of its own.
WINDOW = 13
#: A document is contaminated if at least this share of its words is hit.
MAX_SHARE_HIT = 0.05
#: Test text searched in one pass. A larger test set is searched in several passes.
PASS_BYTES = 8 << 20
FOUND = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<long>"


class Phrases:
    """All distinct windows of some test items, as codes of the words they use."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()))
        self.vocabulary, codes = np.unique(words.hash, return_inverse=True)
        codes = codes + 1
        rows, owners = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if a < b:
                own = codes[a:b]
                if b - a < window:
                    own = np.concatenate([np.zeros(window - (b - a), np.int64), own])
                rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
                owners.append(np.full(len(rows[-1]), k))
        self.codes, of = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.codes > 0).sum(axis=1)
        pairs = np.unique(np.stack([of.ravel(), np.concatenate(owners)], axis=1), axis=0)
        self.items, self.item_from = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.codes) + 1))
        self.item_ids = np.array([-1 if i is None else i for i, _ in items], np.int64)
        self.has_id = np.array([i is not None for i, _ in items], bool)

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Word codes, 0 for words that no test item uses."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers first[0]..last[0]-1, first[1]..last[1]-1, ... in one array."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where test windows occur in one shard of texts.

    Returns each text's first word, a flag per word that lies in an occurrence,
    and the distinct (text, item) pairs. Words outside the test vocabulary
    cannot be part of an occurrence, so each run of them, like each end of a
    text, is a single separator in the index.
    """
    words = split_words(texts)
    n, first = len(words.hash), words.first
    codes = phrases.encode(words.hash) if n else np.zeros(0, np.int64)
    breaks = codes == 0
    starts_text = np.zeros(n + 1, bool)
    starts_text[first] = True
    kept = ~breaks
    kept[1:] |= ~breaks[:-1]  # the first of a run of separators
    gap = starts_text[:-1] & kept & ~breaks  # a word that needs a separator of its own before it
    place = np.flatnonzero(kept)
    sizes = 1 + gap[place]
    ends = np.cumsum(sizes)
    index_codes = np.zeros(int(ends[-1]) if n and len(ends) else 0, np.int64)
    index_codes[ends - 1] = codes[place]
    word_of = np.zeros(len(index_codes), np.int64)
    word_of[ends - 1] = place

    index = FmIndex(index_codes, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.codes, phrases.lengths)
    found = np.flatnonzero(high > low)
    which = np.repeat(found, (high - low)[found])
    at = word_of[index.locate(_ranges(low[found], high[found]))]
    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + phrases.lengths[which], minlength=n + 1)
    hit = np.cumsum(edges)[:n] > 0

    text_of = np.searchsorted(first, at, "right") - 1
    pairs = np.unique(text_of * len(phrases.codes) + which)
    text_of, which = np.divmod(pairs, max(1, len(phrases.codes)))
    a, b = phrases.item_from[which], phrases.item_from[which + 1]
    items = phrases.items[_ranges(a, b)]
    pairs = np.stack([np.repeat(text_of, b - a), phrases.item_ids[items]], axis=1)[phrases.has_id[items]]
    return first, hit, np.unique(pairs, axis=0)


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _searcher(phrases, schema: StructType, carried: list[str], again: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    out = to_arrow_schema(schema)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            first, hit, pairs = find_phrases(batch["text"], phrases.value)
            n = len(batch)
            if again:  # add what earlier passes found
                spans = batch["spans"].flatten()
                owner = np.repeat(np.arange(n), np.diff(batch["spans"].offsets.to_numpy()))
                hit[_ranges(first[owner] + spans.field("start").to_numpy(), first[owner] + spans.field("end").to_numpy())] = True
                earlier = np.stack([np.repeat(np.arange(n), np.diff(batch["items"].offsets.to_numpy())), batch["items"].flatten().to_numpy()], axis=1)
                pairs = np.unique(np.concatenate([pairs, earlier]), axis=0)
            edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
            opens, closes = edge[:-1] == 1, edge[1:] == -1
            inner = first[(first > 0) & (first < len(hit))]
            inner = inner[hit[inner] & hit[inner - 1]]  # a span does not run into the next text
            opens[inner] = closes[inner - 1] = True
            start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            owner = np.searchsorted(first, start, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(end - first[owner])], ["start", "end"])
            hits = np.concatenate([[0], np.cumsum(hit)])[first]
            columns = [batch[c] for c in carried]
            columns += [pa.array(np.diff(first)), pa.array(np.diff(hits)), _lists(owner, n, spans), _lists(pairs[:, 0], n, pa.array(pairs[:, 1]))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return search


def _passes(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int | None, str]]]:
    """The test items in lists of at most `size` bytes of text; only one list is held at a time."""
    some, held = [], 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        if some and held + len(item.text) > size:
            yield some
            some, held = [], 0
        some.append((item.item_id, item.text))
        held += len(item.text)
    if some:
        yield some


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES, keep_text: bool = True) -> DataFrame:
    """Add to every document what it shares with the test items of `benchmark` (item_id, text).

    Every run of `window` words of an item counts, wherever it stands in a
    document; an item with fewer words counts as a whole. Added columns:
    n_words; n_hit, the words inside any occurrence; spans, the merged word
    ranges to remove (from 0, end exclusive); items, the ids of the items found
    (sorted, distinct). Columns of those names are replaced. A null or empty
    text has no words. Items without an id mark words but are not listed.

    Each task indexes its documents a few megabytes at a time, so there is no
    shuffle and memory is bounded. The test items are searched in passes of
    `pass_bytes` characters, one after another over the same rows; each pass
    but the last is stored, so only one is held in memory.
    """
    spark = documents.sparkSession
    names = [f.name for f in StructType.fromDDL(FOUND)]
    found = documents.drop(*names)
    carried, again = found.columns, False
    passes = _passes(benchmark, pass_bytes)
    items = next(passes, [(None, "")])
    while items:
        phrases = spark.sparkContext.broadcast(Phrases(items, window))
        items = next(passes, None)
        if not items and not keep_text:
            carried = [c for c in carried if c != "text"]
        schema = StructType([documents.schema[c] for c in carried] + StructType.fromDDL(FOUND).fields)
        found = map_texts(found, _searcher(phrases, schema, carried, again), schema)
        if items:
            found = stored(found, "benchmark-pass")
            phrases.destroy()
        again = True
    return found


def is_contaminated(share: float = MAX_SHARE_HIT):
    """Whether at least `share` of a document's words lie in test passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and whether it is contaminated."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, folder, "benchmark"), keep_text=False)
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )
