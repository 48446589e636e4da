"""Packing: tokenize documents and fill training sequences of equal length and similar cost."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.words import blocks, map_texts
from skylark.sources.tables import read_table

CAPACITY = 1024
#: Id that closes every document.
END_OF_DOCUMENT = 0
#: Attention over n tokens costs n * n of these beside n of linear layers: 1 / (6 x a model width of 1,024).
ATTENTION_COST = 1 / 6144
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: How the vocabulary splits text before merging bytes, and the one string it reads as a token of its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


#: White space so long that the split pattern would run out of stack on it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Tokenizer:
    """Byte-level BPE over a rank file; texts can be of any length."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end_of_text = len(merges)
        self.by_word = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.of_space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def ids(self, text: str) -> list[int]:
        first, *rest = text.split(END_OF_TEXT)
        ids = self.plain(first)
        for part in rest:
            ids += [self.end_of_text, *self.plain(part)]
        return ids

    def plain(self, text: str) -> list[int]:
        """Ids of a text in which the string of a special token is ordinary text."""
        ids = []
        while len(text) >= 10_000 and (space := LONG_SPACE.search(text)):
            end = space.end() - (space.end() < len(text))  # the last white space belongs to the next word
            ids += self.by_word.encode_ordinary(text[: space.start()]) + self.of_space.encode_ordinary(text[space.start() : end])
            text = text[end:]
        return ids + self.by_word.encode_ordinary(text)


class Piece(NamedTuple):
    """A run of one document's tokens and its place."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack(sizes: np.ndarray, capacity: int = CAPACITY, attention_cost: float = ATTENTION_COST) -> list[Piece]:
    """Place documents of the given token counts into the fewest sequences that hold them all.

    Documents longer than a sequence fill whole sequences first. What is left
    of each, in descending order of linear plus quadratic cost, goes to the
    sequence of lowest cost that has room for it; what fits nowhere is cut
    over the sequences with the most room. Only the last sequence's worth of
    room stays empty. Ties go to the earlier document and sequence.
    """
    pieces, n_full = [], 0
    for k in np.flatnonzero(sizes >= capacity):
        for part in range(sizes[k] // capacity):
            pieces.append(Piece(int(k), part * capacity, capacity, n_full, 0))
            n_full += 1
    rest = sizes % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    leftover = []

    def put(k: int, start: int, length: int, to: int) -> None:
        pieces.append(Piece(int(k), int(start), int(length), n_full + int(to), int(capacity - room[to])))
        room[to] -= length
        cost[to] += length + attention_cost * length * length

    for k in np.argsort(-rest, kind="stable"):  # cost rises with length
        if rest[k]:
            to = np.argmin(np.where(room >= rest[k], cost, np.inf))
            if room[to] >= rest[k]:
                put(k, sizes[k] - rest[k], rest[k], to)
            else:
                leftover.append(k)
    for k in leftover:
        at = sizes[k] - rest[k]
        while at < sizes[k]:
            to = np.argmax(room)
            length = min(room[to], sizes[k] - at)
            put(k, at, length, to)
            at += length
    return pieces


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Cut, tokenize and place every document; one row per piece of a document.

    Adds to the document's other columns (its text is left out): start, the
    document's tokens before the piece; length; doc_tokens, all its tokens with
    the closing one; sequence_id and offset, where the piece lies, without gaps
    from 0; ids, the tokens as little-endian unsigned 32-bit numbers. A null or
    empty text is the closing token alone. Columns of those names are replaced.

    `vocabulary` is a rank file, by default byte_bpe_50k.tiktoken in the folder
    that TOKENIZER_DIR names. Tasks pack a few megabytes of text at a time, so
    there is no shuffle, and each such block leaves less than one sequence of
    padding.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    names = StructType.fromDDL(PIECES).names
    documents = documents.drop(*names)
    carried = [c for c in documents.columns if c != "text"]
    schema = StructType([documents.schema[c] for c in carried] + StructType.fromDDL(PIECES).fields)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out = Tokenizer(ranks.value), to_arrow_schema(schema)
        next_sequence = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            ids = [np.array([*tokenizer.ids(t.as_py() or ""), END_OF_DOCUMENT], "<u4") for t in batch["text"]]
            sizes = np.array([len(x) for x in ids])
            pieces = pack(sizes, capacity)
            document, start, length, sequence, offset = np.array(pieces, np.int64).T
            columns = [batch[c].take(pa.array(document)) for c in carried]
            columns += [pa.array(x) for x in (start, length, sizes[document], next_sequence + sequence, offset)]
            columns.append(pa.array([ids[p.document][p.start : p.start + p.length].tobytes() for p in pieces], pa.binary()))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out, strict=True)], schema=out)
            next_sequence += int(sequence.max()) + 1

    return map_texts(documents, fill, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
