"""Vectorised word splitting over Arrow text columns, for operators that read every word of a corpus.

A word is a maximal run of word bytes. Every byte of a non-ASCII character is
a word byte in both alphabets below, so UTF-8 text can be split and hashed as
plain bytes, many texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BYTES = np.arange(256)
#: Letters, digits and every non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A)) | (_BYTES >= 0x80)
#: Everything but white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8).tobytes()

_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(_STEP, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 2**64))


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    start: np.ndarray  #: first byte of each word in the batch's text buffer
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word with A-Z lower-cased
    first: np.ndarray  #: index of each text's first word; one entry more than texts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; a null text is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def map_texts(texts: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """mapInArrow over rows that carry whole texts, handed over a few megabytes at a time.

    By default Spark hands over 10,000 rows at once, whatever their length. The
    session's batch limits are lowered and stay so.
    """
    conf = texts.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)
    return texts.mapInArrow(function, schema)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about `size` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, alphabet: np.ndarray = ALPHANUMERIC) -> Words:
    """Split every text into words over `alphabet` and hash them.

    Hashes are polynomial sums read off one running total, so the cost is a few
    array passes per byte and memory stays near the size of the text however
    long a text or a word is.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate(alphabet.astype(np.uint8).tobytes()), bool)
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # one text ends and the next begins within a run
    opens[joined] = closes[joined] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)

    at_start, at_end = np.empty(len(start), np.uint64), np.empty(len(end), np.uint64)
    total, scale, step_scale = 0, 1, pow(_BASE, _STEP, 2**64)
    sums = np.zeros(_STEP + 1, np.uint64)
    marks = np.arange(0, n + _STEP, _STEP)
    marks[-1] = n + 1
    bounds = [np.searchsorted(edges, marks) for edges in (start, end)]
    for k, low in enumerate(range(0, n, _STEP)):
        part = np.frombuffer(data[low : low + _STEP].tobytes().translate(_LOWER), np.uint8)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1 : len(part) + 1])
        for edges, bound, out in ((start, bounds[0], at_start), (end, bounds[1], at_end)):
            a, b = bound[k], bound[k + 1]
            out[a:b] = sums[edges[a:b] - low] * np.uint64(scale) + np.uint64(total)
        total = (total + int(sums[len(part)]) * scale) % 2**64
        scale = scale * step_scale % 2**64
    block, within = np.divmod(start, _STEP)
    unscale = np.array([pow(_BASE, -_STEP * k, 2**64) for k in range(n // _STEP + 1)], np.uint64)
    hashes = mix((at_end - at_start) * _INVERSES[within] * unscale[block])
    return Words(start, end, hashes, np.searchsorted(start, offsets))
