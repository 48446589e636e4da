"""Repeated passages: chains of shared word runs between documents, aligned word by word."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.storage import stored
from skylark.llm.words import blocks, map_texts, mix, split_words
from skylark.operators.sizing import broadcast_if_small
from skylark.sources.tables import read_table

#: Words of a seed, and the seeds of which one is kept, chosen by its hash alone.
SEED, KEEP = 5, 5
#: Most words that recur over and over in junk, and the words from one kept seed to the next there.
PERIOD, STRIDE = 8, 32
#: Score that a word of gap on either side of a chain costs; a kept seed brings SEED.
GAP_COST = 0.1
#: A chain ends at a gap of more words.
MAX_GAP = 40
#: Share of a text's expected seeds that a chain has if its texts are surely alike.
DENSE = 0.7
#: Words beyond a chain's ends that the alignment may add.
FLANK = 64
#: Equal words that must follow a replaced one for a passage to run on.
RESUME = 3
#: Least length of a passage, of an aligned part of one, and least share of equal words.
MIN_WORDS, MIN_PART, SIMILARITY = 50, 25, 0.8
#: Share of the documents looked at for hot seeds, least holders found there, and parts that the holders of one are dealt into.
HOT_SHARE, HOT_HOLDERS, HOT_PARTS = 0.01, 100, 64


def _kept(seeds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which seeds to keep, given each one's place in its text.

    Where a few words recur over and over there may be no seed to keep, or one
    at every place; there each STRIDE-th is kept, from the first repeat on.
    """
    recurs = np.zeros(len(seeds), bool)
    for period in range(1, PERIOD + 1):
        recurs[period:] |= (seeds[period:] == seeds[:-period]) & (at[period:] >= period)
    opens = recurs.copy()
    opens[1:] &= ~recurs[:-1] | (at[1:] == 0)
    place = np.arange(len(seeds))
    since = place - np.maximum.accumulate(np.where(opens, place, 0))
    return np.where(recurs, since % STRIDE == 0, seeds % np.uint64(KEEP) == 0)


def _seeds(documents: DataFrame) -> DataFrame:
    """Every kept seed with its document and first word."""
    schema = StructType.fromDDL("seed long, doc_id long, at int")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch["text"])
            n = max(0, len(words.hash) - SEED + 1)
            runs = np.zeros(n, np.uint64)
            for k in range(SEED):
                runs = runs * np.uint64(0x9E3779B97F4A7C15) + words.hash[k : k + n]
            runs = mix(runs)
            owner = np.repeat(np.arange(len(batch)), np.diff(words.first))[:n]
            at = np.arange(n) - words.first[owner]
            kept = np.flatnonzero(_kept(runs, at) & (at + SEED <= np.diff(words.first)[owner]))
            columns = [runs[kept].view(np.int64), batch["doc_id"].to_numpy()[owner[kept]], at[kept].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=to_arrow_schema(schema))

    return map_texts(documents, build, schema)


def _words(documents: DataFrame) -> DataFrame:
    """Per document its words as 16-bit hashes, enough to tell neighbouring words apart."""
    schema = StructType.fromDDL("doc_id long, words binary")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch["text"])
            short = words.hash.astype(np.uint16).tobytes()
            texts = pa.array([short[2 * a : 2 * b] for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], schema=to_arrow_schema(schema))

    return map_texts(documents, build, schema)


def _map_documents(rows: DataFrame, function: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Apply a function of column arrays to blocks of rows that hold whole documents, sorted by doc_id."""
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def applied(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            found = function({c: table[c].to_numpy() for c in table.column_names})
            return pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in kind], schema=kind)

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            size += len(batch)
            doc = batch["doc_id"].to_numpy()
            cut = int(np.searchsorted(doc, doc[-1]))
            if size < 100_000 or (cut == 0 and held and held[-1]["doc_id"][-1].as_py() == doc[-1]):
                held.append(batch)
                continue
            if held or cut:
                yield applied([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
            size = len(batch) - cut
        if held:
            yield applied(held)

    return rows.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, StructType.fromDDL(schema))


def _with_ends(holders: DataFrame, key: str, place: Column) -> DataFrame:
    """Add the first and last holder of each row's key; keys that one document alone holds are left out.

    Holders of a hot key are dealt into parts by document, each with ends of its own.
    """
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS))).otherwise(0)
    same = Window.partitionBy(key, "part")
    found = holders.withColumn("part", part).select("*", F.min(place).over(same).alias("first"), F.max(place).over(same).alias("last"), (F.count("*").over(same) > 2).alias("crowded"))
    return found.where("first.doc_id != last.doc_id").drop("part")


def _hot_seeds(documents: DataFrame) -> DataFrame:
    """Seeds that many documents of a sample hold, at most 10,000 of them; they only decide how rows are dealt."""
    found = stored(_seeds(documents.sample(HOT_SHARE, seed=1)).groupBy("seed").count(), "sampled-seeds")
    least = found.agg(F.greatest(F.lit(HOT_HOLDERS), F.sum("count") / 10_000)).first()[0]
    return found.where(F.col("count") >= least).select("seed", F.lit(True).alias("hot"))


def _seed_runs(shared: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Of each document's shared seeds, the shortest run from each that covers MIN_PART words, if a seed in it is crowded.

    Seeds over a replaced word are rarely shared, so near copies have equal runs too.
    """
    order = np.lexsort((shared["seed"], shared["at"], shared["doc_id"]))
    doc, at, seed, hot = (shared[c][order] for c in ("doc_id", "at", "seed", "hot"))
    crowded = np.concatenate([[0], np.cumsum(shared["crowded"][order])])
    place = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (1 << 32) + at
    last = np.searchsorted(place, place + MIN_PART - SEED)
    begin = np.flatnonzero(last < len(at))
    begin = begin[(doc[last[begin]] == doc[begin]) & (crowded[last[begin] + 1] > crowded[begin])]
    last = last[begin]
    run, seed = np.zeros(len(begin), np.uint64), seed.view(np.uint64)
    going = np.arange(len(begin))
    for k in range(int((last - begin).max(initial=-1)) + 1):
        going = going[begin[going] + k <= last[going]]
        run[going] = mix(run[going] + seed[begin[going] + k])
    return {"run": run.view(np.int64), "doc_id": doc[begin], "at": at[begin], "last_at": at[last], "hot": hot[begin]}


def chain(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray, weight: np.ndarray) -> list[list[int]]:
    """Best chains of pieces, each from a[i] to a_last[i] in one text and b[i] to b_last[i] in another, in rising order of both.

    A piece joins the best chain that ends before it in both texts, less the
    cost of the gap. Since that cost is linear, a Fenwick tree over places in
    the second text holds the best chain end of every prefix.
    """
    places = np.unique(b_last)
    rank, before_b = (np.searchsorted(places, b_last) + 1).tolist(), np.searchsorted(places, b).tolist()
    tree = [(-np.inf, -1)] * (len(places) + 1)
    starts, ends = (GAP_COST * (a + b)).tolist(), (GAP_COST * (a_last + b_last)).tolist()
    score, before = weight.astype(float).tolist(), [-1] * len(a)
    closing, done = np.argsort(a_last, kind="stable").tolist(), 0
    for i in np.argsort(a, kind="stable").tolist():
        while a_last[closing[done]] < a[i]:
            j = closing[done]
            k, end, done = rank[j], (score[j] + ends[j], j), done + 1
            while k < len(tree):
                tree[k] = max(tree[k], end)
                k += k & -k
        best, k = (-np.inf, -1), before_b[i]
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        if best[0] > starts[i]:
            score[i] += best[0] - starts[i]
            before[i] = best[1]
    chains, used = [], [False] * len(a)
    for i in sorted(range(len(a)), key=lambda i: -score[i]):
        links: list[int] = []
        while i >= 0 and not used[i]:
            if links and max(a[links[-1]] - a_last[i], b[links[-1]] - b_last[i]) > MAX_GAP + SEED:
                chains.append(links[::-1])
                links = []
            used[i] = True
            links.append(i)
            i = before[i]
        if links:
            chains.append(links[::-1])
    return chains


def _uncovered(doc: np.ndarray, start: np.ndarray, end: np.ndarray, other: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Chains that tell more than a dense chain of the same document over the same words or more.

    The holders of a passage that many near copies share would else be aligned
    with a partner for every replaced word. The other document has chains of
    its own for these words.
    """
    order = np.lexsort((other, -end, start, doc))
    base = np.cumsum(np.concatenate([[0], np.diff(doc[order]) != 0])[: len(doc)]) * (1 << 32)
    dense = weight[order] >= DENSE * (end - start)[order]
    reached = np.maximum.accumulate(np.where(dense, base + end[order], base))
    return order[np.concatenate([[0], reached[:-1]])[: len(doc)] < (base + end[order])]


def _chains(matches: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Chain each document's matches with each other document.

    Matches that keep their distance are one piece, so equal texts need no
    search; only pairs of documents with several pieces are chained.
    """
    doc, at = np.tile(matches["doc_id"], 2), np.tile(matches["at"], 2).astype(np.int64)
    other, other_at = (np.concatenate([matches[f"{end}_{c}"] for end in ("first", "last")]) for c in ("id", "at"))
    apart = np.flatnonzero(doc != other)
    doc, at, other, other_at = doc[apart], at[apart], other[apart], other_at[apart].astype(np.int64)
    order = np.lexsort((at, at - other_at, other, doc))
    doc, at, other, other_at = doc[order], at[order], other[order], other_at[order]
    pair = np.concatenate([[True], (doc[1:] != doc[:-1]) | (other[1:] != other[:-1])])[: len(doc)]
    opens = pair.copy()
    opens[1:] |= (np.diff(at - other_at) != 0) | (np.diff(at) > MAX_GAP + SEED)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    weight = first
    if len(first):
        weight = SEED * np.add.reduceat(opens | np.concatenate([[True], np.diff(at) != 0]), first, dtype=np.int64)
    bounds = np.append(np.flatnonzero(pair[first]), len(first))
    alone = np.flatnonzero(np.diff(bounds) == 1)
    joined: list[tuple[int, int, int]] = []
    for k in np.flatnonzero(np.diff(bounds) > 1).tolist():
        f, t, w = (x[bounds[k] : bounds[k + 1]] for x in (first, last, weight))
        joined += [(f[links[0]], t[links[-1]], w[links].sum()) for links in chain(at[f], at[t], other_at[f], other_at[t], w)]
    single = bounds[alone]
    begin, end, weight = np.concatenate([np.column_stack([first[single], last[single], weight[single]]), np.array(joined, np.int64).reshape(-1, 3)]).T
    kept = _uncovered(doc[begin], at[begin], at[end] + SEED, other[begin], weight)
    begin, end = begin[kept], end[kept]
    return {"doc_id": doc[begin], "other_id": other[begin], "start": at[begin], "end": at[end] + SEED, "other_start": other_at[begin], "other_end": other_at[end] + SEED}


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one row of bits at a time."""
    places: defaultdict[int, int] = defaultdict(int)
    for k, word in enumerate(a):
        places[word] |= 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        both = row & places.get(word, 0)
        row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How far two texts run alike from their starts, stepping over single replaced words."""
    same = a[: len(b)] == b[: len(a)]
    at = 0
    while True:
        at += int(np.argmin(same[at:])) if not same[at:].all() else len(same) - at
        if at + RESUME >= len(same) or not same[at + 1 : at + 1 + RESUME].all():
            return at
        at += 1


def _alike(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal words, in order, of the longer text."""
    same = int(np.count_nonzero(one == other)) if len(one) == len(other) else 0
    if same < SIMILARITY * max(len(one), len(other)):
        same = common_words(one.tolist(), other.tolist())
    return same / max(len(one), len(other))


def align(a: np.ndarray, b: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int) -> list[tuple[int, int, int, int, float]]:
    """Parts of two texts that are alike around a chain, with their share of equal words.

    The chain's ends are extended over equal words. If the words between are
    too different, what runs alike from either end is left.
    """
    back, on = _reach(a[:a_from][::-1], b[:b_from][::-1]), _reach(a[a_to:], b[b_to:])
    a_from, b_from, a_to, b_to = a_from - back, b_from - back, a_to + on, b_to + on
    if min(a_to - a_from, b_to - b_from) < MIN_PART:
        return []
    same = _alike(a[a_from:a_to], b[b_from:b_to])
    if same >= SIMILARITY:
        return [(a_from, a_to, b_from, b_to, same)]
    on, back = _reach(a[a_from:a_to], b[b_from:b_to]), _reach(a[a_from:a_to][::-1], b[b_from:b_to][::-1])
    ends = [(a_from, a_from + on, b_from, b_from + on), (a_to - back, a_to, b_to - back, b_to)]
    found = [(*e, _alike(a[e[0] : e[1]], b[e[2] : e[3]])) for e in ends if e[1] - e[0] >= MIN_PART]
    return [f for f in found if f[4] >= SIMILARITY]


def _merged(parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Join each document's parts that touch or overlap."""
    order = np.lexsort((parts["start"], parts["doc_id"]))
    doc, start, end, other, same = (parts[c][order] for c in ("doc_id", "start", "end", "other_id", "similarity"))
    base = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (1 << 32)
    reached = np.maximum.accumulate(base + end)
    first = np.flatnonzero(np.concatenate([[True], (base + start)[1:] > reached[:-1]]))
    last = np.append(first[1:], len(doc)) - 1
    return {"doc_id": doc[first], "start": start[first], "end": (reached - base)[last], "other_id": np.minimum.reduceat(other, first), "similarity": np.maximum.reduceat(same, first)}


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find passages of `documents` (doc_id, text) that other documents hold too, word for word or nearly.

    Returns one row per passage: doc_id; start and end, its words from 0, end
    exclusive; other_id, the smallest id found to hold part of it; similarity,
    the largest share of equal words in a part. A passage has at least
    `min_words` words, all in parts of at least MIN_PART words that another
    document repeats. Rows without an id or text are left out, rows that repeat
    an id count as one document, and repeats within one document do not count.

    Seeds are runs of five words, of which a fifth is kept by hash, so texts
    with every eighth word replaced still share some. Each seed is matched with
    its first and last holder, and so is each run of seeds that covers MIN_PART
    words, if one of them has other holders too. So a passage in thousands of
    documents costs each of them a few matches, and every holder meets one that
    has the words around a frequent seed as well.
    """
    documents = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    seeds = _seeds(documents).join(F.broadcast(_hot_seeds(documents)), "seed", "left").withColumn("hot", F.col("hot").isNotNull())
    shared = stored(_with_ends(seeds, "seed", F.struct("doc_id", "at")), "shared-seeds")
    runs = _map_documents(shared.select("doc_id", "seed", "at", "crowded", "hot"), _seed_runs, "run long, doc_id long, at int, last_at int, hot boolean")
    alike = stored(_with_ends(runs, "run", F.struct("doc_id", "at", "last_at")).select("doc_id", "at", "last_at", "first", "last"), "shared-runs")

    def matches(found: DataFrame, place: str) -> DataFrame:
        ends = (F.col(f"{end}.{c}").alias(f"{end}_{name}") for end in ("first", "last") for c, name in (("doc_id", "id"), (place, "at")))
        return found.select("doc_id", F.col(place).alias("at"), *ends)

    spans = "doc_id long, other_id long, start long, end long, other_start long, other_end long"
    every = matches(shared, "at").unionByName(matches(alike, "at")).unionByName(matches(alike, "last_at"))
    chains = stored(_map_documents(every, _chains, spans), "chains")

    named = broadcast_if_small(chains.select("doc_id").union(chains.select("other_id")).distinct())
    words = _words(documents.join(named, "doc_id", "left_semi"))

    def cut(start: str, end: str) -> Column:
        first = F.greatest(F.col(start) - FLANK, F.lit(0))
        return F.substring("words", (2 * first + 1).cast("int"), (2 * (F.col(end) + FLANK - first)).cast("int"))

    sides = chains.join(words, "doc_id").withColumn("own", cut("start", "end")).drop("words")
    sides = sides.join(words.withColumnRenamed("doc_id", "other_id"), "other_id").withColumn("others", cut("other_start", "other_end")).drop("words")

    parts = StructType.fromDDL("doc_id long, start long, end long, other_id long, similarity double")

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, start, end, other_start, other_end, own, others in zip(*(batch[c].to_pylist() for c in ("doc_id", "other_id", "start", "end", "other_start", "other_end", "own", "others")), strict=True):
                a, b = np.frombuffer(own, np.uint16), np.frombuffer(others, np.uint16)
                low, other_low = max(start - FLANK, 0), max(other_start - FLANK, 0)
                for a_from, a_to, b_from, b_to, same in align(a, b, start - low, min(end - low, len(a)), other_start - other_low, min(other_end - other_low, len(b))):
                    rows.append((doc, low + a_from, low + a_to, other, same))
                    rows.append((other, other_low + b_from, other_low + b_to, doc, same))
            columns = zip(*rows, strict=True) if rows else [()] * len(parts)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(parts), strict=True)], schema=to_arrow_schema(parts))

    found = map_texts(sides, aligned, parts).groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id"), F.max("similarity").alias("similarity"))
    return _map_documents(found, _merged, "doc_id long, start long, end long, other_id long, similarity double").where(F.col("end") - F.col("start") >= min_words)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that occurs in more than one document."""
    return repeated_passages(read_table(spark, folder, "documents"))
