"""Near duplicates by an exact Jaccard join on word n-grams, with one way for small sets and one for large."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.components import connected_components
from skylark.llm.storage import stored
from skylark.llm.words import NOT_SPACE, blocks, map_texts, mix, split_words
from skylark.operators.sizing import broadcast_if_small
from skylark.sources.tables import read_table

#: Words of a shingle, and the least intersection per cent of the union.
SHINGLE = 3
PERCENT = 90
#: Shingles compared in one task at a time.
BLOCK_SHINGLES = 2_000_000
#: A shingle is crowded if so many of one in SAMPLE sets hold it.
SAMPLE, CROWD = 64, 64
#: Parts that the holders of a crowded shingle are dealt to, and the frequency it is given.
PARTS, LAST = 1024, 2**62
#: Longest set for which all subsets are listed, and rows that a shingle of a listed set costs on the way over lists.
MAX_SMALL = 29
ROWS_PER_LISTED_SHINGLE = 4
#: A quarter of all shingle hashes are less.
QUARTER = -(2**62)
#: Says which shingles to keep, given the hashes and where each set begins.
Choice = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's set begins.

    A text of fewer words than a shingle has the one shingle of all its words.
    """
    words = split_words(texts, NOT_SPACE)
    counts = np.diff(words.first)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n_shingles)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n_shingles)
    length = np.repeat(np.minimum(counts, size), n_shingles)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = np.where(k < length, mix(hashes + padded[at + k]), hashes)
    hashes = hashes.view(np.int64)
    for a, b in zip(first[:-1], first[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][n_shingles > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _few(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All shingles of sets of at most MAX_SMALL, none of larger ones."""
    sizes = np.diff(first)
    return np.repeat(sizes <= MAX_SMALL, sizes)


def _quarter(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return hashes < QUARTER


def _all(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.ones(len(hashes), bool)


def _half(percent: int) -> Choice:
    """The half of all shingles whose hash is negative; all shingles of a set that may lack every one of these."""

    def choose(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        sizes = np.diff(first)
        negative = np.diff(np.concatenate([[0], np.cumsum(hashes < 0)])[first])
        return (hashes < 0) | np.repeat(negative <= _most_missing(sizes, percent), sizes)

    return choose


def _with_sets(documents: DataFrame, size: int, choose: Choice, once: bool = False) -> DataFrame:
    """One row per document: doc_id, n_shingles, `set`, a key that equal sets share (null: empty), and the chosen shingles.

    With `once`, a task leaves out empty sets and those it has returned before.
    """
    schema = StructType.fromDDL("doc_id long, n_shingles long, set long, shingles array<long>")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}
        for batch in blocks(batches):
            hashes, first = shingle_sets(batch["text"], size)
            sizes = np.diff(first)
            keys = np.zeros(len(batch), np.int64)
            if len(hashes):
                keys[sizes > 0] = np.bitwise_xor.reduceat(hashes, first[:-1][sizes > 0])
            kept = choose(hashes, first)
            hashes, first = hashes[kept], np.concatenate([[0], np.cumsum(kept)])[first]
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes))
            rows = pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(keys, mask=sizes == 0), lists], schema=to_arrow_schema(schema))
            if once:
                new = []
                for key in rows["set"].to_pylist():
                    new.append(key not in seen)
                    seen.add(key)
                rows = rows.filter(pa.array(new, pa.bool_()))
            yield rows

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), build, schema)


def _small_limit(sets: DataFrame, percent: int) -> int:
    """The set size up to which listing subsets moves fewer rows than scanning lists."""
    sizes = {r.n: r["count"] for r in sets.where(F.col("n_shingles") <= MAX_SMALL).groupBy(F.col("n_shingles").alias("n")).count().collect()}

    def rows(limit: int) -> int:
        subsets = sum(c * sum(comb(n, k) for k in range(_most_missing(n, percent) + 1)) for n, c in sizes.items() if n <= limit)
        return subsets + ROWS_PER_LISTED_SHINGLE * sum(c * n for n, c in sizes.items() if 100 * n >= percent * (limit + 1))

    return min((n for n in range(MAX_SMALL + 1) if _most_missing(n, percent) <= 2), key=rows)


def _most_missing(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many shingles of a set of n a linked set may lack."""
    return n * (100 - percent) // 100


def _links_by_subsets(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Links among sets of at most `limit` shingles.

    Two sets are linked if their common subset is large enough for what each
    has besides it. So every set lists its subsets that lack as many shingles
    as a linked set may, and per subset all sets link to the one that has the
    least besides; any two that link to each other also link to that one.
    """
    small = sets.where(F.col("n_shingles") <= limit)
    without = lambda keys: F.flatten(F.transform(keys, lambda s: F.transform("shingles", lambda e: s.bitwiseXOR(e))))
    levels = [F.array("set")]
    for _ in range(_most_missing(limit, percent)):
        levels.append(F.array_distinct(without(levels[-1])))
    most = (F.col("n_shingles") * (100 - percent) / 100).cast("long")
    subsets = None
    for k, keys in enumerate(levels):
        level = small.where(most >= k).select("set", (F.col("n_shingles") - k).alias("size"), F.lit(k).alias("besides"), F.explode(keys).alias("subset"))
        subsets = level if subsets is None else subsets.unionByName(level)
    subsets = subsets.distinct()
    hub = subsets.groupBy("subset", "size").agg(F.min(F.struct("besides", "set")).alias("hub"))
    enough = F.col("size") * 100 >= percent * (F.col("size") + F.col("besides") + F.col("hub.besides"))
    return subsets.join(hub, ["subset", "size"]).where(enough).select(F.col("set").alias("a"), F.col("hub.set").alias("b")).where("a != b")


def _candidates(documents: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """Distinct sets that can have a link, since few enough of their shingles occur in no other set.

    A quarter of all shingles, chosen by hash, is enough to rule a set out: a
    linked set may lack only 100 - `percent` per cent of its shingles in all, so it
    cannot lack more than that in the quarter. Returns set, n_shingles and
    holder, the id of a document that has the set.
    """
    quarter = _with_sets(documents, size, _quarter, once=True).select("set", F.explode("shingles").alias("shingle"))
    owners = quarter.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("other"))
    alone = owners.where("set = other").groupBy("set").agg(F.count("*").alias("alone"))
    keys = sets.groupBy("set").agg(F.min("doc_id").alias("holder"), F.first("n_shingles").alias("n_shingles")).join(alone, "set", "left")
    return keys.where(F.coalesce("alone", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)).select("set", "n_shingles", "holder")


def _read_again(documents: DataFrame, candidates: DataFrame, size: int, choose: Choice) -> DataFrame:
    """The chosen shingles of `candidates`, from the text of each one's holder: shingles take more room than texts.

    Rows that repeat an id and a text can return a set more than once, but only once per task.
    """
    keys = broadcast_if_small(candidates.select("set", "holder"))
    texts = documents.select("doc_id", "text").join(keys.select("holder").distinct(), F.expr("cast(doc_id as long) <=> holder"), "left_semi")
    return _with_sets(texts, size, choose, once=True).join(keys.select("set"), "set", "left_semi").select("set", "n_shingles", "shingles")


def _shared_shingles(documents: DataFrame, candidates: DataFrame, percent: int, size: int) -> DataFrame:
    """The shingles, of half of all, that several candidates hold, one row per holder: set, spare, shingle and frequency.

    `spare` is how many shingles a linked set may lack, less those looked at.
    Most shingles have one holder and end here, after one shuffle. Crowded ones
    are read off a sample. Their holders are dealt over many tasks instead of
    being counted: they come after all others, in the same order for every set.
    So do shingles of the other half, which only a few small sets need.
    """
    sample = _read_again(documents, candidates.where(F.pmod(F.xxhash64("set"), F.lit(SAMPLE)) == 0), size, _half(percent))
    crowded = sample.select("set", F.explode("shingles").alias("shingle")).distinct().groupBy("shingle").count()
    crowded = broadcast_if_small(stored(crowded.where(F.col("count") >= CROWD).select("shingle", F.lit(True).alias("crowded")), "crowded-shingles"))
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100) - F.size("shingles")
    postings = _read_again(documents, candidates, size, _half(percent)).select("set", spare.alias("spare"), F.explode("shingles").alias("shingle"))
    last = F.col("crowded") | (F.col("shingle") >= 0)
    task = F.when(last, F.pmod(F.xxhash64("set"), F.lit(PARTS))).otherwise(0)
    count = F.count("*").over(Window.partitionBy("shingle", "task"))
    counted = postings.join(crowded, "shingle", "left").withColumn("task", task).withColumn("frequency", F.when(last, LAST).otherwise(count))
    return counted.where("frequency > 1").select("set", "spare", "shingle", "frequency")


def _families(shared: DataFrame) -> DataFrame:
    """Groups of sets outside which no set has a link, as (set, family).

    Whatever the order of shingles, linked sets share one of the first that
    each has: as many as it may lack, and one more. In order of frequency,
    those that no other set holds come first and only shorten what is left to
    look at. Each other such shingle's list of sets joins them into one family.
    """
    ordered = shared.groupBy("set", "spare").agg(F.array_sort(F.collect_set(F.struct("frequency", "shingle"))).alias("rarest"))
    first = F.col("spare").cast("int") + 1 + F.size("rarest")
    lists = stored(ordered.where(first > 0).select("set", F.explode(F.slice("rarest", F.lit(1), first)).alias("e")).select("set", "e.shingle"), "rare-shingles")
    hubs = lists.groupBy("shingle").agg(F.min("set").alias("hub"))
    return connected_components(lists.join(hubs, "shingle").select(F.col("set").alias("a"), F.col("hub").alias("b"))).withColumnsRenamed({"node": "set", "component": "family"})


def linked_groups(shingles: np.ndarray, first: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Label the connected groups of sets by scanning inverted lists.

    The sets are shingles[first[i]:first[i + 1]]. A scan counts, over the lists
    of one set's shingles, what every other set shares with it. Sets are
    scanned until all others lie in one group: a link between two groups
    always has an end that was scanned.
    """
    n, sizes = len(first) - 1, np.diff(first)
    _, token = np.unique(shingles, return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)[np.argsort(token, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(token))])
    label, waiting = np.arange(n), np.ones(n, bool)
    while waiting.any():
        counts = np.bincount(label[waiting], minlength=n)
        apart = waiting & (label != counts.argmax())
        if not apart.any():
            break
        one = apart.argmax()
        waiting[one] = False
        own = token[first[one] : first[one + 1]]
        low, length = begins[own], begins[own + 1] - begins[own]
        rows = np.arange(length.sum()) + np.repeat(low - np.cumsum(length) + length, length)
        shared = np.bincount(owner[rows], minlength=n)
        linked = 100 * shared >= percent * (sizes + sizes[one] - shared)
        groups = np.unique(label[linked])
        label[np.isin(label, groups)] = groups[0]
    return label


def _links_by_lists(documents: DataFrame, candidates: DataFrame, percent: int, size: int) -> DataFrame:
    """Links within each family of candidates; a family too large for one task is compared block against block."""
    members = stored(candidates.join(_families(_shared_shingles(documents, candidates, percent, size)), "set"), "families")
    blocks_of = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = broadcast_if_small(members.select("set", "family").join(blocks_of, "family"))
    own = F.pmod(F.xxhash64("set"), "blocks")
    dealt = _read_again(documents, members, size, _all).join(placed, "set").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        keys = table["set"].to_numpy()
        lists = table["shingles"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        label = linked_groups(lists.flatten().to_numpy(), first, percent)
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})

    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Group documents (doc_id, text) whose texts are linked, directly or over others.

    Two texts are linked if their sets of distinct shingles of `size` words share at
    least `percent` per cent of their union. Returns one row per document:
    doc_id, n_shingles and component_id, the smallest doc_id of the group. A
    text without words is null or empty: it has no shingles, and its own id as
    component. Rows without an id take part and get the group's smallest id,
    null if none has one; rows that repeat an id are judged by their own text.

    Equal sets are compared once. Sets up to a size chosen by cost are linked
    over common subsets, larger ones over inverted lists of shingles. No step
    lists the pairs of a group.
    """
    sets = stored(_with_sets(documents, size, _few), "shingle-sets")
    filled = sets.where("set is not null")
    limit = _small_limit(filled, percent)
    large = filled.where(F.col("n_shingles") * 100 >= percent * (limit + 1))
    candidates = stored(_candidates(documents, large, percent, size), "candidates")
    links = _links_by_lists(documents, candidates, percent, size)
    links = links.unionByName(_links_by_subsets(filled, limit, percent))
    groups = connected_components(links).withColumnRenamed("node", "set")
    smallest = filled.groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = stored(smallest, "group-members")
    ids = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = smallest.join(ids, "component").select("set", "component_id")
    return filled.select("doc_id", "n_shingles", "set").join(by_set, "set").drop("set").unionByName(
        sets.where("set is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id of its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
