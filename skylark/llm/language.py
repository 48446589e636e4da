"""Language identification that weighs a text against what its markup, address and host suggest."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.storage import stored
from skylark.llm.words import blocks, map_texts, text_bytes
from skylark.operators.sizing import broadcast_if_small
from skylark.sources.tables import read_table

#: Answer for text that fits no language better than random bytes do, or has none.
UNKNOWN = "und"
#: Rows per declared language, on average, that the text model is trained on.
TRAINING_ROWS = 2_000
#: Rows declared as a language that are enough to train on.
LEAST_ROWS = 20
#: Neighbouring trigrams overlap, so each counts for a third.
TRIGRAM_WEIGHT = 1 / 3
#: Rows' worth of weight that a host's prior takes from its domain, and a domain's from all hosts.
SMOOTHING = 20.0
BUCKETS = 1 << 16
#: Share of any text that may be numbers, names and keys rather than language.
NOISE = 0.1
TAG = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every three bytes in a row of each text, and where each text's begin."""
    data, offsets = text_bytes(texts)
    code = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.uint32)
    if len(code) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16)
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    keep = np.ones(len(code) + 2, bool)
    ends = offsets[1:]
    keep[ends[ends > 0] - 1] = False
    keep[np.maximum(ends - 2, 0)] = False
    keep[-2:] = False
    return code[keep[:-2]].astype(np.int64), np.concatenate([[0], np.cumsum(keep)])[offsets]


def train_text_model(rows: DataFrame, languages: dict[str, int]) -> np.ndarray:
    """Log-probability of each trigram bucket per language, from about TRAINING_ROWS rows declared as each."""
    share = F.create_map(*(F.lit(x) for name, n in languages.items() for x in (name, TRAINING_ROWS / n)))
    sample = rows.select("declared", "text").where(F.col("declared").isin(*languages) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("declared")]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in blocks(batches):
            codes, first = _trigrams(batch["text"])
            for k, name in enumerate(batch["declared"].to_pylist()):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                np.add.at(totals[name], codes[first[k] : first[k + 1]], 1)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch({"declared": [name] * len(seen), "bucket": seen, "n": counts[seen]})

    counted = map_texts(sample, count, "declared string, bucket long, n long").groupBy("declared", "bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros((len(languages), BUCKETS))
    place = {name: k for k, name in enumerate(languages)}
    for name, bucket, n in counted.toArrow().to_pandas().itertuples(index=False):  # at most one row per language and bucket
        counts[place[name], bucket] += n
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - NOISE) * shares + NOISE / BUCKETS).astype(np.float32)


def _log_shares(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Per key, the counts of each language number as an array."""
    return counts.groupBy(key).agg(F.array(*(F.sum(F.when(F.col("guess") == k, F.col("rows")).otherwise(0)).cast("double") for k in range(n))).alias("counts"))


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _smoothed(counts: Column, prior: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x) + SMOOTHING
    return F.zip_with(counts, prior, lambda c, p: (c + SMOOTHING * p) / total)


def identify_languages(rows: DataFrame) -> DataFrame:
    """Add language and confidence (0 to 1) to rows with text, declared and host; the text is left out.

    `declared` is the language that the markup or a catalogue names, `host` the
    site; each may be null. The languages to choose from are the values of
    `declared` that at least LEAST_ROWS rows have. For each, the probability of the text's letters is combined
    with how often texts of that language carry this declaration and this
    address suffix, and with the language's share at the host. A host with few
    rows leans on its domain, and that on all hosts. Shares and frequencies are
    counted over all rows, by what their text alone says.

    A text that is less likely in every language than as random bytes has
    confidence 0. It keeps its declared language if that has too few rows to
    judge it by, and is UNKNOWN otherwise, as is an empty text.
    Columns named language or confidence are replaced. Repeated rows are kept.
    """
    declared = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^[A-Za-z]{2,3}", 0))
    rows = rows.drop("language", "confidence").withColumns({"declared": declared, "text": F.coalesce("text", F.lit(""))})
    counts = rows.where("declared != ''").groupBy("declared").count().where(F.col("count") >= LEAST_ROWS).orderBy(F.desc("count"), "declared").collect()
    languages = {r.declared: r["count"] for r in counts}
    others = [c for c in rows.columns if c not in ("text", "declared")]
    if not languages:
        named = F.when((F.col("declared") != "") & (F.col("text") != ""), F.col("declared")).otherwise(UNKNOWN)
        return rows.select(*others, named.alias("language"), F.lit(0.0).alias("confidence"))
    n = len(languages)
    model = rows.sparkSession.sparkContext.broadcast(train_text_model(rows, languages))

    carried = [*others, "declared"]
    schema = StructType([rows.schema[c] for c in carried] + StructType.fromDDL("guess int, filled boolean, likelihoods array<double>").fields)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, tables = to_arrow_schema(schema), model.value
        for batch in blocks(batches):
            codes, first = _trigrams(batch["text"])
            sizes = np.diff(text_bytes(batch["text"])[1])
            sums = np.stack([np.concatenate([[0.0], np.cumsum(table[codes], dtype=np.float64)])[first] for table in tables], axis=1)
            scores = np.diff(sums, axis=0)
            random = -np.log(BUCKETS) * np.diff(first)
            guess = np.where((scores.max(axis=1) > random) | (np.diff(first) == 0) & (sizes > 0), scores.argmax(axis=1), -1)
            likelihoods = pa.FixedSizeListArray.from_arrays(pa.array((scores * TRIGRAM_WEIGHT).ravel()), n)
            columns = [batch[c] for c in carried] + [pa.array(guess), pa.array(sizes > 0), likelihoods]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    labels = F.split(F.coalesce("host", F.lit("")), r"\.")
    weighed = map_texts(rows, weigh, schema).withColumns({
        "site": F.coalesce("host", F.lit("")),
        "domain": F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), F.lit(2)), "."),
        "suffix": F.get(labels, F.size(labels) - 1),
    })
    weighed = stored(weighed, "language-evidence")
    seen = stored(weighed.where("guess >= 0").groupBy("site", "domain", "suffix", "declared", "guess").agg(F.count("*").alias("rows")), "language-counts")

    by_guess = np.ones(n)
    by_declared = np.ones((n + 1, n))
    place = {name: k for k, name in enumerate(languages)}
    known = F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise("")
    for name, guess, count in seen.groupBy(known.alias("declared"), "guess").agg(F.sum("rows")).collect():
        by_declared[place.get(name, n), guess] += count
        by_guess[guess] += count
    array = lambda values: F.array(*(F.lit(float(v)) for v in values))
    everywhere = by_guess / by_guess.sum()
    declarations = {name: np.log(by_declared[k] / by_guess).tolist() for name, k in [*place.items(), ("", n)]}
    declarations = F.from_json(F.lit(json.dumps(declarations)), "map<string, array<double>>")  # one literal for all pairs of languages
    suffixes = _log_shares(seen, "suffix", n).select("suffix", F.transform(_smoothed(F.col("counts"), array(everywhere)), lambda p: F.log(p)).alias("by_suffix"))
    domains = _log_shares(seen, "domain", n).select("domain", _smoothed(F.col("counts"), array(everywhere)).alias("by_domain"))
    sites = _log_shares(seen, "site", n).join(seen.select("site", "domain").distinct(), "site").join(domains, "domain")
    sites = sites.select("site", F.transform(_smoothed(F.col("counts"), F.col("by_domain")), lambda p: F.log(p)).alias("by_site"))

    # The suffix enters as P(suffix | language), up to a factor that all languages share.
    by_suffix = F.zip_with(F.coalesce("by_suffix", array(np.log(everywhere))), array(np.log(everywhere)), lambda a, b: a - b)
    fused = weighed.join(broadcast_if_small(sites), "site", "left").join(broadcast_if_small(suffixes), "suffix", "left")
    evidence = _plus(_plus("likelihoods", F.coalesce("by_site", array(np.log(everywhere)))), _plus(declarations[known], by_suffix))
    fused = fused.withColumn("evidence", evidence).withColumn("most", F.array_max("evidence"))
    names = F.array(*map(F.lit, languages))
    confidence = 1 / F.aggregate("evidence", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))
    found = F.col("guess") >= 0
    unjudged = F.col("filled") & (F.col("declared") != "") & (known == "")
    return fused.select(
        *others,
        F.when(found, F.get(names, (F.array_position("evidence", F.col("most")) - 1).cast("int"))).when(unjudged, F.col("declared")).otherwise(UNKNOWN).alias("language"),
        F.when(found, confidence).otherwise(0.0).alias("confidence"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language and host of raw pages (page_id, url, html)."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", TAG, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1)).alias("host"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Text, declared language and source of documents (doc_id, text, lang, source)."""
    return documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page and every document; of page_id and doc_id, the other is null."""
    pages = page_evidence(read_table(spark, folder, "pages"))
    documents = document_evidence(read_table(spark, folder, "documents"))
    return identify_languages(documents.unionByName(pages, allowMissingColumns=True)).select("doc_id", "page_id", "language", "confidence")
