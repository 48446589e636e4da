"""Turn a raw document collection into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.decontamination import find_contamination, is_contaminated
from skylark.llm.language import UNKNOWN, document_evidence, identify_languages
from skylark.llm.packing import pack_documents
from skylark.llm.pii import find_personal_data, mask
from skylark.llm.similarity import near_duplicate_groups
from skylark.llm.storage import stored
from skylark.operators.sizing import broadcast_if_small
from skylark.sources.tables import read_table


#: Texts are near duplicates if their shingles of so many words share this per cent of their union.
SHINGLE, PERCENT = 5, 80
#: Column that holds a row's key while rows are dropped; no table names one like this.
KEY = "key of the row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Put a digest of the whole row in place of its id, since an id may stand for several texts; equal rows share it."""
    return docs.withColumn("doc_id", _row_key(docs))


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(*(c for c in ("doc_id", "text", "lang", "source") if c in docs.columns))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Leave out the rows whose key is in the first column of `keys`."""
    dropped = broadcast_if_small(stored(keys.toDF(KEY).distinct(), "dropped-rows"))
    return docs.withColumn(KEY, _row_key(docs)).join(dropped, KEY, "left_anti").select(*docs.columns)


def _packed(docs: DataFrame) -> DataFrame:
    """Put all columns but id and text into one, so that none can clash with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language of the collection, such as keys, numbers and empty texts."""
    found = identify_languages(document_evidence(_keyed(docs)))
    return _without(docs, found.where(F.col("language") == UNKNOWN).select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of rows that are equal."""
    groups = near_duplicate_groups(_keyed(docs), PERCENT, SHINGLE).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    ids = docs.select(_row_key(docs).alias("key"), F.struct(F.col("doc_id").isNull(), "doc_id").alias("id"))
    members = stored(groups.join(ids, "key").groupBy("group", "key").agg(F.min("id").alias("id"), F.count("*").alias("rows")), "near-duplicates")
    first = members.groupBy("group").agg(F.min(F.struct("id", "key"))["key"].alias("first"))
    kept = _without(docs, members.join(first, "group").where("key != first").select("key")).withColumn(KEY, _row_key(docs))
    repeated = broadcast_if_small(members.where("rows > 1").select(F.col("key").alias(KEY)))
    again = kept.join(repeated, KEY, "left_semi").dropDuplicates([KEY])
    return kept.join(repeated, KEY, "left_anti").unionByName(again).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_contamination(_packed(docs), read_table(spark, folder, "benchmark"))
    return _unpacked(found.where(~is_contaminated()), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _unpacked(mask(find_personal_data(_packed(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and place it in training sequences."""
    return pack_documents(docs)


#: Applied in this order; each stage reads what the one before it kept.
STAGES = [
    ("language identification", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents table, storing what each stage keeps in the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
