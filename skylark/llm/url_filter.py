"""URL filters: judge addresses by allow and block rules for hosts and paths, matched over hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators.sizing import broadcast_if_small
from skylark.sources.tables import read_table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Words of host names that block an address which no rule fits.
BLOCKED_HOST_WORDS = ["adult", "bet", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "viagra", "xxx"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hex digits of a digest that rules and addresses are joined on.
PREFIX_DIGITS = 8


def _hashed(rules: DataFrame) -> DataFrame:
    """One row per digest prefix with all rules under it."""
    digest = F.sha2("expression", 256)
    rules = rules.select(F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"), digest.alias("digest"), "rule", "host_length", "verdict").distinct()
    return rules.groupBy("prefix").agg(F.collect_list(F.struct("digest", "rule", "host_length", "verdict")).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_words: list[str] = BLOCKED_HOST_WORDS) -> DataFrame:
    """Judge every row of `pages` (page_id, url) by `rules` (host, path, verdict).

    Returns page_id, url, host, path, rule, verdict. The host runs from the
    first :// to the next / ? # or the end, lower-cased; the path from there to
    ? or #. Both are empty for a null address or one without ://. A rule fits
    its host and all subdomains if the path starts with the rule's. The longest
    rule wins; of equally long ones that with the longer host, then block. Where
    none fits, rule is null and the verdict is block if a word of the host is in
    `blocked_words`, else allow. Repeated rows are kept; rules with a null host,
    path or verdict are ignored.

    Each address is expanded into the host suffixes and path prefixes that any
    rule could have. These meet the rules on a short prefix of their digests;
    the full digest then confirms a match.
    """
    spark = pages.sparkSession
    rules = rules.dropna(subset=["host", "path", "verdict"])
    depth = F.size(F.split("host", r"\."))
    shapes = rules.select(depth.alias("labels"), F.length("path").alias("path_length")).distinct().collect()
    rule = F.concat("host", "path")
    address_rules = rules.select(rule.alias("expression"), rule.alias("rule"), F.length("host").alias("host_length"), "verdict")
    words = spark.createDataFrame([(w,) for w in blocked_words], "word string")
    word_rules = words.select(F.concat(F.lit("word "), "word").alias("expression"), F.lit(None).cast("string").alias("rule"), F.lit(0).alias("host_length"), F.lit("block").alias("verdict"))

    host = F.translate(F.regexp_extract("url", ADDRESS, 1), UPPER, LOWER)
    pages = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(F.regexp_extract("url", ADDRESS, 2), F.lit("")).alias("path"))
    labels = F.split("host", r"\.")
    fitting = [
        F.when(
            (F.size(labels) >= s.labels) & (F.length("path") >= s.path_length),
            F.concat(F.array_join(F.slice(labels, -s.labels, s.labels), "."), F.substring("path", 1, s.path_length)),
        )
        for s in shapes
    ]
    host_words = F.transform(F.split("host", "[.-]"), lambda w: F.concat(F.lit("word "), w))
    expressions = F.array_distinct(F.concat(F.array_compact(F.array(*fitting)) if fitting else F.array().cast("array<string>"), host_words))
    expanded = pages.select("*", F.posexplode(expressions).alias("at", "expression")).withColumn("digest", F.sha2("expression", 256))
    expanded = expanded.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    met = expanded.join(broadcast_if_small(_hashed(address_rules.unionByName(word_rules))), "prefix", "left")
    confirmed = F.filter("rules", lambda r: r.digest == F.col("digest"))
    best = F.array_max(F.transform(confirmed, lambda r: F.struct(F.coalesce(F.length(r.rule), F.lit(0)).alias("length"), r.host_length.alias("host_length"), r.verdict.alias("verdict"), r.rule.alias("rule"))))
    judged = met.groupBy("page_id", "url", "host", "path").agg(F.max(best).alias("best"), F.sum((F.col("at") == 0).cast("int")).alias("rows"))
    return judged.select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row"),
    ).drop("row")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address under the collection's own rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
