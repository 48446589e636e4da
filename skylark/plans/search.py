"""Search jobs: hit counts, BM25 ranking, emoji hits, annotations, phrase panels.

A query string is tokenized by the same native tokenizer as post text; its
tokens become literals of the plan, so each search is one scan with a native
array predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import query_string
from skylark.functions import text as X
from skylark.functions import times as TM
from skylark.operators import panels, phrase_index, scoring, search
from skylark.operators.panels import DEFAULT_NOW, in_range
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir
from skylark.sources.versioned import VersionedTable

DEFAULT_QUERY = "hello"
DEFAULT_PHRASE = "hello world"
DEFAULT_CAP = 10_000
DEFAULT_QUERY_STRINGS = ("hello", '"hello world"', "good AND day", "love NOT hate", "(rain OR 雨) AND to*")


def search_hit_count(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, cap: int = DEFAULT_CAP) -> DataFrame:
    """Capped all-time text and emoji hit counts for one query."""
    inp = Inputs(spark, folder)
    return search.hit_counts(inp.timed(), search.query_tokens(spark, query), cap)


def search_request_hits(spark: SparkSession, folder: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Capped hit counts for every logged search request."""
    inp = Inputs(spark, folder)
    posts = scoring.with_emojis(inp.posts_spread).select("post_id", (F.size("emojis") > 0).alias("has_emoji"), X.tokenize(F.col("text")).alias("tokens"))
    return search.request_post_counts(posts, inp.table("search_requests"), cap)


def search_posts(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, limit: int = DEFAULT_CAP) -> DataFrame:
    """Best-ranked scored posts by BM25, first `limit`, all time."""
    inp = Inputs(spark, folder)
    tokens = search.query_tokens(spark, query)
    matches = f"{new_run_dir(spark, 'search')}/matches"
    return search.search_posts(scoring.scored(inp.posts_spread), tokens, matches, limit)


def search_emoji_posts(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, limit: int = DEFAULT_CAP) -> DataFrame:
    """Emoji records of posts matching the query, first `limit` by post id."""
    inp = Inputs(spark, folder)
    tokens = search.query_tokens(spark, query)
    return (
        inp.enriched()
        .where(F.col("emoji").isNotNull() & X.any_token(X.tokenize(F.col("text")), tokens))
        .select("post_id", "created_at", "emoji", "country", "emoji_sentiment")
        .orderBy("post_id")
        .limit(limit)
    )


def search_annotations(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, now=DEFAULT_NOW) -> DataFrame:
    """Timeline markers for posts of the last two hours matching the query in any text field."""
    inp = Inputs(spark, folder)
    tokens = search.query_tokens(spark, query)
    fields = F.concat(
        X.tokenize(F.col("text")),
        F.coalesce(X.tokenize(F.col("country")), F.array().cast("array<string>")),
        F.coalesce(X.tokenize(F.col("text_sentiment")), F.array().cast("array<string>")),
    )
    return (
        inp.enriched_recent(now)
        .where(in_range(F.col("created_at"), now) & X.any_token(fields, tokens))
        .select("post_id", TM.truncate_utc(F.col("created_at"), 60).alias("minute"), "text")
    )


def search_query_string(spark: SparkSession, folder: str, queries=DEFAULT_QUERY_STRINGS, now=DEFAULT_NOW) -> DataFrame:
    """Timeline markers of the last two hours' posts for each search string, with quotes, AND, OR, NOT, brackets and wildcards.

    A plain word gives the markers of search_annotations. All strings are
    answered by one scan that reads each post's tokens once. Recent posts
    landed together, in few parts of the table, so they are dealt out first.
    """
    fields = [X.tokenize(F.col(c)) for c in ("text", "country", "text_sentiment")]
    recent = Inputs(spark, folder).enriched_recent(now).where(in_range(F.col("created_at"), now)).repartition("post_id")
    return recent.select(
        F.explode(query_string.matching(queries, fields)).alias("query"), "post_id", TM.truncate_utc(F.col("created_at"), 60).alias("minute"), "text"
    )


def search_term_timeline(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, now=DEFAULT_NOW) -> DataFrame:
    """Per-minute counts of scored posts matching the query over the last two hours, zeros filled.

    The search page's timeline as numbers: the same any-token match as the
    hit count, bucketed like the home timeline (one series named by the query).
    """
    inp = Inputs(spark, folder)
    tokens = search.query_tokens(spark, query)
    hits = inp.timed_recent(now).where(X.any_token(X.tokenize(F.col("text")), tokens)).withColumn("country", F.lit(query))
    return panels.post_timeline(spark, hits, [query], now).withColumnRenamed("country", "query")


def _phrase_posts(spark: SparkSession, inp: Inputs, phrase: str, now, labelled: bool = True) -> DataFrame:
    toks = search.phrase_tokens(spark, phrase)
    posts = inp.enriched_recent(now) if labelled else inp.timed_recent(now)
    return posts.where(in_range(F.col("created_at"), now) & search.phrase_match(F.col("text"), toks))


def phrase_heatmap(spark: SparkSession, folder: str, phrase: str = DEFAULT_PHRASE, now=DEFAULT_NOW,
                   precision: int = 2) -> DataFrame:
    """Heat map of the last two hours' posts containing the phrase."""
    inp = Inputs(spark, folder)
    return panels.geo_heatmap(_phrase_posts(spark, inp, phrase, now, labelled=False), now, precision)


def phrase_sentiment_share(spark: SparkSession, folder: str, phrase: str = DEFAULT_PHRASE, now=DEFAULT_NOW,
                           size: int = 5) -> DataFrame:
    """Text label split of the last two hours' posts containing the phrase."""
    inp = Inputs(spark, folder)
    return panels.top_share(_phrase_posts(spark, inp, phrase, now), "text_sentiment", size)


def search_request_panels(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Every logged request with the numbers of its phrase panels for the two hours before it was asked.

    `index` names the folder of an existing index of word places; without it
    one is built from the posts.
    """
    inp = Inputs(spark, folder)
    if index is None:
        places = phrase_index.write_word_places(inp.enriched(), new_run_dir(spark, "word_places"))
    else:
        places = VersionedTable(index).read(spark)
    return phrase_index.request_panels(places, inp.table("search_requests"))


def build_term_postings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Postings (term, post_id, tf, doc_len) of scored posts, stored clustered by term.

    The table is written under `path` (default: a new folder in the shared
    checkpoint folder) and read back.
    """
    inp = Inputs(spark, folder)
    out = path or new_run_dir(spark, "term_postings")
    return spark.read.parquet(search.write_postings(search.term_postings(scoring.scored(inp.posts)), out))


def search_page(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, now=DEFAULT_NOW,
                limit: int = DEFAULT_CAP, cap: int = DEFAULT_CAP) -> DataFrame:
    """One search page as a long table: counts, ranked hits, emoji hits, annotations, phrase panels.

    Columns: part, post_id, key, minute, n, value, lat, lon. The key of the
    text hit count is `text`, or `text_capped` when more posts match than are
    counted; an annotation's key is its text; a heat-map cell has its mean
    point. The search box text serves as both the any-token query and the phrase.
    """
    def part(df, name, post_id=None, key=None, minute=None, n=None, value=None, lat=None, lon=None):
        return df.select(
            F.lit(name).alias("part"),
            (F.col(post_id) if post_id else F.lit(None)).cast("long").alias("post_id"),
            (F.col(key) if key else F.lit(None)).cast("string").alias("key"),
            (F.col(minute) if minute else F.lit(None)).cast("timestamp").alias("minute"),
            (F.col(n) if n else F.lit(None)).cast("long").alias("n"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
            (F.col(lat) if lat else F.lit(None)).cast("double").alias("lat"),
            (F.col(lon) if lon else F.lit(None)).cast("double").alias("lon"),
        )

    counts = search_hit_count(spark, folder, query, cap)
    return (
        part(counts.select(F.when(F.col("text_capped"), "text_capped").otherwise("text").alias("k"), F.col("text_count").alias("n")), "hit_count", key="k", n="n")
        .unionByName(part(counts.select(F.lit("emoji").alias("k"), F.col("emoji_count").alias("n")), "hit_count", key="k", n="n"))
        .unionByName(part(search_posts(spark, folder, query, limit), "post_hits", post_id="post_id", n="rank", value="score"))
        .unionByName(part(search_emoji_posts(spark, folder, query, limit), "emoji_hits", post_id="post_id", key="emoji"))
        .unionByName(part(search_annotations(spark, folder, query, now), "annotations", post_id="post_id", key="text", minute="minute"))
        .unionByName(part(phrase_heatmap(spark, folder, query, now), "phrase_heatmap", key="geohash", n="n", lat="lat", lon="lon"))
        .unionByName(part(phrase_sentiment_share(spark, folder, query, now), "phrase_sentiment", key="label", n="n", value="share"))
    )


# Reference SQL (DuckDB, tables registered as views by name), for query 'hello',
# phrase 'hello world' and now = 2026-05-06T00:00:00Z.
_MARKED = f"SELECT p.*, {Q.tokens('p.text')} AS tk FROM ({Q.ENRICHED}) p"
SEARCH_HIT_COUNT_SQL = f"""
WITH m AS (SELECT emoji IS NOT NULL AS is_emoji FROM ({_MARKED}) WHERE list_contains(tk, 'hello'))
SELECT least(count(*), 10000) AS text_count, count(*) >= 10000 AS text_capped,
  least(count(*) FILTER (WHERE is_emoji), 10000) AS emoji_count FROM m
"""
SEARCH_POSTS_SQL = f"""
WITH corpus AS (SELECT post_id, {Q.tokens('text')} AS tk FROM ({Q.SCORED}) WHERE len({Q.tokens('text')}) > 0),
st AS (SELECT count(*) AS n, avg(len(tk)) AS avgdl, count(*) FILTER (WHERE list_contains(tk, 'hello')) AS df FROM corpus),
s AS (
  SELECT c.post_id, round(ln(1 + (st.n - st.df + 0.5) / (st.df + 0.5)) * len(list_filter(c.tk, lambda x: x = 'hello')) * 2.2
    / (len(list_filter(c.tk, lambda x: x = 'hello')) + 1.2 * (0.25 + 0.75 * len(c.tk) / st.avgdl)), 6) AS score
  FROM corpus c, st WHERE list_contains(c.tk, 'hello')
)
SELECT post_id, score, CAST(row_number() OVER (ORDER BY score DESC, post_id) AS INTEGER) AS rank
FROM s ORDER BY score DESC, post_id LIMIT 10000
"""
SEARCH_EMOJI_POSTS_SQL = f"""
SELECT post_id, created_at, emoji, country, emoji_sentiment FROM ({_MARKED})
WHERE emoji IS NOT NULL AND list_contains(tk, 'hello') ORDER BY post_id LIMIT 10000
"""
SEARCH_ANNOTATIONS_SQL = f"""
SELECT post_id, date_trunc('minute', created_at) AS minute, text FROM ({_MARKED})
WHERE {Q.recent()} AND list_has_any(tk || {Q.tokens("coalesce(country, '')")} || {Q.tokens('text_sentiment')}, ['hello'])
"""
SEARCH_QUERY_STRING_SQL = f"""
WITH m AS (
  SELECT post_id, date_trunc('minute', created_at) AS minute, text, tk,
    tk || {Q.tokens("coalesce(country, '')")} || {Q.tokens('text_sentiment')} AS every,
    [tk, {Q.tokens("coalesce(country, '')")}] AS fields
  FROM ({_MARKED}) WHERE {Q.recent()}
)
SELECT 'hello' AS query, post_id, minute, text FROM m WHERE list_contains(every, 'hello')
UNION ALL SELECT '"hello world"', post_id, minute, text FROM m WHERE len(list_filter(fields, lambda f:
  contains(chr(1) || array_to_string(f, chr(1)) || chr(1), chr(1) || 'hello' || chr(1) || 'world' || chr(1)))) > 0
UNION ALL SELECT 'good AND day', post_id, minute, text FROM m WHERE list_has_all(every, ['good', 'day'])
UNION ALL SELECT 'love NOT hate', post_id, minute, text FROM m WHERE list_contains(every, 'love') AND NOT list_contains(every, 'hate')
UNION ALL SELECT '(rain OR 雨) AND to*', post_id, minute, text FROM m
  WHERE list_has_any(every, ['rain', '雨']) AND len(list_filter(every, lambda t: starts_with(t, 'to'))) > 0
"""
PHRASE_SENTIMENT_SHARE_SQL = f"""
WITH r AS (
  SELECT text_sentiment AS label, count(*) AS n FROM ({_MARKED})
  WHERE {Q.recent()} AND contains(chr(1) || array_to_string(tk, chr(1)) || chr(1), chr(1) || 'hello' || chr(1) || 'world' || chr(1))
  GROUP BY 1 ORDER BY n DESC, label LIMIT 5
)
SELECT label, n, n / sum(n) OVER () AS share FROM r
"""
SEARCH_REQUEST_HITS_SQL = f"""
WITH q AS (SELECT DISTINCT query_text, list_distinct({Q.tokens('query_text')}) AS qt FROM search_requests),
p AS (SELECT tk, emoji IS NOT NULL AS is_emoji FROM ({_MARKED})),
h AS (
  SELECT q.query_text, count(*) FILTER (WHERE list_has_any(p.tk, q.qt)) AS th,
    count(*) FILTER (WHERE list_has_any(p.tk, q.qt) AND p.is_emoji) AS eh
  FROM q, p GROUP BY q.query_text
)
SELECT r.query_id, least(coalesce(h.th, 0), 10000) AS text_count, coalesce(h.th, 0) >= 10000 AS text_capped,
  least(coalesce(h.eh, 0), 10000) AS emoji_count
FROM search_requests r LEFT JOIN h ON h.query_text = r.query_text
"""
SEARCH_REQUEST_PANELS_SQL = f"""
WITH q AS (SELECT query_text, {Q.tokens('query_text')} AS qt FROM (SELECT DISTINCT query_text FROM search_requests)),
p AS (SELECT created_at, text_sentiment, {Q.parse_point('location')} AS p, chr(1) || array_to_string(tk, chr(1)) || chr(1) AS tk FROM ({_MARKED})),
h AS (
  SELECT q.query_text, p.created_at, p.text_sentiment, CASE WHEN p.p IS NOT NULL THEN {Q.geohash('p.p.lat', 'p.p.lon')} END AS cell
  FROM q JOIN p ON len(q.qt) > 0 AND contains(p.tk, chr(1) || array_to_string(q.qt, chr(1)) || chr(1))
)
SELECT r.query_id, count(h.created_at) AS posts, count(*) FILTER (WHERE text_sentiment = 'pos') AS pos,
  count(*) FILTER (WHERE text_sentiment = 'neg') AS neg, count(*) FILTER (WHERE text_sentiment = 'neu') AS neu, count(DISTINCT cell) AS cells
FROM search_requests r LEFT JOIN h
  ON h.query_text = r.query_text AND h.created_at BETWEEN r.asked_at - INTERVAL 2 HOUR AND r.asked_at
GROUP BY r.query_id
"""
BUILD_TERM_POSTINGS_SQL = f"""
WITH d AS (SELECT post_id, {Q.tokens('text')} AS tk FROM ({Q.SCORED})),
t AS (SELECT post_id, len(tk) AS doc_len, unnest(tk) AS term FROM d)
SELECT term, post_id, CAST(count(*) AS INTEGER) AS tf, CAST(doc_len AS INTEGER) AS doc_len FROM t GROUP BY term, post_id, doc_len
"""
SEARCH_TERM_TIMELINE_SQL = f"""
WITH h AS (SELECT created_at FROM ({_MARKED}) WHERE {Q.recent()} AND list_contains(tk, 'hello')),
c AS (SELECT date_trunc('minute', created_at) AS minute, count(*) AS n FROM h GROUP BY 1),
g AS (SELECT unnest(generate_series(TIMESTAMP '2026-05-05 22:00:00', TIMESTAMP '2026-05-06 00:00:00', INTERVAL 1 MINUTE)) AS minute)
SELECT 'hello' AS query, g.minute, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON c.minute = g.minute
"""
