"""Per-post jobs: parsing, tokens, sentences, sentiment, emoji and word lists.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; all of them are narrow scans of the posts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions import geo as G
from skylark.functions import text as X
from skylark.functions import times as TM
from skylark.operators import reports, scoring, terms
from skylark.operators import panels
from skylark.operators.abbreviations import score_abbreviations
from skylark.operators.lexicons import EmojiLexicon
from skylark.operators.sizing import bounded_values
from skylark.plans import sql_fragments as Q
from skylark.plans.inputs import Inputs
from skylark.session import new_run_dir
from skylark.sources.versioned import VersionedTable

#: Most abbreviations that are built into one pattern.
MAX_ABBREVIATIONS = 5_000


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's created_at string read as a UTC timestamp (null when unreadable)."""
    return Inputs(spark, folder).posts.select("post_id", TM.parse_created_at(F.col("created_at")).alias("created_ts"))


def parse_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's location read as a checked point (null when unreadable)."""
    return Inputs(spark, folder).posts.select("post_id", G.parse_location(F.col("location")).alias("point"))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens of every post with text."""
    posts = Inputs(spark, folder).posts
    return posts.where(F.col("text").isNotNull()).select("post_id", X.tokenize(F.col("text")).alias("tokens"))


def english_terms(spark: SparkSession, folder: str) -> DataFrame:
    """English content terms of every scored post."""
    inp = Inputs(spark, folder)
    return terms.english_terms(scoring.scored(inp.posts), inp.stop_words)


def split_sentences(spark: SparkSession, folder: str, abbreviations: str | None = None) -> DataFrame:
    """Sentences of the URL-free text of every scored post.

    `abbreviations` names a table written by learn_abbreviations; full stops after its words end no sentence.
    """
    known = bounded_values(VersionedTable(abbreviations).read(spark), "word", MAX_ABBREVIATIONS) if abbreviations else ()
    return scoring.split_sentences(Inputs(spark, folder).posts, known)


def learn_abbreviations(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Score the posts' words as abbreviations, and store those found at `path` as a table for split_sentences."""
    inp = Inputs(spark, folder)
    scores = score_abbreviations(inp.posts_spread)
    VersionedTable(path or new_run_dir(spark, "abbreviations")).write(scores.where("is_abbreviation").select("word"))
    return scores


def sentence_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity of every sentence from the polarity lexicon."""
    inp = Inputs(spark, folder)
    return scoring.sentence_polarity(inp.posts_spread, inp.polarity)


def text_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentence polarity and label of every scored post."""
    inp = Inputs(spark, folder)
    return scoring.text_sentiment(inp.posts_spread, inp.polarity)


def extract_emojis(spark: SparkSession, folder: str) -> DataFrame:
    """Emoji code points of each post's original text."""
    return scoring.extract_emojis(Inputs(spark, folder).posts)


def explode_emojis(spark: SparkSession, folder: str) -> DataFrame:
    """One row per emoji occurrence."""
    return scoring.explode_emojis(Inputs(spark, folder).posts)


def emoji_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Emoji posts with their majority emoji label from the emoji lexicon."""
    inp = Inputs(spark, folder)
    return scoring.emoji_sentiment(inp.posts, inp.emoji_lexicon)


def emoji_sentiment_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Emoji posts labelled by item count only (compatibility labels: one item 'neg', several 'neu')."""
    return scoring.emoji_sentiment_compat(Inputs(spark, folder).posts)


def wordlist_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Word-list score and label of every post with text."""
    inp = Inputs(spark, folder)
    return scoring.wordlist_sentiment(inp.posts, inp.word_lists)


def emoji_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each single emoji over scored posts."""
    return reports.emoji_counts(Inputs(spark, folder).posts)


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time raw, scored and emoji post counts."""
    return panels.headline_totals(Inputs(spark, folder).posts)

def country_distinctive_terms(spark: SparkSession, folder: str, size: int = 10, min_posts: int = 3) -> DataFrame:
    """The terms that set each country's posts apart from everyone else's, over all time."""
    inp = Inputs(spark, folder)
    posts = scoring.scored(inp.posts).where(F.col("country").isNotNull())
    counts = VersionedTable(new_run_dir(spark, "country_terms"))
    counts.write(reports.country_term_counts(posts, inp.stop_words))
    country_posts = posts.groupBy("country").agg(F.count(F.lit(1)).alias("posts"))
    return reports.distinctive_terms(counts.read(spark), country_posts, size, min_posts)


def learn_emoji_lexicon(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Learn each emoji's mood from the text sentiment of the posts that use it.

    The result is stored at `path` (default: a new folder in the shared folder)
    as a new version. Its emoji and label columns are an emoji lexicon, as
    `load_emoji_lexicon` reads it.
    """
    inp = Inputs(spark, folder)
    no_labels = EmojiLexicon(frozenset(), frozenset())  # only the text's label is used
    moods = reports.emoji_moods(scoring.enrich(inp.posts_spread, inp.polarity, no_labels))
    learned = VersionedTable(path or new_run_dir(spark, "emoji_lexicon"))
    learned.write(moods.coalesce(1))
    return learned.read(spark)


# Reference SQL (DuckDB, tables registered as views by name).
TOKENIZE_TEXT_SQL = f"SELECT post_id, {Q.tokens('text')} AS tokens FROM posts WHERE text IS NOT NULL"
SPLIT_SENTENCES_SQL = Q.SENTENCES
SENTENCE_POLARITY_SQL = Q.SENTENCE_POLARITY
TEXT_SENTIMENT_SQL = Q.TEXT_SENTIMENT
EXTRACT_EMOJIS_SQL = f"SELECT post_id, {Q.emojis('text')} AS emojis FROM posts WHERE text IS NOT NULL"
EXPLODE_EMOJIS_SQL = f"""
SELECT post_id, CAST(generate_subscripts(em, 1) - 1 AS INTEGER) AS pos, unnest(em) AS emoji
FROM (SELECT post_id, {Q.emojis('text')} AS em FROM posts WHERE text IS NOT NULL)
"""
EMOJI_SENTIMENT_SQL = Q.EMOJI_POSTS
EMOJI_SENTIMENT_COMPAT_SQL = f"""
SELECT post_id, array_to_string(em, '') AS emoji, CASE WHEN len(em) = 1 THEN 'neg' ELSE 'neu' END AS emoji_sentiment
FROM (SELECT post_id, {Q.emojis('text')} AS em FROM ({Q.SCORED})) WHERE len(em) > 0
"""
WORDLIST_SENTIMENT_SQL = Q.WORDLIST_SCORES
EMOJI_COUNTS_SQL = f"""
SELECT emoji, count(*) AS n FROM (SELECT unnest({Q.emojis('text')}) AS emoji FROM ({Q.SCORED})) GROUP BY emoji
"""
HEADLINE_TOTALS_SQL = f"""
SELECT count(*) AS raw_posts,
  count(*) FILTER (WHERE text IS NOT NULL AND {Q.clean('text')} <> '') AS scored_posts,
  count(*) FILTER (WHERE text IS NOT NULL AND {Q.clean('text')} <> '' AND len({Q.emojis('text')}) > 0) AS emoji_posts
FROM posts
"""
PARSE_CREATED_AT_SQL = f"SELECT post_id, {Q.parse_ts('created_at')} AS created_ts FROM posts"
PARSE_LOCATION_SQL = f"SELECT post_id, {Q.parse_point('location')} AS point FROM posts"
ENGLISH_TERMS_SQL = f"""
WITH t AS (
  SELECT post_id, unnest(tk) AS tok, generate_subscripts(tk, 1) AS pos
  FROM (SELECT post_id, {Q.tokens('text')} AS tk FROM ({Q.SCORED}))
),
s AS (SELECT post_id, pos, CASE WHEN suffix(tok, chr(39) || 's') THEN left(tok, length(tok) - 2) ELSE tok END AS term FROM t),
k AS (
  SELECT post_id, list(term ORDER BY pos) AS terms FROM s
  WHERE term <> 'made' AND term NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
  GROUP BY post_id
)
SELECT p.post_id, coalesce(k.terms, []) AS terms FROM ({Q.SCORED}) p LEFT JOIN k ON k.post_id = p.post_id
"""
HOURLY_TOP_TERMS_SQL = f"""
WITH e AS ({ENGLISH_TERMS_SQL}),
h AS (
  SELECT date_trunc('hour', {Q.parse_ts('p.created_at')}) AS hour, unnest(e.terms) AS term
  FROM e JOIN posts p ON p.post_id = e.post_id WHERE {Q.parse_ts('p.created_at')} IS NOT NULL
),
c AS (SELECT hour, term, count(*) AS n FROM h GROUP BY ALL)
SELECT hour, CAST(rk AS INTEGER) AS rank, term, n
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, term) AS rk FROM c) WHERE rk <= 10
"""
COUNTRY_DISTINCTIVE_TERMS_SQL = f"""
WITH p AS (SELECT post_id, country, {Q.clean('text')} AS text FROM ({Q.SCORED}) WHERE country IS NOT NULL),
tok AS (SELECT post_id, country, unnest({Q.tokens('text')}) AS tok FROM p),
t AS (SELECT DISTINCT post_id, country, CASE WHEN suffix(tok, chr(39) || 's') THEN left(tok, length(tok) - 2) ELSE tok END AS term FROM tok),
c AS (
  SELECT country, term, count(*) AS posts FROM t
  WHERE term <> 'made' AND term NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL
),
n AS (SELECT country, count(*) AS n FROM p GROUP BY country),
s AS (
  SELECT c.country, term, posts, posts / n.n AS p, sum(posts) OVER (PARTITION BY term) / (SELECT count(*) FROM p) AS q
  FROM c JOIN n ON n.country = c.country
),
r AS (SELECT country, term, posts, round((p - q) * p / q, 9) AS score FROM s WHERE posts >= 3)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY score DESC, term) AS INTEGER) AS rank, term, posts, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""
LEARN_EMOJI_LEXICON_SQL = f"""
WITH e AS (
  SELECT s.text_sentiment AS l, unnest(list_distinct({Q.emojis('p.text')})) AS emoji
  FROM ({Q.SCORED}) p JOIN ({Q.TEXT_SENTIMENT}) s ON s.post_id = p.post_id
),
c AS (
  SELECT emoji, count(*) AS posts, count(*) FILTER (WHERE l = 'pos') AS pos, count(*) FILTER (WHERE l = 'neg') AS neg,
    count(*) FILTER (WHERE l = 'neu') AS neu
  FROM e GROUP BY emoji
)
SELECT *, (pos - neg) / posts AS score, CASE sign(pos - neg) WHEN 1 THEN 'pos' WHEN -1 THEN 'neg' ELSE 'neu' END AS label FROM c
"""
LEARN_ABBREVIATIONS_SQL = f"""
WITH r AS (SELECT unnest(regexp_extract_all(lower({Q.clean('text')}), '[\\p{{L}}\\p{{N}}]+(?:\\.[\\p{{L}}\\p{{N}}]+)*\\.*')) AS run FROM ({Q.SCORED})),
c AS (
  SELECT rtrim(run, '.') AS word, count(*) FILTER (WHERE length(run) = length(rtrim(run, '.')) + 1) AS stopped,
    count(*) FILTER (WHERE length(run) <> length(rtrim(run, '.')) + 1) AS other FROM r GROUP BY 1
),
s AS (
  SELECT *, length(replace(word, '.', '')) AS m, length(word) - length(replace(word, '.', '')) AS k,
    (SELECT sum(stopped) / sum(stopped + other) FROM c) AS p FROM c
)
SELECT word, stopped, other, score, score >= 0.3 AS is_abbreviation FROM (
  SELECT word, stopped, other, round(2 * (stopped * ln(0.99 / p) + CASE WHEN other > 0 THEN other * ln(0.01 / (1 - p)) ELSE 0 END)
    * exp(-m) * (k + 1) / pow(CAST(m AS DOUBLE), other), 9) AS score
  FROM s WHERE stopped > 0 AND regexp_matches(word, '\\p{{L}}')
)
"""
