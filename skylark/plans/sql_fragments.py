"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL restates each job relationally (unnest, joins, windows) over
the same tables registered as views, so it checks the Spark plans by an
independent route. Regular expressions are RE2: Han and Hiragana characters
are split off with spaces before word runs are extracted.
"""

# White space for URL ends and trimming (same set as skylark.functions.text).
WS = r"[\t-\r\x{1C}-\x{20}\x{85}\p{Z}]"
URL = r"http[^\t-\r\x{1C}-\x{20}\x{85}\p{Z}]+"
SENTENCE = "[^.!?。！？]+[.!?。！？]*"
WORD = r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)*"


def tokens(expr: str) -> str:
    """Token list of a text expression."""
    return (
        f"regexp_extract_all(regexp_replace(lower({expr}), '([\\p{{Han}}\\p{{Hiragana}}])', ' \\1 ', 'g'), "
        f"'{WORD.replace(chr(39), chr(39) * 2)}')"
    )


def clean(expr: str) -> str:
    """Text with URLs removed."""
    return f"regexp_replace({expr}, '{URL}', '', 'g')"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def parse_ts(expr: str) -> str:
    """Strict ISO-8601 parse to a UTC timestamp (null when malformed or invalid)."""
    pat = (
        r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
        r"(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
    )

    def g(i: int) -> str:
        return f"regexp_extract({expr}, '{pat}', {i})"

    secs = f"(CASE WHEN {g(6)} = '' THEN 0 ELSE TRY_CAST({g(6)} AS INTEGER) END)"
    frac = f"TRY_CAST(rpad(substr({g(7)}, 1, 6), 6, '0') AS INTEGER)"
    hh = f"(CASE WHEN {g(4)} = '' THEN 0 ELSE TRY_CAST({g(4)} AS INTEGER) END)"
    mi = f"(CASE WHEN {g(5)} = '' THEN 0 ELSE TRY_CAST({g(5)} AS INTEGER) END)"
    zone = g(8)
    off = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(TRY_CAST(substr({zone}, 2, 2) AS INTEGER) * 3600 + TRY_CAST(substr({zone}, 5, 2) AS INTEGER) * 60) END)"
    )
    valid_off = (
        f"({zone} IN ('', 'Z') OR (TRY_CAST(substr({zone}, 2, 2) AS INTEGER) < 24 AND TRY_CAST(substr({zone}, 5, 2) AS INTEGER) < 60))"
    )
    date = f"try_cast({g(1)} || '-' || {g(2)} || '-' || {g(3)} AS DATE)"
    ok = (
        f"(regexp_full_match({expr}, '{pat}') AND {date} IS NOT NULL AND {hh} < 24 AND {mi} < 60 "
        f"AND {secs} < 60 AND {valid_off} AND TRY_CAST({g(2)} AS INTEGER) BETWEEN 1 AND 12)"
    )
    micros = (
        f"(epoch_us(CAST({date} AS TIMESTAMP)) + (CAST({hh} AS BIGINT) * 3600 + {mi} * 60 + {secs} - {off}) * 1000000 "
        f"+ CASE WHEN {g(7)} = '' THEN 0 ELSE {frac} END)"
    )
    return f"(CASE WHEN {expr} IS NOT NULL AND {ok} THEN make_timestamp({micros}) END)"


def parse_point(expr: str) -> str:
    """'lat,lon' to a struct {lat, lon}; null when unreadable or out of range."""
    num = r"^[+-]?[0-9]+(\.[0-9]+)?$"
    parts = f"string_split({expr}, ',')"
    lat_s = f"trim({parts}[1], ' ')"
    lon_s = f"trim({parts}[2], ' ')"
    lat, lon = f"TRY_CAST({lat_s} AS DOUBLE)", f"TRY_CAST({lon_s} AS DOUBLE)"
    ok = (
        f"({expr} IS NOT NULL AND len({parts}) = 2 AND regexp_full_match({lat_s}, '{num}') "
        f"AND regexp_full_match({lon_s}, '{num}') AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
    )
    return f"(CASE WHEN {ok} THEN {{'lat': {lat}, 'lon': {lon}}} END)"


# Scored posts: non-null text that is not empty once URLs are removed.
SCORED = f"SELECT * FROM posts WHERE text IS NOT NULL AND {clean('text')} <> ''"

# Sentences of scored posts, numbered from 0 after blanks are dropped.
SENTENCES = f"""
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY k) - 1 AS INTEGER) AS sentence_no, s AS sentence
FROM (
  SELECT post_id, k, {trim_ws('raw')} AS s
  FROM (
    SELECT post_id, unnest(m) AS raw, generate_subscripts(m, 1) AS k
    FROM (SELECT post_id, regexp_extract_all({clean('text')}, '{SENTENCE}') AS m FROM ({SCORED}))
  )
) WHERE s <> ''
"""

LEXICON = """
SELECT word, avg(polarity) AS pol, avg(intensity) AS inten, bool_or(negator) AS neg
FROM polarity_lexicon GROUP BY word
"""

# Polarity of each sentence: assessments joined to the lexicon with the two preceding tokens.
SENTENCE_POLARITY = f"""
WITH lex AS ({LEXICON}),
sent AS ({SENTENCES}),
tok AS (
  SELECT post_id, sentence_no, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
  FROM (SELECT post_id, sentence_no, {tokens('sentence')} AS t FROM sent)
),
tokl AS (
  SELECT *, lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2
  FROM tok WINDOW w AS (PARTITION BY post_id, sentence_no ORDER BY pos)
),
vals AS (
  SELECT tokl.post_id, tokl.sentence_no,
    greatest(-1.0, least(1.0, CASE WHEN coalesce(l1.inten, 1) <> 1 THEN l0.pol * l1.inten ELSE l0.pol END))
    * CASE WHEN coalesce(l1.neg, false) OR (coalesce(l1.inten, 1) <> 1 AND coalesce(l2.neg, false)) THEN -0.5 ELSE 1 END AS v
  FROM tokl
  JOIN lex l0 ON l0.word = tokl.tok AND NOT l0.neg AND l0.inten = 1
  LEFT JOIN lex l1 ON l1.word = tokl.p1
  LEFT JOIN lex l2 ON l2.word = tokl.p2
)
SELECT s.post_id, s.sentence_no, coalesce(avg(v.v), 0.0) AS polarity
FROM sent s LEFT JOIN vals v ON v.post_id = s.post_id AND v.sentence_no = s.sentence_no
GROUP BY s.post_id, s.sentence_no
"""

TEXT_SENTIMENT = f"""
WITH sp AS ({SENTENCE_POLARITY}),
pp AS (SELECT post_id, avg(polarity) AS polarity FROM sp GROUP BY post_id)
SELECT p.post_id, coalesce(pp.polarity, 0.0) AS polarity,
  CASE WHEN round(coalesce(pp.polarity, 0.0), 9) > 0 THEN 'pos'
       WHEN round(coalesce(pp.polarity, 0.0), 9) < 0 THEN 'neg' ELSE 'neu' END AS text_sentiment
FROM ({SCORED}) p LEFT JOIN pp ON pp.post_id = p.post_id
"""


def _emoji_class() -> str:
    from skylark.functions.emoji import EXTENDED_PICTOGRAPHIC_15_1, SKIN_TONE_MODIFIERS

    def item(a: int, b: int) -> str:
        return "\\x{%X}" % a if a == b else "\\x{%X}-\\x{%X}" % (a, b)

    return "[" + "".join(item(a, b) for a, b in EXTENDED_PICTOGRAPHIC_15_1 + [SKIN_TONE_MODIFIERS]) + "]"


EMOJI = _emoji_class()


def emojis(expr: str) -> str:
    """List of emoji code points of a text expression."""
    return f"regexp_extract_all({expr}, '{EMOJI}')"


WORDLIST = """
SELECT line AS word, max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS weight
FROM word_lists WHERE list_name IN ('positive', 'negative') GROUP BY line
"""

# Word-list score of every post with text: pieces split at single spaces.
WORDLIST_SCORES = f"""
WITH w AS ({WORDLIST}),
pieces AS (SELECT post_id, unnest(string_split(text, ' ')) AS piece FROM posts WHERE text IS NOT NULL),
s AS (
  SELECT p.post_id, sum(coalesce(w.weight, 0)) AS hits, count(*) AS n
  FROM pieces p LEFT JOIN w ON w.word = p.piece GROUP BY p.post_id
)
SELECT post_id, hits / n AS score,
  CASE WHEN hits > 0 THEN 'pos' WHEN hits < 0 THEN 'neg' ELSE 'neu' END AS wordlist_sentiment
FROM s
"""

# Emoji posts (scored, with at least one item): concatenated emoji and majority label.
EMOJI_POSTS = f"""
WITH e AS (SELECT post_id, {emojis('text')} AS em FROM ({SCORED})),
items AS (SELECT post_id, unnest(em) AS x FROM e),
c AS (
  SELECT i.post_id,
    count(*) FILTER (WHERE l.label = 'pos') AS npos,
    count(*) FILTER (WHERE l.label = 'neg') AS nneg,
    count(*) AS n
  FROM items i LEFT JOIN emoji_lexicon l ON l.emoji = i.x GROUP BY i.post_id
)
SELECT e.post_id, array_to_string(e.em, '') AS emoji,
  CASE WHEN nneg >= n - npos - nneg AND nneg >= npos THEN 'neg'
       WHEN n - npos - nneg >= npos THEN 'neu' ELSE 'pos' END AS emoji_sentiment
FROM e JOIN c ON c.post_id = e.post_id
WHERE len(e.em) > 0
"""

# Enriched scored posts: parsed time, text label, emoji and emoji label.
ENRICHED = f"""
WITH ts AS ({TEXT_SENTIMENT}), ep AS ({EMOJI_POSTS})
SELECT p.post_id, {parse_ts('p.created_at')} AS created_at, p.country, p.location, p.text,
  ts.polarity, ts.text_sentiment, ep.emoji, ep.emoji_sentiment
FROM ({SCORED}) p JOIN ts ON ts.post_id = p.post_id LEFT JOIN ep ON ep.post_id = p.post_id
"""


def recent(now: str = "2026-05-06 00:00:00", hours: int = 2) -> str:
    """Predicate: created_at within [now - hours, now]."""
    return f"created_at BETWEEN TIMESTAMP '{now}' - INTERVAL {hours} HOUR AND TIMESTAMP '{now}'"


def geohash(lat: str, lon: str, precision: int = 2) -> str:
    """Geohash of a point: exact decimal quantisation of each axis, bits interleaved longitude first."""
    nbits = 5 * precision
    nlon, nlat = (nbits + 1) // 2, nbits // 2

    def index(v: str, lo: int, span: int, bits: int) -> str:
        x = f"((CAST({v} AS DECIMAL(38,18)) - ({lo})) * {2 ** bits})"
        return f"least(CAST(floor({x} / {span}) AS BIGINT), {2 ** bits - 1})"

    lon_i, lat_i = index(lon, -180, 360, nlon), index(lat, -90, 180, nlat)
    terms = []
    for i in range(nbits):
        axis, width = (lon_i, nlon) if i % 2 == 0 else (lat_i, nlat)
        shift = width - 1 - i // 2
        terms.append(f"((({axis} >> {shift}) & 1) << {nbits - 1 - i})")
    code = " + ".join(terms)
    chars = " || ".join(
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((({code}) >> {5 * (precision - 1 - k)}) & 31 AS INTEGER) + 1, 1)"
        for k in range(precision)
    )
    return f"({chars})"
