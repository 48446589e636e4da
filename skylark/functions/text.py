"""Column functions for post text: URL removal, sentences, tokens and terms.

Every function here builds a native Spark expression (regular expressions and
higher-order array functions), so the work runs inside the executors' JVM with
no Python in the row path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for URL ends and sentence trimming: U+0009..U+000D, U+001C..U+0020,
# U+0085 and every Unicode separator (category Z, which holds U+00A0 and U+3000).
WHITESPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A URL is lower-case "http" followed by one or more non-white-space characters.
URL_PATTERN = r"http[^\t-\r\x{1C}-\x{20}\x{85}\p{Z}]+"

# Sentence marks: . ! ? and the ideographic full stop, full-width ! and ?.
SENTENCE_MARKS = ".!?。！？"
# Everything between marks is matched by ranges: Java tests a negated class with characters beyond Latin-1 far more slowly.
_AROUND_MARKS = pairwise([-1, *sorted(map(ord, SENTENCE_MARKS)), 0x110000])
_NO_MARK = "[" + "".join(rf"\x{{{a + 1:X}}}-\x{{{b - 1:X}}}" for a, b in _AROUND_MARKS if b - a > 1) + "]"
SENTENCE_PATTERN = _NO_MARK + "+[" + SENTENCE_MARKS + "]*"

# Han and Hiragana characters are single-character tokens; other tokens are
# runs of letters, digits and underscore, joined across single ASCII apostrophes.
# ASCII is listed apart, so that the slow Unicode tests see other characters only.
_BEYOND_ASCII = r"\x{80}-\x{10FFFF}"
_WORD_CHAR = rf"[a-z0-9_A-Z[{_BEYOND_ASCII}&&[\p{{L}}\p{{N}}]&&[^\p{{IsHan}}\p{{IsHiragana}}]]]"
TOKEN_PATTERN = _WORD_CHAR + "+(?:'" + _WORD_CHAR + rf"+)*|[{_BEYOND_ASCII}&&[\p{{IsHan}}\p{{IsHiragana}}]]"


def strip_urls(text: Column) -> Column:
    """Text with every URL removed; the stored text is left unchanged."""
    return F.regexp_replace(text, URL_PATTERN, "")


def is_scored(text: Column) -> Column:
    """True for text that survives URL removal with at least one character.

    White space alone is kept; a null text is never scored.
    """
    return text.isNotNull() & (text != F.lit("")) & ~text.rlike(rf"\A{URL_PATTERN}\z")


def trim_unicode(s: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(s, F.lit(WHITESPACE))


def sentences(clean_text: Column) -> Column:
    """Sentences of URL-free text, trimmed, blanks dropped, in text order."""
    parts = F.regexp_extract_all(clean_text, F.lit(SENTENCE_PATTERN), 0)
    return F.filter(F.transform(parts, trim_unicode), lambda s: s != F.lit(""))


# A word that may hold single full stops, with the full stops that follow it.
DOTTED_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+)*\.*"
_KEPT_STOP = "\uffff"  # not a character, so no text holds it


def sentences_with_abbreviations(clean_text: Column, abbreviations: Iterable[str]) -> Column:
    """Sentences as above, but a full stop that belongs to one of the lower-case `abbreviations` ends none."""
    begin, end = r"(?<![\p{L}\p{N}])(?<![\p{L}\p{N}]\.)", r"(?![.\p{L}\p{N}])"
    stops = []  # every full stop in or after an abbreviation, by what stands on both sides of it
    for word in sorted(abbreviations):
        parts = word.split(".")
        for k in range(1, len(parts) + 1):
            before, after = (r"\.".join(map(re.escape, x)) for x in (parts[:k], parts[k:]))
            stops.append(rf"(?<={begin}{before})\.(?={after}" + (rf"\.{end})" if after else f"{end})"))
    if not stops:
        return sentences(clean_text)
    marked = F.regexp_replace(clean_text, "(?iu)" + "|".join(stops), _KEPT_STOP)
    return F.transform(sentences(marked), lambda s: F.replace(s, F.lit(_KEPT_STOP), F.lit(".")))


def tokenize(text: Column) -> Column:
    """Lower-case word tokens in text order, repeats kept.

    Han and Hiragana characters are tokens by themselves; other tokens are runs
    of letters, digits and underscore, where an apostrophe between two such
    characters joins them. Everything else separates tokens.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


EXTRA_STOP_WORDS = ("made",)


def strip_possessive(t: Column) -> Column:
    """A token ending in apostrophe and s loses those two characters."""
    return F.when(t.endswith("'s"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)


def english_terms(tokens: Column, stop_words: Iterable[str], extra=EXTRA_STOP_WORDS) -> Column:
    """Tokens without a trailing 's, then without stop words; order and repeats kept."""
    stops = sorted({w.lower() for w in stop_words} | set(extra))
    stripped = F.transform(tokens, strip_possessive)
    if not stops:
        return stripped
    return F.filter(stripped, lambda t: ~t.isin(stops))


def contains_phrase(tokens: Column, phrase_tokens: list[str]) -> Column:
    """True when the phrase tokens occur as a contiguous run of the tokens.

    Tokens and phrase are joined with a separator that no token contains, so a
    substring test on the padded strings is an exact run test.
    """
    if not phrase_tokens:
        return F.lit(False)
    sep = "\u0001"
    needle = sep + sep.join(phrase_tokens) + sep
    hay = F.concat(F.lit(sep), F.array_join(tokens, sep), F.lit(sep))
    return F.contains(hay, F.lit(needle))


def any_token(tokens: Column, query_tokens: list[str]) -> Column:
    """True when any query token is among the tokens; no query token matches nothing."""
    if not query_tokens:
        return F.lit(False)
    return F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in query_tokens]))
