"""Sentiment scores as native column expressions over token and emoji arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.functions.core import bind
from skylark.operators.lexicons import EmojiLexicon, PolarityLexicon, WordLists


def _member(x: Column, words) -> Column:
    words = sorted(words)
    if not words:
        return F.lit(False)
    return x.isin(words)


def _lookup(mapping: dict[str, float], key: Column) -> Column:
    """Value for key from a literal map; null when absent."""
    if not mapping:
        return F.lit(None).cast("double")
    keys = sorted(mapping)
    m = F.map_from_arrays(F.lit(keys), F.lit([float(mapping[k]) for k in keys]))
    return F.try_element_at(m, key)


def sentence_polarity(tokens: Column, lex: PolarityLexicon) -> Column:
    """Mean of the sentence's assessment values in [-1, 1]; 0 without assessments.

    Negators and words with intensity other than 1 are modifiers; any other
    lexicon word is an assessment. An assessment's polarity is multiplied by
    the intensity of a directly preceding intensifier and clamped, then
    multiplied by -0.5 when a negator directly precedes the word or that
    intensifier.
    """
    words = set(lex.polarity)
    intensifiers = {w for w, v in lex.intensity.items() if v != 1.0}
    modifiers = intensifiers | set(lex.negators)
    assessments = words - modifiers
    boost = {w: lex.intensity[w] for w in intensifiers}

    return bind(tokens, lambda toks: _sentence_polarity(toks, lex, intensifiers, assessments, boost))


def _sentence_polarity(tokens: Column, lex: PolarityLexicon, intensifiers, assessments, boost) -> Column:
    def value(t: Column, i: Column) -> Column:
        p1 = F.get(tokens, i - 1)
        p2 = F.get(tokens, i - 2)
        p1_boost = _member(p1, intensifiers)
        base = _lookup(lex.polarity, t)
        scaled = F.when(p1_boost, base * _lookup(boost, p1)).otherwise(base)
        clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), scaled))
        negated = F.coalesce(_member(p1, lex.negators), F.lit(False)) | (
            F.coalesce(p1_boost, F.lit(False)) & F.coalesce(_member(p2, lex.negators), F.lit(False))
        )
        return F.when(
            _member(t, assessments),
            F.when(negated, clamped * F.lit(-0.5)).otherwise(clamped),
        )

    return mean_or_zero(F.filter(F.transform(tokens, value), lambda v: v.isNotNull()))


def mean_or_zero(values: Column) -> Column:
    """Unweighted mean of a double array in order; 0 for an empty array."""

    def mean(v: Column) -> Column:
        total = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
        return F.when(F.size(v) > 0, total / F.size(v)).otherwise(F.lit(0.0))

    return bind(values, mean)


def label_from_score(score: Column, digits: int | None = 9) -> Column:
    """'pos' above zero, 'neg' below, else 'neu'; optionally rounded first."""
    s = F.round(score, digits) if digits is not None else score
    return F.when(s > 0, "pos").when(s < 0, "neg").otherwise("neu")


def wordlist_score(text: Column, lists: WordLists) -> Column:
    """(positive pieces - negative pieces) / pieces, splitting at single spaces.

    Empty pieces count in the denominator, so the score is always defined.
    """
    def score(pieces: Column) -> Column:
        pos = F.size(F.filter(pieces, lambda p: _member(p, lists.positive)))
        neg = F.size(F.filter(pieces, lambda p: _member(p, lists.negative - lists.positive)))
        return (pos - neg).cast("double") / F.size(pieces)

    return bind(F.split(text, " ", -1), score)


def emoji_label(emojis: Column, lex: EmojiLexicon) -> Column:
    """Majority class of the emoji items; ties go to neg, then neu, then pos."""
    pos = F.size(F.filter(emojis, lambda e: _member(e, lex.positive)))
    neg = F.size(F.filter(emojis, lambda e: _member(e, lex.negative - lex.positive)))
    neu = F.size(emojis) - pos - neg
    return (
        F.when((neg >= neu) & (neg >= pos), "neg")
        .when(neu >= pos, "neu")
        .otherwise("pos")
    )


def emoji_label_compat(emojis: Column) -> Column:
    """Compatibility labels by item count: one emoji item is 'neg', two or more are 'neu'."""
    return F.when(F.size(emojis) == 1, "neg").when(F.size(emojis) >= 2, "neu")
