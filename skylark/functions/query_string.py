"""Search strings with quotes, brackets, AND, OR, NOT and wildcards, as column conditions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.functions import text as X
from skylark.functions.core import bind

_PART = re.compile(r'"([^"]*)"|([()"])|([^\s()"]+)')
OPERATORS = ("AND", "OR", "NOT")


def _word(word: str, fields: Sequence[Column]) -> Column:
    """Any of the word's tokens is in a field; with a wildcard, the word as it stands fits a whole token."""
    if "*" not in word:
        return _any(F.arrays_overlap(field, X.tokenize(F.lit(word))) for field in fields)
    pattern = re.sub(r"([%_\\])", r"\\\1", word.lower()).replace("*", "%")
    return _any(F.exists(field, lambda token: token.like(pattern)) for field in fields)


def _phrase(phrase: str, fields: Sequence[Column]) -> Column:
    """One field holds the phrase's tokens next to each other and in order."""
    padded = lambda tokens: F.concat(F.lit("\u0001"), F.array_join(tokens, "\u0001"), F.lit("\u0001"))
    wanted = X.tokenize(F.lit(phrase))
    return (F.size(wanted) > 0) & _any(F.contains(padded(field), padded(wanted)) for field in fields)


def _any(conditions) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def matches(query: str, fields: Sequence[Column]) -> Column:
    """Whether a post matches a search string; `fields` are its token arrays, none of them null.

    Clauses are words, quoted phrases and bracketed queries. AND makes the
    clauses beside it required, NOT forbids the next one, and others are
    optional: one of them must match if none is required. A query that is
    empty, unbalanced, or lacks a clause beside an operator matches nothing;
    the same holds for a query in brackets.
    """
    parts = [m.groups() for m in _PART.finditer(query)]
    depth = 0
    for _, mark, _ in parts:
        depth += {"(": 1, ")": -1}.get(mark, 0)
        if depth < 0 or mark == '"':
            return F.lit(False)
    return _query(parts, fields)[0] if depth == 0 else F.lit(False)


def _query(parts: list, fields: Sequence[Column]) -> tuple[Column, list]:
    """Read one query up to its closing bracket; returns its condition and what follows."""
    clauses: list[tuple[str, Column]] = []  # how a clause counts, and its condition
    pending, negated, complete = None, False, True
    while parts and parts[0][1] != ")":
        (phrase, mark, word), *parts = parts
        if word in OPERATORS:
            if word == "NOT":
                complete, negated = complete and not negated, True
            else:
                complete, pending = complete and bool(clauses) and pending is None and not negated, word
                if word == "AND" and clauses and clauses[-1][0] == "optional":
                    clauses[-1] = "required", clauses[-1][1]
            continue
        if mark == "(":
            condition, parts = _query(parts, fields)
            parts = parts[1:]
        else:
            condition = _phrase(phrase, fields) if word is None else _word(word, fields)
        clauses.append(("forbidden" if negated else "required" if pending == "AND" else "optional", condition))
        pending, negated = None, False
    if not clauses or not complete or pending or negated:
        return F.lit(False), parts
    of = lambda kind: [condition for k, condition in clauses if k == kind]
    found = ~_any(of("forbidden"))
    for condition in of("required"):
        found = found & condition
    if not of("required") and of("optional"):
        found = found & _any(of("optional"))
    return found, parts


def matching(queries: Sequence[str], fields: Sequence[Column]) -> Column:
    """The distinct ones of `queries` that a post matches, as an array. Its tokens are read once for all of them."""
    def found(tokens: Column) -> Column:
        own = [F.coalesce(tokens[k], F.array().cast("array<string>")) for k in range(len(fields))]
        return F.array_compact(F.array(*(F.when(matches(q, own), F.lit(q)) for q in dict.fromkeys(queries))).cast("array<string>"))

    return bind(F.array(*fields), found)
