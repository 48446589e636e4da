"""Personal data: candidate spans judged by labelers whose reliabilities are estimated from their votes."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylark.llm.storage import stored
from skylark.llm.words import blocks, map_texts
from skylark.sources.tables import read_table

#: Kinds of spans, in the order in which spans of one start are listed. The first four have fixed formats.
KINDS = ["email", "ip", "card", "phone", "secret", "name"]
FIXED = 4

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Wider formats, whose matches count only if the labelers' votes say so.
LOCAL_PHONE = re.compile(r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w.-])")
#: What follows a name and an equals sign or colon, or the word bearer. Tokens may have several parts with dots between.
ASSIGNED = re.compile(r"""(?<!\w)(?:\w++["']? ?[=:]|(?i:bearer)(?= )) ?["']?(?!//)((?:[A-Za-z0-9_/+-]|\.(?=[A-Za-z0-9_/+-])){8,}+)""")
#: Shorter values are looked at only if they are called a secret.
LONG_SECRET = 16
_UPPER = [c for c in range(1, sys.maxunicode) if chr(c).isupper()]
_RUNS = zip((c for c in _UPPER if not chr(c - 1).isupper()), (c for c in _UPPER if not chr(c + 1).isupper()), strict=True)
#: Every upper-case character. Neighbours form ranges, since whatever lies beyond U+FFFF in a class is tried item by item.
CAPITAL = "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in _RUNS) + "]"
LETTER = r"(?:[^\W\d_]|[\u0300-\u036F])"  # accents may follow their letter
CAPITALISED = re.compile(rf"(?<!\w)(?=[A-Z\x80-\U0010FFFF])(?:{CAPITAL}{LETTER}++ )+{CAPITAL}{LETTER}++(?!\w)")
#: Longer runs of capitalised words are headlines, unless a given name stands in them.
NAME_WORDS = 3

#: Common given names.
GIVEN_NAMES = frozenset(
    "Alice Anna Ben Carlos Carmen Charles Chloe Claire Daniel David Elena Emily Emma Eric Hannah Hans James Jan Jean John Jorge Jose "
    "Juan Julia Karen Karl Laura Lucia Luis Maria Marie Mark Martin Mary Michael Nina Paul Peter Pierre Robert Sarah Sofia Sophie Thomas".split()
)
CUES = {
    "phone": re.compile(r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b"),
    "secret": re.compile(r"(?i)(token|secret|password|passwd|api.?key|credential|private.?key|bearer)"),
    "name": re.compile(r"(?i)\b(name|mr|mrs|ms|dr|dear|contact|by|from|signed|herr|frau|señor|señora|madame|monsieur)\b"),
}
CONTEXT = 40
YES, NO, SILENT = 1, 0, 2
LABELERS = ("format", "gazetteer", "context")


class Span(NamedTuple):
    """A candidate: code points from start to end, and its marks: a digit per labeler's vote, then its shape (fixed formats need none)."""

    start: int
    kind: int
    end: int
    marks: str | None = None


def fixed_spans(text: str) -> list[Span]:
    """Email addresses, IP addresses, card and phone numbers, leftmost and non-overlapping per kind."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and text[start - 1] in LOCAL:
            start -= 1
        at = sign + 1
        if start < sign and (domain := DOMAIN.match(text, at)):
            at = domain.end()
            found.append(Span(start, 0, at))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if len(m[0]) <= 37:
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
            if 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0:
                found.append(Span(m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return found


def _marks(text: str, kind: str, start: int, end: int) -> str:
    """What each labeler says about a candidate of a wider format, and its length, digits and letter case as one digit each."""
    value, near = text[start:end], text[max(0, start - CONTEXT) : start]
    digits = sum(c.isdigit() for c in value)
    if kind == "phone":
        form, listed = (YES if digits >= 10 else NO), SILENT
    elif kind == "secret":
        form = YES if 0 < digits < len(value) and len(set(value)) >= min(10, 0.6 * len(value)) else NO
        listed = YES if re.fullmatch(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})", value) else SILENT  # lengths of common digests
    else:  # inside a sentence, capitals mean a name of some kind
        form, listed = (YES if near.rstrip(" ,")[-1:].islower() else SILENT), (YES if value.split()[0] in GIVEN_NAMES else NO)
    length = sum(len(value) >= n for n in (12, 16, 32))
    case = value.islower() + 2 * value.isupper()
    return f"{form}{listed}{YES if CUES[kind].search(near) else NO}{length}{min(2, -(-2 * digits // len(value)))}{case}"


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Runs of capitalised words that may be a name: from a given name on, or whole if they are short."""
    for m in CAPITALISED.finditer(text):
        words, start = m[0].split(" "), m.start()
        given = next((k for k, w in enumerate(words[:-1]) if w in GIVEN_NAMES), None)
        if given is None:
            given = int(len(words) > 2 and CUES["name"].fullmatch(words[0]) is not None)
            if len(words) - given > NAME_WORDS:
                continue
        start += sum(len(w) + 1 for w in words[:given])
        yield start, start + len(" ".join(words[given : given + NAME_WORDS]))


def candidate_spans(text: str) -> list[Span]:
    """All fixed spans, and spans of wider formats with their marks.

    The latter touch no fixed span, but a secret may hold some: digits in a token can look like a card number.
    """
    found = fixed_spans(text)
    taken = sorted((s.start, s.end) for s in found)
    wide = [("phone", m.start(), m.end()) for m in LOCAL_PHONE.finditer(text)]
    wide += [("secret", m.start(1), m.end(1)) for m in ASSIGNED.finditer(text) if len(m[1]) >= LONG_SECRET or CUES["secret"].search(text, max(m.start(), m.start(1) - CONTEXT), m.start(1))]
    wide += [("name", *span) for span in _names(text)]
    reach = k = 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b in wide):
        while k < len(taken) and taken[k][0] < start:
            reach = max(reach, taken[k][1])
            k += 1
        inner, j = 0, k
        while j < len(taken) and taken[j][0] < end:
            inner, j = max(inner, taken[j][1]), j + 1
        if start >= reach and (not inner or kind == "secret" and inner <= end):
            found.append(Span(start, KINDS.index(kind), end, _marks(text, kind, start, end)))
            reach = end
    return sorted(found)


def certain(votes: np.ndarray) -> np.ndarray:
    """1 where two labelers or more say yes and none says no, 0 where none says yes, else NaN."""
    yes, no = (votes == YES).sum(axis=1), (votes == NO).sum(axis=1)
    return np.where((yes >= 2) & (no == 0), 1.0, np.where(yes == 0, 0.0, np.nan))


def _estimate_kind(marks: list[str], counts: np.ndarray, passes: int) -> np.ndarray:
    digits = np.array([[int(v) for v in m] for m in marks])
    votes = digits[:, : len(LABELERS)]
    known, said = certain(votes), np.eye(3)[votes]  # pattern, labeler, vote
    truth = np.where(np.isnan(known), 0.5, known)
    for _ in range(passes):
        logit = np.zeros(len(marks))
        for sign, weight in ((1, counts * truth), (-1, counts * (1 - truth))):
            rate = np.einsum("p,plv->lv", weight, said) + (np.array([1, 2, 1]) if sign > 0 else np.array([2, 1, 1]))
            logit += sign * (np.einsum("plv,lv->p", said, np.log(rate / rate.sum(axis=1, keepdims=True))) + np.log(weight.sum() + 1))
        truth = np.where(np.isnan(known), 1 / (1 + np.exp(-np.clip(logit, -30, 30))), known)
    features = np.concatenate([np.eye(4)[digits].reshape(len(marks), -1), np.ones((len(marks), 1))], axis=1)
    weights, scale, ridge = np.zeros(features.shape[1]), counts / counts.sum(), 1 / counts.sum()
    for _ in range(100):  # Newton steps, kept short
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (scale * (guess - truth)) + ridge * weights
        curve = (features.T * (scale * guess * (1 - guess))) @ features + ridge * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -1, 1)
    judged = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
    return np.where(np.isnan(known), judged, known)


def estimate(patterns: list[tuple[int, str]], counts: np.ndarray, passes: int = 100) -> np.ndarray:
    """How likely each pattern (kind, marks) is personal data.

    Every kind is estimated by itself, since a labeler may be good at one and
    poor at another. Patterns whose votes leave no doubt fix what true and
    false mean. From there, expectation-maximisation finds how often each
    labeler says yes, no or nothing for either, and so how likely the other
    patterns are. A logistic classifier over votes and shape is trained on
    these probabilities and judges all patterns that are in doubt.
    """
    kinds, likely = np.array([kind for kind, _ in patterns]), np.zeros(len(patterns))
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds == kind)
        likely[own] = _estimate_kind([patterns[k][1] for k in own], counts[own], passes)
    return likely


def find_personal_data(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add `spans` to every document: personal data as an array of (start, kind, end), sorted.

    Positions count code points, the end is exclusive, and kinds are numbered
    as in KINDS. Spans of the first four kinds follow from their format alone.
    Other candidates count if the classifier gives them at least one half; it
    is trained on the number of candidates per pattern of marks, over all
    documents. A null or empty text has no spans. A column named spans is replaced.
    """
    documents = documents.drop("spans")
    carried = [c for c in documents.columns if keep_text or c != "text"]
    schema = StructType([documents.schema[c] for c in carried] + StructType.fromDDL("spans array<struct<start: long, kind: int, end: long, marks: string>>").fields)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in blocks(batches):
            spans = [[s._asdict() for s in candidate_spans(text.as_py() or "")] for text in batch["text"]]
            columns = [batch[c] for c in carried] + [pa.array(spans, out.field("spans").type)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    found = stored(map_texts(documents, find, schema), "personal-data")
    voted = found.select(F.explode("spans").alias("s")).where("s.marks is not null")
    patterns = voted.groupBy("s.kind", "s.marks").count().orderBy("kind", "marks").collect()
    accepted = []
    if patterns:
        likely = estimate([(r.kind, r.marks) for r in patterns], np.array([r["count"] for r in patterns], float))
        accepted = [f"{r.kind}{r.marks}" for r, p in zip(patterns, likely, strict=True) if p >= 0.5]
    sure = F.filter("spans", lambda s: s.marks.isNull() | F.concat(s.kind.cast("string"), s.marks).isin(accepted))
    return found.withColumn("spans", F.transform(sure, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))))


def mask(documents: DataFrame) -> DataFrame:
    """Replace every span of `spans` in `text` by its kind in angle brackets; overlapping spans by that of the first."""
    schema = StructType([f for f in documents.schema if f.name != "spans"])

    def hidden(text: str | None, spans: list[dict] | None) -> str | None:
        if not spans:
            return text
        parts, at = [], 0
        for s in spans:
            if s["start"] >= at:
                parts += [text[at : s["start"]], f"<{KINDS[s['kind']]}>"]
            at = max(at, s["end"])
        return "".join([*parts, text[at:]])

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in blocks(batches):
            text = pa.array([hidden(t.as_py(), s.as_py()) for t, s in zip(batch["text"], batch["spans"], strict=True)], pa.string())
            columns = [text if f.name == "text" else batch[f.name] for f in out]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return map_texts(documents, replace, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's spans of personal data, counted per kind with a fixed format."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")
    fixed = F.filter("spans", lambda s: s.kind < FIXED)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", *map(count, range(FIXED)), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
