"""Quality rules, spelling variants and token alignment against plain versions of their definitions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skylark.llm import token_alignment
from skylark.llm.quality_rules import Rule, judge_quality
from skylark.llm.spelling import spelling_variants, word_counts
from skylark.llm.token_alignment import align_tokenizers

# Made-up texts with odd characters, repeats and words that no rule expects.
ODD = [None, "", " ", "\n\n", "a", "a\tb\x0bc\r\n", "#*$%&|<> x", "<|endoftext|> a <s>", "\u2581x", "\x00a\u0085b", "日本語 😀 é", "a" * 3000, " " * 20_000 + "x"]


def test_quality_counts_and_rules(spark):
    rng = random.Random(1)
    texts = ODD + ["\n".join(" ".join(rng.choices("ab|", k=rng.randrange(9))) for _ in range(rng.randrange(12))) for _ in range(150)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    for r in judge_quality(rows, [Rule("symbols_per_word", 0, 0.2)], ["a"]).collect():
        text = texts[r.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(own) < 1000 else set()
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert r[1:6] == (len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated))
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        assert (r.base_failed, r.kept) == (failed, not failed and symbols <= 0.2 * len(own))
    assert judge_quality(rows.limit(0)).count() == 0


def test_quality_keeps_prose_in_any_script(spark):
    prose = ["The cat and the dog sat in the house, and it was good for them to be there with us all.", "Και το σπίτι που είναι στην πόλη από παλιά έχει μια μεγάλη αυλή με δέντρα και ένα πηγάδι για το νερό των ζώων"]
    junk = "home | news | sport | shop | maps | help | about | terms | login | search | more | next | back | top"
    rows = spark.createDataFrame(list(enumerate([*prose, junk])), "doc_id long, text string")
    assert {r.doc_id: r.kept for r in judge_quality(rows).collect()} == {0: True, 1: True, 2: False}


def test_word_counts_with_slips(spark):
    texts = [None, "", "Éa ÉA x×y", *(" ".join(f"Word{chr(97 + k)}{chr(97 + j)}" for j in range(26)) for k in range(26))]
    counts = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{k}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1 :] if h % 97 == 0 else run] += 1
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.word: r.n for r in word_counts(rows).collect()} == counts


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randrange(4, 9))): rng.randrange(1, 60) for _ in range(250)} | {"lonelyword": 3}
    known = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in known if _near(w, x)] for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        if best and known[best] >= 2 * known[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 9, "x")], "word string, n long, form string")
    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected
    assert spelling_variants(rows.limit(0)).count() == 0


def _plain_alignment(texts):
    """The same by dictionaries, from the other library's file of the byte-level vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    rows, counts = [], Counter()
    for text in texts:
        a, b = (one.encode(f" {text}", add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(other.id_to_piece(i)[1:-1], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        if text and b"".join(b_bytes) != f" {text}".encode():
            a, b = [], []
        ends, groups, links, last = {}, [], [], (0, 0)
        for k in range(len(a)):
            ends[sum(map(len, a_bytes[: k + 1]))] = k + 1
        for k in range(len(b)):
            at = ends.get(sum(map(len, b_bytes[: k + 1])))
            if at:
                groups.append(",".join(map(str, a[last[0] : at])) + "|" + ",".join(map(str, b[last[1] : k + 1])))
                links.append((a[at - 1], b[k]))
                last = at, k + 1
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(n_a, n_b, len(x), len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), groups) for n_a, n_b, x, groups in rows]


def test_token_alignment_matches_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # so that runs are merged several times
    rng = random.Random(3)
    texts = ODD[:-2] + [" ".join(rng.choices(["the", "tion", "été", "1234", "Wörter,", "unbelievable"], k=rng.randrange(60))) for _ in range(40)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(7)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(rows).collect()}
    assert found == dict(enumerate(_plain_alignment(texts)))
    assert align_tokenizers(rows.limit(0)).count() == 0
