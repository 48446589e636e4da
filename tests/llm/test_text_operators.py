"""Text operators against plain versions of their definitions, over small rows made up for the tests."""

from __future__ import annotations

import random
import re
import sys
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_duplicates, drop_unknown_languages
from skylark.llm import similarity
from skylark.llm.decontamination import find_contamination
from skylark.llm.fm_index import FmIndex
from skylark.llm.licenses import scan_licenses
from skylark.llm.packing import pack, pack_documents
from skylark.llm.passages import repeated_passages
from skylark.llm.pii import CAPITAL, CAPITALISED, candidate_spans, find_personal_data, fixed_spans, mask
from skylark.llm.similarity import near_duplicate_groups
from skylark.llm.toxicity import SpellingAutomaton
from skylark.llm.words import split_words
from skylark.session import shared_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = [f"w{k}" for k in range(300)]
SCHEMA = "doc_id long, text string, spans string"  # a column that an operator also adds


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_words_do_not_join_across_texts():
    texts = ["Ab cd", "ef", "ab", None, "", "é1-x", "y" * 200_000 + " AB"]
    found = split_words(pa.array(texts))
    assert np.diff(found.first).tolist() == [len(words(t)) for t in texts]
    assert found.hash[0] == found.hash[3] == found.hash[-1]


def test_fm_index_finds_every_place():
    rng = np.random.default_rng(0)
    for _ in range(60):
        codes = rng.integers(0, 4, rng.integers(1, 60))
        index = FmIndex(codes, 4)
        phrase = rng.integers(1, 4, rng.integers(1, 5))
        low, high = index.search(phrase[None], np.array([len(phrase)]))
        found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert found == [k for k in range(len(codes) - len(phrase) + 1) if (codes[k : k + len(phrase)] == phrase).all()]


@pytest.mark.parametrize("pass_bytes", [8 << 20, 40])
def test_contamination_matches_definition(spark, pass_bytes):
    rng = random.Random(1)
    items = [(k, " ".join(rng.choices(VOCABULARY[:40], k=n))) for k, n in enumerate((20, 5, 13, 1, 0, 14))] + [(None, "w7 w8"), (9, None)]
    texts = [None, "", " ; "]
    for _ in range(40):
        own = rng.choices(VOCABULARY[:60], k=rng.randrange(60))
        own[10:10] = rng.choice(items[:6])[1].split()[:14]
        texts.append(", ".join(own).upper())
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in find_contamination(docs, benchmark, pass_bytes=pass_bytes).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            item_words = words(text)
            size = min(13, len(item_words))
            windows = {tuple(item_words[k : k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= {item} - {None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
    assert find_contamination(docs.limit(0), benchmark.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    sizes = np.random.default_rng(2).integers(1, 3000, 50)
    used = {}
    for piece in pack(sizes):
        used[piece.sequence] = used.get(piece.sequence, 0) + piece.length
    assert sum(used.values()) == sizes.sum() and max(used.values()) <= 1024 and len(used) == -(-sizes.sum() // 1024)
    texts = [None, "", "Hello <|endoftext|> world", "a b " * 2000, " " * 30_000 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = sorted(pack_documents(docs).collect(), key=lambda r: (r.doc_id, r.start))
    tokens = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(tokens.setdefault(r.doc_id, [])) and len(ids) == r.length
        tokens[r.doc_id] += ids
    assert tokens[0] == tokens[1] == [0] and 50256 in tokens[2] and all(t[-1] == 0 for t in tokens.values())


def test_near_duplicates_match_all_pairs(spark, percent=90):
    rng = random.Random(5)
    texts = [None, "", "a", "A", "a b"]
    for _ in range(80):
        base = rng.choices(VOCABULARY, k=rng.choice([3, 11, 12, 21, 22, 30, 60, 150]))
        for _ in range(rng.choice([1, 2, 4])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.choice([0, -1, rng.randrange(len(copy))])] = rng.choice(VOCABULARY)
            texts.append("\t".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_loose_near_duplicates_match_all_pairs(spark):
    test_near_duplicates_match_all_pairs(spark, 60)


def test_near_duplicates_store_less_than_a_tenth_of_the_texts(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(5000)) for _ in range(60)]
    rows = [(k, text) for k, text in enumerate([*texts, texts[0] + " more"])]
    folder = Path(urlparse(shared_dir(spark)).path)
    before = set(folder.rglob("*.parquet"))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 60 for k in range(61)}
    assert sum(p.stat().st_size for p in set(folder.rglob("*.parquet")) - before) < sum(map(len, texts)) / 10


def test_near_duplicates_by_longer_shingles(spark):
    base = [f"u{k}" for k in range(200)]
    copy = ["changed" if k in (30, 80, 130, 180) else w for k, w in enumerate(base)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(rows, 80, 5).collect()} == {1}
    assert {r.doc_id for r in drop_near_duplicates(spark, rows, "").collect()} == {1}


def test_crowded_shingles_take_another_way(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SAMPLE", 1)
    monkeypatch.setattr(similarity, "CROWD", 5)
    test_near_duplicates_match_all_pairs(spark)


def test_rows_of_one_id_are_judged_by_their_own_text(spark):
    one, unique = (" ".join(f"{a}{k}" for k in range(60)) for a in "ab")
    rows = [(1, one, "en", "x"), (5, one, "en", "x"), (5, unique, "en", "x"), (None, unique, "en", "y"), (6, "\x01\x02" * 9, None, "x"), (6, "the cat sat on it", "en", "x")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string")
    assert {(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()} == {(1, one), (5, unique), (6, rows[4][1]), (6, rows[5][1])}
    assert (6, rows[5][1]) in {(r.doc_id, r.text) for r in drop_unknown_languages(spark, docs, "").collect()}


def test_repeated_passages(spark):
    rng = random.Random(3)
    many = [f"v{k}" for k in range(5000)]
    passage, rows, holders = rng.choices(many, k=60), [(None, "x"), (900, None), (901, "")], set()
    for k in range(40):
        text = rng.choices(many, k=rng.randrange(200))
        if k % 4 == 0:
            copy = list(passage)
            copy[rng.randrange(60)] = "changed"
            text[5:5] = copy
            holders.add(k)
        rows.append((k, " ".join(text)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == holders and all(r.end - r.start >= 50 for r in found)


def test_passage_of_frequent_lines(spark):
    rng = random.Random(6)
    many = [f"v{k}" for k in range(50_000)]
    passage = rng.choices(many, k=66)
    rows = [(k, rng.choices(many, k=40) + passage + rng.choices(many, k=40)) for k in (100, 200)]
    for k, at in enumerate(range(43)):  # each line of the passage is in documents before and after
        rows += [(k + shift, rng.choices(many, k=30) + passage[at : at + 24] + rng.choices(many, k=30)) for shift in (0, 300)]
    found = repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end, r.other_id) for r in found if r.doc_id in (100, 200)) == [(100, 40, 106, 200), (200, 40, 106, 100)]


def test_passages_with_every_eighth_word_replaced(spark):
    """Nine tenths of such passages of 100 words are found, in both documents, and nothing else."""
    rng = random.Random(8)
    many = [f"v{k}" for k in range(50_000)]
    rows = []
    for k in range(60):
        passage = rng.choices(many, k=100)
        changed = [f"new{k}x{i}" if i % 8 == 7 else w for i, w in enumerate(passage)]
        rows += [(k, rng.choices(many, k=50) + passage + rng.choices(many, k=50)), (1000 + k, rng.choices(many, k=80) + changed), (2000 + k, rng.choices(many, k=150))]
    found = repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found}) >= 108 and all(r.other_id % 1000 == r.doc_id % 1000 for r in found)


def test_passage_twice_in_one_document(spark):
    many = random.Random(7).sample([f"v{k}" for k in range(5000)], 400)
    passage = many[:60]
    rows = [(1, passage + many[60:160] + passage), (2, many[160:200] + passage)]
    found = repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(1, 0, 60), (1, 160, 220), (2, 40, 100)]


def test_personal_data(spark):
    text = "Mail a.b@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.1"  # made up
    assert [text[s.start : s.end] for s in sorted(fixed_spans(text))] == ["a.b@mail.example.com", "+1 (555) 555-0100", "4111 1111 1111 1111", "10.0.0.1"]
    assert [s.end - s.start for s in candidate_spans('token = "0123456789abcdef0123456789abcdef"')] == [32]  # made up
    secret = "0123456789abcdefGHIJ" * 15  # made up
    assert [s.end - s.start for s in candidate_spans(f"session_token_{'x' * 40} = {secret}")] == [300]
    assert [s.end - s.start for s in candidate_spans("Hans Müller, name: Žofie Čapková")] == [11, 13]  # made up
    assert fixed_spans("a" * 100_000 + "@" + "1" * 100_000) == []
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], SCHEMA)
    masked = {r.doc_id: r.text for r in mask(find_personal_data(rows)).collect()}
    assert masked == {1: "Mail <email> or <phone>, card <card>, host 10.0.0.256 and <ip>", 2: None, 3: ""}


def test_capitals_of_all_alphabets():
    every = [chr(c) for c in range(sys.maxunicode + 1)]
    assert re.findall(CAPITAL, "".join(every)) == [c for c in every if c.isupper()]
    begins = [c for c in every if CAPITALISED.fullmatch(f"{c}a {c}a")]
    assert begins == [c for c in every if c.isupper()]
    assert sum(c > "\uffff" for c in CAPITAL) < 100  # these are tried one by one at every character of a text


def test_whole_secrets_are_candidates():
    """Short passwords, bearer tokens, tokens of several parts and tokens with a card number inside; all made up."""
    texts = {
        "password: hunter2secret now": "hunter2secret",
        "Authorization: Bearer abcDEF123456.ghiJKL789.mno_PQR-1.": "abcDEF123456.ghiJKL789.mno_PQR-1",
        "token = ab4111111111111111cdef": "ab4111111111111111cdef",
        "see https://example.org/a1b2c3d4e5f6g7h8": None,
        "colour: lightblue1": None,
    }
    for text, secret in texts.items():
        assert [text[s.start : s.end] for s in candidate_spans(text) if s.marks] == [secret] * (secret is not None), text


@pytest.mark.parametrize("secrets, names, places", [(30, 30, 30), (2, 400, 40), (100, 3, 300), (1, 5, 5)])
def test_votes_decide_at_any_mix_of_kinds(spark, secrets, names, places):
    """Made-up lines whose right answer is known: secrets and names to mask, capitalised places and versions to keep."""
    rng = random.Random(9)
    code = lambda: "a1" + "".join(rng.choices("abcdef0123456789", k=38))
    lines = [(f"the api_key = {code()} is set", "secret") for _ in range(secrets)] + [("my password: hunter2secret", "secret")]
    lines += [(rng.choice(["a letter from {} came", "we met {} there", "signed {}"]).format(rng.choice(["Maria Lopez", "Hans Weber", "Emma Stone"])), "name") for _ in range(names)]
    lines += [(rng.choice(["it rained in {} again", "{} is large", "roads of {}"]).format(rng.choice(["New Haven", "Lake Placid", "Grand Rapids"])), "") for _ in range(places)]
    lines += [("colour: light-blue-and-dark-green", "")] * places
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(lines)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask(find_personal_data(rows)).collect()}
    wrong = {(text, masked[k]) for k, (text, kind) in enumerate(lines) if (f"<{kind}>" in masked[k]) != bool(kind) or not kind and masked[k] != text}
    assert not wrong


def test_license_places_and_notices(spark):
    texts = ["x the MIT-License mit license", "General public\nlicense", None, "", "Licensed under CC BY-NC 4.0.", "license mit"]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(p.start, p.label) for p in found[0].places] == [(2, "mit"), (4, "mit")]
    assert [(p.start, p.label) for p in found[1].places] == [(0, "gpl")]
    assert [n.label for n in found[4].notices] == ["cc-by-nc"] and [found[k].n_words for k in range(6)] == [6, 3, 0, 0, 7, 2]


def test_wrapped_license_notices(spark):
    texts = [
        "Copyright\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal",
        "word " * 500 + "\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in found} == {0: ["bsd"], 1: ["mit"], 2: ["gpl"]}


def test_spelling_automaton_accepts_one_edit():
    automaton = SpellingAutomaton(["idiot", "ab"], stems=["vex"])
    spelled = "idiot idot idiiot 1diot IDIOT idxxt ab abc vexing vax".split()
    data = np.frombuffer(" ".join(spelled).encode(), np.uint8)
    found = split_words(pa.array([" ".join(spelled)]))
    assert automaton.read(data, found.start, found.end).tolist() == [1, 2, 2, 2, 1, 0, 1, 0, 1, 0]


def test_spelling_automaton_counts_letters():
    """Random spellings over letters of one to four bytes, against all edits of the lexicon's words."""
    letters, rng = "aeéßж語😀", random.Random(5)
    lexicon = ["estúpido", "idiot", *("".join(rng.choices(letters, k=6)) for _ in range(5))]
    near = {w[:k] + c + w[k + cut :] for w in lexicon for k in range(len(w) + 1) for cut in (0, 1) for c in ["", *letters, "ó", "u", "x"]}
    spelled = ["estupido", "ESTÚPIDO", "idiót", "idióts"] + rng.sample(sorted(near), 300)
    spelled += ["".join(rng.choice([c, c, c, rng.choice(letters)]) for c in rng.choice(lexicon)) for _ in range(300)]
    text = " ".join(spelled)
    found = split_words(pa.array([text]))
    got = SpellingAutomaton(lexicon).read(np.frombuffer(text.encode(), np.uint8), found.start, found.end)
    assert got.tolist() == [1 if w.lower() in lexicon else 2 if w in near else 0 for w in spelled]
