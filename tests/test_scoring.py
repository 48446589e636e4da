"""Scorers with small lexicons built by the test (made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skylark.operators import scoring
from skylark.operators.lexicons import load_emoji_lexicon, load_polarity_lexicon, load_word_lists


@pytest.fixture(scope="module")
def plex(spark):
    rows = [
        ("good", "JJ", 0.5, 0.6, 1.0, False), ("great", "JJ", 0.75, 0.7, 1.0, False),
        ("love", "JJ", 0.5, 0.6, 1.0, False), ("bad", "JJ", -0.5, 0.6, 1.0, False),
        ("awful", "JJ", -1.0, 1.0, 1.0, False), ("sad", "JJ", -0.5, 0.6, 1.0, False),
        ("very", "RB", 0.2, 0.3, 1.5, False), ("not", "RB", 0.0, 0.0, 1.0, True),
        ("never", "RB", 0.0, 0.0, 1.0, True),
        # two senses of one word: polarity and intensity are averaged
        ("fine", "NN", 0.4, 0.5, 1.0, False), ("fine", "JJ", 0.2, 0.5, 1.0, False),
    ]
    df = spark.createDataFrame(rows, "word string, tag string, polarity double, subjectivity double, intensity double, negator boolean")
    return load_polarity_lexicon(df)


def posts_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")


@pytest.mark.parametrize("text, polarity, label", [
    ("not good.", -0.25, "neg"),
    ("very good. awful end.", -0.125, "neg"),
    ("good. plain.", 0.25, "pos"),
    ("http://a http://b", 0.0, "neu"),
    ("not very good", -0.375, "neg"),
    ("very awful", -1.0, "neg"),
    ("fine", 0.3, "pos"),
    ("good bad", 0.0, "neu"),
])
def test_text_sentiment(spark, plex, text, polarity, label):
    row = scoring.text_sentiment(posts_df(spark, [text]), plex).first()
    assert abs(row["polarity"] - polarity) < 1e-12
    assert row["text_sentiment"] == label


def test_dropped_posts_have_no_score(spark, plex):
    out = scoring.text_sentiment(posts_df(spark, ["http://a", "", "http://a😀", None]), plex)
    assert out.count() == 0


@pytest.fixture(scope="module")
def lists(spark):
    rows = [("positive", 1, "good"), ("positive", 2, "great"), ("positive", 3, "love"),
            ("negative", 1, "bad"), ("negative", 2, "awful"), ("negative", 3, "sad"),
            ("positive", 4, "both"), ("negative", 4, "both"), ("positive", 5, "good")]
    return load_word_lists(spark.createDataFrame(rows, "list_name string, line_no int, line string"))


@pytest.mark.parametrize("text, score, label", [
    ("good good bad", 1 / 3, "pos"),
    ("Good good.", 0.0, "neu"),
    ("both", 1.0, "pos"),
    ("", 0.0, "neu"),
    ("good  bad bad", -1 / 4, "neg"),
    ("good\tgood", 0.0, "neu"),
])
def test_wordlist_sentiment(spark, lists, text, score, label):
    row = scoring.wordlist_sentiment(posts_df(spark, [text]), lists).first()
    assert abs(row["score"] - score) < 1e-12 and row["wordlist_sentiment"] == label


@pytest.fixture(scope="module")
def elex(spark):
    rows = [("😀", "pos"), ("👍", "pos"), ("😢", "neg"), ("🚗", "neu")]
    return load_emoji_lexicon(spark.createDataFrame(rows, "emoji string, label string"))


def test_emoji_labels(spark, elex):
    texts = ["x 😀", "x 😀😢", "x 👍🏽", "x 🚗", "x 😀😀", "no emoji", "http://a😀 y"]
    got = {r["post_id"]: (r["emoji"], r["emoji_sentiment"]) for r in scoring.emoji_sentiment(posts_df(spark, texts), elex).collect()}
    assert got == {0: ("😀", "pos"), 1: ("😀😢", "neg"), 2: ("👍🏽", "neu"), 3: ("🚗", "neu"), 4: ("😀😀", "pos"), 6: ("😀", "pos")}
    compat = {r["post_id"]: r["emoji_sentiment"] for r in scoring.emoji_sentiment_compat(posts_df(spark, texts)).collect()}
    assert compat == {0: "neg", 1: "neu", 2: "neu", 3: "neg", 4: "neu", 6: "neg"}


def test_explode_matches_extract(spark):
    texts = ["a😀b😀😢", "none", None, "👍🏽"]
    df = posts_df(spark, texts)
    rows = [(r["post_id"], r["pos"], r["emoji"]) for r in scoring.explode_emojis(df).orderBy("post_id", "pos").collect()]
    assert rows == [(0, 0, "😀"), (0, 1, "😀"), (0, 2, "😢"), (3, 0, "\U0001F44D"), (3, 1, "\U0001F3FD")]
    sizes = scoring.extract_emojis(df).agg(F.sum(F.size("emojis"))).first()[0]
    assert sizes == len(rows)


def test_join_scorers_match_literal_scorers(spark, small_dir):
    """Lexicons kept as tables (forced with a zero bound) give the same results as embedded ones."""
    from skylark.operators.lexicons import PolarityTable, WordTable, EmojiTable
    from skylark.sources.tables import read_table

    posts = read_table(spark, small_dir, "posts")
    lex_df = read_table(spark, small_dir, "polarity_lexicon")
    words_df = read_table(spark, small_dir, "word_lists")
    emoji_df = read_table(spark, small_dir, "emoji_lexicon")
    small = (load_polarity_lexicon(lex_df), load_word_lists(words_df), load_emoji_lexicon(emoji_df))
    large = (load_polarity_lexicon(lex_df, 0), load_word_lists(words_df, 0), load_emoji_lexicon(emoji_df, 0))
    assert isinstance(large[0], PolarityTable) and isinstance(large[1], WordTable) and isinstance(large[2], EmojiTable)

    def rows(df, cols):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())

    cols = ["post_id", "polarity", "text_sentiment"]
    assert rows(scoring.text_sentiment(posts, small[0]), cols) == rows(scoring.text_sentiment(posts, large[0]), cols)
    cols = ["post_id", "sentence_no", "polarity"]
    assert rows(scoring.sentence_polarity(posts, small[0]), cols) == rows(scoring.sentence_polarity(posts, large[0]), cols)
    cols = ["post_id", "score", "wordlist_sentiment"]
    assert rows(scoring.wordlist_sentiment(posts, small[1]), cols) == rows(scoring.wordlist_sentiment(posts, large[1]), cols)
    cols = ["post_id", "wordlist_sentiment"]
    assert rows(scoring.with_wordlist_label(posts, small[1]), cols) == rows(scoring.with_wordlist_label(posts, large[1]), cols)
    cols = ["post_id", "emoji", "emoji_sentiment"]
    assert rows(scoring.emoji_sentiment(posts, small[2]), cols) == rows(scoring.emoji_sentiment(posts, large[2]), cols)
    cols = ["post_id", "created_at", "polarity", "text_sentiment", "emoji", "emoji_sentiment"]
    assert rows(scoring.enrich(posts, small[0], small[2]), cols) == rows(scoring.enrich(posts, large[0], large[2]), cols)


def test_word_list_files(spark, tmp_path):
    from skylark.sources.lexicon_files import read_word_list_files

    # Made-up word files for the test: repeats, a capitalised copy, padding, a word on both lists.
    (tmp_path / "pos.txt").write_text("good\ngreat\nGood\n great\nboth\ngood\n", encoding="utf-8")
    (tmp_path / "neg.txt").write_text("bad\nboth\nawful \n", encoding="utf-8")
    lists = load_word_lists(read_word_list_files(spark, str(tmp_path / "pos.txt"), str(tmp_path / "neg.txt")))
    assert lists.positive == {"good", "great", "Good", " great", "both"}
    assert lists.negative == {"bad", "awful "}
    row = scoring.wordlist_sentiment(posts_df(spark, ["both bad bad good"]), lists).first()
    assert row["score"] == 0.0 and row["wordlist_sentiment"] == "neu"


def test_joined_stop_words_match_embedded(spark, small_dir):
    """A stop-word list kept as a table (forced with a zero bound) gives the same terms."""
    from collections import Counter

    from skylark.operators import terms
    from skylark.operators.lexicons import StopWordTable, load_stop_words
    from skylark.sources.tables import read_table

    posts = scoring.scored(read_table(spark, small_dir, "posts"))
    stops_df = read_table(spark, small_dir, "stop_words")
    small, large = load_stop_words(stops_df), load_stop_words(stops_df, 0)
    assert isinstance(large, StopWordTable) and isinstance(small, list)
    a = {r["post_id"]: list(r["terms"]) for r in terms.english_terms(posts, small).collect()}
    b = {r["post_id"]: list(r["terms"]) for r in terms.english_terms(posts, large).collect()}
    assert a == b
    ca = Counter(r["term"] for r in terms.term_rows(posts, small, []).collect())
    cb = Counter(r["term"] for r in terms.term_rows(posts, large, []).collect())
    assert ca == cb
