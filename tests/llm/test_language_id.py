import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm.language_id import SLICE_BYTES, identify_languages, learn_filter

# Made-up word lists stand for languages.
WORDS = {"aa": "the quick brown fox jumps over lazy dogs while singing", "bb": "der schnelle braune fuchs springt über faule hunde und singt", "cc": "быстрая лиса прыгает через ленивых собак"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, " ".join(sorted(words.split(), key=lambda w: hash((i * 7 + len(w)) % 11))), lang) for i in range(30) for lang, words in WORDS.items()]
    return spark.createDataFrame([*rows, (99, None, "aa"), (98, "text", None)], "doc_id long, text string, lang string")


def test_held_out_texts(spark, labelled):
    model = learn_filter(labelled, "text", "lang", F.col("doc_id"))
    texts = ["Singing DOGS jump over the fox", "hunde springt über und singt", "собак лиса", None, "", "123 — !!", "fox", "dogs " * 50000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, score string")
    rows = sorted(identify_languages(docs, model).collect())
    assert [r.lang_pred for r in rows] == ["aa", "bb", "cc", "und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 and 0 <= r.coverage <= 1 for r in rows)
    assert [r.score for r in rows[3:6]] == [0, 0, 0]


def test_nothing_to_learn_from(spark, labelled):
    assert learn_filter(labelled.limit(0), "text", "lang", F.col("doc_id")) is None
    assert {r.lang_pred for r in identify_languages(labelled, None).collect()} == {"und"}


def test_neighbours_do_not_matter(spark, labelled):
    model = learn_filter(labelled, "text", "lang", F.col("doc_id"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["fox", "hunde und", "лиса", "a b"] * 3)], "id int, text string")
    one, many = (sorted(identify_languages(docs.repartition(n), model).collect()) for n in (1, 8))
    assert one == many


def test_more_languages_than_a_mask_word_has_bits(spark):
    # Made-up words, each repeated, stand for 130 languages.
    words = {f"l{i:03}": "".join(chr(97 + (i * k + k * k) % 26) for k in (3, 5, 7, 11, 17, 19)) + chr(0x3B1 + i % 24) * 3 + chr(0x430 + i // 24) * 3 for i in range(130)}
    labelled = spark.createDataFrame([(i, f"{word} " * 5, lang) for i, (lang, word) in enumerate(words.items())], "doc_id long, text string, lang string")
    model = learn_filter(labelled, "text", "lang", F.col("doc_id"))
    assert {r.lang: r.lang_pred for r in identify_languages(labelled, model).collect()} == {x: x for x in words}


def test_labels_without_a_frequent_ngram(spark):
    labelled = spark.createDataFrame([(1, "hello", "aa"), (2, "ok", "bb")], "doc_id long, text string, lang string")
    model = learn_filter(labelled, "text", "lang", F.col("doc_id"))
    assert model is None
    assert {r.lang_pred for r in identify_languages(labelled, model).collect()} == {"und"}


def test_numbers_in_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("en", "plain words here again"), ("en", "plain words here again and again plain words here")], "lang string, text string")
    model = learn_filter(docs, "text", "lang", F.col("text"))
    asked = spark.createDataFrame([("\u00bd \u00b2 \u2460 12",), ("\u00aa",), ("x",)], "text string")
    assert {r.text: r.lang_pred for r in identify_languages(asked, model).collect()} == {"\u00bd \u00b2 \u2460 12": "und", "\u00aa": "en", "x": "en"}


def test_a_slice_of_texts_takes_little_memory(spark, labelled):
    model = learn_filter(labelled, "text", "lang", F.col("doc_id"))
    texts = pa.array(["word " * 2000] * (SLICE_BYTES // 10_000))
    tracemalloc.start()
    try:
        model.predict(texts)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
