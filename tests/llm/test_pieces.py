import random

import sentencepiece

from tripmart.llm.pieces import PieceCoder, decode_pieces, default_model, encode_pieces

TEXTS = [
    "The quick  brown fox\njumps\tover 12.5 größere Hunde",
    "   leading and trailing   ",
    " ",
    "",
    None,
    "a▁b ▁",
    "日本語 😀 é \x00  ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "x" * 50000,
    "word " * 20000,
]


def random_texts():
    draw = random.Random(3)
    return ["".join(draw.choices(["the", "re", "ing", "an", "d", " ", "  ", "é", "S", "st", "\n", "."], k=60)) for _ in range(300)]


def test_ids_are_the_librarys_and_texts_come_back(spark):
    own = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = TEXTS + random_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "decoded int, text string")
    rows = {r.text: r for r in decode_pieces(encode_pieces(docs, check="same")).collect()}
    for text in texts:
        assert rows[text].decoded == (text or "")
        assert rows[text].same
        if text and "▁" not in text:
            assert rows[text].piece_ids == own.encode(text), text[:60]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, piece_ids string")
    assert decode_pieces(encode_pieces(docs)).collect() == []


def test_rare_words_are_not_kept():
    with open(default_model(), "rb") as f:
        coder = PieceCoder(f.read())
    for start in range(0, 240_000, 40_000):
        coder.encode([" ".join(map(str, range(start, start + 40_000)))])
    assert len(coder.known) < 150_000
