"""SentencePiece ids of whole texts, and texts from ids, for byte-pair models.

A model's encoding of a word has the encodings of its prefixes inside it: it is the encoding
of some prefix plus one piece, and only one piece fits. So a forward pass stores the last
piece of every prefix. Words are sorted, and each starts from the table of the one before it,
as far as the two begin alike; this walks the trie of all words depth-first.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns

SPACE = "▁"
#: Stands for a SPACE sign that is in a text itself. No text holds half a surrogate pair.
LITERAL = "\ud800"
#: Encoded words that a worker remembers; beyond it, only those of the latest texts are.
WORDS = 100_000
#: Pairs of neighbouring pieces that a worker remembers.
PAIRS = 400_000
#: Longer words, in characters, are encoded anew each time, so that memory stays bounded.
LONGEST_KNOWN = 100
#: Text encoded together; its words, as Python strings, take about thirty times its size.
SLICE_BYTES = 1 << 20


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder:
    """Encodes as the model's own library does, but for SPACE signs in a text, which stay apart from spaces."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        self.special = {i for i in ids if own.is_control(i) or own.is_unknown(i) or own.is_unused(i)}
        self.bytes = {int(own.id_to_piece(i)[3:-1], 16): i for i in ids if own.is_byte(i)}
        self.ids = {own.id_to_piece(i): i for i in ids if i not in self.special and not own.is_byte(i)}
        if len(self.bytes) < 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model must fall back to bytes and keep words apart")
        #: Each piece as one string, which all that is remembered refers to.
        self.own = {piece: piece for piece in self.ids}
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.score = {piece: own.get_score(i) for piece, i in self.ids.items()}
        # White space that no longer piece holds parts words as well.
        alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.ids if len(piece) > 1))
        self.word = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        by_end = defaultdict(set)
        for piece in self.ids:
            if len(piece) > 1:
                by_end[piece[-2:]].add(len(piece))
        #: Lengths of the pieces that end in two given characters, longest first.
        self.lengths = {end: sorted(found, reverse=True) for end, found in by_end.items()}
        #: The bytes that each id stands for.
        self.raw = np.full(len(ids), b"", dtype=object)
        for b, i in self.bytes.items():
            self.raw[i] = bytes([b])
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that form the best-scored piece, again and again."""
        parts = list(text)
        while True:
            found = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces are the encoding of their joined text; `left` is empty at a word's start."""
        pair = (left, right)
        if (known := self.adjacent.get(pair)) is None:
            if len(self.adjacent) >= PAIRS:
                self.adjacent.clear()
            known = self.adjacent[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def last_piece(self, word: str, end: int, last: list[str]) -> str:
        for length in self.lengths.get(word[end - 2 : end], ()) if end > 1 else ():
            piece = self.own.get(word[end - length : end]) if length <= end else None
            if piece and self.stay_apart(last[end - length], piece):
                return piece
        return self.own.get(word[end - 1], word[end - 1])

    def encode_words(self, words: Iterable[str]) -> None:
        """Remember the ids of words that aren't known yet."""
        before, last = "", [""]  # last[i]: the last piece of the first i characters
        for word in sorted(words):
            alike = len(os.path.commonprefix((before, word)))
            del last[alike + 1 :]
            for end in range(alike + 1, len(word) + 1):
                last.append(self.last_piece(word, end, last))
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            self.known[word] = b"".join([self.packed.get(piece) or self.byte_ids(piece) for piece in reversed(pieces)])
            before = word

    def byte_ids(self, character: str) -> bytes:
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in (SPACE if character == LITERAL else character).encode())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as four-byte integers."""
        marked = [self.word.findall(SPACE + x.replace(SPACE, LITERAL).replace(" ", SPACE)) if x else [] for x in texts]
        words = set(chain.from_iterable(marked))
        if len(self.known) >= WORDS:
            self.known = {word: self.known[word] for word in words if word in self.known}
        self.encode_words(words.difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in marked]
        for word in words:
            if len(word) > LONGEST_KNOWN:
                del self.known[word]
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text; control pieces and numbers that are no ids have none. Bytes that are no UTF-8 become U+FFFD."""
        own = np.asarray(ids, dtype=np.int64)
        if own.size and (own.min() < 0 or own.max() >= len(self.raw)):
            own = own[(own >= 0) & (own < len(self.raw))]
        return b"".join(self.raw[own].tolist()).decode(errors="replace")[1:]


@functools.lru_cache(1)
def load_coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, text: str = "text", model_path: str | None = None, check: str | None = None) -> DataFrame:
    """Every row with `piece_ids array<int>`; null or empty texts have none. An input column of that name is replaced.

    With `check`, a boolean column of that name tells whether the ids decode to just the text (null: empty).
    """
    with open(model_path or default_model(), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    at = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        coder, texts = load_coder(model.value), batch.column(at).to_pylist()
        ids = coder.encode(texts)
        flat = np.frombuffer(b"".join(ids), "<i4")
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        made = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))]
        if check:
            same = [coder.decode(np.frombuffer(own, "<i4")) == (x or "") for own, x in zip(ids, texts, strict=True)]
            made.append(pa.array(same, pa.bool_()))
        return made

    return add_columns(docs, text, "piece_ids array<int>" + (f", `{check}` boolean" if check else ""), make, SLICE_BYTES)


def decode_pieces(encoded: DataFrame, ids: str = "piece_ids", output: str = "decoded", model_path: str | None = None) -> DataFrame:
    """Every row with the text of its ids in column `output`; null ids give an empty text."""
    with open(model_path or default_model(), "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in encoded.columns if c != output]
    schema = encoded.select(*kept).schema.add(output, "string")

    def run(batches):
        coder = load_coder(model.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500).select(kept)
                lists = [x.values for x in part.column(ids)]
                texts = ["" if x is None else coder.decode(x.fill_null(-1).to_numpy(zero_copy_only=False)) for x in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, output])

    return encoded.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ids of every document, and whether they decode to just its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, check="round_trip").select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "round_trip", "piece_ids")
