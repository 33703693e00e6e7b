"""Language identification with Bloom filters that hold one bit per language.

Each cell of the filter is a bitmask of languages, in as many 64-bit words as they need. The masks at an n-gram's cells, combined by
AND, name all languages that use the n-gram in one lookup. A text's language is the one with
the most n-grams, after subtracting the hits expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns
from tripmart.llm.words import byte_codes, mixed, text_bytes, text_slices

#: Bytes in an n-gram; characters that are no letters all count as word edges.
GRAM = 5
#: Labelled documents per language that the filters learn from.
SAMPLE_DOCS = 1500
#: A language uses an n-gram if its rate there is at least this part of the highest rate.
RATE_SHARE = 0.3
MIN_COUNT = 3
#: Text looked at together; n-grams, hashes and masks take about a hundred times its size.
SLICE_BYTES = 1 << 19
CELL_BITS = 20
PROBES = 2
EDGE = " " * (GRAM - 3)
WORD_BITS = 64

LETTERS = byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams with three letters at least, as integers, and the first n-gram of each text."""
    # The spaces give every text word edges and keep n-grams from reaching into the next text.
    data, offsets = text_bytes(pc.binary_join_element_wise(EDGE, texts.fill_null(""), EDGE, ""))
    coded = LETTERS[data]
    n = max(len(coded) - GRAM + 1, 0)
    keys, letters = np.zeros(n, np.uint64), np.zeros(n, np.uint8)
    for k in range(GRAM):
        part = coded[k : k + n]
        keys = (keys << np.uint64(8)) | part
        letters += part != 0
    at = np.flatnonzero(letters >= 3)
    return keys[at], np.searchsorted(at, offsets)


@dataclass
class LanguageFilter:
    """Languages, their masks (word, cell), and for each language the share of n-grams that hit by chance."""

    languages: list[str]
    cells: np.ndarray
    by_chance: np.ndarray

    @staticmethod
    def places(keys: np.ndarray) -> Iterator[np.ndarray]:
        h = mixed(keys)
        for k in range(PROBES):
            yield (h >> np.uint64(k * 32)) & np.uint64((1 << CELL_BITS) - 1)

    @classmethod
    def build(cls, rows: list[tuple[int, list[str]]]) -> LanguageFilter:
        languages = sorted({x for _, own in rows for x in own})
        bit = {x: 1 << i for i, x in enumerate(languages)}
        keys = np.array([k for k, _ in rows], np.int64).view(np.uint64)
        masks = [sum(bit[x] for x in own) for _, own in rows]
        places = list(cls.places(keys))
        cells = np.zeros((-(-len(languages) // WORD_BITS), 1 << CELL_BITS), np.uint64)
        for w, word in enumerate(cells):
            own = np.array([m >> w * WORD_BITS & (1 << WORD_BITS) - 1 for m in masks], np.uint64)
            for place in places:
                np.bitwise_or.at(word, place, own)
        filled = [np.mean(cls.bits(cells[i // WORD_BITS], i)) for i in range(len(languages))]
        return cls(languages, cells, np.array(filled) ** PROBES)

    @staticmethod
    def bits(words: np.ndarray, language: int) -> np.ndarray:
        return (words >> np.uint64(language % WORD_BITS)) & np.uint64(1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (its share of all languages' hits) and coverage (its share of n-grams)."""
        keys, first = grams(texts)
        places = list(self.places(keys))
        n = np.diff(first).astype(float)
        hits = np.zeros((len(self.languages), len(texts)))
        for i, by_chance in enumerate(self.by_chance):
            if i % WORD_BITS == 0:
                masks = np.bitwise_and.reduce([self.cells[i // WORD_BITS][place] for place in places])
            found = np.diff(np.concatenate([[0], np.cumsum(self.bits(masks, i), dtype=np.int64)])[first])
            hits[i] = np.maximum(found - n * by_chance, 0) / (1 - by_chance)
        best = hits.argmax(0)
        top = hits[best, np.arange(len(texts))]
        total = hits.sum(0)
        score = np.divide(top, total, out=np.zeros(len(texts)), where=total > 0)
        coverage = np.minimum(np.divide(top, n, out=np.zeros(len(texts)), where=n > 0), 1)
        return [self.languages[i] for i in best], score, coverage


def learn_filter(labelled: DataFrame, text: str, language: str, sample_key: Column, sample_docs: int = SAMPLE_DOCS) -> LanguageFilter | None:
    """Filters from about `sample_docs` documents per language, drawn by a hash of `sample_key`.

    Rows without a text or language are left out; None if no row is left, or no n-gram is frequent enough.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"), F.pmod(F.xxhash64(sample_key), F.lit(1 << 30)).alias("draw"))
    sizes = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return None
    limits = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1, sample_docs / n) * (1 << 30)))])
    sample = rows.where(F.col("draw") < limits[F.col("language")]).select("text", "language")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0, SLICE_BYTES):
                keys, first = grams(part.column(0))
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                names = np.array(part.column(1).to_pylist(), object)
                for name in sorted(set(names)):
                    found, n = np.unique(keys[names[owner] == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["language", "gram", "n"])

    counts = sample.mapInArrow(count, "language string, gram long, n long").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    totals = {r.language: r.n for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return None
    rate = F.col("n") / F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, float(n))])[F.col("language")]
    by_gram = counts.withColumn("rate", rate).groupBy("gram").agg(F.sum("n").alias("n"), F.max("rate").alias("top"), F.collect_list(F.struct("language", "rate")).alias("uses"))
    chosen = by_gram.where(F.col("n") >= MIN_COUNT).select("gram", F.transform(F.filter("uses", lambda u: u["rate"] >= F.col("top") * RATE_SHARE), lambda u: u["language"]).alias("languages"))
    uses = [(r.gram, r.languages) for r in chosen.collect()]
    return LanguageFilter.build(uses) if uses else None


def identify_languages(docs: DataFrame, model: LanguageFilter | None, text: str = "text") -> DataFrame:
    """Every document with `lang_pred`, `score` and `coverage`; input columns with these names are replaced.

    `lang_pred` is `und`, with scores of 0, for texts that are null or have no letters, or if
    there was nothing to learn from. Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(at)
        lettered = np.array([x is not None and any(map(str.isalpha, x)) for x in texts.to_pylist()], bool)
        if shared.value is None:
            lettered[:] = False
            return [pa.array(["und"] * len(texts), pa.string())] + [pa.array(np.zeros(len(texts)))] * 2
        names, score, coverage = shared.value.predict(texts)
        return [pa.array([x if yes else "und" for x, yes in zip(names, lettered, strict=True)], pa.string()), pa.array(score * lettered), pa.array(coverage * lettered)]

    return add_columns(docs, text, "lang_pred string, score double, coverage double", make, SLICE_BYTES)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learned from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_filter(docs.where(~held_out), "text", "lang", F.col("doc_id"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "coverage")
