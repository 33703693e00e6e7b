"""Log-probabilities of texts under a bigram model learned from the corpus itself.

A word's probability mixes its relative frequency after the word before it, its frequency
overall, and an equal share for every word. The weights depend on how often the word before
was seen, and are learned by expectation-maximisation on documents whose own counts are left out.

The counts grow with the corpus, so no machine holds them all. Documents are packed into parts
of a few megabytes. A part asks for the counts of its distinct words and word pairs, as short
hashes in order; these are added up by ranges of hashes, and each part gets its totals back in
the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import grouped, store_in_buckets
from tripmart.llm.words import find_words, mixed, text_slices
from tripmart.session import checkpoint_root

PART_BYTES = 8 << 20
#: Documents in a bucket of stored parts.
BUCKET_DOCS = 5_000
#: Parts whose keys would fill one range: what one machine adds up in one go.
RANGE_PARTS = 4
#: Contexts seen up to 1, 3, 7, ... times share weights.
BUCKETS = 21
START, END = np.uint64(0x5741525453), np.uint64(0x444E45)
_LOW = np.uint64((1 << 48) - 1)
WORD, PAIR = 0, 1
#: Steps per doubling in which probability ratios are counted for the weights.
_STEPS = 8
_NEVER = -(1 << 15)


@dataclass
class Tokens:
    """Words and ends of some documents, in order, with the word before each."""

    word: np.ndarray
    before: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Tokens:
        words = find_words(texts)
        ends = words.first[1:] + np.arange(len(texts))  # each text's end moves later words by one
        word = np.insert(words.hashes, words.first[1:], END)
        before = np.concatenate([[START], word[:-1]]) if len(word) else word
        before[ends[:-1] + 1] = START
        counts = words.counts + 1
        return cls(word, before, np.repeat(np.arange(len(texts)), counts), counts)

    def keys(self, kind: int, ranges: int) -> np.ndarray:
        """Words or pairs as integers: the range in 16 bits, then 48 bits of the hash."""
        h = mixed(self.word if kind == WORD else self.before * np.uint64(0x9E3779B97F4A7C15) + self.word)
        return (((h >> np.uint64(48)) * np.uint64(ranges) >> np.uint64(16)) << np.uint64(48)) | (h & _LOW)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys of one range as differences, in as many bytes as the largest one needs."""
    gaps = np.diff(keys & _LOW, prepend=np.uint64(0))
    width = max(1, -(-int(gaps.max()).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1).T
    return np.cumsum(out.view("<u8").ravel(), dtype=np.uint64)


def squeezed(counts: np.ndarray) -> bytes:
    """Counts are mostly small, so they take few bits."""
    return zstandard.compress(counts.astype("<u4").tobytes(), 1)


def spread(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4")


def pack_documents(docs: DataFrame, n_docs: int) -> DataFrame:
    """Rows (part, docs): consecutive documents, compressed. Parts stay in place when their counts arrive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in text_slices(batch, batch.schema.names.index("text"), PART_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "docs"])
                part += 1

    return store_in_buckets(docs.mapInArrow(run, "part long, docs binary"), "part", n_docs // BUCKET_DOCS + 1, "text_parts")


def unpack(row: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(row.as_buffer()).read_next_batch()


def count_totals(parts: DataFrame, ranges: int) -> DataFrame:
    """For each part, kind and range: the corpus's counts of the part's keys, in order.

    A row with part -1 holds the number of different keys seen in training, and their sum.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in zip(batch.column("part"), batch.column("docs"), strict=True):
                docs = unpack(data)
                tokens = Tokens.read(docs.column("text"))
                trained = ~docs.column("held_out").to_numpy(zero_copy_only=False)[tokens.owner]
                for kind in (WORD, PAIR):
                    keys = tokens.keys(kind, ranges)
                    all_keys = np.sort(keys)
                    all_keys = all_keys[np.concatenate([[True], all_keys[1:] != all_keys[:-1]])]
                    seen, n = np.unique(keys[trained], return_counts=True)
                    counts = np.zeros(len(all_keys), np.uint32)
                    counts[np.searchsorted(all_keys, seen)] = n
                    place = (all_keys >> np.uint64(48)).astype(np.int64)
                    cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
                    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place[cuts[:-1]] * 2 + kind), pa.array([part.as_py()] * len(spans)), pa.array([packed(all_keys[a:b]) for a, b in spans], pa.binary()), pa.array([squeezed(counts[a:b]) for a, b in spans], pa.binary())],
                        ["task", "part", "keys", "n"],
                    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "task"):
            task = group.column("task")[0].as_py()
            keys = [unpacked(x) for x in group.column("keys").to_pylist()]
            n = np.concatenate([spread(x) for x in group.column("n").to_pylist()])
            every, at = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(at, n, len(every)).astype(np.int64)
            ends = np.cumsum([len(x) for x in keys])[:-1]
            answers = [squeezed(x) for x in np.split(totals[at], ends)]
            rows = len(keys)
            summary = [np.array([(totals > 0).sum(), totals.sum()], np.int64).tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*group.column("part").to_pylist(), -1]), pa.array([task % 2] * (rows + 1), pa.int32()), pa.array([task // 2] * (rows + 1), pa.int32()), pa.array(answers + summary, pa.binary())],
                ["part", "kind", "place", "totals"],
            )

    asked = parts.select("part", "docs").mapInArrow(ask, "task long, part long, keys binary, n binary")
    return asked.repartition("task").sortWithinPartitions("task").mapInArrow(add_up, "part long, kind int, place int, totals binary").checkpoint()


def with_totals(parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Parts with their totals as one array of (kind, place, totals), in order."""
    answers = totals.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("kind", "place", "totals"))).alias("answers"))
    return parts.join(answers.hint("shuffle_hash"), "part").select("docs", F.expr("transform(filter(answers, a -> a.kind = 0), a -> a.totals)").alias("words"), F.expr("transform(filter(answers, a -> a.kind = 1), a -> a.totals)").alias("pairs"))


@dataclass
class Mixture:
    """Corpus totals, and per bucket the weights of pair, word and equal share."""

    tokens: int
    vocabulary: int
    weights: np.ndarray

    def shares(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray, tokens: int | np.ndarray) -> np.ndarray:
        after = np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0)
        return np.stack([after, word / np.maximum(tokens, 1), np.full(len(pair), 1 / (self.vocabulary + 1))])


def bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)


def looked_up(row: int, batch: pa.RecordBatch, ranges: int, starts: int) -> tuple[pa.RecordBatch, Tokens, dict[str, np.ndarray]]:
    """A part's documents and tokens, with the corpus's counts of each token, pair and word before."""
    docs = unpack(batch.column("docs")[row])
    tokens = Tokens.read(docs.column("text"))
    counts = {}
    for kind, name in ((WORD, "words"), (PAIR, "pairs")):
        _, at = np.unique(tokens.keys(kind, ranges), return_inverse=True)
        counts[name] = np.concatenate([spread(x) for x in batch.column(name)[row].as_py()]).astype(np.int64)[at]
    before = np.concatenate([[0], counts["words"][:-1]])
    before[tokens.before == START] = starts
    return docs, tokens, counts | {"before": before}


def learn_weights(parts: DataFrame, ranges: int, mixture: Mixture, starts: int) -> np.ndarray:
    """Weights that make training documents likely under the counts of all other documents."""

    def own(tokens: Tokens, keys: np.ndarray) -> np.ndarray:
        _, at, n = np.unique(mixed(keys + tokens.owner.astype(np.uint64) * END), return_inverse=True, return_counts=True)
        return n[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs, tokens, counts = looked_up(row, batch, ranges, starts)
                trained = ~docs.column("held_out").to_numpy(zero_copy_only=False)[tokens.owner]
                own_words = own(tokens, tokens.keys(WORD, ranges))
                own_before = np.where(tokens.before == START, 1, np.concatenate([[0], own_words[:-1]]))
                before = np.maximum(counts["before"] - own_before, 0)[trained]
                shares = mixture.shares((counts["pairs"] - own(tokens, tokens.keys(PAIR, ranges)))[trained], before, (counts["words"] - own_words)[trained], mixture.tokens - tokens.counts[tokens.owner][trained])
                with np.errstate(divide="ignore"):
                    ratios = np.log2(shares[:2] / shares[2]) * _STEPS
                steps = np.where(np.isfinite(ratios), np.rint(ratios), _NEVER).astype(np.int64)
                # One integer for each combination sorts far faster than a column of three.
                at, n = np.unique((bucket(before) << 34) + ((steps[0] - _NEVER) << 17) + steps[1] - _NEVER, return_counts=True)
                found = [at >> 34, (at >> 17 & (1 << 17) - 1) + _NEVER, (at & (1 << 17) - 1) + _NEVER]
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(n)], ["bucket", "pair", "word", "n"])

    # At most one row for each bucket and pair of steps, however large the corpus.
    rows = parts.mapInArrow(run, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow()
    at, pair, word, n = (rows.column(c).to_numpy() for c in ("bucket", "pair", "word", "n"))
    shares = np.stack([np.where(x == _NEVER, 0, 2.0 ** (x / _STEPS)) for x in (pair, word)] + [np.ones(len(n))])
    weights = np.full((3, BUCKETS), 1 / 3)
    for _ in range(100):
        parts_of = weights[:, at] * shares
        parts_of *= n / parts_of.sum(0)
        found = np.stack([np.bincount(at, x, BUCKETS) for x in parts_of]) + 1e-3 / 3
        weights = found / found.sum(0)
    return weights


def score_documents(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Words stand between white space, with A-Z in lower case; each text ends in one more token.
    A null text is empty. Rows for which `held_out` isn't true are learned from. `base_score`
    is the sum of log10 of add-one word frequencies, `score` that of the mixture's
    probabilities. Repeated rows count as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    parts = pack_documents(rows, rows.count())
    ranges = min(parts.count() // RANGE_PARTS + 1, 1 << 16)
    totals = count_totals(parts, ranges)
    summary = [np.frombuffer(r.totals, np.int64) for r in totals.where("part = -1 and kind = 0").select("totals").collect()]
    vocabulary, tokens = (int(x) for x in np.sum(summary, axis=0)) if summary else (0, 0)
    starts = rows.where(~F.col("held_out")).count()
    mixture = Mixture(tokens, vocabulary, np.full((3, BUCKETS), 1 / 3))
    mixture.weights = learn_weights(with_totals(parts, totals), ranges, mixture, starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs, own, counts = looked_up(row, batch, ranges, starts)
                shares = mixture.shares(counts["pairs"], counts["before"], counts["words"], tokens)
                likely = np.log10((mixture.weights[:, bucket(counts["before"])] * shares).sum(0))
                base = np.log10((counts["words"] + 1) / (tokens + vocabulary + 1))
                add = lambda x: np.bincount(own.owner, x, len(docs))
                known = add(counts["words"] > 0).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id"), docs.column("held_out"), pa.array(own.counts, pa.int64()), pa.array(known), pa.array(np.full(len(docs), tokens)), pa.array(add(base)), pa.array(add(likely))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return with_totals(parts, totals).mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is never learned from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
