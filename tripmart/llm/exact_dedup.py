"""Documents whose texts are equal up to white space, found by exchanging short fingerprints.

Only texts that may have an equal elsewhere move between machines:

1. Each task replaces white space, merges equal texts of a block of documents and stores what is
   left once. A block's fingerprints are cut to a few bits more than the corpus needs to tell its
   texts apart, sorted, and sent Golomb-coded to the owners of their ranges.
2. Owners answer every block with a bitmap: which of its fingerprints another block sent too.
3. Texts so marked are grouped by their full bytes. All others are known to be the only ones.

The stored texts are bucketed by block, so they stay in place when the bitmaps arrive.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import grouped, store_in_buckets
from tripmart.llm.words import text_bytes, text_slices

#: Text in a block; one longer text is a block of its own.
BLOCK_BYTES = 32 << 20
#: Fingerprints that one owner compares, on average.
OWNED = 1 << 20
#: Extra bits of a fingerprint: one in 4,096 lone texts is taken for a possible copy.
SPARE_BITS = 12
#: Documents in a bucket of stored texts.
BUCKET_DOCS = 50_000
_WHITE = np.zeros(256, np.bool_)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def one_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts with each run of white space replaced by one space."""
    data, offsets = text_bytes(texts)
    white = _WHITE[data]
    again = np.zeros(len(data), np.bool_)
    again[1:] = white[1:] & white[:-1]
    starts = offsets[:-1]
    again[starts[starts < len(data)]] = False
    kept = np.concatenate([[0], np.cumsum(~again)])
    return np.where(white, np.uint8(0x20), data)[~again], kept[offsets]


def golomb_coded(values: np.ndarray, bits: int) -> bytes:
    """Sorted integers below 2**bits as gaps: high parts in unary, low parts in fixed width."""
    gaps = np.diff(values, prepend=0)
    low = max(0, int(math.log2((1 << bits) / len(values) * math.log(2))))
    ones = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1, np.uint8)
    unary[ones] = 1
    rest = (gaps[:, None] >> np.arange(low)) & 1
    return bytes([low]) + np.packbits(np.concatenate([unary, rest.astype(np.uint8).ravel()])).tobytes()


def golomb_decoded(data: bytes, n: int) -> np.ndarray:
    """The n integers behind `golomb_coded`."""
    low = data[0]
    stream = np.unpackbits(np.frombuffer(data, np.uint8, offset=1))
    ones = np.flatnonzero(stream)[:n]
    end = int(ones[-1]) + 1
    rest = stream[end : end + n * low].reshape(n, low).astype(np.int64)
    return np.cumsum(((np.diff(ones, prepend=-1) - 1) << low) + rest @ (1 << np.arange(low)))


def _store_texts(docs: DataFrame, n_docs: int, fingerprint_bits: int, owner_bits: int) -> DataFrame:
    """Each block's different texts with their ids, fingerprint order and digest; a range's first row carries its message."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ids_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")
    ranges = fingerprint_bits - owner_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in text_slices(batch, text_at, BLOCK_BYTES):
                data, offsets = one_space(rows.column(text_at))
                same: dict[bytes, list[int]] = {}
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    same.setdefault(data[a:b].tobytes(), []).append(i)
                digests = [hashlib.sha256(text).digest() for text in same]
                prints = np.array([int.from_bytes(d[:8], "big") >> (64 - fingerprint_bits) for d in digests], np.int64)
                order = np.argsort(prints, kind="stable")
                prints, texts, members = prints[order], list(same), list(same.values())
                owner = prints >> ranges
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sizes = np.diff([*first, len(prints)])
                # An owner's bits start at a new 64-bit word.
                starts = np.cumsum([0, *(-(-sizes[:-1] // 64) * 64)])
                messages: list[bytes | None] = [None] * len(prints)
                for a, n in zip(first.tolist(), sizes.tolist(), strict=True):
                    messages[a] = golomb_coded(prints[a : a + n] - (owner[a] << ranges), ranges)
                lengths = [len(members[i]) for i in order]
                ids = rows.column(ids_at).take(pa.array([i for j in order for i in members[j]], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(prints), block)),
                        pa.array(np.repeat(starts, sizes) + np.arange(len(prints)) - np.repeat(first, sizes), pa.int64()),
                        pa.array([texts[i] for i in order], pa.binary()).cast(pa.string()),
                        pa.array([digests[i].hex() for i in order]),
                        pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), ids),
                        pa.array(owner),
                        pa.array(np.repeat(sizes, sizes)),
                        pa.array(messages, pa.binary()),
                    ],
                    ["block", "bit", "text", "text_sha256", "ids", "owner", "n", "message"],
                )
                block += 1

    stored = docs.mapInArrow(run, f"block long, bit long, text string, text_sha256 string, ids array<{id_type}>, owner long, n long, message binary")
    return store_in_buckets(stored, "block", n_docs // BUCKET_DOCS + 1, "equal_texts")


def _shared_fingerprints(texts: DataFrame, owner_bits: int) -> DataFrame:
    """For each block, a bitmap over its texts: set where another block has the same fingerprint."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "owner"):
            sizes = group.column("n").to_pylist()
            prints = np.concatenate([golomb_decoded(m, n) for m, n in zip(group.column("message").to_pylist(), sizes, strict=True)])
            _, at, times = np.unique(prints, return_inverse=True, return_counts=True)
            shared = np.split(times[at] > 1, np.cumsum(sizes)[:-1])
            words = [np.packbits(np.pad(s, (0, -len(s) % 64)), bitorder="little").view("<i8") for s in shared]
            yield pa.RecordBatch.from_arrays([group.column("block"), group.column("owner"), pa.array([w.tolist() for w in words], pa.list_(pa.int64()))], ["block", "owner", "bits"])

    messages = texts.where("message is not null").select("block", "owner", "n", "message")
    answers = messages.repartition(1 << owner_bits, "owner").sortWithinPartitions("owner").mapInArrow(compare, "block long, owner long, bits array<long>")
    in_order = F.sort_array(F.collect_list(F.struct("owner", "bits")))
    return answers.groupBy("block").agg(F.flatten(F.transform(in_order, lambda a: a["bits"])).alias("bitmap"))


def group_equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and text_sha256, the digest of the compared text.

    Texts are equal if they are identical once each run of white space is one space; white space
    at the ends counts. A null text is empty. Of equal texts the smallest id stays. Rows that
    repeat an id and its text are one document given twice: each counts in group_size and both are
    marked alike. A null id is only kept if its group has no other. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    n_docs = rows.count()
    owner_bits = math.ceil(math.log2(n_docs / OWNED)) if n_docs > OWNED else 0
    texts = _store_texts(rows, n_docs, math.ceil(math.log2(n_docs + 1)) + SPARE_BITS, owner_bits)
    bitmaps = _shared_fingerprints(texts, owner_bits).hint("shuffle_hash")  # texts needn't be sorted
    marked = texts.join(bitmaps, "block").withColumn("shared", F.getbit(F.col("bitmap")[(F.col("bit") / 64).cast("int")], (F.col("bit") % 64).cast("int")) == 1)
    own = [F.array_min("ids").alias("keep_id"), F.size("ids").cast("long").alias("group_size")]
    lone = marked.where("not shared").select("ids", "text_sha256", *own)
    suspects = marked.where("shared")
    groups = suspects.select("text", "text_sha256", *own).groupBy("text", "text_sha256").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    found = suspects.select("ids", "text_sha256").join(groups.drop("text"), "text_sha256")
    each = lone.unionByName(found).select(F.explode("ids").alias("doc_id"), "keep_id", "group_size", "text_sha256")
    return each.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def equal_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return group_equal_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
