"""Finding passages of benchmark items in documents."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns
from tripmart.llm.words import ALPHANUMERIC, Words, find_words, run_hashes
from tripmart.session import checkpoint_root

#: Text of benchmark items that is broadcast at once. More items are scanned for in several passes.
BLOCK_BYTES = 16 << 20
_SIEVE_BITS = 22
OUTPUTS = "n_words long, hits array<struct<first:long,last:long>>, item_ids array<string>"


@dataclass
class Windows:
    """All windows of one length: sorted hashes, the words of each, and the items holding it."""

    hashes: np.ndarray
    sieve: np.ndarray
    items: dict[bytes, list[str | None]]


def plain_words(words: Words, first: int, n: int) -> bytes:
    """n words in lower case with one space between them."""
    picked = [words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(first, first + n)]
    return b" ".join(picked).lower()  # bytes.lower() changes A-Z only


def index_windows(items: list[tuple[str | None, str | None]], n: int) -> dict[int, Windows]:
    """Windows of n words by length; an item with fewer words is one shorter window."""
    words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    found: dict[int, dict[int, dict[bytes, list]]] = defaultdict(dict)
    for k, (item, _) in enumerate(items):
        a, b = int(words.first[k]), int(words.first[k + 1])
        if a == b:
            continue
        size = min(n, b - a)
        for at, h in enumerate(run_hashes(words.hashes[a:b], size).tolist(), a):
            found[size].setdefault(h, {}).setdefault(plain_words(words, at, size), []).append(item)
    out = {}
    for size, by_hash in found.items():
        hashes = np.sort(np.fromiter(by_hash, np.uint64, len(by_hash)))
        sieve = np.zeros(1 << _SIEVE_BITS, np.bool_)
        sieve[hashes >> np.uint64(64 - _SIEVE_BITS)] = True
        out[size] = Windows(hashes, sieve, {w: ids for texts in by_hash.values() for w, ids in texts.items()})
    return out


def scan(texts: pa.Array, index: dict[int, Windows]) -> tuple[Words, list[tuple[int, int]], list[set[str]]]:
    """Words of the texts, runs of words covered by windows, and the items found in each text."""
    words = find_words(texts, ALPHANUMERIC)
    ends = words.first[1:]
    covered, found = [], [set() for _ in range(len(texts))]
    for size, windows in index.items():
        hashes = run_hashes(words.hashes, size)
        at = np.flatnonzero(windows.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
        place = np.minimum(np.searchsorted(windows.hashes, hashes[at]), len(windows.hashes) - 1)
        at = at[windows.hashes[place] == hashes[at]]
        owner = np.searchsorted(ends, at, "right")
        inside = at + size <= ends[owner]
        for i, doc in zip(at[inside].tolist(), owner[inside].tolist(), strict=True):
            items = windows.items.get(plain_words(words, i, size))
            if items is not None:
                covered.append((i, i + size))
                found[doc].update(x for x in items if x is not None)
    return words, covered, found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document with the runs of words that also stand in benchmark items.

    Adds `n_words`, `hits` (covered runs of word positions, both ends included) and `item_ids`
    (items found, sorted as strings); input columns with these names are replaced. A window is
    n consecutive words of an item; a shorter item is one window; an item or document without
    words, or null, has none. Items that repeat an id count once. An item without an id still
    covers words but isn't listed. Hash hits are confirmed on the words themselves.

    Documents are scanned in place, without a shuffle. The items are broadcast in blocks of
    about BLOCK_BYTES, with one pass over the documents for each block; all but the last store
    their result in the checkpoint folder.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(text), {blocks})") == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(index_windows([(r.id, r.text) for r in rows], n))
        earlier = block > 0
        names = docs.columns

        def make(batch: pa.RecordBatch, index=index, earlier=earlier, names=names) -> list[pa.Array]:
            words, covered, found = scan(batch.column(names.index(text)), index.value)
            hit = np.zeros(len(words.starts) + 1, np.int32)
            for a, b in covered:
                hit[a] += 1
                hit[b] -= 1
            if earlier:
                for doc, (runs, known) in enumerate(zip(batch.column(names.index("hits")).to_pylist(), batch.column(names.index("item_ids")).to_pylist(), strict=True)):
                    found[doc].update(known)
                    for run in runs:
                        hit[words.first[doc] + run["first"]] += 1
                        hit[words.first[doc] + run["last"] + 1] -= 1
            inside = np.cumsum(hit[:-1]) > 0
            owner = words.owners()
            new_text = np.ones(len(inside) + 1, np.bool_)
            new_text[1:-1] = owner[1:] != owner[:-1]
            padded = np.concatenate([[False], inside, [False]])
            first = np.flatnonzero(padded[1:-1] & (~padded[:-2] | new_text[:-1]))
            last = np.flatnonzero(padded[1:-1] & (~padded[2:] | new_text[1:]))
            start = words.first[:-1]
            runs = pa.StructArray.from_arrays([pa.array(first - start[owner[first]], pa.int64()), pa.array(last - start[owner[first]], pa.int64())], ["first", "last"])
            return [
                pa.array(words.counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.first), pa.int32()), runs),
                pa.array([sorted(x) for x in found], pa.list_(pa.string())),
            ]

        docs = add_columns(docs, text, OUTPUTS, make)
        if block + 1 < blocks:
            # Passes run one after another, so that an executor holds one block at a time.
            docs = docs.checkpoint()
            index.unpersist()
    return docs


def benchmark_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
