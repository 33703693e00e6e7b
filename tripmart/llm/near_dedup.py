"""Near-duplicate documents by compressed min-hash registers.

The hashes of a document's shingles are spread over buckets. Of the smallest hash in a bucket,
a register keeps only its magnitude (leading zeros) and the ten bits after its leading one.
Bands of four registers are one 64-bit key; documents that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import SLICE_BYTES, grouped
from tripmart.llm.components import connected_components
from tripmart.llm.words import find_words, mixed, run_hashes, text_slices
from tripmart.session import checkpoint_root

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Registers in a band. With 32 bands, a pair of similarity 0.85 shares none once in 10^10 times.
BAND = 4
#: Chance that registers of two unrelated texts of equal length agree.
COLLISION = 2.0**-MANTISSA_BITS / 2
#: Cells of the table that tells rare shingles from common ones: 8 MB.
COUNT_BITS = 20
#: Documents that are compared with as many others in one go.
BLOCK = 512
#: For each bucket, the order in which an empty one borrows from others.
_LENDERS = np.argsort(mixed(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle."""
    words = find_words(texts)
    runs = run_hashes(words.hashes, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        found = np.sort(runs[a : b - size + 1]) if b - a >= size else run_hashes(words.hashes[a:b], max(b - a, 1))
        if len(found) > 1:
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        sets.append(found)
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """One register per bucket. The leading bits of a hash choose its bucket."""
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.concatenate([[True], bucket[1:] != bucket[:-1]])  # shingles are sorted: the smallest of its bucket
    rest = (shingles[first] & np.uint64((1 << (64 - BUCKET_BITS)) - 1)) | np.uint64(1)
    # A double's leading bits are just what a register keeps: the exponent and the mantissa's start.
    kept = (rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    out, filled = np.zeros(BUCKETS, np.uint16), np.zeros(BUCKETS, np.bool_)
    out[bucket[first]], filled[bucket[first]] = kept, True
    if not filled.all():
        out = np.where(filled, out, out[_LENDERS[np.arange(BUCKETS), filled[_LENDERS].argmax(1)]])
    return out


def least_estimate(threshold: float, shingles: np.ndarray) -> np.ndarray:
    """The lowest estimate that a pair over the threshold can plausibly have: five deviations less."""
    return threshold - 5 * np.sqrt(threshold * (1 - threshold) / np.minimum(BUCKETS, np.maximum(shingles / 2, 1)))


def estimate(agreeing: np.ndarray) -> np.ndarray:
    """Similarity from the number of agreeing registers, less those that agree by chance."""
    return (agreeing / BUCKETS - COLLISION) / (1 - COLLISION)


def plausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether pairs may reach the threshold, judged by set sizes and registers."""
    small, large = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    return (small >= threshold * large) & (estimate((a == b).sum(-1)) >= least_estimate(threshold, small))


def as_registers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint16).reshape(len(column), BUCKETS)


def describe(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Per row: doc, n (distinct shingles), two hashes of the whole set, and bands of registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                sets = shingle_sets(part.column(1), size)
                n = np.array([len(s) for s in sets], np.int64)
                whole = [np.array([s.sum() if k == 0 else mixed(s).sum() for s in sets], np.uint64).view(np.int64) for k in (0, 1)]
                bands = np.stack([registers(s) if len(s) else np.zeros(BUCKETS, np.uint16) for s in sets]).view(np.int64)
                width = BUCKETS // BAND
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * width, pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), *map(pa.array, whole), bands], ["doc", "n", "set1", "set2", "bands"])

    return docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(run, "doc long, n long, set1 long, set2 long, bands array<long>")


def plausible_pairs(pairs: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, b) whose registers and sizes allow the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy()
            yes = plausible(as_registers(batch.column("bands_a")), as_registers(batch.column("bands_b")), column("n_a"), column("n_b"), threshold)
            yield batch.select(["a", "b"]).filter(pa.array(yes))

    side = lambda x: known.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("bands").alias(f"bands_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row (doc, text) for each wanted doc."""
    return docs.join(wanted.distinct(), "doc").dropDuplicates(["doc"])


def confirmed_links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough, in whole numbers."""
    pairs = pairs.distinct().checkpoint()
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2, SLICE_BYTES):
                yes = []
                for a, b in zip(shingle_sets(part.column(2), size), shingle_sets(part.column(3), size), strict=True):
                    both = np.sort(np.concatenate([a, b]))
                    common = int((both[1:] == both[:-1]).sum())
                    yes.append(100 * common >= percent * (len(both) - common))
                yield part.select(["a", "b"]).filter(pa.array(yes, pa.bool_()))

    side = lambda x: texts.select(F.col("doc").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").checkpoint()


def open_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of buckets that were compared with a centre only and aren't all connected."""
    placed = members.join(components, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    still_open = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("n > 2 and low < high")
    return members.join(still_open, "key").select("doc")


def rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """So many of each document's rarest shingles that two linked documents share one.

    If a set must have c of its n shingles in common with another, then of any n - c + 1 of
    them, taken in an order that is the same for all documents, one is shared. Rare ones first
    makes an edited copy start with its own edits. The order comes from counts in a table of
    fixed size; shingles that share a cell only make it less sharp. Returns doc, key (the
    shingle), and `left`, the number of the document's shingles from this one on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                cells, n = np.unique(np.concatenate(shingle_sets(part.column(1), size)) >> np.uint64(64 - COUNT_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(n.astype(np.int64))], ["cell", "n"])

    counted = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                keys, left, length = [], [], []
                for s in shingle_sets(part.column(1), size):
                    needed = len(s) + 1 - -(-percent * len(s) // 100)
                    order = np.argsort(shared.value[s >> np.uint64(64 - COUNT_BITS)], kind="stable")[:needed]
                    keys.append(s[order])
                    left.append(len(s) - np.arange(len(order)))
                    length.append(len(order))
                doc = np.repeat(part.column(0).to_numpy(), length)
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(left))], ["doc", "key", "left"])

    return texts.mapInArrow(rarest, "doc long, key long, left long")


def unconnected_pairs(rare: DataFrame, known: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs that share a rare shingle and aren't connected yet.

    Documents outside the largest component that has the shingle are compared with all others
    that have it, block by block, so that a task never holds more than two blocks.
    """
    threshold = percent / 100
    sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    placed = rare.join(components.join(sizes, "component"), "doc", "left").withColumns({"component": F.coalesce("component", "doc"), "members": F.coalesce("members", F.lit(1))}).checkpoint()
    largest = placed.groupBy("key").agg(F.max(F.struct("members", "component")).alias("largest"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(largest.select("key", F.col("largest.component").alias("main")), "key").withColumn("apart", F.col("component") != F.col("main")).checkpoint()
    counts = placed.groupBy("key").agg(F.count_if("apart").alias("n_apart"), F.count("*").alias("n_all"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    placed = placed.join(counts, "key").withColumn("draw", F.xxhash64("doc"))
    own = lambda n: F.pmod(F.col("draw"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    apart = placed.where("apart").select("key", "doc", "component", "left", F.lit(True).alias("apart"), own("n_apart").alias("i"), every("n_all").alias("j"))
    others = placed.select("key", "doc", "component", "left", F.lit(False).alias("apart"), own("n_all").alias("j"), every("n_apart").alias("i"))
    rows = apart.unionByName(others).join(known.select("doc", "n", "bands").dropDuplicates(["doc"]), "doc")
    rows = rows.select(F.xxhash64("key", "i", "j").alias("task"), "apart", "doc", "component", "left", "n", "bands").repartition("task").sortWithinPartitions("task")

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        doc, component, n, left = (group.column(c).to_numpy() for c in ("doc", "component", "n", "left"))
        held, apart = as_registers(group.column("bands")), group.column("apart").to_numpy(zero_copy_only=False)
        right, a, b = np.flatnonzero(~apart), [], []
        for i in np.flatnonzero(apart):
            # If this is the first shingle that a pair shares, what is left bounds all they share.
            enough = (100 + percent) * np.minimum(left[right], left[i]) >= percent * (n[right] + n[i])
            yes = right[enough & (component[right] != component[i])]
            yes = yes[plausible(held[yes], held[i], n[yes], n[i], threshold)]
            a.append(np.minimum(doc[yes], doc[i]))
            b.append(np.maximum(doc[yes], doc[i]))
        empty = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a + empty)), pa.array(np.concatenate(b + empty))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, grouped(batches, "task"))

    return rows.mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Documents are linked if their sets of shingles have `percent` of their union in common.
    A component is named by its smallest id, and that document is kept. Texts that are null or
    have no words link with nothing. Rows that repeat an id stand for one document, by any one
    of their texts. Rows without an id link with nothing, have no component and are kept.

    Texts with equal sets are joined first, so any number of exact copies costs one comparison.
    In each bucket all documents are compared with one centre, the one that shares most
    buckets. Where that leaves documents unconnected, those that share a rare shingle are
    compared too, which finds every remaining link between them.
    """
    checkpoint_root(docs.sparkSession)
    threshold = percent / 100
    described = describe(docs, doc_id, text, shingle_words).checkpoint()
    known = described.where("n > 0 and doc is not null").groupBy("n", "set1", "set2").agg(F.min_by("bands", "doc").alias("bands"), F.min("doc").alias("doc")).checkpoint()
    keys = known.select("doc", F.posexplode("bands").alias("band", "value")).select("doc", F.xxhash64("band", "value").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    members = keys.join(shared, "key").checkpoint()
    central = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    centres = members.join(central, "doc").groupBy("key").agg(F.max_by("doc", F.struct("weight", "doc")).alias("centre"))
    members = members.join(centres, "key").checkpoint()

    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    stars = members.where("doc != centre").select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    links = confirmed_links(plausible_pairs(stars, known, threshold), texts, shingle_words, percent)
    components = connected_components(links).withColumnRenamed("node", "doc")
    texts = texts_of(texts, open_documents(members, components)).checkpoint()
    rest = unconnected_pairs(rare_shingles(texts, shingle_words, percent), known, components, percent)
    links = links.unionByName(confirmed_links(rest, texts, shingle_words, percent))

    # Ids that repeat with different texts appear under several sets; a link joins them.
    first = known.select("n", "set1", "set2", F.col("doc").alias("first"))
    described = described.select("doc", "n", "set1", "set2").join(first, ["n", "set1", "set2"], "left")
    labels = connected_components(links).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "doc")
    return described.join(labels, "first", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("doc").isNotNull(), component).alias("component_id"), F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return group_near_duplicates(docs, shingle_words=3, percent=85)
