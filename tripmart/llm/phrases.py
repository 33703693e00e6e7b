"""Word sequences that stand together more often than their parts suggest, per language.

Phrases grow by set-oriented mining. An occurrence relation lists where the phrases of one length
stand, sorted by piece of text and position. Merging it with itself at adjacent positions gives
the next length; its groups are counted over the corpus, and only occurrences of frequent groups
are kept before the next step. So every part of a counted phrase is known to be frequent.

The relation is stored in blocks of consecutive documents in one language. A block keeps its own
numbers for phrases and sends each different one once, with its count, to the machine that adds
up that phrase. Only frequent phrases are answered, so a common one costs a row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import grouped
from tripmart.llm.words import mixed, text_bytes, text_slices
from tripmart.session import scratch_path

#: Text in a block; one longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Phrases that are added up in one go, on average.
OWNED = 2 << 20
_WORD, _WHITE, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _WHITE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def packed(numbers: np.ndarray) -> bytes:
    """Integers with like bytes side by side, which compresses their many zeros away."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def word_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words of some texts, and each word's number among them, in order.

    -1 stands where a piece of text ends: at punctuation, line ends and between texts.
    """
    data, offsets = text_bytes(texts)
    kinds = _KINDS[data]
    inside = kinds == _WORD
    edge = np.zeros(len(data) + 1, np.bool_)
    edge[offsets] = True
    edge = edge[:-1]
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    piece = np.cumsum((kinds == _BREAK) | edge, dtype=np.int64)[starts]
    letters = _LOWER[data[inside]]
    ends = np.append((np.cumsum(inside, dtype=np.int64) - 1)[starts], len(letters))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    numbers = words.indices.to_numpy()
    return words.dictionary.cast(pa.string()), np.insert(numbers, np.flatnonzero(np.diff(piece)) + 1, -1)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def store_words(docs: DataFrame) -> DataFrame:
    """The occurrence relation of single words, with each block's different words and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in text_slices(batch, 1, BLOCK_BYTES):
                for lang in rows.column(0).unique():
                    words, occurrences = word_occurrences(rows.filter(pc.equal(rows.column(0), lang)).column(1))
                    if len(words):
                        counts = np.bincount(occurrences[occurrences >= 0], minlength=len(words))
                        lists = [pa.ListArray.from_arrays([0, len(words)], x) for x in (words, pa.array(counts, pa.int64()))]
                        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([lang.as_py()]), pa.array([packed(occurrences)], pa.binary()), *lists], ["block", "lang", "occurrences", "words", "counts"])
                        block += 1

    return _stored(docs.mapInArrow(run, "block long, lang string, occurrences binary, words array<string>, counts array<long>"), "phrase-words")


def extend(relation: DataFrame, answers: DataFrame, owners: int, last: bool) -> DataFrame:
    """The occurrence relation of phrases that are one word longer, and the counts to be added up.

    `answers` has the ids of each block's frequent phrases. Rows without an owner hold occurrences
    (none if this is the last length); the others a block's phrases as number, ids of the phrases
    without the last and without the first word, and count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, found in zip(*(batch.column(c) for c in ("block", "occurrences", "found")), strict=True):
                at = unpacked(data.as_py())
                ids = np.full(int(at.max()) + 2, -1)  # the last one is for number -1
                for answer in found.values:
                    ids[answer["at"].values.to_numpy()] = answer["id"].values.to_numpy()
                kept = ids[at] >= 0
                left = np.flatnonzero(kept[:-1] & kept[1:])
                phrases, number, n = np.unique(at[left] << 32 | at[left + 1], return_inverse=True, return_counts=True)
                occurrences = np.full(len(at), -1)
                occurrences[left] = number
                first, rest = ids[phrases >> 32], ids[phrases & 0xFFFFFFFF]
                owner = (mixed(first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + rest.astype(np.uint64)) % np.uint64(owners)).astype(np.int64)
                order = np.argsort(owner, kind="stable")
                sent = np.stack([order, first[order], rest[order], n[order]])
                cuts = np.flatnonzero(np.diff(owner[order], prepend=-1))
                messages = [packed(m.ravel()) for m in np.split(sent, cuts[1:], axis=1)] if len(cuts) else []
                keep = [] if last or not len(left) else [packed(occurrences)]
                rows = len(keep) + len(messages)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block.as_py()] * rows, pa.int64()),
                        pa.array(keep + [None] * len(messages), pa.binary()),
                        pa.array([None] * len(keep) + owner[order][cuts].tolist(), pa.int64()),
                        pa.array([None] * len(keep) + messages, pa.binary()),
                    ],
                    ["block", "occurrences", "owner", "phrases"],
                )

    merged = relation.select("block", "occurrences").join(answers, "block")
    return _stored(merged.mapInArrow(run, "block long, occurrences binary, owner long, phrases binary"), "phrase-occurrences")


def add_up(extended: DataFrame, owners: int, min_count: int) -> DataFrame:
    """Frequent phrases with new ids: a row without a block lists them, the others answer each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "owner"):
            messages = [unpacked(m).reshape(4, -1) for m in group.column("phrases").to_pylist()]
            at, first, rest, n = np.concatenate(messages, axis=1)
            order = np.lexsort((rest, first))
            new = np.ones(len(order), np.bool_)
            new[1:] = (np.diff(first[order]) != 0) | (np.diff(rest[order]) != 0)
            starts = np.flatnonzero(new)
            totals = np.add.reduceat(n[order], starts)
            frequent = totals >= min_count
            ids = np.where(frequent, (group.column("owner")[0].as_py() << 32) + np.cumsum(frequent), -1)
            answer = np.empty(len(order), np.int64)
            answer[order] = ids[np.cumsum(new) - 1]
            ends = np.cumsum([m.shape[1] for m in messages])[:-1]
            answers = [(numbers[own >= 0], own[own >= 0]) for numbers, own in zip(np.split(at, ends), np.split(answer, ends), strict=True)]
            one_of = order[starts[frequent]]
            blocks = [(b, *a) for b, a in zip(group.column("block").to_pylist(), answers, strict=True) if len(a[0])]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *[b[0] for b in blocks]], pa.int64()),
                    pa.array([None, *[b[1] for b in blocks]], longs),
                    pa.array([ids[frequent], *[b[2] for b in blocks]], longs),
                    *[pa.array([x, *[None] * len(blocks)], longs) for x in (first[one_of], rest[one_of], totals[frequent])],
                ],
                ["block", "at", "id", "first", "rest", "total"],
            )

    asked = extended.where("owner is not null").select("owner", "block", "phrases")
    counted = asked.repartition(owners, "owner").sortWithinPartitions("owner")
    return _stored(counted.mapInArrow(run, "block long, at array<long>, id array<long>, first array<long>, rest array<long>, total array<long>"), "phrase-counts")


@dataclass
class Thresholds:
    """`min_count` makes a phrase a candidate; one is dropped for a longer one with `covered` percent of its count."""

    min_count: int = 10
    max_words: int = 3
    covered: int = 50
    best: int = 2000


def frequent_words(relation: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words with ids, and the answer to each block."""
    pairs = F.posexplode(F.arrays_zip("words", "counts")).alias("at", "of")
    sent = relation.select("block", "lang", pairs).select("block", "lang", F.col("at").cast("long").alias("at"), F.col("of.words").alias("phrase"), F.col("of.counts").alias("n"))
    totals = sent.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    none = F.array().cast("array<long>")
    words = _stored(totals.select(F.monotonically_increasing_id().alias("id"), "*", none.alias("firsts"), none.alias("rests")), "phrase-list")
    own = F.collect_list(F.struct("at", "id"))
    answers = sent.join(words.select("lang", "phrase", "id"), ["lang", "phrase"]).groupBy("block").agg(own.alias("own"))
    return words, answers.select("block", F.array(F.struct(F.col("own.at").alias("at"), F.col("own.id").alias("id"))).alias("found"))


def longer_phrases(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Counted phrases with their text and the counts of both sides of every cut."""
    each = counts.where("block is null").select(F.inline(F.arrays_zip("id", "first", "rest", "total")))
    firsts = phrases.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("opening"), F.concat("firsts", F.array("a")).alias("firsts"))
    rests = phrases.select(F.col("id").alias("rest"), F.substring_index("phrase", " ", -1).alias("end"), F.concat(F.array("a"), "rests").alias("rests"))
    found = each.join(firsts, "first").join(rests, "rest")
    return _stored(found.select("id", "lang", F.concat_ws(" ", "opening", "end").alias("phrase"), F.col("total").alias("a"), "firsts", "rests", "first", "rest"), "phrase-list")


def weakest_cut() -> Column:
    """Score, cut, l and r of the cut with the lowest score; of equal scores the first one."""
    return F.expr("""
        array_min(transform(arrays_zip(firsts, rests), (side, cut) -> struct(
            (1000000 * cast(a AS decimal(18)) * cast(a AS decimal(18))) div (cast(side.firsts AS decimal(18)) * cast(side.rests AS decimal(18))) AS score,
            cut, side.firsts AS l, side.rests AS r)))
    """)


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    A-Z counts as lower case. Words stand between spaces and tabs, and phrases don't cross
    `.,;:!?` or line ends. `a` counts the phrase's occurrences, overlapping ones too, `l` and `r`
    those of its two sides at the weakest cut, `n` all words of the language; `score` is
    a * a / (l * r) in millionths. A null language is `und`; null and empty texts have no words.
    Repeated rows count as often as they occur. Equal scores rank by count, then by phrase.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    relation = store_words(rows)
    sizes = relation.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    owners = (sizes.agg(F.sum("n")).first()[0] or 0) // OWNED + 1
    phrases, answers = frequent_words(relation, thresholds.min_count)
    candidates, shorter = [], None
    for length in range(2, thresholds.max_words + 1):
        relation = extend(relation, answers, owners, length == thresholds.max_words)
        counts = add_up(relation, owners, thresholds.min_count)
        answers = counts.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("at", "id")).alias("found"))
        relation = relation.where("owner is null")
        phrases = longer_phrases(counts, phrases)
        if shorter is not None:
            longest = phrases.select(F.explode(F.array("first", "rest")).alias("id"), F.col("a").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
            candidates.append(shorter.join(longest, "id", "left").where(f"longer is null or 100 * longer < {thresholds.covered} * a").drop("longer"))
        shorter = phrases.drop("first", "rest")
    candidates.append(shorter)
    every = candidates[0]
    for more in candidates[1:]:
        every = every.unionByName(more)
    scored = every.withColumn("cut", weakest_cut()).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= thresholds.best)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of every language in all documents."""
    return mine_phrases(spark.read.parquet(f"{source_dir}/documents.parquet"))
