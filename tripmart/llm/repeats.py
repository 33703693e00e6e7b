"""Runs inside texts: passages that repeat the same words over and over, and texts without them.

A run is a stretch of words with a period, as long as it can be. Every run has a root that is a
Lyndon word (smaller than all its proper suffixes) under the order of its words or under the
reversed order, and that root is the longest such word at its place. So one candidate per place
and order is enough. How far each candidate's period holds is the longest common extension of two
places: the depth of the lowest common ancestor of two leaves in the suffix tree, to the right in
the tree of the words and to the left in that of the reversed words.

Trees are only built for passages in which each word lies in five words that occur there again.
Any run of four periods and six words passes this test, and most prose doesn't.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import add_columns
from tripmart.llm.words import Words, find_words, mixed, run_hashes

#: Words between white space, with capitals told apart.
EXACT = np.arange(1, 257, dtype=np.uint16).astype(np.uint8)
EXACT[[0x20, *range(0x09, 0x0E)]] = 0
MIN_PERIODS, MIN_WORDS, _SHARED = 4, 6, 5
#: Words whose trees are built together. A longer passage has trees of its own.
TREE_WORDS = 200_000


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of integers that ends in its only 0."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.symbols = int(sequence.max()) + 1
        text, size, n = sequence.tolist(), self.symbols, len(sequence)
        begin, end, link = [0], [0], [0]
        edges: dict[int, int] = {}
        node = at = depth = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not depth:
                    at = i
                key = node * size + text[at]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    begin.append(i)
                    end.append(n)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    span = min(end[child], i + 1) - begin[child]
                    if depth >= span:
                        node, at, depth = child, at + span, depth - span
                        continue
                    middle = begin[child] + depth
                    if text[middle] == symbol:
                        depth += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(begin)
                    begin += (begin[child], i)
                    end += (middle, n)
                    link += (0, 0)
                    begin[child] = middle
                    edges[key] = inner
                    edges[inner * size + text[middle]] = child
                    edges[inner * size + symbol] = inner + 1
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    at = i - waiting + 1
        self.length = n
        self.spans = (np.array(end) - np.array(begin)).tolist()
        self.keys = np.fromiter(edges, np.int64, len(edges))
        self.children = np.fromiter(edges.values(), np.int64, len(edges))

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's rank, and for each rank the depth of the node where the tour turned before it.

        With `reverse`, larger symbols come first; the end still comes before all of them.
        """
        parent, symbol = np.divmod(self.keys, self.symbols)
        if reverse:
            symbol = np.where(symbol > 0, self.symbols - symbol, 0)
        order = np.lexsort((-symbol, parent))
        sorted_children = self.children[order].tolist()
        bounds = np.searchsorted(parent[order], np.arange(len(self.spans) + 1)).tolist()
        n, spans = self.length, self.spans
        depths = [0] * len(spans)
        leaves, turns, turn = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, above = stack.pop()
            if above >= 0:
                turn = above
            a, b = bounds[node], bounds[node + 1]
            depth = depths[node]
            if a == b:
                leaves.append(n - depth)
                turns.append(turn)
                continue
            for child in sorted_children[a:b]:
                depths[child] = depth + spans[child]
                stack.append((child, depth))
            stack[-1] = (child, -1)  # the first child continues the way down
        rank = np.empty(n, np.int64)
        rank[leaves] = np.arange(n)
        return rank, np.array(turns)


def least_between(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The minimum of values[a:b] for each pair a < b, from two overlapping spans of 2**k values."""
    out = np.empty(len(a), np.int64)
    level = np.frexp((b - a).astype(np.float64))[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            values = np.minimum(values[:-half], values[half:])
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(values[a[own]], values[b[own] - (1 << k)])
    return out


def common_extension(rank: np.ndarray, turns: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at i and j have in common, for places i != j."""
    a, b = rank[i], rank[j]
    return least_between(turns, np.minimum(a, b) + 1, np.maximum(a, b) + 1)


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, the next one with a smaller rank."""
    out, open_places = np.empty(len(rank), np.int64), []
    for i, r in enumerate(rank.tolist()):
        while open_places and open_places[-1][0] > r:
            out[open_places.pop()[1]] = i
        open_places.append((r, i))
    return out[:-1]


def find_runs(sequence: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs in a sequence of positive integers, by start, then period."""
    closed = np.append(sequence, 0)
    tree = SuffixTree(closed)
    rank, turns = tree.tour()
    places = np.arange(len(sequence))
    periods = np.stack([next_smaller(rank) - places, next_smaller(tree.tour(reverse=True)[0]) - places])
    start, period = np.tile(places, 2), periods.ravel()
    right = common_extension(rank, turns, start, start + period)
    back = SuffixTree(np.append(sequence[::-1], 0)).tour()
    # The reversed sequence has place i - 1 at len - i; len itself is its end.
    left = common_extension(*back, len(sequence) - start, len(sequence) - start - period)
    length = period + left + right
    found = np.stack([start - left, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeating_passages(words: Words) -> list[tuple[int, int]]:
    """Ranges of words that hold all runs: five words around each word occur again in the same range."""
    passage = words.owners()
    inside = np.ones(len(passage), np.bool_)
    fives = run_hashes(words.hashes, _SHARED)
    while inside.any():
        whole = np.flatnonzero(inside[: len(fives)])
        whole = whole[passage[whole] == passage[whole + _SHARED - 1]]
        _, at, n = np.unique(mixed(fives[whole] + passage[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
        change = np.zeros(len(passage) + 1, np.int64)
        again = whole[n[at] > 1]
        change[again] += 1
        change[again + _SHARED] -= 1
        left = np.cumsum(change[:-1]) > 0
        cuts = np.concatenate([[True], (np.diff(passage) != 0) | (left[1:] != left[:-1])]) if len(left) else left
        passage = np.cumsum(cuts)
        if (left == inside).all():
            break
        inside = left
    starts = np.flatnonzero(np.diff(np.where(inside, passage, 0), prepend=0))
    starts = starts[inside[starts]]
    ends = np.searchsorted(passage, passage[starts], "right")
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if b - a >= MIN_WORDS]


def runs_of_words(words: Words) -> np.ndarray:
    """Runs in all texts as (start, length, period), starts counted over all words."""
    found, passages, size = [np.zeros((0, 3), np.int64)], [], 0
    ranges = repeating_passages(words)
    for k, (a, b) in enumerate(ranges):
        passages.append((a, b))
        size += b - a + 1
        if size >= TREE_WORDS or k == len(ranges) - 1 or size + ranges[k + 1][1] - ranges[k + 1][0] > TREE_WORDS:
            places = np.concatenate([np.arange(a, b + 1) for a, b in passages])
            _, symbols = np.unique(words.hashes[np.minimum(places, len(words.hashes) - 1)], return_inverse=True)
            # A symbol of its own ends each passage, so no run goes on into the next.
            ends = np.cumsum([b - a + 1 for a, b in passages]) - 1
            symbols[ends] = symbols.max() + 1 + np.arange(len(ends))
            runs = find_runs(symbols + 1)
            runs[:, 0] = places[runs[:, 0]]
            found.append(runs)
            passages, size = [], 0
    return np.concatenate(found)


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept]] -= 1
    ends = np.cumsum((words.ends - words.starts + 1)[kept])
    out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    letters = np.ones(len(out), np.bool_)
    letters[ends - 1] = False
    out[letters] = words.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    offsets = np.concatenate([[0], ends])[counts]
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
    return pc.utf8_slice_codeunits(texts, 0, -1).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` with `runs` and `collapsed`.

    Words stand between white space; `runs` holds start (word number), length and period of each
    stretch of six words or more that repeats its smallest period four times or more, by start,
    then period. `collapsed` has the words that are in no run after its first period, with one
    space between them. A null text is empty and has no runs. Columns with these two names are
    replaced. A text's trees take about a kilobyte for each word of a repeating passage.
    """

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        words = find_words(batch.column(text), EXACT)
        runs = runs_of_words(words)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        owner = np.searchsorted(words.first, runs[:, 0], "right") - 1
        offsets = np.searchsorted(owner, np.arange(len(batch) + 1))
        fields = [runs[:, 0] - words.first[owner], runs[:, 1], runs[:, 2]]
        structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs), joined_words(words, np.cumsum(change[:-1]) == 0)]

    return add_columns(docs, text, "runs array<struct<start:long,length:long,period:long>>, collapsed string", make)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first."""
    first = F.lit(None).cast("struct<start:long,length:long,period:long>")
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    return F.aggregate(runs, first, lambda best, r: F.when(more(best, r), r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
