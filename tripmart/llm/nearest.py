"""Nearest vectors by inner product, from an index of balanced posting lists.

Hubs, fitted on a sample, part the vectors into neighbourhoods; each of these is split further
into lists, whose number grows with the square root of the table. Every vector goes to the list
of its nearest centroid, and to others that are almost as near, so that neighbours on two sides
of a border share a list. A graph over the centroids, entered at the hubs, finds the near ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tripmart.llm.batches import grouped
from tripmart.llm.words import mixed
from tripmart.session import checkpoint_root

#: Rows that the hubs are fitted on, drawn by a hash, and rows of the sample for each hub.
SAMPLE_ROWS, HUB_ROWS = 20_000, 100
#: Lists for each square root of the number of rows. The index takes under 1 KB a list.
LISTS = 8
#: Rows drawn for each list to fit its centroid. Small tables have that many rows a list.
FIT_ROWS = 32
#: Centroids linked to each centroid, and hubs from which a row looks for its lists. Queries start at all hubs.
LINKS, STARTS = 16, 4
#: A vector also joins lists whose centroid is at most so many times as far as the nearest.
JOIN_RATIO = 1.02
#: A query reads lists up to a multiple of the distance of its so many-th nearest centroid. The
#: very nearest may have been fitted to little more than the query itself, which says nothing
#: about how far its neighbours lie.
SCALE_RANK = 10
#: Part of the true nearest neighbours that the lists read must hold, and the number of queries
#: for which these are found by comparing all rows. It sets the ratio of distances up to which
#: a query reads lists.
AIM, TRIALS = 0.96, 200
#: Rows of neighbouring lists that one task holds.
UNIT_ROWS = 32_768


def balanced_centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Means of k groups of like size: full groups get dearer from round to round."""
    draw = np.random.default_rng(0)
    centroids, price = rows[draw.choice(len(rows), k, replace=False)], np.zeros(k)
    for _ in range(rounds):
        distance = (centroids**2).sum(1) - 2 * rows @ centroids.T
        group = (distance + price).argmin(1)
        sizes = np.bincount(group, minlength=k)
        price += 0.1 * distance.std() * (sizes * k / len(rows) - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, group, rows)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], rows[draw.choice(len(rows), k)])
    return centroids


def nearest_of(rows: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """For each row, the places of its n nearest centroids, nearest first."""
    blocks = [(centroids**2).sum(1) - 2 * rows[i : i + 256] @ centroids.T for i in range(0, len(rows), 256)]
    return np.concatenate([np.argsort(x, axis=1, kind="stable")[:, :n] for x in blocks])


def counted_up(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each start its next n integers, one after another."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


@dataclass
class CentroidGraph:
    """Centroids of lists, links in both directions between near ones, and those at which searches start.

    Vectors get one more component that makes all of them as long as `reach`, the length of the
    longest; the largest inner product then is the smallest distance.
    """

    centroids: np.ndarray
    hubs: np.ndarray
    links: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        k, near = len(self.centroids), nearest_of(self.centroids, self.centroids, LINKS + 1)
        start, end = np.repeat(np.arange(k), near.shape[1]), near.ravel()
        pairs = np.unique(np.concatenate([start * k + end, end * k + start]))
        self.links, self.first = pairs % k, np.searchsorted(pairs, np.arange(k + 1) * k)
        self.starts = nearest_of(self.hubs, self.centroids, 1)[:, 0]

    def search(self, vectors: np.ndarray, ratio: float, rank: int = 1, starts: int = STARTS) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list) within `ratio` times the distance of the vector's `rank`-th nearest centroid, by vector.

        The search follows the links of all centroids that are within this bound so far.
        """
        n, k = len(vectors), len(self.centroids)
        lengths, squares = (vectors**2).sum(1), (self.centroids**2).sum(1)
        seen, known, known_far = np.zeros(n * k, np.bool_), np.zeros(0, int), np.zeros(0)
        first = self.starts[nearest_of(vectors, self.hubs, starts)]
        pairs = np.unique(np.arange(n)[:, None] * k + first)
        while len(pairs):
            seen[pairs] = True
            at, lists = np.divmod(pairs, k)
            far = np.maximum(lengths[at] + squares[lists] - 2 * np.einsum("ij,ij->i", vectors[at], self.centroids[lists]), 0)
            known, known_far = np.concatenate([known, pairs]), np.concatenate([known_far, far])
            order = np.lexsort((known_far, known // k))
            ends = np.searchsorted(known[order] // k, np.arange(n + 1))
            bound = known_far[order][np.minimum(ends[:-1] + rank, ends[1:]) - 1] * ratio**2 + 1e-12
            near = far <= bound[at]
            first, n_links = self.first[lists[near]], np.diff(self.first)[lists[near]]
            pairs = np.unique(np.repeat(at[near] * k, n_links) + self.links[counted_up(first, n_links)])
            pairs = pairs[~seen[pairs]]
        return np.divmod(np.sort(known[known_far <= bound[known // k]]), k)

    def topped_up(self, vectors: np.ndarray, at: np.ndarray, lists: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (vector, list), with further lists by distance until a vector's lists hold `least` rows."""
        short = np.flatnonzero(np.bincount(at, sizes[lists], len(vectors)) < least)
        if not len(short):
            return at, lists
        read = np.zeros((len(vectors), len(sizes)), np.bool_)
        read[at, lists] = True
        distance = (self.centroids**2).sum(1) - 2 * vectors[short] @ self.centroids.T
        order = np.argsort(np.where(read[short], -np.inf, distance), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        read[short[:, None], order] |= before < least
        return np.nonzero(read)


def stored_rows(vectors: np.ndarray, reach: float) -> np.ndarray:
    return np.hstack([vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(1), 0))[:, None]])


def asked_rows(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Queries in the space of stored rows. Their length doesn't change which rows are nearest."""
    return np.hstack([vectors * (reach / np.sqrt((vectors**2).sum(1)))[:, None], np.zeros((len(vectors), 1))])


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """vec_id and v, an array of floats or doubles: one row per id, without null, zero and non-finite vectors."""
    single = vectors.schema[embedding].dataType == ArrayType(FloatType())
    v = F.col(embedding).cast("array<float>" if single else "array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v")).where(F.col("vec_id").isNotNull() & good).groupBy("vec_id").agg(F.min("v").alias("v"))


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def drawn(rows: DataFrame, share: float, seed: int) -> DataFrame:
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))


def fit_lists(rows: DataFrame, n: int, reach: float) -> CentroidGraph:
    """Hubs from a bounded sample, then each hub's neighbourhood split into lists by Spark."""
    sample = drawn(rows, SAMPLE_ROWS / n, 0).select("v").toArrow()
    if not len(sample):
        sample = rows.limit(1).select("v").toArrow()
    found = np.unique(stored_rows(as_matrix(sample.column("v").combine_chunks()), reach), axis=0)
    hubs = balanced_centroids(found, -(-len(found) // HUB_ROWS))

    def by_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = nearest_of(stored_rows(as_matrix(batch.column("v")), reach), hubs, 1)[:, 0] if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), batch.column("v")], ["hub", "v"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "hub"):
            own = np.unique(stored_rows(as_matrix(group.column("v")), reach), axis=0)
            centroids = balanced_centroids(own, -(-len(own) // FIT_ROWS))
            yield pa.RecordBatch.from_arrays([pa.array([group.column("hub")[0].as_py()] * len(centroids)), pa.array(list(centroids))], ["hub", "centroid"])

    kind = rows.schema["v"].dataType.simpleString()
    near = drawn(rows, LISTS * FIT_ROWS / n**0.5, 1).select("v").mapInArrow(by_hub, f"hub long, v {kind}")
    lists = near.repartition("hub").sortWithinPartitions("hub").mapInArrow(split, "hub long, centroid array<double>").toArrow().sort_by("hub")
    return CentroidGraph(as_matrix(lists.column("centroid").combine_chunks()) if len(lists) else hubs, hubs)


def best_rows(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best different rows of each query: by score, then by smaller id."""
    order = np.lexsort((ids, at))
    repeated = (np.diff(at[order]) == 0) & (np.diff(ids[order]) == 0)
    order = order[np.concatenate([[True], ~repeated])] if len(order) else order
    order = order[np.lexsort((ids[order], -scores[order], at[order]))]
    first = np.searchsorted(at[order], at[order])
    return order[np.arange(len(order)) - first < k]


def ratio_to_read(rows: DataFrame, members: DataFrame, n: int, reach: float, graph: CentroidGraph, k: int) -> float:
    """The ratio of distances at which AIM of the true nearest rows of some queries are in a list that is read."""
    trials = drawn(rows, 2 * TRIALS / n, 2).limit(TRIALS).toArrow()
    if not len(trials):
        return 1.0
    asked_ids, asked = trials.column("vec_id").to_numpy(), as_matrix(trials.column("v").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = batch.column("vec_id").to_numpy()
                scores = np.where(asked_ids[:, None] == ids, -np.inf, asked @ as_matrix(batch.column("v")).T)
                best = np.argsort(-scores, axis=1)[:, :k]
                at = np.repeat(np.arange(len(asked)), best.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(ids[best.ravel()]), pa.array(scores[at, best.ravel()])], ["trial", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id"))
    true = rows.mapInArrow(compare, "trial long, vec_id long, score double").where("score > double('-inf')").withColumn("rank", rank).where(F.col("rank") <= k)
    # At most k rows a trial, so they may go to every task.
    held = members.select("vec_id", "list").join(F.broadcast(true), "vec_id").select("trial", "rank", "list").toArrow()
    if not len(held):
        return 1.0
    trial, place, lists = (held.column(c).to_numpy() for c in ("trial", "rank", "list"))
    lifted = asked_rows(asked, reach)
    far = np.sqrt(np.maximum((lifted**2).sum(1)[:, None] + (graph.centroids**2).sum(1) - 2 * lifted @ graph.centroids.T, 1e-12))
    needed = np.full((len(asked), k), np.nan)
    scale = np.sort(far, axis=1)[:, min(SCALE_RANK, far.shape[1]) - 1]
    np.fmin.at(needed, (trial, place - 1), far[trial, lists] / scale[trial])
    return float(np.nanquantile(needed, AIM))


@dataclass
class Units:
    """Lists laid end to end and cut into units of `rows` rows; a long list spans several."""

    sizes: np.ndarray
    rows: int

    def of_rows(self, lists: np.ndarray, ids: np.ndarray) -> np.ndarray:
        before = np.cumsum(self.sizes) - self.sizes
        return (before[lists] + (mixed(ids.astype(np.uint64)) % self.sizes[lists].astype(np.uint64)).astype(np.int64)) // self.rows

    def of_lists(self, at: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, unit, list) for all units that hold a part of the lists, in order."""
        ends = np.cumsum(self.sizes)
        at, lists = at[self.sizes[lists] > 0], lists[self.sizes[lists] > 0]
        first, last = (ends - self.sizes)[lists] // self.rows, (ends[lists] - 1) // self.rows
        n = last - first + 1
        unit = counted_up(first, n)
        at, lists = np.repeat(at, n), np.repeat(lists, n)
        order = np.lexsort((lists, unit, at))
        return at[order], unit[order], lists[order]


def compare_unit(held: pa.RecordBatch, asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The k nearest rows of the unit for each query, among the lists that it reads."""
    own, stored, lists = held.column("vec_id").to_numpy(), as_matrix(held.column("v")), held.column("lists").flatten().to_numpy()
    order = np.argsort(lists, kind="stable")
    own, stored, lists, home = own[order], stored[order], lists[order], held.column("home").to_numpy(zero_copy_only=False)[order]
    ids, vectors, reads = asked.column("vec_id").to_numpy(), as_matrix(asked.column("v")), asked.column("lists")
    wanted, reader = reads.flatten().to_numpy(), np.repeat(np.arange(len(asked)), reads.value_lengths().to_numpy())
    order = np.argsort(wanted, kind="stable")
    wanted, reader = wanted[order], reader[order]
    names = np.unique(lists)
    cuts = [np.searchsorted(x, names, side).tolist() for x in (lists, wanted) for side in ("left", "right")]

    def scores() -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        for a, b, c, d in zip(*cuts, strict=True):
            if c < d:
                queries = reader[c:d]
                near = vectors[queries] @ stored[a:b].T
                near[ids[queries][:, None] == own[a:b]] = -np.inf
                yield queries, a, near

    # A lower bound for the k-th best score: each row counts in the list of its nearest centroid only.
    best = np.full((len(asked), k), -np.inf)
    for queries, a, near in scores():
        best[queries] = np.partition(np.hstack([best[queries], near[:, home[a : a + near.shape[1]]]]), -k, axis=1)[:, -k:]
    # Products of equal vectors may be rounded unlike; a little slack keeps ties whole.
    least = best.min(1) - 1e-9 * np.abs(vectors).sum(1) * np.abs(stored).max(initial=0)
    at, rows = [], []
    for queries, a, near in scores():
        q, r = np.nonzero((near >= least[queries][:, None]) & (near > -np.inf))
        at.append(queries[q])
        rows.append(r + a)
    at, rows = (np.concatenate(x) if x else np.zeros(0, int) for x in (at, rows))
    exact = np.einsum("ij,ij->i", vectors[at], stored[rows])
    kept = best_rows(at, own[rows], exact, k)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[kept]]), pa.array(own[rows[kept]]), pa.array(exact[kept])], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For rows that meet the SQL condition `is_query` on vec_id: their k nearest other rows found.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision;
    ties go to the smaller id. Null, zero and non-finite vectors take no part. Of rows that
    repeat an id, the smallest vector counts. All vectors must have the same length.

    A query whose near lists hold fewer than k other rows reads further ones, so it gets k rows
    if there are as many. Of equal vectors only the k + 1 smallest ids are indexed, as no others
    can be among a query's k nearest. Queries meet the lists in units of bounded size, and are
    sent to each unit once, however many of its lists they read.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = usable(vectors, vec_id, embedding).checkpoint()
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("v"), "v").orderBy("vec_id"))
    indexed = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    size = indexed.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).alias("reach")).first()
    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = fit_lists(indexed, size.n, size.reach)
    index = spark.sparkContext.broadcast(graph)
    reach, kind = size.reach, rows.schema["v"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                own = stored_rows(as_matrix(part.column("v")), reach)
                at, lists = index.value.search(own, JOIN_RATIO)
                far = ((own[at] - index.value.centroids[lists]) ** 2).sum(1)
                order = np.lexsort((far, at))
                home = np.diff(at[order], prepend=-1) > 0
                part = part.take(pa.array(at[order]))
                yield pa.RecordBatch.from_arrays([pa.array(lists[order]), pa.array(home), *part.columns], ["list", "home", "vec_id", "v"])

    members = indexed.mapInArrow(join, f"list long, home boolean, vec_id long, v {kind}").checkpoint()
    held, homes = np.zeros((2, len(graph.centroids)), np.int64)
    for r in members.groupBy("list").agg(F.count("*").alias("held"), F.count_if("home").alias("homes")).collect():
        held[r.list], homes[r.list] = r.held, r.homes
    ratio = ratio_to_read(indexed, members, size.n, reach, graph, k)
    # Small tables are cut finer, so that all cores have work.
    units = Units(held, min(UNIT_ROWS, int(held.sum()) // spark.sparkContext.defaultParallelism + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = units.of_rows(batch.column("list").to_numpy(), batch.column("vec_id").to_numpy())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1), pa.int32()), batch.column("list"))
            yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(np.zeros(len(batch), np.bool_)), batch.column("home"), lists, batch.column("vec_id"), batch.column("v")], names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                own = asked_rows(as_matrix(part.column("v")), reach)
                at, lists = index.value.topped_up(own, *index.value.search(own, ratio, SCALE_RANK, len(index.value.hubs)), homes, k + 1)
                at, unit, lists = units.of_lists(at, lists)
                first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(unit, prepend=-1) != 0))
                reads = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(lists))
                part, asks = part.take(pa.array(at[first])), np.ones(len(first), np.bool_)
                yield pa.RecordBatch.from_arrays([pa.array(unit[first]), pa.array(asks), pa.array(~asks), reads, *part.columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a unit come first and are kept; its queries are answered as they arrive."""
        unit, kept = None, []
        for batch in batches:
            for part in grouped(iter([batch]), "unit"):
                if part.column("unit")[0].as_py() != unit:
                    unit, kept = part.column("unit")[0].as_py(), []
                asks = part.column("asks")
                kept.append(part.filter(pc.invert(asks)))
                asked = part.filter(asks)
                if len(asked):
                    kept = [pa.concat_batches(kept)]
                # Rows are dealt by hash, so a unit may have none.
                for i in range(0, len(asked) if len(kept[0]) else 0, 1024):
                    yield compare_unit(kept[0], asked.slice(i, 1024), k)

    names = ["unit", "asks", "home", "lists", "vec_id", "v"]
    schema = f"unit long, asks boolean, home boolean, lists array<long>, vec_id long, v {kind}"
    tasks = members.mapInArrow(place, schema).unionByName(rows.where(is_query).mapInArrow(ask, schema))
    found = tasks.repartition("unit").sortWithinPartitions("unit", "asks").mapInArrow(run, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = best.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k).alias("near"))
    return nearest.select("query_id", F.posexplode("near").alias("at", "x")).select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by id."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 20 = 0")
