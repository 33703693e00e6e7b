"""Surrogate keys without a single-partition window.

ordered_key numbers distinct values 1..n in ascending order. A global
`row_number().over(Window.orderBy(...))` would pull every row into one task, so the
values are split into buckets by a coarser, order-preserving expression (the year of a
date, the minute of a clock time, the high bits of a code). Each bucket is numbered by
its own window, and bucket offsets come from a running sum over the bucket counts, a
table whose size is bounded by the number of buckets, which is then broadcast.

Rows of a stored table are numbered 1..N in an open order without moving or rewriting them:
they are written once with the partition and position that each had, partitions are
counted, and readers add a partition's offset to the position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root, scratch_path

# Codes are bucketed by their value shifted right by this many bits, so a bucket holds at
# most 65,536 distinct codes and there are at most 65,536 buckets.
CODE_BUCKET_BITS = 16


def code_bucket(c: Column) -> Column:
    return F.shiftright(c.cast("long"), CODE_BUCKET_BITS)


def ordered_key(
    values: DataFrame,
    order: str,
    key: str,
    bucket: Column,
    nulls_last: bool = True,
) -> DataFrame:
    """Add `key` = 1..n ranking the rows of `values` by column `order`, ascending.

    `values` holds distinct values of `order`. `bucket` must be order-preserving:
    bucket(a) < bucket(b) implies a < b, and NULL maps to a NULL bucket. NULL sorts last
    unless nulls_last is False.
    """
    b = "__bucket"
    tagged = values.withColumn(b, bucket)
    sort = F.col(b).asc_nulls_last() if nulls_last else F.col(b).asc_nulls_first()
    counts = tagged.groupBy(b).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket: a bounded table, so one ordered window over it is cheap.
    running = Window.orderBy(sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(b, (F.sum("__n").over(running) - F.col("__n")).alias("__offset"))
    within = Window.partitionBy(b).orderBy(
        F.col(order).asc_nulls_last() if nulls_last else F.col(order).asc_nulls_first()
    )
    return (
        tagged.join(F.broadcast(offsets), tagged[b].eqNullSafe(offsets[b]), "inner")
        .drop(offsets[b])
        .withColumn(key, (F.col("__offset") + F.row_number().over(within)).cast("long"))
        .drop(b, "__offset")
    )


_PART, _PLACE = "__part", "__place"


def offsets_path(path: str) -> str:
    return f"{path}_offsets"


def store_numbered(rows: DataFrame, path: str) -> None:
    """Write the rows once to a new folder, and beside it where the numbers of each part begin.

    Each row keeps the partition and position it was written from, so numbers don't depend on how
    later reads split the files. `read_numbered` and `numbered_sql` add them up.
    """
    part = F.spark_partition_id()
    # monotonically_increasing_id is (partition id << 33) + position in the partition.
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    rows.select(part.alias(_PART), place.alias(_PLACE), "*").write.parquet(path)
    counts = rows.sparkSession.read.parquet(path).groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: bounded by the partition count.
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(_PART, (F.sum("__n").over(running) - F.col("__n")).alias("__before"))
    offsets.coalesce(1).write.parquet(offsets_path(path))


def read_numbered(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows written by `store_numbered` with `key` = 1..N in front."""
    rows, offsets = spark.read.parquet(path), spark.read.parquet(offsets_path(path))
    cols = [F.col(f"`{c}`") for c in rows.columns if c not in (_PART, _PLACE)]
    return rows.join(F.broadcast(offsets), _PART).select((F.col("__before") + F.col(_PLACE) + 1).alias(key), *cols)


def numbered_sql(rows: str, offsets: str, key: str, columns: list[str]) -> str:
    """The same as a SELECT over the names of both tables (or subqueries)."""
    cols = ", ".join(f"`{c}`" for c in columns if c not in (_PART, _PLACE))
    return f"SELECT __before + {_PLACE} + 1 AS {key}, {cols} FROM {rows} JOIN {offsets} USING ({_PART})"


def row_key(rows: DataFrame, key: str, path: str | None = None) -> DataFrame:
    """Prepend `key` = 1..N over all rows, dense and unique, in an open order.

    The rows are stored under the shared checkpoint folder unless `path` names a new folder,
    which is needed as long as the result is read.
    """
    path = path or scratch_path(rows.sparkSession, "row-key")
    store_numbered(rows, path)
    return read_numbered(rows.sparkSession, path, key)


def together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows, with those that are equal in `columns` in one partition.

    For grouping by nearly unique values. Grouping alone would first keep a table of all values of
    each input split in memory and hardly merge any; after this shuffle Spark sizes the partitions, so a
    task's memory doesn't grow with the input.
    """
    return rows.repartition(*[F.col(f"`{c}`") for c in columns])


#: Rows of a partition of a materialized DataFrame.
PART_ROWS = 250_000


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small DataFrame, computing it once (it is cached while written), in few partitions."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    fixed = cached.coalesce(1 + cached.count() // PART_ROWS).checkpoint(eager=True)
    cached.unpersist()
    return fixed
