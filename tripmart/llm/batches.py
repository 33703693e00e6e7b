"""Columns computed from Arrow batches of text, with bounded slices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmart.llm.words import text_slices
from tripmart.session import scratch_path

#: Text handed to a function at once; one longer text is handed over alone.
SLICE_BYTES = 4 << 20
#: Spark's own limit.
MAX_BUCKETS = 100_000


def add_columns(docs: DataFrame, text: str, outputs: str, make: Callable[[pa.RecordBatch], list[pa.Array]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of `docs` with the columns of the schema string `outputs`, which `make` computes.

    An input column that has the name of an output is replaced. `make` gets texts of about `slice_bytes` at once.
    """
    added = StructType.fromDDL(outputs)
    kept = [c for c in docs.columns if c not in added.names]
    at = docs.columns.index(text)
    places = [docs.columns.index(c) for c in kept]
    names = kept + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at, slice_bytes):
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places] + make(part), names=names)

    return docs.mapInArrow(run, StructType([docs.schema[c] for c in kept] + added.fields))


def store_in_buckets(rows: DataFrame, column: str, number: int, name: str) -> DataFrame:
    """The rows, stored so that joins on `column` leave them where they are."""
    spark = rows.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = min(max(number, spark.sparkContext.defaultParallelism), MAX_BUCKETS)
    rows.write.bucketBy(buckets, column).option("path", scratch_path(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay for the result
    return stored


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with the same integer `key`; rows must be sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and held[-1].column(key)[0] != batch.column(key)[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)
