"""Trip files read as streams and typed like the batch scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.plans import staging, trips
from tripmart.schemas import UNIFIED_COLUMNS
from tripmart.sources.trips import conform


def arriving_files(spark: SparkSession, watch_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The path of every file that arrives under watch_dir, at any depth; contents aren't read.

    A file counts once, even if it is written again in place. Without files_per_batch, all files
    that have arrived since the last run make one batch.
    """
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema("path string, modificationTime timestamp, length long, content binary").load(watch_dir).select("path")


def trip_stream(spark: SparkSession, watch_dir: str, fleet: str, file_schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Rows of every file arriving under watch_dir, cast to the fleet's source schema.

    file_schema is the physical schema of the delivered files, delivery keys included
    (as columns or as file_year=/file_month= folders). A batch takes at most files_per_batch files.
    Where files disagree on types, let jobs.ingest_files type them and stream its table.
    """
    reader = spark.readStream.schema(file_schema).option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(watch_dir), fleet)


def unified_stream(scanned_yellow: DataFrame, scanned_green: DataFrame) -> DataFrame:
    """Both fleets staged and tagged in the unified layout, repeats kept."""
    return trips.tagged_union(staging.stg_green(scanned_green), staging.stg_yellow(scanned_yellow))


def distinct_stream(unified: DataFrame) -> DataFrame:
    """Each distinct unified row once, whenever its copies arrive.

    The state holds one entry per distinct trip, keyed by the whole row and so spread
    evenly over state partitions. Doubles are normalised first (every NaN to one NaN,
    -0.0 to 0.0) so copies compare equal exactly as in the batch distinct.
    """
    normal = []
    for name in UNIFIED_COLUMNS:
        kind = dict(unified.dtypes)[name]
        if kind == "double":
            c = F.col(name)
            normal.append(F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0)).alias(name))
        else:
            normal.append(F.col(name))
    return unified.select(*normal).dropDuplicates(UNIFIED_COLUMNS)
