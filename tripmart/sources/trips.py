"""Typed scans of delivered trip files.

A delivery is one monthly file of one fleet. Fields are picked by name and cast to the
fleet's fixed source schema: extra fields are ignored, absent fields are NULL, floating
values of integer fields are rounded half away from zero, and the store-and-forward flag
is parsed from text. Deliveries may disagree on a field's physical type (a count stored
as int64 in one month and as double in the next), which a single Parquet scan cannot
read. Spark merges the schemas of all files in one job; only where types conflict is the
list of files, sorted by delivery, halved until each part agrees. The parts are cast and
unioned. The usual case, one schema, is a single scan planned by a single job.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType, TimestampType

from tripmart.functions.codes import parse_flag, to_int
from tripmart.schemas import DELIVERY_KEYS, GREEN, SOURCE_SPECS, YELLOW
from tripmart.sources.files import list_data_files

# Delivery keys taken from a file's folders: .../2024/01, .../year=2024/month=1/part-0 or
# .../file_year=2024/file_month=1/part-0.
_PATH_KEYS = r"/(?:(?:file_)?year=)?(\d{4})/(?:(?:file_)?month=)?(\d{1,2})(?:/[^/]*)?$"


def _field(schema: StructType, name: str):
    lowered = name.lower()
    for f in schema.fields:
        if f.name.lower() == lowered:
            return f
    return None


def _cast(schema: StructType, name: str, kind: str) -> Column:
    f = _field(schema, name)
    if f is None:
        return F.lit(None).cast(kind).alias(name)
    c = F.col(f"`{f.name}`")
    if kind == "int":
        out = to_int(c, f.dataType)
    elif kind == "boolean":
        out = c if isinstance(f.dataType, BooleanType) else parse_flag(c)
    elif kind == "timestamp_ntz" and isinstance(f.dataType, StringType):
        out = F.to_timestamp_ntz(c)
    elif kind == "timestamp_ntz" and isinstance(f.dataType, TimestampType):
        # A cast would shift the wall-clock reading by the session's time zone.
        out = F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01").cast("timestamp_ntz"))
    else:
        out = c.cast(kind)
    return out.alias(name)


def conform(raw: DataFrame, fleet: str) -> DataFrame:
    """Cast raw delivery rows to the fleet's source schema plus the delivery keys.

    The delivery keys come from file_year and file_month when the rows carry them, and
    otherwise from the file's folder names.
    """
    schema = raw.schema
    cols = [_cast(schema, name, kind) for name, kind in SOURCE_SPECS[fleet]]
    if _field(schema, "file_year") is not None and _field(schema, "file_month") is not None:
        keys = [F.col(name).cast(kind).alias(name) for name, kind in DELIVERY_KEYS]
    else:
        path = F.col("_metadata.file_path")
        keys = [
            F.regexp_extract(path, _PATH_KEYS, 1).try_cast("int").alias("file_year"),
            F.regexp_extract(path, _PATH_KEYS, 2).try_cast("int").alias("file_month"),
        ]
    return raw.select(*cols, *keys)


def _read_alike(spark: SparkSession, files: list[str]) -> list[DataFrame]:
    """The files in as few scans as their field types allow."""
    try:
        return [spark.read.option("mergeSchema", "true").parquet(*files)]
    except (PySparkException, Py4JJavaError) as error:  # a type conflict comes as the latter
        if len(files) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    half = len(files) // 2
    return _read_alike(spark, files[:half]) + _read_alike(spark, files[half:])


def scan_trips(spark: SparkSession, path: str, fleet: str) -> DataFrame:
    """Every row of every delivery under path, repeats kept, in the fleet's source schema."""
    files = list_data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no trip files under {path}")
    return scan_files(spark, files, fleet)


def scan_files(spark: SparkSession, files: list[str], fleet: str) -> DataFrame:
    """Every row of the given delivery files, whatever types each of them uses."""
    return reduce(DataFrame.unionByName, [conform(part, fleet) for part in _read_alike(spark, files)])


def scan_yellow(spark: SparkSession, path: str) -> DataFrame:
    return scan_trips(spark, path, YELLOW)


def scan_green(spark: SparkSession, path: str) -> DataFrame:
    return scan_trips(spark, path, GREEN)
