"""The warehouse inputs held in one folder, and the shared first stages over them.

A source folder holds three tables: yellow_trips and green_trips (raw deliveries with
their file_year and file_month keys) and taxi_zones (the lookup as loaded from its CSV,
quotes included). Each may be a Parquet file or a folder of delivery files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.rules import passes_all
from tripmart.plans import staging, trips
from tripmart.sources.trips import scan_green, scan_yellow
from tripmart.sources.zones import strip_zone_quotes

YELLOW_TABLE = "yellow_trips"
GREEN_TABLE = "green_trips"
ZONES_TABLE = "taxi_zones"


def _path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def yellow_path(source_dir: str) -> str:
    return _path(source_dir, YELLOW_TABLE)


def green_path(source_dir: str) -> str:
    return _path(source_dir, GREEN_TABLE)


def scanned_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_yellow(spark, yellow_path(source_dir))


def scanned_green(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_green(spark, green_path(source_dir))


def raw_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(_path(source_dir, ZONES_TABLE))


def clean_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return strip_zone_quotes(raw_zones(spark, source_dir))


def tagged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both fleets staged and tagged, repeats not yet removed."""
    return trips.tagged_union(
        staging.stg_green(scanned_green(spark, source_dir)),
        staging.stg_yellow(scanned_yellow(spark, source_dir)),
    )


def all_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.distinct_rows(tagged(spark, source_dir))


def filtered_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.filtered_trips(all_trips(spark, source_dir))


def valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid tagged rows with repeats kept: same distinct values as filtered_trips."""
    return tagged(spark, source_dir).where(passes_all())
