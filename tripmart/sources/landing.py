"""Monthly landing of trip deliveries, and selection of landed periods.

Deliveries are stored as one Parquet dataset per fleet, partitioned by the delivery's
year and month (root/fleet/year=YYYY/month=M). Landing a month again replaces that month
only: the write uses dynamic partition overwrite, so other months are untouched, and the
input is fully typed before anything is written, so unreadable input fails the landing
and leaves the prior data in place. Canonical column types are stored, so later scans
read one schema whatever the original files used.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import DROPOFF_FIELD, FLEETS, PICKUP_FIELD, SOURCE_SPECS, ddl
from tripmart.sources.files import exists
from tripmart.sources.tables import write_folders
from tripmart.sources.trips import scan_trips

log = logging.getLogger(__name__)

_LOG = "taxi_type string, year int, month int, path string, error string"

# Columns of a landed row read back for both fleets.
LANDED_COLUMNS = [
    ("taxi_type", "string"),
    ("year", "int"),
    ("month", "int"),
    ("VendorID", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("RatecodeID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("total_amount", "double"),
]


def fleet_path(root: str, fleet: str) -> str:
    return f"{root.rstrip('/')}/{fleet}"


def land(scanned: DataFrame, root: str, fleet: str) -> None:
    """Store scanned deliveries under root/fleet, replacing exactly the months they hold.

    `scanned` is a typed scan (source columns plus file_year and file_month).
    """
    if fleet not in SOURCE_SPECS:
        raise ValueError(f"unknown fleet {fleet!r}")
    cols = [name for name, _ in SOURCE_SPECS[fleet]]
    keyed = scanned.select(*cols, F.col("file_year").cast("int").alias("year"), F.col("file_month").cast("int").alias("month"))
    write_folders(keyed, fleet_path(root, fleet), ["year", "month"], "overwrite", partitionOverwriteMode="dynamic")


def land_month(scanned: DataFrame, root: str, fleet: str, year: int, month: int) -> None:
    """Store a delivery as the given month of a fleet, whatever keys its rows carry.

    An empty delivery clears the month. Input that can't be read leaves it as it was.
    """
    delivery = scanned.withColumns({"file_year": F.lit(year), "file_month": F.lit(month)})
    if delivery.isEmpty():
        stored = delivery.select(*[name for name, _ in SOURCE_SPECS[fleet]])
        stored.write.mode("overwrite").parquet(f"{fleet_path(root, fleet)}/year={year}/month={month}")
    else:
        land(delivery, root, fleet)


@dataclass(frozen=True)
class Delivery:
    """Files to be landed as one month of a fleet, whatever their rows or folders say."""

    fleet: str
    year: int
    month: int
    path: str


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/landings"


def land_deliveries(spark: SparkSession, deliveries: Iterable[Delivery], root: str) -> list[Delivery]:
    """Land deliveries one after another and return those that failed.

    A failure is reported as an error, leaves what its month held and doesn't stop the others. Every
    landing is added to a log beside the landed data (see landed_periods).
    """
    failed = []
    for delivery in deliveries:
        error = None
        try:
            land_month(scan_trips(spark, delivery.path, delivery.fleet), root, delivery.fleet, delivery.year, delivery.month)
        except Exception as problem:
            causes = [line for line in str(problem).splitlines() if line.startswith("Caused by: ")]
            error = (causes or [str(problem).split("\n")[0]])[-1].removeprefix("Caused by: ")
            log.error("could not land %s: %s", delivery, error)
            failed.append(delivery)
        entry = (delivery.fleet, delivery.year, delivery.month, delivery.path, error)
        spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(_log_path(root))
    return failed


def landed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every month that a landing was stated for: its stored rows and revenue now, and its failed landings."""
    period = ["taxi_type", "year", "month"]
    stated = spark.read.parquet(_log_path(root)).groupBy(*period).agg(F.count("error").alias("failed_landings"))
    stored = read_all_landed(spark, root).groupBy(*period).agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"))
    return stated.join(stored, period, "left").select(*period, F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "failed_landings")


def read_landed(spark: SparkSession, root: str, fleet: str) -> DataFrame:
    """All landed rows of a fleet: source columns plus the year and month keys."""
    schema = ddl(SOURCE_SPECS[fleet] + [("year", "int"), ("month", "int")])
    path = fleet_path(root, fleet)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _unify(landed: DataFrame, fleet: str) -> DataFrame:
    rename = {PICKUP_FIELD[fleet]: "pickup_datetime", DROPOFF_FIELD[fleet]: "dropoff_datetime"}
    return landed.select(
        *[
            F.lit(fleet).alias(name)
            if name == "taxi_type"
            else F.col(next((k for k, v in rename.items() if v == name), name)).cast(kind).alias(name)
            for name, kind in LANDED_COLUMNS
        ]
    )


def select_periods(
    spark: SparkSession,
    root: str,
    fleets: list[str],
    years: list[int],
    months: list[int],
) -> DataFrame:
    """Landed rows whose fleet, delivery year and delivery month are all chosen.

    Selection uses the delivery keys only, so the filter prunes partitions and late rows
    stay with their delivery. Periods never landed contribute nothing.
    """
    parts = []
    for fleet in FLEETS:
        if fleet not in fleets:
            continue
        landed = read_landed(spark, root, fleet).where(
            F.col("year").isin(list(years)) & F.col("month").isin(list(months))
        )
        parts.append(_unify(landed, fleet))
    if not parts:
        return spark.createDataFrame([], ddl(LANDED_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def read_all_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row of both fleets in the unified landed layout."""
    return reduce(DataFrame.unionByName, [_unify(read_landed(spark, root, f), f) for f in FLEETS])
