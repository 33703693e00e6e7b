"""Conform each fleet's scanned trips to the staged trip schema shared by both fleets.

The store-and-forward flag and the delivery keys are dropped; columns one fleet lacks are
typed NULLs. Green's stored congestion surcharge is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import DROPOFF_FIELD, GREEN, PICKUP_FIELD, YELLOW

# Staged name -> scanned name, shared by both fleets.
_COMMON = [
    ("vendor_id", "VendorID"),
    ("pu_timestamp", None),
    ("do_timestamp", None),
    ("trip_distance_in_miles", "trip_distance"),
    ("pu_location_id", "PULocationID"),
    ("do_location_id", "DOLocationID"),
    ("passenger_count", "passenger_count"),
    ("ratecode_id", "RatecodeID"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("misc_charges", "extra"),
    ("mta_tax", "mta_tax"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("total_amount", "total_amount"),
]


def _stage(scanned: DataFrame, fleet: str, tail) -> DataFrame:
    times = {"pu_timestamp": PICKUP_FIELD[fleet], "do_timestamp": DROPOFF_FIELD[fleet]}
    cols = [F.col(src or times[name]).alias(name) for name, src in _COMMON]
    return scanned.select(*cols, *tail)


def _tail(fleet: str) -> list:
    if fleet == YELLOW:
        # Yellow carries both fees and no trip type.
        return [F.col("congestion_surcharge"), F.col("airport_fee"), F.lit(None).cast("int").alias("trip_type")]
    # Green's stored congestion surcharge is not read; it has no airport fee.
    return [
        F.lit(None).cast("double").alias("congestion_surcharge"),
        F.lit(None).cast("double").alias("airport_fee"),
        F.col("trip_type"),
    ]


def stg_yellow(scanned: DataFrame) -> DataFrame:
    """Yellow trips in the staged schema; trip_type is always NULL."""
    return _stage(scanned, YELLOW, _tail(YELLOW))


def stg_green(scanned: DataFrame) -> DataFrame:
    """Green trips in the staged schema; both fees are always NULL."""
    return _stage(scanned, GREEN, _tail(GREEN))


def with_delivery(scanned: DataFrame, fleet: str) -> DataFrame:
    """Unified rows of one fleet (repeats kept) plus the delivery keys file_year and file_month."""
    from tripmart.plans.trips import tag

    keys = ["file_year", "file_month"]
    return tag(_stage(scanned, fleet, _tail(fleet) + [F.col(k) for k in keys]), fleet, extra=keys)
