"""Small raw inputs built by the tests. All trips and zones here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

T = dt.datetime

# Raw yellow delivery columns, as delivered (codes stored as 64-bit integers).
YELLOW_RAW = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance double, RatecodeID bigint, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double, "
    "file_year int, file_month int"
)
# Raw green delivery columns, as delivered (codes stored as doubles).
GREEN_RAW = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "RatecodeID double, PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type double, trip_type double, "
    "congestion_surcharge double, file_year int, file_month int"
)
ZONES_RAW = "LocationID int, Borough string, Zone string, service_zone string"

BASE = {
    "VendorID": 1,
    "pickup": T(2024, 1, 15, 8, 0, 0),
    "dropoff": T(2024, 1, 15, 8, 10, 0),
    "trip_distance": 2.0,
    "PULocationID": 1,
    "DOLocationID": 2,
    "passenger_count": 1,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "improvement_surcharge": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "total_amount": 10.0,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "trip_type": 1,
    "file_year": 2024,
    "file_month": 1,
}

ZONES = [(1, '"Harbor"', '"Alpha"', '"Core Zone"'), (2, '"Harbor"', '"Beta"', '"Core Zone"'), (3, '"Inland"', '"Alpha"', '"Outer Zone"')]


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def _num(v, kind):
    return None if v is None else kind(v)


def yellow_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [
        (
            r["VendorID"], r["pickup"], r["dropoff"], _num(r["passenger_count"], int), r["trip_distance"],
            _num(r["RatecodeID"], int), r["store_and_fwd_flag"], r["PULocationID"], r["DOLocationID"],
            _num(r["payment_type"], int), r["fare_amount"], r["extra"], r["mta_tax"], r["tip_amount"],
            r["tolls_amount"], r["improvement_surcharge"], r["total_amount"], r["congestion_surcharge"],
            r["airport_fee"], r["file_year"], r["file_month"],
        )
        for r in rows
    ]
    return spark.createDataFrame(data, YELLOW_RAW)


def green_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [
        (
            r["VendorID"], r["pickup"], r["dropoff"], r["store_and_fwd_flag"], _num(r["RatecodeID"], float),
            r["PULocationID"], r["DOLocationID"], _num(r["passenger_count"], float), r["trip_distance"],
            r["fare_amount"], r["extra"], r["mta_tax"], r["tip_amount"], r["tolls_amount"], None,
            r["improvement_surcharge"], r["total_amount"], _num(r["payment_type"], float), _num(r["trip_type"], float),
            r["congestion_surcharge"], r["file_year"], r["file_month"],
        )
        for r in rows
    ]
    return spark.createDataFrame(data, GREEN_RAW)


def source_dir(spark: SparkSession, yellow: list[dict], green: list[dict] = (), zones=ZONES) -> str:
    """Write the three input tables into a new folder and return it."""
    root = tempfile.mkdtemp(prefix="tripmart-inputs-")
    yellow_frame(spark, list(yellow)).coalesce(1).write.parquet(os.path.join(root, "yellow_trips.parquet"))
    green_frame(spark, list(green)).coalesce(1).write.parquet(os.path.join(root, "green_trips.parquet"))
    spark.createDataFrame(list(zones), ZONES_RAW).coalesce(1).write.parquet(os.path.join(root, "taxi_zones.parquet"))
    return root
