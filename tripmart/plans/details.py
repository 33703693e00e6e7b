"""Trips with names and labels in place of keys, and their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import codes
from tripmart.operators.joins import fits_broadcast, lookup
from tripmart.schemas import FACT_MEASURES

SUBTOTAL_COLUMNS = {"taxi_type": "all_fleets", "pickup_month": "all_months", "pickup_borough": "all_boroughs", "payment_desc": "all_payments"}


def trip_details(filtered: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each valid trip with the texts of its zones and codes: a row for each row of the fact.

    The zone lookup is joined to trips, not to the fact. There a zone listed k times has already
    multiplied its trips, and its id no longer tells which listing a row came from.
    """
    small = fits_broadcast(dim_location)
    trips = filtered
    for end, zone_id in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        texts = [F.col(c).alias(f"{end}_{c}") for c in ("borough", "zone", "service_zone")]
        trips = lookup(trips, dim_location.select(F.col("location_key").alias(zone_id), *texts), zone_id, small=small)
    return trips.select(
        "taxi_type",
        codes.vendor_name(F.col("vendor_id")).alias("vendor"),
        F.col("pu_timestamp").alias("pickup_timestamp"),
        F.col("do_timestamp").alias("dropoff_timestamp"),
        F.col("pu_location_id").alias("pickup_location_id"),
        "pickup_borough",
        "pickup_zone",
        "pickup_service_zone",
        F.col("do_location_id").alias("dropoff_location_id"),
        "dropoff_borough",
        "dropoff_zone",
        "dropoff_service_zone",
        codes.ratecode_label(F.col("ratecode_id")).alias("ratecode"),
        codes.payment_desc(F.col("payment_type")).alias("payment_desc"),
        codes.trip_type_label(F.col("trip_type")).alias("trip_type"),
        *FACT_MEASURES,
    )


def revenue_subtotals(details: DataFrame) -> DataFrame:
    """Trips and revenue for every combination of fleet, month, pickup borough and payment, and all subtotals.

    A column that a row totals over is NULL and its `all_` marker is true; a missing borough is a
    value of its own. Trips are added up for the full combinations first, so the subtotals expand
    only those few rows.
    """
    month = F.trunc("pickup_timestamp", "month").alias("pickup_month")
    cells = details.select("taxi_type", month, "pickup_borough", "payment_desc", "total_amount").groupBy(*SUBTOTAL_COLUMNS)
    cells = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    markers = [(F.grouping(c) == 1).alias(marker) for c, marker in SUBTOTAL_COLUMNS.items()]
    totals = cells.cube(*SUBTOTAL_COLUMNS).agg(*markers, F.sum("n").alias("trips"), F.sum("amount").alias("revenue"))
    return totals.select(*SUBTOTAL_COLUMNS, *SUBTOTAL_COLUMNS.values(), "trips", "revenue")
