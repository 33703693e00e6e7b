"""Column specifications of the trip warehouse, and the code labels it publishes.

Every table the warehouse reads or writes is flat. The specifications below fix
column order and Spark types; they are the contract between the stages.
"""

from __future__ import annotations

YELLOW = "yellow"
GREEN = "green"
FLEETS = (GREEN, YELLOW)

# Fields picked by name from a yellow delivery file, with the type the scan gives them.
YELLOW_SOURCE = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "boolean"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("improvement_surcharge", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]

# Fields picked by name from a green delivery file. Green deliveries carry no airport
# fee, and their congestion surcharge is not part of what the warehouse reads.
GREEN_SOURCE = [
    ("VendorID", "int"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "boolean"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("improvement_surcharge", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
    ("trip_type", "int"),
]

# Year and month of the delivered file (its folder keys), not of the trip.
DELIVERY_KEYS = [("file_year", "int"), ("file_month", "int")]

SOURCE_SPECS = {YELLOW: YELLOW_SOURCE, GREEN: GREEN_SOURCE}

PICKUP_FIELD = {YELLOW: "tpep_pickup_datetime", GREEN: "lpep_pickup_datetime"}
DROPOFF_FIELD = {YELLOW: "tpep_dropoff_datetime", GREEN: "lpep_dropoff_datetime"}

# The staged trip shared by both fleets, in order.
STAGED = [
    ("vendor_id", "int"),
    ("pu_timestamp", "timestamp_ntz"),
    ("do_timestamp", "timestamp_ntz"),
    ("trip_distance_in_miles", "double"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("passenger_count", "int"),
    ("ratecode_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("misc_charges", "double"),
    ("mta_tax", "double"),
    ("improvement_surcharge", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("trip_type", "int"),
]

# The unified trip: fleet first, duration after the drop-off time.
UNIFIED = (
    [("taxi_type", "string")]
    + STAGED[:3]
    + [("trip_duration_seconds", "bigint")]
    + STAGED[3:]
)
UNIFIED_COLUMNS = [name for name, _ in UNIFIED]

# Money columns of the unified trip.
MONEY = [
    "fare_amount",
    "misc_charges",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# The zone lookup as loaded from its CSV file.
ZONES = [
    ("LocationID", "int"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
]
ZONE_TEXT = ["Borough", "Zone", "service_zone"]

# Meter vendor names by vendor code; other codes have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc."}

# Payment type labels by payment code.
PAYMENT_LABELS = {
    1: "Credit",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Final rate code labels by rate code.
RATECODE_LABELS = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}

# Green trip type labels; any other value, NULL included, has no label.
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}

# Parts of the day, each as (first hour, last hour, label).
PARTS_OF_DAY = [
    (0, 5, "night"),
    (6, 11, "morning"),
    (12, 17, "afternoon"),
    (18, 23, "evening"),
]

# Fact table columns: twelve keys, then twelve measures.
FACT_KEYS = [
    "trip_key",
    "taxi_type_key",
    "vendor_key",
    "pickup_time_key",
    "dropoff_time_key",
    "pickup_date_key",
    "dropoff_date_key",
    "pickup_location_key",
    "dropoff_location_key",
    "ratecode_key",
    "trip_type_key",
    "payment_key",
]
FACT_MEASURES = [
    "trip_duration_seconds",
    "trip_distance_in_miles",
    "passenger_count",
    "fare_amount",
    "misc_charges",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

STAR_TABLES = [
    "dim_date",
    "dim_time",
    "dim_location",
    "dim_vendors",
    "dim_payment",
    "dim_ratecode",
    "dim_trip_type",
    "dim_taxi_type",
    "fct_trips",
]
REPORT_TABLES = [
    "report_monthly_revenue",
    "report_peak_hours",
    "report_yellow_zones",
    "report_green_zones",
]


def ddl(spec) -> str:
    """Spark DDL string for a list of (name, type) pairs."""
    return ", ".join(f"{name} {kind}" for name, kind in spec)
