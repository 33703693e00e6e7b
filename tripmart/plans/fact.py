"""The trip fact: each valid trip with two known zones, its dimension keys and measures.

The location joins come first because they are the only ones that change the row count:
a trip whose zone id has no lookup row is dropped, and an id listed k times multiplies
the trip by k. Every other dimension covers every value of the valid trips; the trip-type
join is a left join with plain equality, so a NULL trip type gets a NULL key. Each join
broadcasts the dimension after checking its size, so the trip rows are never shuffled
for a lookup; trip_key is assigned without a global window (operators.keys.row_key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import micros_of_day
from tripmart.operators.joins import fits_broadcast, lookup
from tripmart.operators.keys import row_key
from tripmart.schemas import FACT_MEASURES


def _role(dim: DataFrame, match: str, as_match: str, key: str, as_key: str) -> DataFrame:
    return dim.select(F.col(match).alias(as_match), F.col(key).alias(as_key))


# Fact key -> the dimension that provides it.
KEY_DIMENSIONS = {
    "taxi_type_key": "dim_taxi_type",
    "vendor_key": "dim_vendors",
    "pickup_time_key": "dim_time",
    "dropoff_time_key": "dim_time",
    "pickup_date_key": "dim_date",
    "dropoff_date_key": "dim_date",
    "ratecode_key": "dim_ratecode",
    "trip_type_key": "dim_trip_type",
    "payment_key": "dim_payment",
}
ALL_KEYS = [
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
TRIP_KEY = "trip_key"
# Known from the trip itself, so it needs no lookup; only reports ask for it.
PICKUP_HOUR = "hour"


def unkeyed_fact(
    filtered: DataFrame,
    dims: dict[str, DataFrame],
    small: dict[str, bool] | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """Fact rows with every key except trip_key, or only the listed `keys` (PICKUP_HOUR may be one).

    `dims` maps dimension names to DataFrames; dim_time must carry its micros column.
    `small` says which dimensions may be broadcast; unknown ones are counted here.
    Leaving keys out changes no row: every valid trip matches exactly one row of each
    code, date and time dimension, which are built from the same valid trips, so only
    the location joins (always applied) drop or multiply rows.
    """
    small = dict(small or {})
    wanted = list(ALL_KEYS if keys is None else keys)

    def fits(name: str) -> bool:
        if name not in small:
            small[name] = fits_broadcast(dims[name])
        return small[name]

    t = filtered.select(
        "taxi_type",
        "vendor_id",
        micros_of_day("pu_timestamp").alias("__pu_micros"),
        micros_of_day("do_timestamp").alias("__do_micros"),
        F.to_date("pu_timestamp").alias("__pu_date"),
        F.to_date("do_timestamp").alias("__do_date"),
        "pu_location_id",
        "do_location_id",
        "ratecode_id",
        "payment_type",
        "trip_type",
        *FACT_MEASURES,
    )
    loc = dims["dim_location"].select("location_key")
    t = lookup(t, loc.select(F.col("location_key").alias("pu_location_id")), "pu_location_id", small=fits("dim_location"))
    t = lookup(t, loc.select(F.col("location_key").alias("do_location_id")), "do_location_id", small=fits("dim_location"))
    times, dates = dims["dim_time"], dims["dim_date"]
    joins = {
        # Two rows, whatever the data.
        "taxi_type_key": lambda t: lookup(t, dims["dim_taxi_type"].select("taxi_type", "taxi_type_key"), "taxi_type", small=True),
        "vendor_key": lambda t: lookup(t, dims["dim_vendors"].select("vendor_id", "vendor_key"), "vendor_id", small=fits("dim_vendors")),
        "pickup_time_key": lambda t: lookup(
            t, _role(times, "micros", "__pu_micros", "time_key", "pickup_time_key"), "__pu_micros", small=fits("dim_time")
        ),
        "dropoff_time_key": lambda t: lookup(
            t, _role(times, "micros", "__do_micros", "time_key", "dropoff_time_key"), "__do_micros", small=fits("dim_time")
        ),
        "pickup_date_key": lambda t: lookup(
            t, _role(dates, "date", "__pu_date", "date_key", "pickup_date_key"), "__pu_date", small=fits("dim_date")
        ),
        "dropoff_date_key": lambda t: lookup(
            t, _role(dates, "date", "__do_date", "date_key", "dropoff_date_key"), "__do_date", small=fits("dim_date")
        ),
        "ratecode_key": lambda t: lookup(
            t, dims["dim_ratecode"].select("ratecode_id", "ratecode_key"), "ratecode_id", small=fits("dim_ratecode")
        ),
        "payment_key": lambda t: lookup(
            t, dims["dim_payment"].select("payment_type", "payment_key"), "payment_type", small=fits("dim_payment")
        ),
        "trip_type_key": lambda t: lookup(
            t,
            _role(dims["dim_trip_type"], "trip_type_id", "trip_type", "trip_type_key", "trip_type_key"),
            "trip_type",
            "left",
            small=fits("dim_trip_type"),
        ),
    }
    for key in ALL_KEYS:
        if key in wanted and key in joins:
            t = joins[key](t)
    out = {
        "pickup_location_key": F.col("pu_location_id").alias("pickup_location_key"),
        "dropoff_location_key": F.col("do_location_id").alias("dropoff_location_key"),
    }
    hour = [F.floor(F.col("__pu_micros") / 3_600_000_000).cast("int").alias(PICKUP_HOUR)] if PICKUP_HOUR in wanted else []
    return t.select(*[out.get(k, F.col(k)) for k in ALL_KEYS if k in wanted], *hour, *FACT_MEASURES)


def fct_trips(filtered: DataFrame, dims: dict[str, DataFrame], small: dict[str, bool] | None = None) -> DataFrame:
    """The keyed fact; trip_key numbers all rows 1..N without gaps."""
    return row_key(unkeyed_fact(filtered, dims, small), TRIP_KEY)
