"""The four reports, computed from the star.

Each joins the fact to the fleet dimension and one pickup dimension (date, time or
location), all broadcast after a size check, and aggregates with map-side partial
aggregation, so a hot zone or hour never concentrates rows in one task. Per-fleet
columns are conditional sums, which give 0 (not NULL) for a fleet without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup
from tripmart.schemas import GREEN, YELLOW


def _with_fleet(fact: DataFrame, dim_taxi_type: DataFrame, cols: list[str]) -> DataFrame:
    return lookup(fact.select("taxi_type_key", *cols), dim_taxi_type.select("taxi_type_key", "taxi_type"), "taxi_type_key", small=True)


def _fleet_sum(c: str, fleet: str):
    return F.sum(F.when(F.col("taxi_type") == fleet, F.col(c)).otherwise(F.lit(0.0)))


def _fleet_count(fleet: str):
    return F.count(F.when(F.col("taxi_type") == fleet, F.lit(1)))


def report_monthly_revenue(fact: DataFrame, dim_date: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    """Revenue per fleet by pickup year and month, ordered by year then month."""
    rows = _with_fleet(fact, dim_taxi_type, ["pickup_date_key", "total_amount"])
    dates = dim_date.select(F.col("date_key").alias("pickup_date_key"), "year", "month")
    rows = lookup(rows, dates, "pickup_date_key")
    return (
        rows.groupBy(F.col("year").alias("revenue_year"), F.col("month").alias("revenue_month"))
        .agg(
            _fleet_sum("total_amount", YELLOW).alias("yellow_taxi_revenue"),
            _fleet_sum("total_amount", GREEN).alias("green_taxi_revenue"),
        )
        .orderBy("revenue_year", "revenue_month")
    )


def report_peak_hours(fact: DataFrame, dim_time: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    """Trips per fleet for every observed pickup hour, ordered by hour."""
    rows = _with_fleet(fact, dim_taxi_type, ["pickup_time_key"])
    times = dim_time.select(F.col("time_key").alias("pickup_time_key"), "hour")
    return trips_by_hour(lookup(rows, times, "pickup_time_key"))


def peak_hours_of_trips(fact: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    """The same report from fact rows that carry their `hour`, without a second time lookup."""
    return trips_by_hour(_with_fleet(fact, dim_taxi_type, ["hour"]))


def trips_by_hour(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.col("hour").alias("hour_of_day"))
        .agg(_fleet_count(YELLOW).alias("yellow_taxi_trips"), _fleet_count(GREEN).alias("green_taxi_trips"))
        .orderBy("hour_of_day")
    )


def report_top_zones(
    fact: DataFrame, dim_location: DataFrame, dim_taxi_type: DataFrame, fleet: str, n: int = 10
) -> DataFrame:
    """The n busiest pickup zone names of one fleet.

    Ids sharing a name merge; a repeated id matches each of its lookup rows. Ties are
    broken by zone name, NULL last.
    """
    fleet_keys = dim_taxi_type.where(F.col("taxi_type") == fleet).select("taxi_type_key", "taxi_type")
    rows = lookup(fact.select("taxi_type_key", "pickup_location_key"), fleet_keys, "taxi_type_key", small=True)
    zones = dim_location.select(F.col("location_key").alias("pickup_location_key"), "zone")
    rows = lookup(rows, zones, "pickup_location_key")
    return (
        rows.groupBy("zone", "taxi_type")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.col("total_trips").desc(), F.col("zone").asc_nulls_last())
        .limit(n)
    )


def report_yellow_zones(fact: DataFrame, dim_location: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    return report_top_zones(fact, dim_location, dim_taxi_type, YELLOW)


def report_green_zones(fact: DataFrame, dim_location: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    return report_top_zones(fact, dim_location, dim_taxi_type, GREEN)
