"""Analysis tables over valid trips and the star: daily and hourly demand, fares, tips,
vendors, speeds, airport share, distance bands, flows between zones and boroughs, and
rolling and month-over-month views.

Each is one aggregation with map-side partial aggregation, so hot keys (an airport zone
holding a tenth of the trips, a busy hour) are combined inside each task before the
shuffle. Windows only run over already-aggregated rows partitioned by fleet, borough
or month, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.operators.joins import lookup
from tripmart.schemas import FLEETS

def _one():
    return F.lit(1)


def _pickup_date():
    return F.to_date("pu_timestamp")


def daily_trips_revenue(filtered: DataFrame) -> DataFrame:
    """Trips, revenue, distance and mean duration per fleet and wall-clock pickup date."""
    return filtered.groupBy("taxi_type", _pickup_date().alias("pickup_date")).agg(
        F.count(_one()).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance_in_miles").alias("distance"),
        F.avg("trip_duration_seconds").alias("avg_duration_seconds"),
    )


def hourly_zone_demand(filtered: DataFrame) -> DataFrame:
    """Trips and revenue per fleet, pickup zone, pickup date and pickup hour."""
    return filtered.groupBy(
        "taxi_type", "pu_location_id", _pickup_date().alias("pickup_date"), F.hour("pu_timestamp").alias("pickup_hour")
    ).agg(F.count(_one()).alias("trips"), F.sum("total_amount").alias("revenue"))


def zone_pair_trip_counts(filtered: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips and mean fare, distance and duration per fleet and zone pair."""
    return filtered.groupBy("taxi_type", "pu_location_id", "do_location_id").agg(
        F.count(_one()).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance_in_miles").alias("avg_distance"),
        F.avg("trip_duration_seconds").alias("avg_duration_seconds"),
    )


def fare_stats_by_ratecode(filtered: DataFrame) -> DataFrame:
    """Fare statistics per fleet and rate code; fare per mile skips NaN distances."""
    measured = ~F.isnan("trip_distance_in_miles")
    return filtered.groupBy("taxi_type", "ratecode_id").agg(
        F.count(_one()).alias("trips"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("total_amount").alias("avg_total"),
        F.try_divide(
            F.sum(F.when(measured, F.col("fare_amount"))), F.sum(F.when(measured, F.col("trip_distance_in_miles")))
        ).alias("fare_per_mile"),
    )


def tip_share_by_payment(filtered: DataFrame) -> DataFrame:
    """Tipped trips and tip share of fares per fleet and payment type (NaN tips left out)."""
    return (
        filtered.where(~F.isnan("tip_amount"))
        .groupBy("taxi_type", "payment_type")
        .agg(
            F.count(_one()).alias("trips"),
            F.count(F.when(F.col("tip_amount") > 0, _one())).alias("tipped_trips"),
            F.sum("tip_amount").alias("tip_total"),
            F.sum("fare_amount").alias("fare_total"),
        )
        .withColumn("tip_share", F.try_divide(F.col("tip_total"), F.col("fare_total")))
    )


def vendor_monthly_summary(filtered: DataFrame) -> DataFrame:
    """Trips, passengers, revenue and mean distance per fleet, vendor and pickup month."""
    return filtered.groupBy(
        "taxi_type", "vendor_id", F.year("pu_timestamp").alias("pickup_year"), F.month("pu_timestamp").alias("pickup_month")
    ).agg(
        F.count(_one()).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance_in_miles").alias("avg_distance"),
    )


def trips_by_weekday_time_of_day(filtered: DataFrame) -> DataFrame:
    """Trips, mean duration and revenue per fleet, pickup weekday and part of day."""
    return filtered.groupBy(
        "taxi_type",
        clock.weekday_name(_pickup_date()).alias("day_of_week"),
        clock.part_of_day(F.hour("pu_timestamp")).alias("time_of_day"),
    ).agg(
        F.count(_one()).alias("trips"),
        F.avg("trip_duration_seconds").alias("avg_duration_seconds"),
        F.sum("total_amount").alias("revenue"),
    )


def average_speed_by_hour(filtered: DataFrame) -> DataFrame:
    """Miles, hours and overall speed per fleet and pickup hour (NaN distances left out)."""
    return (
        filtered.where(~F.isnan("trip_distance_in_miles"))
        .groupBy("taxi_type", F.hour("pu_timestamp").alias("pickup_hour"))
        .agg(
            F.count(_one()).alias("trips"),
            F.sum("trip_distance_in_miles").alias("total_miles"),
            F.sum(F.col("trip_duration_seconds") / 3600.0).alias("total_hours"),
        )
        .withColumn("mph", F.try_divide(F.col("total_miles"), F.col("total_hours")))
    )


def airport_trip_share(filtered: DataFrame) -> DataFrame:
    """Share of trips with an airport fee or an airport rate, per fleet and pickup month."""
    airport = (F.col("airport_fee") > 0) | F.col("ratecode_id").isin(2, 3)
    return (
        filtered.groupBy("taxi_type", F.year("pu_timestamp").alias("pickup_year"), F.month("pu_timestamp").alias("pickup_month"))
        .agg(
            F.count(_one()).alias("trips"),
            F.count(F.when(airport, _one())).alias("airport_trips"),
            F.sum(F.coalesce(F.col("airport_fee"), F.lit(0.0))).alias("airport_fee_total"),
        )
        .select(
            "taxi_type", "pickup_year", "pickup_month", "trips", "airport_trips",
            (F.col("airport_trips") / F.col("trips")).alias("airport_share"), "airport_fee_total",
        )
    )


# Distance bands as (label, lower bound inclusive); each band ends where the next starts.
DISTANCE_BANDS = [("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0), ("10-20", 10.0), ("20-50", 20.0), ("50+", 50.0)]


def distance_band(c):
    expr = F.when(F.isnan(c), F.lit("NaN"))
    for (label, _), (_, upper) in zip(DISTANCE_BANDS, DISTANCE_BANDS[1:]):
        expr = expr.when(c < upper, F.lit(label))
    return expr.otherwise(F.lit(DISTANCE_BANDS[-1][0]))


def trip_distance_histogram(filtered: DataFrame) -> DataFrame:
    """Trips and mean fare per fleet and distance band."""
    return filtered.groupBy("taxi_type", distance_band(F.col("trip_distance_in_miles")).alias("band")).agg(
        F.count(_one()).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


def rolling_7day_trips(filtered: DataFrame) -> DataFrame:
    """Daily trips per fleet with trailing seven-calendar-day trips and revenue.

    The window ranges over day numbers, so days without trips count as zero; it runs
    over one row per fleet and day.
    """
    daily = filtered.groupBy("taxi_type", _pickup_date().alias("pickup_date")).agg(
        F.count(_one()).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    week = Window.partitionBy("taxi_type").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.select(
        "taxi_type",
        "pickup_date",
        "trips",
        F.sum("trips").over(week).cast("long").alias("trips_7d"),
        F.sum("revenue").over(week).alias("revenue_7d"),
    )


def zone_net_flow(filtered: DataFrame) -> DataFrame:
    """Per zone and date: drop-offs arriving, pickups leaving, and their difference.

    Pickups count on their pickup date and drop-offs on their drop-off date, so the
    net flow says how many vehicles a zone gained over the day. Ends without a zone are left out.
    """
    ends = F.explode(
        F.array(
            F.struct(F.to_date("pu_timestamp").alias("flow_date"), F.col("pu_location_id").alias("location_id"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
            F.struct(F.to_date("do_timestamp").alias("flow_date"), F.col("do_location_id").alias("location_id"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")),
        )
    )
    return (
        filtered.select(ends.alias("e"))
        .where("e.location_id is not null")
        .groupBy("e.location_id", "e.flow_date")
        .agg(F.sum("e.pickups").cast("long").alias("pickups"), F.sum("e.dropoffs").cast("long").alias("dropoffs"))
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
    )


def borough_flows(fact: DataFrame, dim_location: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    """Fact trips and revenue per fleet, pickup borough and drop-off borough."""
    rows = lookup(fact.select("taxi_type_key", "pickup_location_key", "dropoff_location_key", "total_amount"), dim_taxi_type, "taxi_type_key", small=True)
    pu = dim_location.select(F.col("location_key").alias("pickup_location_key"), F.col("borough").alias("pickup_borough"))
    do = dim_location.select(F.col("location_key").alias("dropoff_location_key"), F.col("borough").alias("dropoff_borough"))
    rows = lookup(lookup(rows, pu, "pickup_location_key"), do, "dropoff_location_key")
    return rows.groupBy("taxi_type", "pickup_borough", "dropoff_borough").agg(
        F.count(_one()).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def top_zones_per_borough(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame, top: int = 3) -> DataFrame:
    """Per pickup month and borough, the zones with the most fact trips, ties included.

    zone_rank is 1 + the number of zones with strictly more trips; the ranking window
    runs over one row per zone within a (year, month, borough).
    """
    dates = dim_date.select(F.col("date_key").alias("pickup_date_key"), F.col("year").alias("pickup_year"), F.col("month").alias("pickup_month"))
    zones = dim_location.select(F.col("location_key").alias("pickup_location_key"), "borough", "zone")
    rows = lookup(lookup(fact.select("pickup_date_key", "pickup_location_key"), dates, "pickup_date_key"), zones, "pickup_location_key")
    counts = rows.groupBy("pickup_year", "pickup_month", "borough", F.col("pickup_location_key").alias("location_key")).agg(
        F.count(_one()).alias("trips"), F.min("zone").alias("zone")
    )
    rank = Window.partitionBy("pickup_year", "pickup_month", "borough").orderBy(F.col("trips").desc())
    return (
        counts.withColumn("zone_rank", F.rank().over(rank).cast("int"))
        .where(F.col("zone_rank") <= top)
        .select("pickup_year", "pickup_month", "borough", "location_key", "zone", "trips", "zone_rank")
    )


def month_over_month_revenue(monthly_revenue: DataFrame) -> DataFrame:
    """Per fleet and report month: revenue, the previous calendar month's, and the change."""
    fleet_rows = F.explode(
        F.array(*[F.struct(F.lit(f).alias("taxi_type"), F.col(f"{f}_taxi_revenue").alias("revenue")) for f in FLEETS])
    )
    long = monthly_revenue.select("revenue_year", "revenue_month", fleet_rows.alias("r")).select(
        "r.taxi_type", "revenue_year", "revenue_month", "r.revenue",
        (F.col("revenue_year") * 12 + F.col("revenue_month") - 1).alias("__m"),
    )
    prev = long.select("taxi_type", (F.col("__m") + 1).alias("__m"), F.col("revenue").alias("prev_revenue"))
    joined = long.join(prev, ["taxi_type", "__m"], "left")
    change = F.col("revenue") - F.col("prev_revenue")
    return joined.select(
        "taxi_type",
        "revenue_year",
        "revenue_month",
        "revenue",
        "prev_revenue",
        change.alias("change"),
        F.when(F.col("prev_revenue") != 0, 100 * change / F.col("prev_revenue")).alias("change_pct"),
    )
