"""Trips beside each other in time: how many run at once, and which could have been shared.

Both questions are answered by sorting moments, not by joining trips with each other. Equal
moments are added up first. Then each hour is swept on its own, and the small table of hours
carries what one hour needs from those before and after it. So no task holds more than an hour
of one fleet or of one pair of zones, whatever the length of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import wall_micros

HOUR = 3_600_000_000
#: Trips between the same zones can be shared if they start at most this far apart.
SHARE_WITHIN = 300_000_000


def peak_trips_in_progress(filtered: DataFrame) -> DataFrame:
    """Per fleet and date with a trip under way: trips active that date, and the most at one moment.

    A trip runs from its pickup up to, not including, its drop-off. Trips of earlier dates count
    for every date they touch; `peak_start` is the first moment of the date with the most trips.
    """
    ends = F.explode(F.array(F.struct(F.col("pu_timestamp").alias("at"), F.lit(1).alias("step")), F.struct(F.col("do_timestamp").alias("at"), F.lit(-1).alias("step"))))
    events = filtered.select("taxi_type", ends.alias("e")).select("taxi_type", "e.at", "e.step")
    moments = events.groupBy("taxi_type", "at").agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("begun"))
    moments = moments.withColumns({"trip_date": F.to_date("at"), "hour": F.hour("at")})

    # One row per fleet and hour of the calendar.
    earlier = Window.partitionBy("taxi_type").orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("taxi_type", "trip_date", "hour").agg(F.sum("net").alias("net"))
    carried = hours.select("taxi_type", "trip_date", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("taxi_type", "trip_date", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.join(carried, ["taxi_type", "trip_date", "hour"]).withColumn("active", F.col("carried") + F.sum("net").over(so_far))

    midnight = F.col("trip_date").cast("timestamp_ntz")
    at_midnight = F.col("at") == midnight
    days = running.groupBy("taxi_type", "trip_date").agg(
        F.sum("net").alias("net"),
        F.sum("begun").alias("begun"),
        F.sum(F.when(at_midnight, F.col("begun") - F.col("net")).otherwise(0)).alias("ended_at_midnight"),
        F.max(at_midnight).alias("midnight_counted"),
        F.min(F.struct((-F.col("active")).alias("fewer"), "at")).alias("peak"),
    )
    by_date = Window.partitionBy("taxi_type").orderBy("trip_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"carried": F.coalesce(F.sum("net").over(before), F.lit(0)), "next_date": F.lead("trip_date").over(by_date)})
    # Unless something begins or ends at midnight, what the day before left is its first number.
    carry_is_peak = ~F.col("midnight_counted") & (F.col("carried") >= -F.col("peak.fewer"))
    eventful = days.select(
        "taxi_type",
        "trip_date",
        (F.col("carried") - F.col("ended_at_midnight") + F.col("begun")).alias("active_trips"),
        F.when(carry_is_peak, F.col("carried")).otherwise(-F.col("peak.fewer")).alias("peak_trips"),
        F.when(carry_is_peak, midnight).otherwise(F.col("peak.at")).alias("peak_start"),
    )
    # Dates on which nothing begins or ends, but a long trip is under way.
    left = F.col("carried") + F.col("net")
    quiet = days.where((left > 0) & (F.date_diff("next_date", "trip_date") > 1)).select(
        "taxi_type", F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1))).alias("trip_date"), left.alias("active_trips"), left.alias("peak_trips")
    )
    return eventful.where("active_trips > 0").unionByName(quiet.withColumn("peak_start", midnight))


def shareable_trips(filtered: DataFrame, within: int = SHARE_WITHIN) -> DataFrame:
    """Per fleet and pickup zone: trips, and those with another one between the same zones close in time.

    Trips with both zone ids known count. Another trip at most `within` microseconds (up to an hour)
    earlier or later makes a trip shareable, also at the very same time.
    """
    pair = ["taxi_type", "pu_location_id", "do_location_id"]
    located = filtered.where("pu_location_id is not null and do_location_id is not null")
    moments = located.groupBy(*pair, wall_micros("pu_timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR))
    in_hour = Window.partitionBy(*pair, "hour").orderBy("at")
    near = lambda earlier, later: F.coalesce(later - earlier <= within, F.lit(False))
    at = F.col("at")
    swept = moments.withColumn("shared", (F.col("n") > 1) | near(F.lag("at").over(in_hour), at) | near(at, F.lead("at").over(in_hour)))
    # Only the first and last moment of an hour can have their only neighbour in another hour.
    edge = F.struct("at", "n", "shared")
    hours = swept.groupBy(*pair, "hour").agg(
        F.sum("n").alias("trips"), F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).alias("shareable"), F.min(edge).alias("first"), F.max(edge).alias("last")
    )
    by_hour = Window.partitionBy(*pair).orderBy("hour")
    first, last = F.col("first"), F.col("last")
    first_joins = ~first["shared"] & near(F.lag(last["at"]).over(by_hour), first["at"])
    last_joins = ~last["shared"] & near(last["at"], F.lead(first["at"]).over(by_hour))
    only_one = first["at"] == last["at"]
    added = F.when(first_joins, first["n"]).otherwise(0) + F.when(last_joins & ~(only_one & first_joins), last["n"]).otherwise(0)
    zones = hours.select(*pair, "trips", (F.col("shareable") + added).alias("shareable")).groupBy("taxi_type", "pu_location_id")
    totals = zones.agg(F.sum("trips").alias("trips"), F.sum("shareable").cast("long").alias("shareable_trips"))
    return totals.withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))
