"""The eight dimensions of the star.

Code, date and time dimensions hold the values seen in valid trips (before the fact's
location joins drop any trip), numbered 1..n in ascending order; keys belong to one build
and change when the data adds a value. Each distinct is pre-aggregated map-side, so only
a handful of rows per task reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import clock, codes
from tripmart.operators.keys import code_bucket, ordered_key
from tripmart.schemas import FLEETS


def combined_dates(filtered: DataFrame) -> DataFrame:
    """Distinct wall-clock dates at either end of a valid trip."""
    ends = F.explode(F.array(F.to_date("pu_timestamp"), F.to_date("do_timestamp")))
    return filtered.select(ends.alias("date_ts")).where(F.col("date_ts").isNotNull()).distinct()


def time_micros(filtered: DataFrame) -> DataFrame:
    """Distinct wall-clock times of day (micros since midnight) at either end of a valid trip."""
    ends = F.explode(F.array(clock.micros_of_day("pu_timestamp"), clock.micros_of_day("do_timestamp")))
    return filtered.select(ends.alias("micros")).where(F.col("micros").isNotNull()).distinct()


def combined_times(filtered: DataFrame) -> DataFrame:
    """Distinct wall-clock times of day at either end of a valid trip, as HH:MM:SS.ffffff."""
    return time_micros(filtered).select(clock.clock_text("micros").alias("time_ts"))


def dim_date(dates: DataFrame) -> DataFrame:
    """Calendar attributes of each date, keyed 1..n in date order (bucketed by year)."""
    keyed = ordered_key(dates.select(F.col("date_ts").alias("date")), "date", "date_key", F.year("date"))
    d = F.col("date")
    return keyed.select(
        "date_key",
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        clock.month_name(d).alias("monthname"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        clock.weekday_name(d).alias("day_of_week"),
    )


def dim_time_with_micros(times: DataFrame) -> DataFrame:
    """dim_time plus the micros-of-day column used to join trips to it."""
    micros = times.select(clock.micros_from_clock_text("time_ts").alias("micros"))
    # One bucket per clock minute keeps every numbering window small.
    keyed = ordered_key(micros, "micros", "time_key", F.floor(F.col("micros") / (60 * clock.MICROS_PER_SECOND)))
    secs = F.floor(F.col("micros") / clock.MICROS_PER_SECOND)
    hour = F.floor(secs / 3600).cast("int")
    return keyed.select(
        "time_key",
        clock.clock_text("micros").alias("time"),
        hour.alias("hour"),
        F.floor(F.pmod(secs, 3600) / 60).cast("int").alias("minute"),
        F.pmod(secs, 60).cast("int").alias("second"),
        clock.part_of_day(hour).alias("time_of_day"),
        "micros",
    )


def dim_time(times: DataFrame) -> DataFrame:
    """Clock attributes and part of day of each time, keyed 1..n in clock order."""
    return dim_time_with_micros(times).drop("micros")


def _keyed_codes(values: DataFrame, code: str, key: str, name: str, labeller) -> DataFrame:
    keyed = ordered_key(values, code, key, code_bucket(F.col(code)))
    return keyed.select(key, code, labeller(F.col(code)).alias(name))


def _code_dim(filtered: DataFrame, source: str, code: str, key: str, name: str, labeller) -> DataFrame:
    values = filtered.select(F.col(source).alias(code)).distinct()
    return _keyed_codes(values, code, key, name, labeller)


def dim_vendors(filtered: DataFrame) -> DataFrame:
    """Vendor codes seen in valid trips, keyed in code order, with vendor names."""
    return _code_dim(filtered, "vendor_id", "vendor_id", "vendor_key", "vendor", codes.vendor_name)


def dim_payment(filtered: DataFrame) -> DataFrame:
    """Payment codes seen in valid trips, keyed in code order, with labels."""
    return _code_dim(filtered, "payment_type", "payment_type", "payment_key", "payment_desc", codes.payment_desc)


def dim_ratecode(filtered: DataFrame) -> DataFrame:
    """Rate codes seen in valid trips, keyed in code order, with labels."""
    return _code_dim(filtered, "ratecode_id", "ratecode_id", "ratecode_key", "ratecode", codes.ratecode_label)


def dim_trip_type(filtered: DataFrame) -> DataFrame:
    """Trip types seen in valid trips, NULL included and numbered last, with labels."""
    return _code_dim(filtered, "trip_type", "trip_type_id", "trip_type_key", "trip_type", codes.trip_type_label)


def dim_location(zones_clean: DataFrame) -> DataFrame:
    """Every cleaned lookup row, keyed by its natural zone id; repeated ids stay repeated."""
    return zones_clean.select(
        F.col("LocationID").cast("int").alias("location_key"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_taxi_type(spark: SparkSession) -> DataFrame:
    """The two fleets, keyed in name order whatever the data: green 1, yellow 2."""
    rows = [(i + 1, name) for i, name in enumerate(sorted(FLEETS))]
    return spark.createDataFrame(rows, "taxi_type_key bigint, taxi_type string")


# Kinds of value collected by value_domain, one per dimension built from trips.
_CODE_COLUMNS = [("vendor", "vendor_id"), ("payment", "payment_type"), ("ratecode", "ratecode_id"), ("trip_type", "trip_type")]


# Domain kind behind each trip-derived dimension.
DOMAIN_KIND = {
    "dim_vendors": "vendor",
    "dim_payment": "payment",
    "dim_ratecode": "ratecode",
    "dim_trip_type": "trip_type",
    "dim_date": "date",
    "dim_time": "time",
}


# More than there are kinds; a power of two, so that a shift takes the kind off again.
_TAGS = 8


def value_domain(trips: DataFrame, kinds: set[str] | None = None) -> DataFrame:
    """Every distinct (kind, value) the trip-derived dimensions need, in one pass.

    Kinds are vendor, payment, ratecode, trip_type (NULL kept), date (days since
    1970-01-01) and time (micros of day). The set of values does not change under the
    duplicate removal of all_trips, so this pass may read valid rows before it, which
    needs no wide shuffle: each task pre-aggregates its few distinct values.
    """
    kinds = set(DOMAIN_KIND.values()) if kinds is None else set(kinds)
    names = list(DOMAIN_KIND.values())
    no_trip_type = len(names)

    def tagged(kind: str, value: Column) -> Column:
        # One number for kind and value, since every trip gives eight: rows with a text would take longer to make and to group.
        return value.cast("long") * _TAGS + names.index(kind)

    values = [tagged(kind, F.col(c)) for kind, c in _CODE_COLUMNS if kind in kinds and kind != "trip_type"]
    if "trip_type" in kinds:
        values.append(F.coalesce(tagged("trip_type", F.col("trip_type")), F.lit(no_trip_type).cast("long")))
    for ts in ("pu_timestamp", "do_timestamp"):
        if "date" in kinds:
            values.append(tagged("date", F.unix_date(F.to_date(ts))))
        if "time" in kinds:
            values.append(tagged("time", clock.micros_of_day(ts)))
    # Counting is faster than distinct(), for which Spark doesn't use its map for short keys.
    seen = trips.select(F.explode(F.array(*values)).alias("v")).where("v IS NOT NULL").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    tag = F.pmod("v", F.lit(_TAGS))
    kind = F.get(F.array(*[F.lit(name) for name in [*names, "trip_type"]]), tag.cast("int"))
    return seen.select(kind.alias("kind"), F.when(tag != no_trip_type, F.shiftright("v", 3)).alias("value"))


def dimensions_from_domain(domain: DataFrame, zones_clean: DataFrame) -> dict[str, DataFrame]:
    """The eight dimensions; dim_time keeps its micros column for the fact joins."""
    def values(kind: str, name: str, kind_type: str) -> DataFrame:
        return domain.where(F.col("kind") == kind).select(F.col("value").cast(kind_type).alias(name))

    dates = domain.where(F.col("kind") == "date").select(F.date_from_unix_date(F.col("value").cast("int")).alias("date_ts"))
    times = domain.where(F.col("kind") == "time").select(clock.clock_text("value").alias("time_ts"))
    # Built lazily: a dimension whose kind the domain lacks is simply never used.
    return {
        "dim_date": dim_date(dates),
        "dim_time": dim_time_with_micros(times),
        "dim_location": dim_location(zones_clean),
        "dim_vendors": _keyed_codes(values("vendor", "vendor_id", "int"), "vendor_id", "vendor_key", "vendor", codes.vendor_name),
        "dim_payment": _keyed_codes(values("payment", "payment_type", "int"), "payment_type", "payment_key", "payment_desc", codes.payment_desc),
        "dim_ratecode": _keyed_codes(values("ratecode", "ratecode_id", "int"), "ratecode_id", "ratecode_key", "ratecode", codes.ratecode_label),
        "dim_trip_type": _keyed_codes(values("trip_type", "trip_type_id", "int"), "trip_type_id", "trip_type_key", "trip_type", codes.trip_type_label),
        "dim_taxi_type": dim_taxi_type(domain.sparkSession),
    }
