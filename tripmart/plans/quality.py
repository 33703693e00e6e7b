"""Data-quality jobs: rule failures, removed duplicates, late rows, unknown zones, missing
values, lookup conflicts, and checks of a built star against its reports.

All are aggregations with map-side partial aggregation, so their shuffles carry a few
rows per group and task whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.rules import passes_all, rules
from tripmart.operators.joins import lookup
from tripmart.operators.keys import together
from tripmart.schemas import FLEETS, SOURCE_SPECS, UNIFIED_COLUMNS


def _fleets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f,) for f in FLEETS], "taxi_type string")


def rule_failure_counts(all_trips: DataFrame) -> DataFrame:
    """Per fleet and rule 1..15: rows failing the rule, the fleet's rows and its kept rows.

    All 30 rows are present, with zeros for a fleet without rows.
    """
    numbered = rules()
    agg = all_trips.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(passes_all(), F.lit(1))).alias("kept_rows"),
        *[F.count(F.when(~p, F.lit(1))).alias(f"rule_{n}") for n, p in numbered],
    )
    per_rule = agg.select(
        "taxi_type",
        "total_rows",
        "kept_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"rule_{n}").alias("failed_rows")) for n, _ in numbered])).alias("r"),
    )
    rule_ids = F.explode(F.array(*[F.lit(n) for n, _ in numbered])).alias("rule")
    grid = _fleets(all_trips.sparkSession).select("taxi_type", rule_ids)
    joined = grid.join(per_rule.select("taxi_type", "total_rows", "kept_rows", "r.rule", "r.failed_rows"), ["taxi_type", "rule"], "left")
    return joined.select(
        "taxi_type",
        F.col("rule").cast("int").alias("rule"),
        F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
    )


def duplicate_trip_counts(tagged_with_delivery: DataFrame) -> DataFrame:
    """Per fleet and delivery: delivered rows, distinct unified rows, and rows removed.

    Input: unified rows plus file_year and file_month. Each delivery is judged alone.
    The first aggregation groups whole rows (spread evenly by the row hash); the second is over one row per distinct trip.
    """
    keys = ["taxi_type", "file_year", "file_month"]
    row = [*keys, *[c for c in UNIFIED_COLUMNS if c != "taxi_type"]]
    per_row = together(tagged_with_delivery, row).groupBy(*row).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("copies").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("removed_rows", F.col("raw_rows") - F.col("distinct_rows"))
    )


def late_trip_counts(scanned: DataFrame, fleet: str, pickup: str) -> DataFrame:
    """Per delivery: rows whose pickup falls in, before or after the delivery month."""
    start = F.make_timestamp_ntz(F.col("file_year"), F.col("file_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = start + F.expr("INTERVAL 1 MONTH")
    p = F.col(pickup)
    return scanned.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when((p >= start) & (p < end), F.lit(1))).alias("in_month"),
        F.count(F.when(p < start, F.lit(1))).alias("earlier"),
        F.count(F.when(p >= end, F.lit(1))).alias("later"),
        F.count(F.when(p.isNull(), F.lit(1))).alias("null_pickup"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
    ).select(F.lit(fleet).alias("taxi_type"), "*")


def unknown_zone_trips(filtered: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips per fleet, side and zone id, for ids that are NULL or not in the lookup."""
    ends = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("side"), F.col("pu_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("side"), F.col("do_location_id").alias("location_id")),
        )
    )
    sides = filtered.select("taxi_type", ends.alias("e")).select("taxi_type", "e.side", "e.location_id")
    known = zones.select(F.col("LocationID").cast("int").alias("location_id")).where(F.col("location_id").isNotNull()).distinct()
    unknown = lookup(sides, known, "location_id", "left_anti")
    return unknown.groupBy("taxi_type", "side", "location_id").agg(F.count(F.lit(1)).alias("trips"))


def null_profile(scanned: DataFrame, fleet: str) -> DataFrame:
    """NULL counts per delivery and source column of one fleet's scan (NaN is not NULL)."""
    names = [n for n, _ in SOURCE_SPECS[fleet]]
    agg = scanned.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(n).isNull(), F.lit(1))).alias(f"null_{i}") for i, n in enumerate(names)],
    )
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"null_{i}").alias("null_rows")) for i, n in enumerate(names)]))
    return agg.select(F.lit(fleet).alias("taxi_type"), "file_year", "file_month", cells.alias("c"), "total_rows").select(
        "taxi_type", "file_year", "file_month", "c.column_name", "c.null_rows", "total_rows"
    )


def zone_lookup_conflicts(zones_clean: DataFrame) -> DataFrame:
    """One row per zone id on several lookup rows, and per zone name that several ids share.

    `location_ids` lists the ids concerned and `rows` counts the lookup rows.
    """
    z = zones_clean.select(F.col("LocationID").cast("int").alias("id"), F.col("Zone").alias("zone"))
    rows = F.count(F.lit(1)).alias("rows")
    repeated = z.where("id is not null").groupBy("id").agg(rows).where("rows > 1")
    shared = z.where("id is not null and zone is not null").groupBy("zone").agg(F.array_sort(F.collect_set("id")).alias("ids"), rows).where(F.size("ids") > 1)
    return repeated.select(F.lit("repeated_id").alias("kind"), F.col("id").cast("string").alias("value"), F.array("id").alias("location_ids"), "rows").unionByName(
        shared.select(F.lit("shared_name").alias("kind"), F.col("zone").alias("value"), F.col("ids").alias("location_ids"), "rows")
    )


def keys_in_place(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Which of the keys 1..n occur: a row for every 64 of them, whose `bits` has a bit for each.

    Distinct keys would all have to be held and shuffled, which for the fact is one per trip.
    """
    bit = F.expr(f"shiftleft(1L, CAST(`{key}` % 64 AS INT))")
    return rows.where(F.col(key).between(1, n)).groupBy(F.shiftright(key, 6).alias("group")).agg(F.bit_or(bit).alias("bits"))


def fact_key_integrity(star: dict[str, DataFrame]) -> DataFrame:
    """One row per check with the number of offending rows; 0 everywhere for a correct build.

    Density: keys must be exactly 1..n, so violations = n - distinct keys inside 1..n.
    Foreign keys: fact rows whose non-NULL key has no dimension row, found in one pass
    over the fact with every dimension's key set broadcast after a size check.
    """
    f = star["fct_trips"]
    dense = [
        ("date_key_dense", star["dim_date"], "date_key"),
        ("time_key_dense", star["dim_time"], "time_key"),
        ("vendor_key_dense", star["dim_vendors"], "vendor_key"),
        ("payment_key_dense", star["dim_payment"], "payment_key"),
        ("ratecode_key_dense", star["dim_ratecode"], "ratecode_key"),
        ("trip_type_key_dense", star["dim_trip_type"], "trip_type_key"),
        ("trip_key_dense", f, "trip_key"),
    ]
    parts = []
    for name, df, key in dense:
        n = df.count()
        ok = keys_in_place(df, key, n).agg(F.sum(F.bit_count("bits"))).first()[0]
        parts.append((name, n - (ok or 0)))
    foreign = [
        ("fk_taxi_type", "taxi_type_key", star["dim_taxi_type"], "taxi_type_key"),
        ("fk_vendor", "vendor_key", star["dim_vendors"], "vendor_key"),
        ("fk_pickup_time", "pickup_time_key", star["dim_time"], "time_key"),
        ("fk_dropoff_time", "dropoff_time_key", star["dim_time"], "time_key"),
        ("fk_pickup_date", "pickup_date_key", star["dim_date"], "date_key"),
        ("fk_dropoff_date", "dropoff_date_key", star["dim_date"], "date_key"),
        ("fk_pickup_location", "pickup_location_key", star["dim_location"], "location_key"),
        ("fk_dropoff_location", "dropoff_location_key", star["dim_location"], "location_key"),
        ("fk_ratecode", "ratecode_key", star["dim_ratecode"], "ratecode_key"),
        ("fk_payment", "payment_key", star["dim_payment"], "payment_key"),
        ("fk_trip_type", "trip_type_key", star["dim_trip_type"], "trip_type_key"),
    ]
    t = f.select(*sorted({c for _, c, _, _ in foreign}))
    for i, (_, col, dim, key) in enumerate(foreign):
        keys = dim.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(f"__hit{i}", F.lit(True))
        t = lookup(t, keys, col, "left")
    counts = t.agg(*[F.count(F.when(F.col(col).isNotNull() & F.col(f"__hit{i}").isNull(), F.lit(1))).alias(name) for i, (name, col, _, _) in enumerate(foreign)])
    spark = f.sparkSession
    dense_df = spark.createDataFrame(parts, "check_name string, violations bigint")
    fk_df = counts.select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("violations")) for name, _, _, _ in foreign])).alias("c")
    ).select("c.check_name", "c.violations")
    return dense_df.unionByName(fk_df)


def report_reconciliation(fact: DataFrame, dim_taxi_type: DataFrame, peak_hours: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Per fleet: fact rows and revenue next to the sums of the hour and month reports."""
    totals = lookup(fact.select("taxi_type_key", "total_amount"), dim_taxi_type, "taxi_type_key", small=True).groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").alias("fact_revenue")
    )
    hours = peak_hours.agg(F.sum("yellow_taxi_trips").alias("yellow"), F.sum("green_taxi_trips").alias("green"))
    months = monthly_revenue.agg(F.sum("yellow_taxi_revenue").alias("yellow"), F.sum("green_taxi_revenue").alias("green"))

    def per_fleet(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(fl).alias("taxi_type"), F.col(fl).alias(name)) for fl in FLEETS])).alias("x")).select("x.*")

    out = _fleets(fact.sparkSession).join(totals, "taxi_type", "left").join(per_fleet(hours, "hour_trips"), "taxi_type", "left").join(
        per_fleet(months, "month_revenue"), "taxi_type", "left"
    )
    return out.select(
        "taxi_type",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("hour_trips", F.lit(0)).cast("long").alias("hour_trips"),
        F.coalesce("fact_revenue", F.lit(0.0)).alias("fact_revenue"),
        F.coalesce("month_revenue", F.lit(0.0)).alias("month_revenue"),
    )


CHARGES = ["fare_amount", "misc_charges", "mta_tax", "improvement_surcharge", "tip_amount", "tolls_amount", "congestion_surcharge", "airport_fee"]


def _cents(name: str) -> Column:
    """Whole cents of an amount, halves rounded away from zero; NULL if it is no number."""
    amount = F.col(name)
    return F.when(F.abs(amount) < float("inf"), amount).try_cast("decimal(30,2)") * 100


def charge_total_audit(filtered: DataFrame) -> DataFrame:
    """How many valid trips have a total that departs from the sum of their charges, by the difference in cents.

    Missing charges count as 0. The difference is NULL if an amount is NaN or infinite.
    """
    charged = sum((F.when(F.col(c).isNull(), F.lit(0)).otherwise(_cents(c)) for c in CHARGES), F.lit(0))
    difference = (_cents("total_amount") - charged).cast("long").alias("difference_cents")
    return filtered.groupBy("taxi_type", difference).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
