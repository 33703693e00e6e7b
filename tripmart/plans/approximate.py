"""Approximate and sampled views of valid trips.

Sketches (HyperLogLog for distinct pairs, Greenwald-Khanna for percentiles) merge
partial states map-side, so each group costs a fixed amount of memory whatever its size.
The sample is a per-row Bernoulli draw decided by a seeded hash of the row, so it is
reproducible and independent of partitioning, and no stratum is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import UNIFIED_COLUMNS

def _one():
    return F.lit(1)


def _month_keys():
    return ["taxi_type", F.year("pu_timestamp").alias("pickup_year"), F.month("pu_timestamp").alias("pickup_month")]


def approx_distinct_zone_pairs(filtered: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an estimate of distinct (pickup, drop-off) zone pairs per fleet and month.

    A NULL zone id counts as a value. Hashes skip NULL, so the pair also says which side is missing.
    """
    pair = F.struct("pu_location_id", "do_location_id", F.isnull("pu_location_id"), F.isnull("do_location_id"))
    return filtered.groupBy(*_month_keys()).agg(
        F.count(_one()).alias("trips"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )


def approx_trip_percentiles(filtered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of fare, distance and duration per fleet and pickup month.

    NaN values are left out of the column they occur in; the rank error is at most
    n / accuracy.
    """
    grouped = filtered.groupBy(*_month_keys())
    aggs = [F.count(_one()).alias("trips")]
    exprs = []
    for c, label in [("fare_amount", "fare"), ("trip_distance_in_miles", "distance"), ("trip_duration_seconds", "duration")]:
        value = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs.append(F.percentile_approx(value, [0.5, 0.9], accuracy).alias(f"__{label}"))
        exprs += [F.col(f"__{label}")[0].alias(f"{label}_p50"), F.col(f"__{label}")[1].alias(f"{label}_p90")]
    return grouped.agg(*aggs).select("taxi_type", "pickup_year", "pickup_month", "trips", *exprs)


def approx_top_pickup_zones(filtered: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least `share` of their fleet's valid trips, with counts.

    Zone ids form a small domain, so per-zone counts are pre-aggregated in every task
    and the counts returned are exact (well within any approximation bound); fleet totals
    come from the same small table. NULL ids are ignored.
    """
    per_zone = filtered.groupBy("taxi_type", "pu_location_id").agg(F.count(_one()).alias("trips"))
    totals = per_zone.groupBy("taxi_type").agg(F.sum("trips").alias("__n"))
    return (
        per_zone.join(F.broadcast(totals), "taxi_type")
        .where(F.col("pu_location_id").isNotNull() & (F.col("trips") >= F.lit(share) * F.col("__n")))
        .select("taxi_type", "pu_location_id", "trips")
    )


def stratified_trip_sample(filtered: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About `fraction` of the valid trips of every fleet and pickup month.

    Each row is kept independently with probability `fraction`, decided by a seeded
    64-bit hash of its 21 columns, so every stratum is sampled at the same rate and the
    same seed always selects the same rows.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in UNIFIED_COLUMNS]), F.lit(scale))
    return filtered.where(draw < F.lit(int(round(fraction * scale))))
