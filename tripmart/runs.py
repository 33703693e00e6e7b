"""One entry point per model, report and analysis, each run over a folder of inputs.

Every function takes (spark, source_dir), where source_dir holds yellow_trips,
green_trips and taxi_zones (see tripmart.plans.inputs), and returns a DataFrame over the
whole of those tables. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import analytics, approximate, details, dimensions, fact, flows, inputs, learning, occupancy, quality, reports, staging, star, trips, views
from tripmart.schemas import GREEN, PICKUP_FIELD, YELLOW


# Scans and staging -----------------------------------------------------------------


def scan_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the yellow deliveries."""
    return inputs.scanned_yellow(spark, source_dir)


def scan_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the green deliveries."""
    return inputs.scanned_green(spark, source_dir)


def zones_strip_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup with enclosing quotes removed."""
    return inputs.clean_zones(spark, source_dir)


def stg_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_yellow(inputs.scanned_yellow(spark, source_dir))


def stg_green(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_green(inputs.scanned_green(spark, source_dir))


# Trips ------------------------------------------------------------------------------


def all_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.all_trips(spark, source_dir)


def filtered_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.filtered_trips(spark, source_dir)


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.rejected_trips(inputs.all_trips(spark, source_dir))


# Dimensions -------------------------------------------------------------------------
# Built from valid rows before duplicate removal: the distinct values are the same.


def combined_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.combined_dates(inputs.valid_rows(spark, source_dir))


def combined_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.combined_times(inputs.valid_rows(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_date(dimensions.combined_dates(inputs.valid_rows(spark, source_dir)))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_time(dimensions.combined_times(inputs.valid_rows(spark, source_dir)))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_location(inputs.clean_zones(spark, source_dir))


def dim_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_vendors(inputs.valid_rows(spark, source_dir))


def dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_payment(inputs.valid_rows(spark, source_dir))


def dim_ratecode(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_ratecode(inputs.valid_rows(spark, source_dir))


def dim_trip_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_trip_type(inputs.valid_rows(spark, source_dir))


# Star and reports (computed, not stored) -----------------------------------------------


def model(spark: SparkSession, source_dir: str, needed: list[str] | None = None):
    """Dimensions of one build over source_dir and the valid trips they describe."""
    return star.model(
        inputs.scanned_yellow(spark, source_dir),
        inputs.scanned_green(spark, source_dir),
        inputs.clean_zones(spark, source_dir),
        needed,
    )


def fct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    dims, filtered, small = model(spark, source_dir)
    return fact.fct_trips(filtered, dims, small)


def _report(spark: SparkSession, source_dir: str, build, keys: list[str]) -> DataFrame:
    # Reports never read trip_key, so they use the fact before keys are numbered, with
    # only the keys they read (see fact.unkeyed_fact: leaving keys out changes no row).
    needed = sorted({fact.KEY_DIMENSIONS[k] for k in keys if k in fact.KEY_DIMENSIONS})
    dims, filtered, small = model(spark, source_dir, needed)
    return build(fact.unkeyed_fact(filtered, dims, small, keys), dims)


def report_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: reports.report_monthly_revenue(f, d["dim_date"], d["dim_taxi_type"]),
                   ["taxi_type_key", "pickup_date_key"])


def report_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: reports.peak_hours_of_trips(f, d["dim_taxi_type"]),
                   ["taxi_type_key", fact.PICKUP_HOUR])


def report_yellow_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: reports.report_top_zones(f, d["dim_location"], d["dim_taxi_type"], YELLOW),
                   ["taxi_type_key", "pickup_location_key"])


def report_green_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: reports.report_top_zones(f, d["dim_location"], d["dim_taxi_type"], GREEN),
                   ["taxi_type_key", "pickup_location_key"])


# Data quality -------------------------------------------------------------------------


def _tagged_with_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unified rows of both fleets, repeats kept, with their delivery keys."""
    return staging.with_delivery(inputs.scanned_green(spark, source_dir), GREEN).unionByName(
        staging.with_delivery(inputs.scanned_yellow(spark, source_dir), YELLOW)
    )


def rule_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rule_failure_counts(inputs.all_trips(spark, source_dir))


def duplicate_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_trip_counts(_tagged_with_delivery(spark, source_dir))


def late_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_trip_counts(inputs.scanned_green(spark, source_dir), GREEN, PICKUP_FIELD[GREEN]).unionByName(
        quality.late_trip_counts(inputs.scanned_yellow(spark, source_dir), YELLOW, PICKUP_FIELD[YELLOW])
    )


def unknown_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_zone_trips(inputs.filtered_trips(spark, source_dir), inputs.clean_zones(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(inputs.scanned_green(spark, source_dir), GREEN).unionByName(
        quality.null_profile(inputs.scanned_yellow(spark, source_dir), YELLOW)
    )


def zone_lookup_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.zone_lookup_conflicts(inputs.clean_zones(spark, source_dir))


def _built_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    dims, filtered, small = model(spark, source_dir)
    out = dict(dims)
    out["dim_time"] = dims["dim_time"].drop("micros")
    out["fct_trips"] = fact.fct_trips(filtered, dims, small)
    return out


def fact_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_key_integrity(_built_star(spark, source_dir))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _built_star(spark, source_dir)
    f, taxi = s["fct_trips"], s["dim_taxi_type"]
    return quality.report_reconciliation(
        f, taxi, reports.report_peak_hours(f, s["dim_time"], taxi), reports.report_monthly_revenue(f, s["dim_date"], taxi)
    )


# Analysis over valid trips ----------------------------------------------------------------


def _over_filtered(build):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(inputs.filtered_trips(spark, source_dir))

    run.__doc__ = build.__doc__
    return run


daily_trips_revenue = _over_filtered(analytics.daily_trips_revenue)
hourly_zone_demand = _over_filtered(analytics.hourly_zone_demand)
zone_pair_trip_counts = _over_filtered(analytics.zone_pair_trip_counts)
fare_stats_by_ratecode = _over_filtered(analytics.fare_stats_by_ratecode)
tip_share_by_payment = _over_filtered(analytics.tip_share_by_payment)
vendor_monthly_summary = _over_filtered(analytics.vendor_monthly_summary)
trips_by_weekday_time_of_day = _over_filtered(analytics.trips_by_weekday_time_of_day)
average_speed_by_hour = _over_filtered(analytics.average_speed_by_hour)
airport_trip_share = _over_filtered(analytics.airport_trip_share)
trip_distance_histogram = _over_filtered(analytics.trip_distance_histogram)
rolling_7day_trips = _over_filtered(analytics.rolling_7day_trips)
zone_net_flow = _over_filtered(analytics.zone_net_flow)
approx_distinct_zone_pairs = _over_filtered(approximate.approx_distinct_zone_pairs)
approx_trip_percentiles = _over_filtered(approximate.approx_trip_percentiles)
approx_top_pickup_zones = _over_filtered(approximate.approx_top_pickup_zones)
stratified_trip_sample = _over_filtered(approximate.stratified_trip_sample)
trip_duration_model = _over_filtered(learning.trip_duration_model)
tip_amount_model = _over_filtered(learning.tip_amount_model)
zone_demand_clusters = _over_filtered(learning.zone_demand_clusters)
fare_anomaly_flags = _over_filtered(learning.fare_anomaly_flags)
zone_demand_forecast = _over_filtered(learning.zone_demand_forecast)
charge_total_audit = _over_filtered(quality.charge_total_audit)
peak_trips_in_progress = _over_filtered(occupancy.peak_trips_in_progress)
shareable_trips = _over_filtered(occupancy.shareable_trips)


def trip_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the fact with names and labels."""
    return details.trip_details(inputs.filtered_trips(spark, source_dir), dim_location(spark, source_dir))


def revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.revenue_subtotals(trip_details(spark, source_dir))


# Analysis over the star -------------------------------------------------------------------


def borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: analytics.borough_flows(f, d["dim_location"], d["dim_taxi_type"]),
                   ["taxi_type_key", "pickup_location_key", "dropoff_location_key"])


def top_zones_per_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: analytics.top_zones_per_borough(f, d["dim_date"], d["dim_location"]),
                   ["pickup_date_key", "pickup_location_key"])


def month_over_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.month_over_month_revenue(report_monthly_revenue(spark, source_dir))


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, lambda f, d: flows.zone_flow_rank(f), ["pickup_location_key", "dropoff_location_key"])


def layer_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the unstored models, queried by SQL through their registered views."""
    return views.layer_view_counts(spark, source_dir)
