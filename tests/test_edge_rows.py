"""Hand-made edge rows through the whole warehouse: one change to a base trip per case."""

import datetime as dt

import pytest

from tests.builders import T, source_dir, trip
from tripmart import runs


def fact_rows(spark, yellow, green=(), zones=None):
    d = source_dir(spark, yellow, green) if zones is None else source_dir(spark, yellow, green, zones)
    return d, runs.fct_trips(spark, d).collect()


def test_base_trip_gives_one_fact_row(spark):
    _, rows = fact_rows(spark, [trip()])
    assert len(rows) == 1
    r = rows[0]
    assert r.trip_key == 1 and r.trip_duration_seconds == 600
    assert r.taxi_type_key == 2 and r.trip_type_key is None
    assert r.pickup_location_key == 1 and r.dropoff_location_key == 2


@pytest.mark.parametrize("flag", ["N", "Y", " n", ""])
def test_copies_merge_whatever_their_flag(spark, flag):
    d = source_dir(spark, [trip(), trip(store_and_fwd_flag=flag)])
    assert runs.all_trips(spark, d).count() == 1


def test_same_trip_in_both_fleets_stays_twice(spark):
    d = source_dir(spark, [trip()], [trip()])
    assert runs.all_trips(spark, d).count() == 2
    assert runs.fct_trips(spark, d).count() == 2


REJECTED = [
    ("vendor 6", dict(VendorID=6)),
    ("rate 99", dict(RatecodeID=99)),
    ("payment 0", dict(payment_type=0)),
    ("drop-off at pickup", dict(dropoff=T(2024, 1, 15, 8, 0, 0))),
    ("drop-off before pickup", dict(dropoff=T(2024, 1, 15, 7, 0, 0))),
    ("zero distance", dict(trip_distance=0.0)),
    ("NULL distance", dict(trip_distance=None)),
    ("no passengers", dict(passenger_count=0)),
    ("NULL passengers", dict(passenger_count=None)),
    ("zero fare", dict(fare_amount=0.0)),
    ("zero total", dict(total_amount=0.0)),
    ("NULL total", dict(total_amount=None)),
    ("negative extra", dict(extra=-0.01)),
    ("NULL extra", dict(extra=None)),
    ("negative tax", dict(mta_tax=-0.01)),
    ("negative surcharge", dict(improvement_surcharge=-0.01)),
    ("negative tip", dict(tip_amount=-0.01)),
    ("NULL tolls", dict(tolls_amount=None)),
    ("negative congestion", dict(congestion_surcharge=-0.01)),
    ("negative airport fee", dict(airport_fee=-0.01)),
]


@pytest.mark.parametrize("name,change", REJECTED, ids=[n for n, _ in REJECTED])
def test_rule_rejects(spark, name, change):
    d = source_dir(spark, [trip(**change)])
    assert runs.filtered_trips(spark, d).count() == 0
    rejected = runs.rejected_trips(spark, d).collect()
    assert len(rejected) == 1 and rejected[0].failed_rules


def test_rejected_lists_every_failed_rule_in_order(spark):
    d = source_dir(spark, [trip(VendorID=6, fare_amount=0.0, airport_fee=-1.0)])
    assert runs.rejected_trips(spark, d).collect()[0].failed_rules == [1, 7, 15]


@pytest.mark.parametrize("change", [dict(congestion_surcharge=None), dict(airport_fee=None), dict(trip_distance=float("nan"))])
def test_null_fees_and_nan_distance_pass(spark, change):
    d = source_dir(spark, [trip(**change)])
    assert runs.filtered_trips(spark, d).count() == 1


def test_fractional_seconds_count_boundaries(spark):
    d = source_dir(spark, [trip(pickup=T(2024, 1, 15, 8, 0, 0, 900000), dropoff=T(2024, 1, 15, 8, 0, 1, 100000))])
    rows = runs.filtered_trips(spark, d).collect()
    assert len(rows) == 1 and rows[0].trip_duration_seconds == 1
    times = sorted(r.time for r in runs.dim_time(spark, d).collect())
    assert times == ["08:00:00.900000", "08:00:01.100000"]


def test_clock_change_does_not_move_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        d = source_dir(spark, [trip(pickup=T(2024, 3, 10, 1, 59), dropoff=T(2024, 3, 10, 2, 30), file_month=3)])
        assert runs.all_trips(spark, d).collect()[0].trip_duration_seconds == 1860
        hours = {r.hour for r in runs.dim_time(spark, d).collect()}
        assert hours == {1, 2}
        assert "02:30:00.000000" in {r.time_ts for r in runs.combined_times(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_month_end_crossing_counts_in_pickup_month(spark):
    d = source_dir(spark, [trip(pickup=T(2024, 1, 31, 23, 55), dropoff=T(2024, 2, 1, 0, 5))])
    assert {r.date for r in runs.dim_date(spark, d).collect()} == {dt.date(2024, 1, 31), dt.date(2024, 2, 1)}
    revenue = runs.report_monthly_revenue(spark, d).collect()
    assert [(r.revenue_year, r.revenue_month, r.yellow_taxi_revenue, r.green_taxi_revenue) for r in revenue] == [(2024, 1, 10.0, 0.0)]
    assert [(r.hour_of_day, r.yellow_taxi_trips, r.green_taxi_trips) for r in runs.report_peak_hours(spark, d).collect()] == [(23, 1, 0)]


@pytest.mark.parametrize("zone", [999, None])
def test_unknown_zone_is_in_dimensions_but_not_in_fact(spark, zone):
    d = source_dir(spark, [trip(DOLocationID=zone)])
    assert runs.fct_trips(spark, d).count() == 0
    assert runs.dim_vendors(spark, d).count() == 1
    unknown = runs.unknown_zone_trips(spark, d).collect()
    assert [(r.side, r.location_id, r.trips) for r in unknown] == [("dropoff", zone, 1)]


def test_repeated_zone_id_multiplies_fact_and_report(spark):
    zones = [(1, "Alpha", "Alpha", "Core"), (1, "Alpha", "Alpha", "Core"), (2, "Beta", "Beta", "Core")]
    d, rows = fact_rows(spark, [trip()], zones=zones)
    assert len(rows) == 2 and sorted(r.trip_key for r in rows) == [1, 2]
    report = runs.report_yellow_zones(spark, d).collect()
    assert [(r.zone, r.total_trips) for r in report] == [("Alpha", 4)]


def test_zone_names_shared_by_ids_merge_in_report(spark):
    d = source_dir(spark, [trip(), trip(PULocationID=3, fare_amount=11.0)])
    report = runs.report_yellow_zones(spark, d).collect()
    assert [(r.zone, r.taxi_type, r.total_trips) for r in report] == [("Alpha", "yellow", 2)]
    assert runs.report_green_zones(spark, d).count() == 0


def test_code_keys_follow_code_order(spark):
    d = source_dir(spark, [trip(), trip(payment_type=4, fare_amount=12.0)])
    assert sorted((r.payment_key, r.payment_type, r.payment_desc) for r in runs.dim_payment(spark, d).collect()) == [
        (1, 1, "Credit"),
        (2, 4, "Dispute"),
    ]


def test_trip_type_null_is_numbered_last(spark):
    d = source_dir(spark, [], [trip(trip_type=1), trip(trip_type=3, fare_amount=12.0), trip(trip_type=None, fare_amount=13.0)])
    rows = sorted(runs.dim_trip_type(spark, d).collect(), key=lambda r: r.trip_type_key)
    assert [(r.trip_type_key, r.trip_type_id, r.trip_type) for r in rows] == [(1, 1, "Street-hail"), (2, 3, None), (3, None, None)]
    keys = sorted((r.trip_type_key is None, r.trip_type_key) for r in runs.fct_trips(spark, d).collect())
    assert keys == [(False, 1), (False, 2), (True, None)]


def test_parts_of_day(spark):
    pickups = [T(2024, 1, 15, 5, 59, 59), T(2024, 1, 15, 6), T(2024, 1, 15, 12), T(2024, 1, 15, 18)]
    d = source_dir(spark, [trip(pickup=p, dropoff=p + dt.timedelta(minutes=1), fare_amount=10.0 + i) for i, p in enumerate(pickups)])
    parts = {r.time: r.time_of_day for r in runs.dim_time(spark, d).collect()}
    assert [parts[t] for t in ["05:59:59.000000", "06:00:00.000000", "12:00:00.000000", "18:00:00.000000"]] == [
        "night", "morning", "afternoon", "evening"
    ]


def test_iso_week_and_names(spark):
    d = source_dir(spark, [trip(pickup=T(2024, 12, 30, 9), dropoff=T(2024, 12, 30, 9, 30))])
    r = runs.dim_date(spark, d).collect()[0]
    assert (r.year, r.week, r.monthname, r.day_of_week, r.quarter, r.day) == (2024, 1, "Dec", "Mon", 4, 30)


def test_no_trips_leaves_fixed_dimensions(spark):
    d = source_dir(spark, [])
    assert runs.fct_trips(spark, d).count() == 0
    assert runs.report_monthly_revenue(spark, d).count() == 0
    assert runs.dim_location(spark, d).count() == 3
    assert runs.rule_failure_counts(spark, d).count() == 30
