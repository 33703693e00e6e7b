"""Logged landings, re-published deliveries, readable trips, audits of totals, and checked and expired builds."""

import os
import shutil

from pyspark.sql import functions as F

from tests.builders import source_dir, trip
from tripmart import runs, stored
from tripmart.plans import inputs, star
from tripmart.plans.revisions import delivery_revisions
from tripmart.schemas import GREEN, YELLOW
from tripmart.sources import landing, tables


def _scans(spark, folder):
    return inputs.scanned_yellow(spark, folder), inputs.scanned_green(spark, folder), inputs.clean_zones(spark, folder)


def test_a_failed_landing_is_logged_and_the_others_go_on(spark, scratch):
    some = source_dir(spark, [trip(total_amount=5.0), trip(total_amount=None)], [trip()])
    none = source_dir(spark, [], [])
    with open(f"{scratch}/broken", "w") as file:
        file.write("made up for the test: no Parquet file")
    yellow = lambda month, path: landing.Delivery(YELLOW, 2024, month, path)
    failed = landing.land_deliveries(
        spark,
        [yellow(1, f"{some}/yellow_trips.parquet"), yellow(1, f"{scratch}/broken"), yellow(2, f"{some}/yellow_trips.parquet"), yellow(2, f"{none}/yellow_trips.parquet"),
         landing.Delivery(GREEN, 2023, 7, f"{some}/green_trips.parquet"), yellow(3, f"{scratch}/missing")],
        f"{scratch}/landed",
    )
    assert [d.month for d in failed] == [1, 3]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in landing.landed_periods(spark, f"{scratch}/landed").collect()}
    assert found == {("yellow", 2024, 1): (2, 5.0, 1), ("yellow", 2024, 2): (0, 0.0, 0), ("green", 2023, 7): (1, 10.0, 0), ("yellow", 2024, 3): (0, 0.0, 1)}


def test_revisions_turn_one_version_into_the_other(spark):
    nan = float("nan")
    old = inputs.scanned_yellow(spark, source_dir(spark, [trip(), trip(), trip(fare_amount=nan), trip(fare_amount=3.0), trip(file_month=2)]))
    new = inputs.scanned_yellow(spark, source_dir(spark, [trip(), trip(fare_amount=nan), trip(fare_amount=4.0), trip(passenger_count=None), trip(), trip(), trip(file_month=3)]))
    found = {(r.file_month, r.change, r.fare_amount, r.passenger_count, r.copies) for r in delivery_revisions(old, new).collect()}
    assert found == {
        (1, "added", 10.0, 1, 1), (1, "added", 10.0, None, 1), (1, "added", 4.0, 1, 1), (1, "removed", 3.0, 1, 1),
        (2, "removed", 10.0, 1, 1), (3, "added", 10.0, 1, 1),
    }
    assert delivery_revisions(old, old).count() == 0


def test_details_have_a_row_for_each_fact_row(spark):
    zones = [(1, "A", "x", "s"), (1, "A", "y", None), (2, None, "z", "s"), (2, "B", "z", "s"), (2, "B", "w", "s")]
    folder = source_dir(spark, [trip(), trip(PULocationID=2, DOLocationID=2), trip(PULocationID=None), trip(DOLocationID=99)], [trip(trip_type=2)], zones)
    details = stored.trip_details(spark, folder)
    assert details.count() == runs.fct_trips(spark, folder).count() == 6 + 9 + 6
    assert details.distinct().count() == details.count()
    assert stored.trip_details(spark, folder).count() == 21
    totals = runs.revenue_subtotals(spark, folder).collect()
    whole = [r for r in totals if r.all_fleets and r.all_months and r.all_boroughs and r.all_payments]
    assert [(r.trips, r.revenue) for r in whole] == [(21, 210.0)]
    boroughs = {(r.pickup_borough): r.trips for r in totals if r.all_fleets and r.all_months and not r.all_boroughs and r.all_payments}
    assert boroughs == {"A": 12, None: 3, "B": 6}


def test_totals_are_audited_in_whole_cents(spark):
    nan = float("nan")
    rows = [trip(), trip(fare_amount=9.985, tip_amount=0.01), trip(total_amount=12.5, tip_amount=0.1), trip(airport_fee=None, extra=0.1, tolls_amount=0.2, total_amount=10.3), trip(tolls_amount=nan), trip(total_amount=float("inf"))]
    found = {(r.taxi_type, r.difference_cents): r.trips for r in runs.charge_total_audit(spark, source_dir(spark, rows, [trip(total_amount=12.75)])).collect()}
    assert found == {("yellow", 0): 3, ("yellow", 240): 1, ("yellow", None): 2, ("green", 275): 1}


def test_an_unsound_build_stays_unseen(spark, scratch):
    scans = _scans(spark, source_dir(spark, [trip(), trip(fare_amount=11.0)], [trip()]))
    assert star.publish_if_sound(spark, *scans, scratch) == []
    faults = star.publish_if_sound(spark, *scans[:2], scans[2].where("false"), scratch)
    assert len([f for f in faults if f.endswith("is empty")]) == 6
    assert star.stored_star(spark, scratch)["fct_trips"].count() == 3


def test_superseded_builds_go_unless_they_are_read(spark, scratch):
    zones = inputs.clean_zones(spark, source_dir(spark, [trip()]))

    def build(n):
        path = tables.new_build(spark, scratch)
        tables.write_table(zones.limit(n), path, "zones")
        tables.publish_build(spark, path)

    build(1)
    with tables.open_build(spark, scratch) as opened:
        build(2)
        build(3)
        shutil.copytree(f"{scratch}/builds", f"{scratch}/copy/builds")
        assert tables.expire_builds(spark, f"{scratch}/copy") == []  # this process didn't make the copies
        assert len(tables.expire_builds(spark, scratch)) == 1 and tables.expire_builds(spark, scratch) == []
        assert list(tables.build_states(spark, scratch).values()) == ["in use", "removed", "current"]
        assert tables.read_table(spark, opened, "zones").count() == 1
    assert len(tables.expire_builds(spark, scratch)) == 1
    assert list(tables.build_states(spark, scratch).values()) == ["removed", "removed", "current"]
    assert sorted(len(os.listdir(f"{scratch}/builds/{b}/zones")) > 0 for b in os.listdir(f"{scratch}/builds") if os.path.exists(f"{scratch}/builds/{b}/zones")) == [True]
    tables._made.clear()  # as another process would see it
    build_before = tables.current_build(spark, scratch)
    path = tables.new_build(spark, scratch)
    tables.write_table(zones, path, "zones")
    tables.publish_build(spark, path)
    assert tables.expire_builds(spark, scratch) == [] and tables.read_table(spark, build_before, "zones").select(F.count("*")).first()[0] == 3
