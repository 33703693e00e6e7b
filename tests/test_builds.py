"""Stored builds, months landed by name, scans of many files, keys and key checks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import source_dir, trip
from tripmart import runs
from tripmart.operators.keys import row_key
from tripmart.plans import inputs, quality, star
from tripmart.schemas import STAR_TABLES, YELLOW
from tripmart.sources import landing
from tripmart.sources.trips import scan_trips


def _scans(spark, folder):
    return inputs.scanned_yellow(spark, folder), inputs.scanned_green(spark, folder), inputs.clean_zones(spark, folder)


def test_a_build_that_breaks_leaves_the_whole_old_star(spark, scratch, monkeypatch):
    old = source_dir(spark, [trip(), trip(fare_amount=11.0)], [trip()])
    new = source_dir(spark, [trip(fare_amount=float(i)) for i in range(1, 6)], [trip()])
    star.build_star(spark, *_scans(spark, old), scratch)
    before = {name: sorted(map(str, df.collect())) for name, df in star.stored_star(spark, scratch).items()}
    write = star.write_table

    def broken(df, root, name):
        if name == STAR_TABLES[5]:
            raise OSError("made up for the test: the disk is gone")
        return write(df, root, name)

    monkeypatch.setattr(star, "write_table", broken)
    with pytest.raises(OSError):
        star.build_star(spark, *_scans(spark, new), scratch)
    assert {name: sorted(map(str, df.collect())) for name, df in star.stored_star(spark, scratch).items()} == before
    monkeypatch.undo()
    star.build_star(spark, *_scans(spark, new), scratch)
    assert star.stored_star(spark, scratch)["fct_trips"].count() == 6
    star.build_reports(spark, scratch, scratch)
    star.register_tables(spark, scratch, scratch)
    assert spark.sql("SELECT sum(yellow_taxi_trips + green_taxi_trips) AS n FROM report_peak_hours").first().n == 6


def test_building_leaves_no_copy_of_the_fact_behind(spark, scratch):
    folder = source_dir(spark, [trip()], [trip()])
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = {x for x in os.listdir(root) if x.startswith("row-key")}
    star.build_star(spark, *_scans(spark, folder), scratch)
    assert {x for x in os.listdir(root) if x.startswith("row-key")} == before


def test_key_checks_find_damage(spark):
    folder = source_dir(spark, [trip(fare_amount=float(i)) for i in range(1, 6)], [trip()])
    tables = star.star_tables(*_scans(spark, folder))
    found = {r.check_name: r.violations for r in quality.fact_key_integrity(tables).collect()}
    assert len(found) == 18 and not any(found.values())
    fact = tables["fct_trips"]
    tables["fct_trips"] = fact.withColumns({
        "trip_key": F.when(F.col("trip_key") == 2, 1).otherwise(F.col("trip_key")),
        "vendor_key": F.when(F.col("trip_key") <= 3, 99).otherwise(F.col("vendor_key")),
    })
    damaged = {r.check_name: r.violations for r in quality.fact_key_integrity(tables).collect()}
    assert {name: n for name, n in damaged.items() if n} == {"trip_key_dense": 1, "fk_vendor": 3}


def test_row_keys_do_not_depend_on_file_splits(spark):
    rows = spark.range(20_000).repartition(3)
    keyed = row_key(rows, "k")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        other = {r.id: r.k for r in keyed.select("*").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {r.id: r.k for r in keyed.collect()} == other
    assert sorted(other.values()) == list(range(1, 20_001))


def _deliveries(root, number, kinds):
    for i in range(number):
        folder = f"{root}/file_year={2000 + i // 12}/file_month={i % 12 + 1}"
        os.makedirs(folder)
        pq.write_table(pa.table({"VendorID": pa.array([1], pa.int32()), "passenger_count": pa.array([i], kinds[i * len(kinds) // number])}), f"{folder}/part-0.parquet")


def _planning_jobs(spark, path):
    group = f"plan-{path}"
    spark.sparkContext.setJobGroup(group, group)
    rows = scan_trips(spark, path, YELLOW)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("rest", "rest")
    return rows, jobs


def test_planning_jobs_stay_flat_with_the_number_of_files(spark, scratch):
    _deliveries(f"{scratch}/few", 40, [pa.int64()])
    _deliveries(f"{scratch}/many", 400, [pa.int64()])
    _, few = _planning_jobs(spark, f"{scratch}/few")
    rows, many = _planning_jobs(spark, f"{scratch}/many")
    assert many == few <= 3
    found = rows.select("file_year", "file_month", "passenger_count").collect()
    assert sorted(map(tuple, found)) == [(2000 + i // 12, i % 12 + 1, i) for i in range(400)]


def test_types_that_drift_between_deliveries_are_read(spark, scratch):
    _deliveries(f"{scratch}/mixed", 50, [pa.int64(), pa.float64(), pa.int64()])
    found = scan_trips(spark, f"{scratch}/mixed", YELLOW).select("passenger_count").collect()
    assert sorted(r.passenger_count for r in found) == list(range(50))


def test_landing_a_month_by_name(spark, scratch):
    def delivery(fare, number=2):
        return inputs.scanned_yellow(spark, source_dir(spark, [trip(fare_amount=fare + i) for i in range(number)]))

    def stored():
        rows = landing.read_landed(spark, scratch, YELLOW).select("year", "month", "fare_amount").collect()
        return sorted(map(tuple, rows))

    landing.land_month(delivery(1.0), scratch, YELLOW, 2024, 1)
    landing.land_month(delivery(5.0), scratch, YELLOW, 2024, 2)
    assert stored() == [(2024, 1, 1.0), (2024, 1, 2.0), (2024, 2, 5.0), (2024, 2, 6.0)]
    bad = delivery(9.0).withColumn("fare_amount", F.raise_error(F.lit("made up for the test: unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        landing.land_month(bad, scratch, YELLOW, 2024, 2)
    assert len(stored()) == 4
    landing.land_month(delivery(1.0).where("false"), scratch, YELLOW, 2024, 1)
    assert stored() == [(2024, 2, 5.0), (2024, 2, 6.0)]
    landing.land_month(delivery(7.0, 1), scratch, YELLOW, 2024, 1)
    assert stored() == [(2024, 1, 7.0), (2024, 2, 5.0), (2024, 2, 6.0)]


def test_a_wrong_flat_fare_and_one_in_a_small_group_are_flagged(spark):
    flat = [trip(RatecodeID=2, fare_amount=70.0, total_amount=80.0 + i) for i in range(30)]
    wrong = [trip(RatecodeID=2, fare_amount=700.0), trip(RatecodeID=2, fare_amount=701.0, trip_distance=900.0), trip(RatecodeID=2, fare_amount=70.0, trip_distance=float("nan"))]
    flagged = runs.fare_anomaly_flags(spark, source_dir(spark, flat + wrong)).collect()
    assert len(flagged) == 33 and all(r.fare_score is not None for r in flagged)
    assert sorted(r.fare_amount for r in flagged if r.is_anomaly) == [700.0, 701.0]


def test_forecasts_cover_the_next_day_and_every_actual_pickup(spark):
    import datetime as dt

    def at(day, hour, number):
        pickup = dt.datetime(2024, 1, day, hour)
        return [trip(pickup=pickup, dropoff=pickup + dt.timedelta(minutes=10), fare_amount=1.0 + i) for i in range(number)]

    found = runs.zone_demand_forecast(spark, source_dir(spark, at(1, 8, 7) + at(2, 9, 3))).collect()
    rows = {(r.forecast_date.day, r.hour): (r.forecast_trips, r.actual_trips) for r in found}
    assert rows == {(1, 8): (None, 7), (2, 8): (1.0, 0), (2, 9): (0.0, 3), (3, 8): (1.0, None), (3, 9): (3 / 7, None)}
