"""Streaming jobs resume from their checkpoint without losing or repeating files."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import T, green_frame, trip, yellow_frame
from tripmart.plans import staging, star, trips
from tripmart.schemas import YELLOW
from tripmart.sources.trips import scan_yellow
from tripmart.streaming import jobs, sources


def _deliver(spark, watch, month, rows):
    yellow_frame(spark, rows).drop("file_year", "file_month").coalesce(1).write.parquet(f"{watch}/file_year=2024/file_month={month}")


def _schema(spark):
    return yellow_frame(spark, [trip()]).schema


def test_restart_ingests_each_file_once(spark):
    root = tempfile.mkdtemp()
    watch, sink, ckpt = f"{root}/watch", f"{root}/sink", f"{root}/ckpt"
    os.makedirs(watch)
    _deliver(spark, watch, 1, [trip(), trip()])
    run = lambda: jobs.ingest_files(spark, watch, YELLOW, sink, ckpt)
    run()
    _deliver(spark, watch, 2, [trip(file_month=2, fare_amount=20.0)])
    run()
    run()
    rows = spark.read.parquet(sink).groupBy("file_month").agg(F.count(F.lit(1)).alias("n")).collect()
    assert sorted((r.file_month, r.n) for r in rows) == [(1, 2), (2, 1)]


def test_streamed_distinct_equals_batch_distinct_across_batches(spark):
    root = tempfile.mkdtemp()
    watch, sink, ckpt = f"{root}/watch", f"{root}/sink", f"{root}/ckpt"
    os.makedirs(watch)
    nan = float("nan")
    first = [trip(), trip(store_and_fwd_flag="Y"), trip(tip_amount=nan)]
    later = [trip(), trip(tip_amount=nan), trip(pickup=T(2024, 1, 16, 8))]
    _deliver(spark, watch, 1, first)

    def run():
        stream = sources.trip_stream(spark, watch, YELLOW, _schema(spark))
        distinct = sources.distinct_stream(trips.tag(staging.stg_yellow(stream), YELLOW))
        jobs.append_distinct(distinct, sink, ckpt)

    run()
    _deliver(spark, watch, 2, later)
    run()
    assert spark.read.parquet(sink).count() == 3


def _with_doubles(rows):
    return rows.select(*[F.col(c).cast("double") if t in ("int", "bigint") and not c.startswith("file_") else F.col(c) for c, t in rows.dtypes])


def test_files_whose_types_change_are_ingested_once(spark):
    root = tempfile.mkdtemp()
    watch, table, ckpt = f"{root}/watch", f"{root}/table", f"{root}/ckpt"
    run = lambda: jobs.ingest_files(spark, watch, YELLOW, table, ckpt, files_per_batch=2)
    for month, passengers in ((1, [1, None]), (2, [3])):
        _deliver(spark, watch, month, [trip(passenger_count=n) for n in passengers])
    run()
    _with_doubles(yellow_frame(spark, [trip(passenger_count=4)])).drop("file_year", "file_month").coalesce(1).write.parquet(f"{watch}/2024/03")
    _deliver(spark, watch, 4, [trip(passenger_count=5)])
    run()
    run()
    rows = jobs.read_batches(spark, table)
    assert dict(rows.dtypes)["passenger_count"] == "int"
    found = [(r.file_year, r.file_month, r.passenger_count) for r in rows.collect()]
    assert sorted(found, key=str) == [(2024, 1, 1), (2024, 1, None), (2024, 2, 3), (2024, 3, 4), (2024, 4, 5)]


def test_arriving_files_refresh_all_tables_once(spark):
    root = tempfile.mkdtemp()
    zones = spark.createDataFrame([(1, "A", "B", "C"), (2, "D", "E", "F")], "LocationID int, Borough string, Zone string, service_zone string")
    run = lambda: jobs.refresh_on_arrival(spark, f"{root}/watch", zones, f"{root}/warehouse")
    yellow = lambda month, n: yellow_frame(spark, [trip(fare_amount=month * 10.0 + i) for i in range(n)]).drop("file_year", "file_month").coalesce(1)
    yellow(1, 2).write.parquet(f"{root}/watch/yellow/2024/01")
    yellow(2, 3).write.parquet(f"{root}/watch/yellow/2024/02")
    run()
    _with_doubles(yellow(3, 4)).write.parquet(f"{root}/watch/yellow/2024/03")
    green_frame(spark, [trip(), trip()]).drop("file_year", "file_month").coalesce(1).write.parquet(f"{root}/watch/green/2024/03")
    run()
    run()
    rows = jobs.read_refreshes(spark, f"{root}/warehouse").collect()
    assert len(rows) == 2 * 13
    assert {r.refresh: r.rows for r in rows if r.table_name == "fct_trips"} == {1: 5, 2: 10}
    assert star.stored_star(spark, f"{root}/warehouse")["fct_trips"].count() == 10


def test_stored_instants_read_as_wall_clock_times_in_any_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    pq.write_table(pa.table({"tpep_pickup_datetime": pa.array([T(2024, 3, 10, 2, 30, 0, 5), T(1960, 1, 1), None], pa.timestamp("us", "UTC"))}), f"{scratch}/trips")
    try:
        for name in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = scan_yellow(spark, f"{scratch}/trips").select("tpep_pickup_datetime").collect()
            assert [r[0] for r in found] == [T(2024, 3, 10, 2, 30, 0, 5), T(1960, 1, 1), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
