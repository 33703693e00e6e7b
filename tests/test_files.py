"""Reading delivery files, landing months, loading the zone CSV."""

import gzip
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tripmart.schemas import GREEN, YELLOW
from tripmart.sources import landing
from tripmart.sources.tables import write_folders
from tripmart.sources.trips import scan_trips
from tripmart.sources.zones import clean_stored_lookup, load_zones_csv


def _file(path, columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_scan_reads_extensionless_files_with_drifting_types(spark):
    root = tempfile.mkdtemp()
    _file(f"{root}/yellow/2024/01", {"VendorID": pa.array([1, 2], pa.int32()), "passenger_count": pa.array([1, None], pa.int64()),
                                      "Airport_fee": [1.25, 0.0], "extra_field": ["x", "y"], "store_and_fwd_flag": ["Y", "n "]})
    _file(f"{root}/yellow/2024/02", {"VendorID": pa.array([1.0, 2.0]), "passenger_count": pa.array([2.5, -2.5]),
                                      "tpep_pickup_datetime": pa.array([None, None], pa.timestamp("us")), "store_and_fwd_flag": ["1", "maybe"]})
    rows = scan_trips(spark, f"{root}/yellow", YELLOW).orderBy("file_month", "VendorID").collect()
    assert [(r.file_year, r.file_month) for r in rows] == [(2024, 1), (2024, 1), (2024, 2), (2024, 2)]
    assert [r.passenger_count for r in rows] == [1, None, 3, -3]
    assert [r.airport_fee for r in rows] == [1.25, 0.0, None, None]
    assert [r.store_and_fwd_flag for r in rows] == [True, False, True, None]
    assert all(r.fare_amount is None for r in rows)


def test_scan_fails_on_a_file_that_is_not_parquet(spark):
    root = tempfile.mkdtemp()
    _file(f"{root}/green/2024/01", {"VendorID": pa.array([1], pa.int32())})
    os.makedirs(f"{root}/green/2024", exist_ok=True)
    with open(f"{root}/green/2024/02", "w") as f:
        f.write("<html>not found</html>")  # made up for the test: an error page saved as a delivery
    with pytest.raises(Exception):
        scan_trips(spark, f"{root}/green", GREEN).collect()


def _scanned(spark, fleet, months, fare=10.0):
    rows = [(1, 2024, m, fare + m) for m in months for _ in range(2)]
    df = spark.createDataFrame(rows, "VendorID int, file_year int, file_month int, fare_amount double")
    return scan_trips_frame(df, fleet)


def scan_trips_frame(df, fleet):
    from tripmart.sources.trips import conform

    return conform(df, fleet)


def test_landing_again_replaces_only_that_month(spark):
    root = tempfile.mkdtemp()
    landing.land(_scanned(spark, YELLOW, [1, 2]), root, YELLOW)
    landing.land(_scanned(spark, YELLOW, [2], fare=100.0), root, YELLOW)
    rows = landing.read_landed(spark, root, YELLOW).groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.max("fare_amount").alias("fare")).collect()
    assert sorted((r.month, r.n, r.fare) for r in rows) == [(1, 2, 11.0), (2, 2, 102.0)]
    landing.land(_scanned(spark, YELLOW, [2], fare=100.0), root, YELLOW)
    assert landing.read_landed(spark, root, YELLOW).count() == 4


def test_selecting_periods_skips_months_never_landed(spark):
    root = tempfile.mkdtemp()
    landing.land(_scanned(spark, YELLOW, [1, 2, 3]), root, YELLOW)
    rows = landing.select_periods(spark, root, [YELLOW, GREEN], [2024], [2, 7]).collect()
    assert {(r.taxi_type, r.month) for r in rows} == {(YELLOW, 2)} and len(rows) == 2
    assert landing.select_periods(spark, root, [], [2024], [2]).count() == 0


def test_zone_csv_plain_and_gzip_give_the_same_rows(spark):
    root = tempfile.mkdtemp()
    # Made-up zone names exercising quoting, commas, accents and empty fields.
    text = 'LocationID,Borough,Zone,service_zone\n1,"North","Pier ""Nine"" Landing","Core"\n2,"East","Café, Row","N/A"\n3,,"  Padded  ",""\n'
    with open(f"{root}/zones.csv", "w", encoding="utf-8") as f:
        f.write(text)
    with gzip.open(f"{root}/zones.csv.gz", "wt", encoding="utf-8") as f:
        f.write(text)
    plain = sorted(load_zones_csv(spark, f"{root}/zones.csv").collect())
    packed = sorted(load_zones_csv(spark, f"{root}/zones.csv.gz").collect())
    assert plain == packed
    assert [tuple(r) for r in plain][:2] == [(1, "North", 'Pier "Nine" Landing', "Core"), (2, "East", "Café, Row", "N/A")]
    assert plain[2].LocationID == 3 and plain[2].Borough is None and plain[2].Zone == "  Padded  "


def test_cleaning_the_stored_lookup_is_idempotent(spark):
    root = tempfile.mkdtemp()
    path = f"{root}/zones"
    # Made-up lookup rows with quotes in every position.
    spark.createDataFrame(
        [(1, '"A"', '""Pier ""Nine"" Landing"', '"Core" '), (2, '""', None, "plain")], "LocationID int, Borough string, Zone string, service_zone string"
    ).write.parquet(path)
    once = sorted(clean_stored_lookup(spark, path).collect())
    twice = sorted(clean_stored_lookup(spark, path).collect())
    assert once == twice
    assert [tuple(r) for r in once] == [(1, "A", 'Pier ""Nine"" Landing', 'Core" '), (2, "", None, "plain")]


def test_folders_are_written_side_by_side(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"

    def seen(batches):
        for batch in batches:
            yield batch.assign(writers=TaskContext.get().getLocalProperty(name))

    before = spark.conf.get(name)
    rows = spark.range(10).selectExpr("id", "id % 3 AS month").mapInPandas(seen, "id long, month long, writers string")
    write_folders(rows, f"{scratch}/months", ["month"])
    stored = spark.read.parquet(f"{scratch}/months").collect()
    assert sorted((r.id, r.month) for r in stored) == [(i, i % 3) for i in range(10)]
    assert all(int(r.writers) >= 3 for r in stored)  # so tasks needn't sort their rows by folder
    assert spark.conf.get(name) == before
