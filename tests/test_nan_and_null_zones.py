"""NaN measures and missing zones, in files laid out as other writers lay them out."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.builders import green_frame, source_dir, trip, yellow_frame
from tripmart import runs
from tripmart.plans import approximate, analytics, quality

NAN = float("nan")
MEASURES = ["trip_distance", "fare_amount", "extra", "mta_tax", "improvement_surcharge", "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge", "airport_fee"]


@pytest.mark.parametrize("measure", MEASURES)
def test_nan_trips_survive_beside_failing_ones(spark, measure):
    rows = [trip(PULocationID=i, **{measure: value}) for i, value in enumerate([-1.0, NAN, -2.0])]
    root = tempfile.mkdtemp(prefix="tripmart-nan-")
    # Statistics written by Arrow leave NaN out: the row group looks as if every value failed.
    pq.write_table(yellow_frame(spark, rows).toArrow(), os.path.join(root, "yellow_trips.parquet"))
    green_frame(spark, []).coalesce(1).write.parquet(os.path.join(root, "green_trips.parquet"))
    valid, rejected = ([r.pu_location_id for r in run(spark, root).collect()] for run in (runs.filtered_trips, runs.rejected_trips))
    assert valid == [1]
    assert sorted(rejected) == [0, 2]


def test_missing_zones(spark):
    root = source_dir(spark, [trip(PULocationID=None, DOLocationID=5), trip(PULocationID=5, DOLocationID=None, fare_amount=20.0), trip(PULocationID=5, DOLocationID=None)])
    trips = runs.filtered_trips(spark, root)
    pairs = {(r.pu_location_id, r.do_location_id): (r.trips, r.avg_fare, r.avg_distance, r.avg_duration_seconds) for r in analytics.zone_pair_trip_counts(trips).collect()}
    assert pairs == {(None, 5): (1, 10.0, 2.0, 600.0), (5, None): (2, 15.0, 2.0, 600.0)}
    assert [(r.location_id, r.pickups, r.dropoffs, r.net_flow) for r in analytics.zone_net_flow(trips).collect()] == [(5, 2, 1, -1)]
    assert [(r.trips, r.distinct_pairs) for r in approximate.approx_distinct_zone_pairs(trips).collect()] == [(3, 2)]


def test_lookup_conflicts(spark):
    zones = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (3, None), (4, None), (None, "B"), (None, "C")], "LocationID int, Zone string")
    found = sorted(tuple(r) for r in quality.zone_lookup_conflicts(zones).collect())
    assert found == [("repeated_id", "1", [1], 2), ("shared_name", "B", [1, 2], 2)]
