"""Stored results: a second run replaces the first, and its rows are the ones returned."""

import pytest

from tests.builders import source_dir, trip
from tripmart import runs, stored
from tripmart.plans import fact
from tripmart.sources.tables import current_build, read_table


@pytest.mark.parametrize(
    ("store", "compute", "table"),
    [
        (stored.rejected_trips, runs.rejected_trips, "rejected_trips"),
        (stored.clean_zones, runs.zones_strip_quotes, "zones"),
        (stored.report_monthly_revenue, runs.report_monthly_revenue, "report_monthly_revenue"),
        (stored.report_peak_hours, runs.report_peak_hours, "report_peak_hours"),
        (stored.report_yellow_zones, runs.report_yellow_zones, "report_yellow_zones"),
        (stored.report_green_zones, runs.report_green_zones, "report_green_zones"),
    ],
)
def test_a_second_run_replaces_the_table(spark, store, compute, table):
    first = source_dir(spark, [trip(), trip(fare_amount=-1.0)], [trip()])
    second = source_dir(spark, [trip(PULocationID=2), trip(fare_amount=-2.0)], [trip(), trip(total_amount=11.0)], [(1, '"A"', "B", "C"), (2, "D", "E", "F")])
    store(spark, first)
    returned = store(spark, second).collect()
    assert returned and returned == compute(spark, second).collect()
    root = f"{stored.tables_root(spark)}/{table}"
    assert read_table(spark, current_build(spark, root), table).collect() == returned


def test_shuffled_lookups_give_the_rows_of_broadcast_ones(spark):
    folder = source_dir(spark, [trip(fare_amount=float(i), PULocationID=1 + i % 3) for i in range(1, 9)], [trip(trip_type=None), trip()])
    dims, filtered, small = runs.model(spark, folder)
    assert all(small.values())
    broadcast, shuffled = (sorted(map(str, fact.unkeyed_fact(filtered, dims, sizes).collect())) for sizes in (small, dict.fromkeys(small, False)))
    assert len(broadcast) == 10 and broadcast == shuffled
