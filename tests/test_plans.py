"""Physical plans stay on the JVM: no Python evaluation, no cartesian or nested-loop joins,
and filters reach the Parquet scans."""

import pytest

from tripmart import runs
from tripmart.plans import dimensions

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["filtered_trips", "rejected_trips", "dim_time", "report_monthly_revenue", "report_yellow_zones",
     "rule_failure_counts", "hourly_zone_demand", "top_zones_per_borough", "zone_demand_forecast"],
)
def test_plan_has_no_python_or_cartesian_step(spark, sf_tiny, name):
    text = plan_text(getattr(runs, name)(spark, sf_tiny))
    assert not [op for op in FORBIDDEN if op in text], text


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_validity_filter_reaches_the_scans(spark, sf_tiny):
    text = formatted(spark, runs.filtered_trips(spark, sf_tiny))
    assert text.count("PushedFilters: [") >= 2
    assert "IsNotNull(fare_amount)" in text


@pytest.mark.parametrize("name", ["all_trips", "duplicate_trip_counts"])
def test_whole_rows_are_grouped_only_after_their_shuffle(spark, sf_tiny, name):
    # Tables of nearly unique rows before the shuffle would grow with the input splits.
    text = getattr(runs, name)(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in text.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("name", ["zone_demand_clusters", "trip_duration_model", "tip_amount_model"])
def test_models_read_the_trips_once(spark, sf_small, name):
    assert not [path for path in getattr(runs, name)(spark, sf_small).inputFiles() if "_trips" in path]


def test_dimension_values_are_grouped_as_plain_numbers(spark):
    trips = spark.sql(
        """SELECT 2 vendor_id, 1 payment_type, 6 ratecode_id, CAST(type AS INT) trip_type,
        timestamp_ntz'1969-12-31 23:59:59.5' pu_timestamp, timestamp_ntz'2024-01-01 00:00:00.000001' do_timestamp
        FROM VALUES (NULL), (-3), (2147483647), (-3) AS t(type)"""
    )
    domain = dimensions.value_domain(trips)
    assert sorted(map(tuple, domain.collect()), key=str) == sorted(
        [
            ("vendor", 2), ("payment", 1), ("ratecode", 6), ("trip_type", None), ("trip_type", -3), ("trip_type", 2147483647),
            ("date", -1), ("date", 19723), ("time", 86_399_500_000), ("time", 1),
        ],
        key=str,
    )
    plan = domain._jdf.queryExecution().optimizedPlan().toString()
    assert "struct" not in plan, plan
