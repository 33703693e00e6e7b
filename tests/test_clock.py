"""Durations and times of day of zoneless timestamps, in any session zone and before 1970 too."""

from tripmart.functions import clock
from tripmart.session import setting

ENDS = """SELECT * FROM VALUES
    (1, timestamp_ntz'2024-03-10 01:30:00.75', timestamp_ntz'2024-03-10 03:30:00.25'),
    (2, timestamp_ntz'1969-12-31 23:59:59.5', timestamp_ntz'1970-01-01 00:00:00.2'),
    (3, timestamp_ntz'1900-01-02 00:00:00.000001', timestamp_ntz'1900-01-01 23:59:59.999999'),
    (4, timestamp_ntz'2024-01-01 00:00:00', NULL)
    AS t(id, start, end)"""


def test_durations_count_whole_second_boundaries_and_times_keep_fractions(spark):
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        rows = spark.sql(ENDS).select("id", clock.duration_seconds("start", "end").alias("s"), clock.micros_of_day("start").alias("m")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 7200, 5_400_750_000), (2, 1, 86_399_500_000), (3, -1, 1), (4, None, 0)]


def test_times_of_day_take_no_decimal_arithmetic(spark):
    # It is done twice for every trip of a build.
    plan = spark.sql(ENDS).select(clock.micros_of_day("start"))._jdf.queryExecution().analyzed().toString()
    assert "decimal" not in plan and "SECOND FROM" not in plan.upper(), plan


def test_times_of_day_make_no_timestamp_of_midnight(spark):
    plan = spark.sql(ENDS).select(clock.micros_of_day("start"))._jdf.queryExecution().optimizedPlan().toString()
    assert "as timestamp_ntz" not in plan, plan
