"""Results that are kept as tables; a new run replaces what readers of the table see.

Every function takes (spark, source_dir) as those of tripmart.runs do, stores its result
under tables/ in the shared checkpoint folder and returns the stored rows. Use
tripmart.sources.tables.replace_table to keep a result elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import runs
from tripmart.plans import catalog, inputs, star
from tripmart.session import checkpoint_root
from tripmart.sources.tables import publish_build, replace_table

#: Database in which publish_named_tables lets SQL find the tables.
DATABASE = "tripmart"


def tables_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/tables"


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table: trips that break a rule, with the rules they break."""
    return replace_table(runs.rejected_trips(spark, source_dir), tables_root(spark), "rejected_trips")


def trip_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable trips for notebooks and dashboards."""
    return replace_table(runs.trip_details(spark, source_dir), tables_root(spark), "trip_details")


def clean_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup without enclosing quotes."""
    return replace_table(runs.zones_strip_quotes(spark, source_dir), tables_root(spark), "zones")


def _report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    # A report has a few rows; one file keeps their order.
    return replace_table(report.coalesce(1), tables_root(spark), name)


def report_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, "report_monthly_revenue", runs.report_monthly_revenue(spark, source_dir))


def report_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, "report_peak_hours", runs.report_peak_hours(spark, source_dir))


def report_yellow_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, "report_yellow_zones", runs.report_yellow_zones(spark, source_dir))


def report_green_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, "report_green_zones", runs.report_green_zones(spark, source_dir))


def publish_named_tables(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Build star and reports and let every session read them by name in `database`; a row per table and column."""
    scans = inputs.scanned_yellow(spark, source_dir), inputs.scanned_green(spark, source_dir), inputs.clean_zones(spark, source_dir)
    build = star.store_build(spark, *scans, f"{tables_root(spark)}/named")
    publish_build(spark, build)
    catalog.publish(spark, build, database)
    return catalog.published_columns(spark.newSession(), database)
