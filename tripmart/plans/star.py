"""The modelling and reporting jobs.

build_star computes the eight dimensions and the fact from raw deliveries and the zone
lookup, then stores the nine tables as one build; build_reports reads the stored star back
and stores the four reports; build_all stores all thirteen as one build. Readers see a build
only when all of its tables are complete, so a failed build leaves the previous tables in
place; the fact is never appended to, because keys belong to one build.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.rules import passes_all
from tripmart.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast
from tripmart.operators.keys import materialize, read_numbered, store_numbered
from tripmart.plans import dimensions, fact, quality, reports, staging, trips
from tripmart.schemas import GREEN, REPORT_TABLES, STAR_TABLES, YELLOW
from tripmart.sources.tables import current_build, new_build, publish_build, read_table, register_views, table_path, write_table

log = logging.getLogger(__name__)

FACT = "fct_trips"


def model(
    scanned_yellow: DataFrame,
    scanned_green: DataFrame,
    zones_clean: DataFrame,
    needed: list[str] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame, dict[str, bool]]:
    """The dimensions (dim_time with its micros), the valid trips, and which dimensions
    are small enough to broadcast.

    All trip-derived dimensions come from one checkpointed value domain, whose per-kind
    counts give every dimension's size in one small job. `needed` limits the domain to
    the dimensions a caller reads; the location and fleet dimensions need no domain.
    """
    union = trips.tagged_union(staging.stg_green(scanned_green), staging.stg_yellow(scanned_yellow))
    names = list(dimensions.DOMAIN_KIND) if needed is None else [n for n in needed if n in dimensions.DOMAIN_KIND]
    kinds = {dimensions.DOMAIN_KIND[n] for n in names}
    sizes: dict[str, int] = {}
    if kinds:
        domain = materialize(dimensions.value_domain(union.where(passes_all()), kinds))
        sizes = {r["kind"]: r["n"] for r in domain.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    else:
        domain = union.sparkSession.createDataFrame([], "kind string, value bigint")
    dims = dimensions.dimensions_from_domain(domain, zones_clean)
    small = {name: sizes.get(dimensions.DOMAIN_KIND[name], 0) <= BROADCAST_ROW_LIMIT for name in names}
    small["dim_location"] = fits_broadcast(dims["dim_location"])
    small["dim_taxi_type"] = True
    return dims, trips.filtered_trips(trips.distinct_rows(union)), small


def star_tables(scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame) -> dict[str, DataFrame]:
    """The nine star tables, computed but not stored as a build."""
    dims, filtered, small = model(scanned_yellow, scanned_green, zones_clean)
    tables = dict(dims)
    tables["dim_time"] = dims["dim_time"].drop("micros")
    tables[FACT] = fact.fct_trips(filtered, dims, small)
    return tables


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    # One small row per stored table; each count reads Parquet metadata only.
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table_name string, rows bigint")


def store_star(scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame, build: str) -> None:
    """Write the nine tables into the folder of a build; the fact's rows are written once."""
    dims, filtered, small = model(scanned_yellow, scanned_green, zones_clean)
    for name in STAR_TABLES:
        if name == FACT:
            store_numbered(fact.unkeyed_fact(filtered, dims, small), table_path(build, FACT))
        else:
            write_table(dims[name].drop("micros"), build, name)


def read_star(spark: SparkSession, build: str) -> dict[str, DataFrame]:
    """The nine tables in the folder of a build."""
    tables = {name: read_table(spark, build, name) for name in STAR_TABLES if name != FACT}
    return tables | {FACT: read_numbered(spark, table_path(build, FACT), fact.TRIP_KEY)}


def read_reports(spark: SparkSession, build: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, build, name) for name in REPORT_TABLES}


def store_reports(spark: SparkSession, star: dict[str, DataFrame], build: str) -> None:
    """Write the four reports over the given star into the folder of a build."""
    for name, df in report_tables(star).items():
        write_table(df.coalesce(1), build, name)


def build_star(spark: SparkSession, scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame, root: str) -> DataFrame:
    """Build and store the star under root; returns (table_name, rows) per stored table."""
    build = new_build(spark, root)
    store_star(scanned_yellow, scanned_green, zones_clean, build)
    publish_build(spark, build)
    return _counts(spark, read_star(spark, build))


def store_build(spark: SparkSession, scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame, root: str) -> str:
    """Store star and reports as one build under root that readers don't see yet; returns its folder."""
    build = new_build(spark, root)
    store_star(scanned_yellow, scanned_green, zones_clean, build)
    store_reports(spark, read_star(spark, build), build)
    return build


def build_all(spark: SparkSession, scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame, root: str) -> DataFrame:
    """Build star and reports and let readers of root see all thirteen tables at once; returns their row counts."""
    build = store_build(spark, scanned_yellow, scanned_green, zones_clean, root)
    publish_build(spark, build)
    return table_counts(spark, build)


def build_faults(spark: SparkSession, build: str) -> list[str]:
    """What is wrong with a stored build: empty tables, broken keys, reports that don't add up to the fact."""
    star, stored_reports = read_star(spark, build), read_reports(spark, build)
    faults = [f"{row.table_name} is empty" for row in table_counts(spark, build).where("rows = 0").collect()]
    faults += [f"{row.check_name}: {row.violations} violations" for row in quality.fact_key_integrity(star).where("violations > 0").collect()]
    sums = quality.report_reconciliation(star[FACT], star["dim_taxi_type"], stored_reports["report_peak_hours"], stored_reports["report_monthly_revenue"])
    # Sums of the same doubles in another order may differ in their last digits.
    close = F.abs(F.col("fact_revenue") - F.col("month_revenue")) <= 1e-9 * F.abs("fact_revenue")
    agree = (F.col("fact_rows") == F.col("hour_trips")) & ((F.col("fact_revenue") == F.col("month_revenue")) | close)
    return faults + [f"reports of {row.taxi_type} trips don't add up" for row in sums.where(~agree).collect()]


def publish_if_sound(spark: SparkSession, scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame, root: str) -> list[str]:
    """Build all thirteen tables out of readers' sight and publish them if they pass every test.

    Returns the faults found, which are also reported as errors; with any, readers keep the build before.
    """
    build = store_build(spark, scanned_yellow, scanned_green, zones_clean, root)
    faults = build_faults(spark, build)
    for fault in faults:
        log.error("%s isn't published: %s", build, fault)
    if not faults:
        publish_build(spark, build)
    return faults


def table_counts(spark: SparkSession, build: str) -> DataFrame:
    """The row counts of the thirteen tables in the folder of a build."""
    return _counts(spark, read_star(spark, build) | read_reports(spark, build))


def stored_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine tables of the latest complete build under root."""
    return read_star(spark, current_build(spark, root))


def reports_root(root: str) -> str:
    """Where reports that were built on their own are kept."""
    return f"{root.rstrip('/')}/reports"


def register_tables(spark: SparkSession, star_root: str, report_root: str) -> None:
    """Let SQL of this session read the nine stored star tables and the four stored reports by name."""
    register_views(spark, stored_star(spark, star_root) | read_reports(spark, current_build(spark, reports_root(report_root))))


def report_tables(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four reports computed from a stored star."""
    f, taxi = star[FACT], star["dim_taxi_type"]
    return {
        "report_monthly_revenue": reports.report_monthly_revenue(f, star["dim_date"], taxi),
        "report_peak_hours": reports.report_peak_hours(f, star["dim_time"], taxi),
        "report_yellow_zones": reports.report_top_zones(f, star["dim_location"], taxi, YELLOW),
        "report_green_zones": reports.report_top_zones(f, star["dim_location"], taxi, GREEN),
    }


def build_reports(spark: SparkSession, star_root: str, root: str) -> DataFrame:
    """Store the four reports of the stored star together under root; returns their row counts."""
    build = new_build(spark, reports_root(root))
    store_reports(spark, stored_star(spark, star_root), build)
    publish_build(spark, build)
    return _counts(spark, read_reports(spark, build))


def fleet_counts(fact_table: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    """Fact rows and revenue per fleet (used by reconciliation)."""
    return (
        fact_table.join(F.broadcast(dim_taxi_type), "taxi_type_key")
        .groupBy("taxi_type")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").alias("fact_revenue"))
    )
