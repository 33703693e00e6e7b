"""Jobs that land deliveries and build stored tables.

A warehouse run lands every monthly delivery of both fleets under its fleet, year and
month key, loads and cleans the zone lookup, scans the landed data only after landing
has finished, builds and stores the star, and then the reports from the stored star.
Readers see star and reports together once both are complete, so rerunning after a
failure is safe; the run is retried once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import star
from tripmart.schemas import GREEN, SOURCE_SPECS, YELLOW
from tripmart.sources import landing
from tripmart.sources.tables import read_table, write_table
from tripmart.sources.zones import strip_zone_quotes

log = logging.getLogger(__name__)

ZONES_TABLE = "zones"


def landed_scan(spark: SparkSession, landing_root: str, fleet: str) -> DataFrame:
    """Landed rows of a fleet in its typed-scan layout (delivery keys as file_year/file_month)."""
    cols = [name for name, _ in SOURCE_SPECS[fleet]]
    return landing.read_landed(spark, landing_root, fleet).select(
        *cols, F.col("year").alias("file_year"), F.col("month").alias("file_month")
    )


def build_star_schema(spark: SparkSession, scanned_yellow: DataFrame, scanned_green: DataFrame, zones_clean: DataFrame, warehouse: str) -> DataFrame:
    """Store the eight dimensions and the fact under warehouse; one row per table with its count."""
    return star.build_star(spark, scanned_yellow, scanned_green, zones_clean, warehouse)


def build_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store the four reports under warehouse from the star stored there."""
    return star.build_reports(spark, warehouse, warehouse)


def build_from_landing(spark: SparkSession, landing_root: str, warehouse: str) -> DataFrame:
    """Star and reports from the landed deliveries and the stored clean lookup."""
    zones = read_table(spark, warehouse, ZONES_TABLE)
    return star.build_all(spark, landed_scan(spark, landing_root, YELLOW), landed_scan(spark, landing_root, GREEN), zones, warehouse)


def build_warehouse(
    spark: SparkSession,
    scanned_yellow: DataFrame,
    scanned_green: DataFrame,
    zones_raw: DataFrame,
    landing_root: str,
    warehouse: str,
    attempts: int = 2,
) -> DataFrame:
    """Land all deliveries, clean and store the lookup, then build star and reports.

    Returns one row per stored table (nine star tables, four reports) with its count.
    A failed attempt is retried from the start; the last failure is raised.
    """
    for attempt in range(1, attempts + 1):
        try:
            landing.land(scanned_yellow, landing_root, YELLOW)
            landing.land(scanned_green, landing_root, GREEN)
            write_table(strip_zone_quotes(zones_raw), warehouse, ZONES_TABLE)
            return build_from_landing(spark, landing_root, warehouse)
        except Exception:
            if attempt == attempts:
                raise
            log.warning("warehouse build attempt %d failed; retrying", attempt, exc_info=True)
    raise AssertionError("unreachable")


def reland_and_rebuild(spark: SparkSession, corrected: DataFrame, fleet: str, landing_root: str, warehouse: str) -> DataFrame:
    """Replace the deliveries held in `corrected` (a typed scan) and rebuild every table.

    Only the months present in `corrected` are replaced; dimensions and fact are rebuilt
    together, so all keys are renumbered from the corrected data.
    """
    landing.land(corrected, landing_root, fleet)
    return build_from_landing(spark, landing_root, warehouse)
