"""The unstored models exposed to SQL by name.

Staging and intermediate models are views, not tables: they are registered as temporary
views over the inputs, so any SQL written against them reads through to the delivered
files and Catalyst optimises the whole statement (column pruning, filter pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import dimensions, inputs, staging, trips
from tripmart.sources.tables import register_views

LAYER_VIEWS = ["stg_yellow", "stg_green", "all_trips", "filtered_trips", "combined_dates", "combined_times"]


def register_layer_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Register the six unstored models over source_dir under their names."""
    yellow = staging.stg_yellow(inputs.scanned_yellow(spark, source_dir))
    green = staging.stg_green(inputs.scanned_green(spark, source_dir))
    unified = trips.all_trips(green, yellow)
    valid = trips.filtered_trips(unified)
    register_views(
        spark,
        {
            "stg_yellow": yellow,
            "stg_green": green,
            "all_trips": unified,
            "filtered_trips": valid,
            "combined_dates": dimensions.combined_dates(valid),
            "combined_times": dimensions.combined_times(valid),
        },
    )
    return list(LAYER_VIEWS)


def layer_view_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per registered view with its row count, computed by SQL over the views."""
    names = register_layer_views(spark, source_dir)
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))
