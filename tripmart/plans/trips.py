"""Unified, valid and rejected trips.

all_trips tags each staged row with its fleet, derives the wall-clock duration and keeps
one row per distinct 21-column row (NULL equals NULL and NaN equals NaN, as in Spark's
grouping). The distinct is the one wide shuffle of the build; it hashes whole rows, so a
hot pickup zone does not skew it. Rows are shuffled before they are compared (see
operators.keys.together). The validity filter commutes with the distinct and Catalyst pushes it below
the shuffle, so only valid rows travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import duration_seconds
from tripmart.functions.rules import failed_rules, passes_all
from tripmart.operators.keys import together
from tripmart.schemas import GREEN, UNIFIED_COLUMNS, YELLOW


def tag(staged: DataFrame, fleet: str, extra: list[str] = ()) -> DataFrame:
    """Staged rows of one fleet in the unified layout, repeats kept (plus `extra` columns)."""
    cols = []
    for name in UNIFIED_COLUMNS:
        if name == "taxi_type":
            cols.append(F.lit(fleet).alias(name))
        elif name == "trip_duration_seconds":
            cols.append(duration_seconds("pu_timestamp", "do_timestamp").alias(name))
        else:
            cols.append(F.col(name))
    return staged.select(*cols, *extra)


def tagged_union(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    """Both fleets in the unified layout, before duplicates are removed."""
    return tag(stg_green, GREEN).unionByName(tag(stg_yellow, YELLOW))


def distinct_rows(tagged: DataFrame) -> DataFrame:
    """One of each group of equal rows."""
    return together(tagged, tagged.columns).distinct()


def all_trips(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    """One row per distinct unified trip of either fleet."""
    return distinct_rows(tagged_union(stg_green, stg_yellow))


def filtered_trips(all_trips: DataFrame) -> DataFrame:
    """Unified trips for which all fifteen validity rules hold."""
    return all_trips.where(passes_all())


def rejected_trips(all_trips: DataFrame) -> DataFrame:
    """Unified trips failing at least one rule, with the ascending list of rules failed."""
    return (
        all_trips.withColumn("failed_rules", failed_rules())
        .where(F.size("failed_rules") > 0)
    )
