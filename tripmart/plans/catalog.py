"""Stored builds that any session reads by table name.

Each table of a build gets a view in a database of the session catalog. Behind it lies a
table with one partition per build, and all views read the build that one more view,
`published_build`, names. Replacing that view is a single catalog operation, so readers go
from one build to the next with all tables together. A query looks the name up once, however
many of the tables it joins, and reads only the files of that build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.keys import numbered_sql, offsets_path
from tripmart.plans.fact import TRIP_KEY
from tripmart.plans.star import FACT
from tripmart.schemas import REPORT_TABLES, STAR_TABLES
from tripmart.sources.tables import build_name, table_path

TABLES = [*STAR_TABLES, *REPORT_TABLES]
_POINTER = "published_build"


def _add_build(spark: SparkSession, database: str, name: str, folder: str, build: str) -> list[str]:
    """Make a stored folder a partition of the table behind a name; returns its columns."""
    rows = spark.read.parquet(folder)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    home = f"{folder.rsplit('/builds/', 1)[0]}/names/{database}/{name}"
    table = f"`{database}`.`{name}_builds`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, build STRING) USING parquet PARTITIONED BY (build) LOCATION '{home}'")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (build = '{build}') LOCATION '{folder}'")
    return rows.columns


def _current(database: str, name: str, columns: list[str]) -> str:
    cols = ", ".join(f"`{c}`" for c in columns)
    return f"(SELECT {cols} FROM `{database}`.`{name}_builds` WHERE build = (SELECT build FROM `{database}`.{_POINTER}))"


def publish(spark: SparkSession, build: str, database: str) -> None:
    """Let every session read the thirteen tables of a complete build by name in `database`.

    Until the last statement readers find the build published before, or empty tables if there
    was none. Publishing a build again changes nothing.
    """
    name_of_build = build_name(build)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.{_POINTER} AS SELECT CAST(NULL AS STRING) AS build")
    for name in TABLES:
        folder = table_path(build, name)
        columns = _add_build(spark, database, name, folder, name_of_build)
        rows = _current(database, name, columns)
        if name == FACT:
            offsets = f"{name}_offsets"
            rows = f"({numbered_sql(rows, _current(database, offsets, _add_build(spark, database, offsets, offsets_path(folder), name_of_build)), TRIP_KEY, columns)})"
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT * FROM {rows}")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{_POINTER} AS SELECT '{name_of_build}' AS build")


def published_columns(spark: SparkSession, database: str) -> DataFrame:
    """What a reader finds: a row per table and column, with the table's row count."""
    found = []
    for name in TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        rows = table.count()
        found += [(name, column, position, kind, rows) for position, (column, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(found, "table_name string, column_name string, position int, data_type string, rows bigint")
