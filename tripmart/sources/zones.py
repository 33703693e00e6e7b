"""The zone lookup: CSV load and quote clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.text import strip_quotes
from tripmart.schemas import ZONE_TEXT, ZONES, ddl


def load_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from comma-delimited text with one header line per file.

    Quoted fields are unquoted with doubled inner quotes restored; case, inner spaces,
    accents and commas are preserved; an empty field is NULL. Compression is detected
    from the file name (.gz, .bz2, ...). A malformed line fails the load.
    """
    return (
        spark.read.schema(ddl(ZONES))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def strip_zone_quotes(zones: DataFrame) -> DataFrame:
    """Remove enclosing double quotes from the three text columns; ids unchanged."""
    return zones.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        *[strip_quotes(F.col(c)).alias(c) for c in ZONE_TEXT],
    )


def clean_stored_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Overwrite the Parquet lookup stored at path with its cleaned rows and return them.

    The cleaned rows are checkpointed first, so the write no longer depends on the
    files it replaces. Cleaning twice gives the same rows as cleaning once.
    """
    cleaned = strip_zone_quotes(spark.read.parquet(path)).checkpoint(eager=True)
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
