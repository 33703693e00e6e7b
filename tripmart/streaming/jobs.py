"""The streaming jobs: ingestion, deduplication, quarantine, running aggregates, audit."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.rules import failed_rules, passes_all
from tripmart.plans import staging, star, trips
from tripmart.schemas import DELIVERY_KEYS, FLEETS, GREEN, SOURCE_SPECS, YELLOW, ddl
from tripmart.session import setting
from tripmart.sources.files import exists
from tripmart.sources.tables import publish_build
from tripmart.sources.trips import scan_files
from tripmart.streaming.sources import arriving_files


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint_dir: str, sink: str | None = None) -> None:
    """Run until no new file is left. State lies on executors' disks, so it may outgrow their memory."""
    with setting(SparkSession.active(), STATE_STORE, ON_DISK):
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
        query = query.start(sink) if sink else query.start()
        query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def ingest_files(spark: SparkSession, watch_dir: str, fleet: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1000) -> None:
    """Append the typed rows of every newly arrived file to a table, exactly once (see read_batches).

    The stream carries paths, and each batch is scanned with the types its files have. So a file
    may store a column otherwise than the files before it. A batch that is repeated after a
    failure replaces its own folder of the table.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        files = [r.path for r in batch.collect()]  # at most files_per_batch
        scan_files(spark, files, fleet).write.mode("overwrite").parquet(_batch_folder(table_dir, batch_id))

    _run(arriving_files(spark, watch_dir, files_per_batch).writeStream.foreachBatch(store), checkpoint_dir)


def append_distinct(distinct: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append each distinct unified trip to a Parquet table the first time it is seen."""
    _run(distinct.writeStream.format("parquet").outputMode("append"), checkpoint_dir, sink_dir)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def route_valid_and_rejected(distinct: DataFrame, valid_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
    """Write each distinct trip to the valid table or, with its failed rules, to quarantine."""

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("failed_rules", failed_rules()).persist()
        judged.where(F.size("failed_rules") == 0).drop("failed_rules").write.mode("overwrite").parquet(_batch_folder(valid_dir, batch_id))
        judged.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(_batch_folder(quarantine_dir, batch_id))
        judged.unpersist()

    _run(distinct.writeStream.foreachBatch(route), checkpoint_dir)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by a per-batch writer, without the batch id."""
    return spark.read.parquet(root).drop("batch_id")


def _overwrite_result(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    return write


def monthly_revenue(distinct: DataFrame) -> DataFrame:
    """Running trips and revenue of distinct valid trips per fleet and pickup month."""
    return (
        distinct.where(passes_all())
        .groupBy("taxi_type", F.year("pu_timestamp").alias("revenue_year"), F.month("pu_timestamp").alias("revenue_month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def zone_window_counts(scanned_yellow: DataFrame, minutes: int = 15) -> DataFrame:
    """Running valid-trip counts per pickup zone and tumbling event-time window.

    Windows are aligned to the hour and run over the wall-clock pickup time; no row is
    dropped for lateness, so the state keeps every window.
    """
    valid = trips.tag(staging.stg_yellow(scanned_yellow), YELLOW).where(passes_all())
    w = F.window("pu_timestamp", f"{minutes} minutes")
    return (
        valid.groupBy(w.alias("w"), F.col("pu_location_id").alias("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "trips")
    )


def keep_result_current(aggregate: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Maintain a running aggregate as a table that each batch replaces with the full result."""
    _run(aggregate.writeStream.outputMode("complete").foreachBatch(_overwrite_result(table_dir)), checkpoint_dir)


def file_arrivals(scanned: DataFrame, fleet: str, audit_dir: str, checkpoint_dir: str, pickup: str) -> None:
    """Record rows, NULL pickups and pickup range of each arriving delivery, once per batch."""

    def record(batch: DataFrame, batch_id: int) -> None:
        p = F.col(pickup)
        (
            batch.groupBy("file_year", "file_month")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(p.isNull(), F.lit(1))).alias("null_pickups"),
                F.min(p).alias("min_pickup"),
                F.max(p).alias("max_pickup"),
            )
            .select(F.lit(fleet).alias("taxi_type"), "*")
            .write.mode("overwrite")
            .parquet(_batch_folder(audit_dir, batch_id))
        )

    _run(scanned.writeStream.foreachBatch(record), checkpoint_dir)


def read_arrivals(spark: SparkSession, audit_dir: str) -> DataFrame:
    """One row per fleet and delivery, combining the batches that carried its files."""
    return (
        read_batches(spark, audit_dir)
        .groupBy("taxi_type", "file_year", "file_month")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("null_pickups").cast("long").alias("null_pickups"),
            F.min("min_pickup").alias("min_pickup"),
            F.max("max_pickup").alias("max_pickup"),
        )
    )


def _taken_in(spark: SparkSession, root: str, fleet: str) -> DataFrame:
    schema = ddl(SOURCE_SPECS[fleet] + DELIVERY_KEYS)
    path = f"{root}/taken/{fleet}"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def refresh_on_arrival(spark: SparkSession, watch_dir: str, zones_clean: DataFrame, root: str) -> None:
    """Take in the files that arrived under watch_dir/yellow and watch_dir/green, then rebuild all tables.

    Files that are there when a run starts cause one refresh together; without new files nothing
    happens. Typed rows are kept under root/taken and progress under root/checkpoint. The thirteen
    tables are stored as a build under root, which readers see once it is complete. A refresh that
    failed is repeated by the next run, and no file is taken in twice.
    """
    folder = urlparse(watch_dir).path.rstrip("/") + "/"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        arrived: dict[str, list[str]] = {fleet: [] for fleet in FLEETS}
        for row in batch.collect():  # paths only
            arrived[row.path.split(folder, 1)[1].split("/")[0]].append(row.path)
        for fleet, files in arrived.items():
            if files:
                scan_files(spark, files, fleet).write.mode("overwrite").parquet(_batch_folder(f"{root}/taken/{fleet}", batch_id))
        build = star.store_build(spark, _taken_in(spark, root, YELLOW), _taken_in(spark, root, GREEN), zones_clean, root)
        publish_build(spark, build)
        star.table_counts(spark, build).coalesce(1).write.mode("overwrite").parquet(_batch_folder(f"{root}/refreshes", batch_id))

    _run(arriving_files(spark, watch_dir).writeStream.foreachBatch(refresh), f"{root}/checkpoint")


def read_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """One row per refresh, numbered from 1, and stored table, with the table's rows at that time."""
    rows = spark.read.parquet(f"{root}/refreshes")
    # A few rows per refresh, so one task can number them.
    return rows.select(F.dense_rank().over(Window.orderBy("batch_id")).alias("refresh"), "table_name", "rows")
