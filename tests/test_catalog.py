"""Tables published by name: found by other sessions, switched together."""

import uuid

import pytest

from tests.builders import source_dir, trip
from tripmart.plans import catalog, inputs, star
from tripmart.sources.tables import publish_build


@pytest.fixture()
def database(spark):
    name = f"taxi_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def _store(spark, root, yellow_trips, green_trips=1):
    folder = source_dir(spark, [trip(fare_amount=float(i + 1)) for i in range(yellow_trips)], [trip(fare_amount=float(i + 1)) for i in range(green_trips)])
    build = star.store_build(spark, inputs.scanned_yellow(spark, folder), inputs.scanned_green(spark, folder), inputs.clean_zones(spark, folder), root)
    publish_build(spark, build)
    return build


def _seen(session, database):
    """Fact rows, trips in a report and yellow revenue, from one query over three names."""
    return tuple(session.sql(f"""
        SELECT (SELECT count(DISTINCT trip_key) FROM {database}.fct_trips),
               (SELECT sum(yellow_taxi_trips + green_taxi_trips) FROM {database}.report_peak_hours),
               (SELECT count(*) FROM {database}.report_monthly_revenue)
    """).first())


def test_another_session_reads_each_build_whole(spark, scratch, database, monkeypatch):
    catalog.publish(spark, _store(spark, scratch, 4), database)
    reader = spark.newSession()
    assert _seen(reader, database) == (5, 5, 1)
    columns = catalog.published_columns(reader, database).collect()
    assert {r.table_name for r in columns} == set(catalog.TABLES) and len(columns) == len({(r.table_name, r.column_name) for r in columns})
    assert [(r.column_name, r.data_type, r.rows) for r in columns if r.table_name == "dim_taxi_type"] == [("taxi_type_key", "bigint", 2), ("taxi_type", "string", 2)]
    assert next(r.column_name for r in columns if r.table_name == "fct_trips" and r.position == 1) == "trip_key"

    later = _store(spark, scratch, 7)
    add = catalog._add_build

    def broken(spark, database, name, *rest):
        if name == "report_peak_hours":
            raise OSError("made up for the test: the catalog is gone")
        return add(spark, database, name, *rest)

    monkeypatch.setattr(catalog, "_add_build", broken)
    with pytest.raises(OSError):
        catalog.publish(spark, later, database)
    assert _seen(reader, database) == (5, 5, 1)
    monkeypatch.undo()
    for _ in range(2):
        catalog.publish(spark, later, database)
        assert _seen(reader, database) == (8, 8, 1)
    assert len(catalog.published_columns(reader, database).collect()) == len(columns)


def test_a_name_reads_only_the_files_of_its_build(spark, scratch, database):
    for number in (1, 2):
        catalog.publish(spark, _store(spark, scratch, number), database)
    files = spark.table(f"{database}.dim_location").inputFiles()
    assert files and all("/builds/00000002-" in f for f in files)
    assert sorted(r.trip_key for r in spark.table(f"{database}.fct_trips").collect()) == [1, 2, 3]
