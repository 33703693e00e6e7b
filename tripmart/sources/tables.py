"""Table sinks and named views.

A table is a Parquet folder under a warehouse root, rebuilt in full on every write
(never appended). Tables that belong together are stored as a build: a new folder under
root/builds that readers only see once all of its tables are complete. Views expose
DataFrames to SQL by name without storing them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import setting
from tripmart.sources import files

_COMPLETE, _REMOVED, _READERS = "_COMPLETE", "_REMOVED", "_READERS"
#: Folders of the builds that this process made. Only these are ever removed.
_made: set[str] = set()


#: Folders that a task writes to side by side. Only for more does it sort its rows by folder first.
OPEN_FOLDERS = 12


def write_folders(rows: DataFrame, path: str, keys: list[str], mode: str = "error", **options: str) -> None:
    """Write rows into one folder per value of `keys`.

    A task passes its rows on to the folders as they come. Spark would otherwise hold and sort
    them all, which for a file of a whole month takes memory in proportion to the month.
    """
    with setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
        rows.write.mode(mode).options(**options).partitionBy(*keys).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Replace table `name` under root with the rows of df."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def build_name(build: str) -> str:
    """A build's folder name, which no other build has: its number and a random part."""
    return build.rstrip("/").rsplit("/", 1)[1]


def build_number(build: str) -> int:
    return int(build_name(build).split("-")[0])


def new_build(spark: SparkSession, root: str) -> str:
    """The folder of a build that comes after all others under root."""
    earlier = files.matching(spark, f"{root.rstrip('/')}/builds/*")
    number = 1 + max((build_number(path) for path in earlier), default=0)
    build = f"{root.rstrip('/')}/builds/{number:08d}-{uuid.uuid4().hex[:8]}"
    _made.add(files.qualified(spark, build))
    return build


def publish_build(spark: SparkSession, build: str) -> None:
    """Make a build the one that readers see. Earlier ones stay for readers that use them."""
    files.create_file(spark, f"{build}/{_COMPLETE}")


def current_build(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete build under root."""
    complete = files.matching(spark, f"{root.rstrip('/')}/builds/*/{_COMPLETE}")
    if not complete:
        raise FileNotFoundError(f"no complete build under {root}")
    return complete[-1].rsplit("/", 1)[0]


@contextmanager
def open_build(spark: SparkSession, root: str) -> Iterator[str]:
    """The folder of the latest complete build, which isn't removed while it is open."""
    while True:
        build = current_build(spark, root)
        mark = f"{build}/{_READERS}/{uuid.uuid4().hex}"
        files.create_file(spark, mark)
        if not files.exists(spark, f"{build}/{_REMOVED}"):
            break
        files.remove(spark, mark)  # it was removed just before; a later one is complete
    try:
        yield build
    finally:
        files.remove(spark, mark)


def build_states(spark: SparkSession, root: str) -> dict[str, str]:
    """Each complete build's folder, in order: `current` for the latest, `in use`, `superseded` or `removed`."""
    builds = [path.rsplit("/", 1)[0] for path in files.matching(spark, f"{root.rstrip('/')}/builds/*/{_COMPLETE}")]

    def state(build: str) -> str:
        if files.exists(spark, f"{build}/{_REMOVED}"):
            return "removed"
        if build == builds[-1]:
            return "current"
        return "in use" if files.matching(spark, f"{build}/{_READERS}/*") else "superseded"

    return {build: state(build) for build in builds}


def expire_builds(spark: SparkSession, root: str) -> list[str]:
    """Remove the tables of superseded builds that no reader has open; returns their folders.

    A process removes only builds that it made, as a service does that builds again and again.
    """
    expired = []
    for build, state in build_states(spark, root).items():
        if state != "superseded" or build not in _made:
            continue
        mark = f"{build}/{_REMOVED}"
        files.create_file(spark, mark)  # from here on nobody opens it
        if files.matching(spark, f"{build}/{_READERS}/*"):
            files.remove(spark, mark)  # somebody just did
            continue
        for table in files.matching(spark, f"{build}/[a-z]*"):
            files.remove(spark, table)
        expired.append(build)
    return expired


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store df as a build of its own under root/name, which readers see once it is complete; returns the stored rows."""
    build = new_build(df.sparkSession, table_path(root, name))
    write_table(df, build, name)
    publish_build(df.sparkSession, build)
    return read_table(df.sparkSession, build, name)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Expose each DataFrame to spark.sql under its name, replacing older views."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
