"""File-system helpers that go through Hadoop's FileSystem, so they work on any
storage the cluster can reach (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path in full, as listings give it."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; it appears at once or not at all."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    p, fs = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Every data file under path, recursively, sorted; hidden and marker files skipped.

    Files need no extension. A path naming a single file gives that file.
    """
    p, fs = _fs(spark, path)
    status = fs.getFileStatus(p)
    if status.isFile():
        return [status.getPath().toString()]
    root = status.getPath().toString().rstrip("/")
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        full = it.next().getPath().toString()
        rel = full[len(root):].strip("/").split("/")
        if any(part.startswith(("_", ".")) for part in rel):
            continue
        found.append(full)
    return sorted(found)
