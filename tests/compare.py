"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("yellow_trips", "green_trips", "taxi_zones")


class Expected:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duckdb_frame(source_dir: str, sql: str) -> Expected:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Expected(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("6bool", v)
    if isinstance(v, float):
        return ("1nan",) if math.isnan(v) else ("2num", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("4time", v.isoformat())
    return ("5v", str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a == b:
        return True
    if a[0] == "2num" and b[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "3list" and b[0] == "3list":
        return len(a[1]) == len(b[1]) and all(close(x, y) for x, y in zip(a[1], b[1]))
    return False


def same_rows(got_rows, want_rows) -> list:
    g, e = normalized(got_rows), normalized(want_rows)
    return [(x, y) for x, y in zip(g, e) if not (len(x) == len(y) and all(close(a, b) for a, b in zip(x, y)))]


def assert_same(spark_df, expected: Expected) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    assert len(got) == len(expected.rows), (len(got), len(expected.rows))
    bad = same_rows(got, expected.rows)
    assert not bad, bad[:3]
