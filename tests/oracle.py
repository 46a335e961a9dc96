"""Compare a Spark result with the same query run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from glob import glob

import duckdb


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_values(values, expression: str) -> Result:
    """Columns v and n: each value and what ``expression``, written over {c}, makes of it."""
    rows = duckdb.execute(f"SELECT v, {expression.format(c='v')} AS n FROM (SELECT unnest(?::VARCHAR[]) AS v)",
                          [list(values)]).fetchall()
    return Result(["v", "n"], rows)


def duckdb_result(root: str, sql: str) -> Result:
    """Result of ``sql`` over every Parquet table stored in the folder ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob(os.path.join(root, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def assert_same_rows(spark_df, expected: Result, ordered: bool = False):
    assert list(spark_df.columns) == expected.columns, (spark_df.columns, expected.columns)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected.rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
