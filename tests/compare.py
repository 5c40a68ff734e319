"""Row comparison between a Spark result and a DuckDB result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table under ``root``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os
    for file in os.listdir(root):
        if file.endswith(".parquet"):
            name = file[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{file}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    if spark_rows == duck_rows:
        return
    left, right = set(spark_rows), set(duck_rows)
    only_spark = [r for r in spark_rows if r not in right][:5]
    only_duck = [r for r in duck_rows if r not in left][:5]
    raise AssertionError(f"{label}: {len(spark_rows)} vs {len(duck_rows)} rows\n"
                         f"only in spark: {only_spark}\nonly in sql: {only_duck}")
