"""Comparison of Spark results with DuckDB results, row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VIEWS = ("change_log", "risk_feed", "assessment_scores", "step_events", "customer", "events")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _canon(value, dtype):
    if value is None or value is pd.NA or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(dtype, T.FloatType):
        return repr(float(np.float32(value)) + 0.0)
    if isinstance(dtype, T.DoubleType):
        return float(f"{float(value):.9g}") + 0.0
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(dtype, T.DateType):
        return pd.Timestamp(value).date().isoformat()
    if isinstance(dtype, T.ArrayType):
        return tuple(_canon(v, dtype.elementType) for v in value)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(value)
    if isinstance(dtype, T.BinaryType):
        return bytes(value)
    return value


def rows_of(df_pd: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    cols = [f.name for f in schema.fields]
    out = []
    for rec in df_pd[cols].itertuples(index=False, name=None):
        out.append(tuple(_canon(v, f.dataType) for v, f in zip(rec, schema.fields)))
    return sorted(out, key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    return rows_of(df.toPandas(), df.schema)


def assert_same_rows(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a bag; return the row count."""
    expected = con.execute(sql).fetchdf()
    missing = [c for c in result.columns if c not in expected.columns]
    assert not missing, f"SQL lacks columns {missing}"
    got = spark_rows(result)
    want = rows_of(expected, result.schema)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} Spark rows vs {len(want)} SQL rows; "
                             f"only Spark: {only_got}; only SQL: {only_want}")
    return len(got)


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=None)
