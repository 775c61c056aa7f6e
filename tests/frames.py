"""Helpers to compare Spark results with expected rows or DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "monitor_sites", "raw_station_rows", "hourly_observations", "weather_archive_payloads",
    "feed_location_payloads", "feed_measurement_payloads",
)


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 3):.3f}"))
        else:
            key.append((1, str(v)))
    return key


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-6, abs_=1e-6):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re)
        for j, (x, y) in enumerate(zip(ra, re)):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"row {i} col {j}: {x} != {y}\n{ra}\n{re}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm_value(v) for v in r))
    return cols, rows
