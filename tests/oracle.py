"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "scores", "telemetry_messages", "training_samples", "training_times", "drive_signals"]
SQL_DIRS = [os.path.join(os.path.dirname(__file__), "..", "cellwatch", "plans", "sql"),
            os.path.join(os.path.dirname(__file__), "..", "cellwatch", "streaming")]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_frame(data_dir, sql_name):
    path = next(os.path.join(d, f"{sql_name}.sql") for d in SQL_DIRS
                if os.path.exists(os.path.join(d, f"{sql_name}.sql")))
    with open(path) as fh:
        sql = fh.read()
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT or (isinstance(v, (pd.Timestamp, float)) and pd.isna(v)):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, (list, tuple, dict)) or type(v).__name__ == "ndarray":
        return repr([float(x) for x in v]) if not isinstance(v, dict) else repr(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9, ordered=False):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(expected[c]) and getattr(expected[c].dt, "tz", None) is not None:
            expected[c] = expected[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(got[c]) and getattr(got[c].dt, "tz", None) is not None:
            got[c] = got[c].dt.tz_convert("UTC").dt.tz_localize(None)
    a, b = _rows(got, cols), _rows(expected, cols)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (c, ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
