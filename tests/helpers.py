"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "caract", "lieux", "vehicules", "usagers", "trips", "zones", "mutations", "movies", "ratings",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    if v is pd.NaT:
        return None
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(df, sql: str, folder: str, rel: float = 1e-9, abs_: float = 1e-6):
    """Spark result and DuckDB result hold the same rows (as bags) with the same column names."""
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert df.columns == names, (df.columns, names)
    actual = rows_of([tuple(r) for r in df.collect()])
    assert_same_rows(actual, expected, rel, abs_)
