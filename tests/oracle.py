"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["store_sku_daily", "store_dim", "sku_dim", "holiday_calendar", "interval_forecast",
          "quantile_forecast"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Plain Python values for comparison: NULL-likes to None, decimals to float, naive datetimes."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def rows(df: pd.DataFrame, columns: list) -> list:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}") for v in t)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6,
                ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in cols], (list(expected.columns), cols)
    expected.columns = cols
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if u is None or v is None:
                assert u is None and v is None, f"row {i} col {c}: {u!r} != {v!r}\n{x}\n{y}"
            elif isinstance(u, float) or isinstance(v, float):
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {c}: {u!r} != {v!r}\n{x}\n{y}"
            elif hasattr(u, "isoformat") and hasattr(v, "isoformat") and min(len(str(u)), len(str(v))) <= 10:
                # A date on one side and a midnight datetime on the other compare by day.
                assert str(u)[:10] == str(v)[:10], f"row {i} col {c}: {u!r} != {v!r}"
            else:
                assert u == v, f"row {i} col {c}: {u!r} != {v!r}\n{x}\n{y}"
