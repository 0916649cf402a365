"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from wattlake.sources.tables import ALL_TABLES, table_path


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).fetchdf()
    con.close()
    return frame


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-5, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as dt
        if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime):
            b = dt.datetime(b.year, b.month, b.day)
        if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime):
            a = dt.datetime(a.year, a.month, a.day)
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, sql: str, root: str, ordered: bool = False) -> None:
    """Rows of the Spark result equal the SQL rows, up to float tolerance."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, root)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = _rows(left), _rows(right)
    assert len(lrows) == len(rrows), f"row count {len(lrows)} != {len(rrows)}"
    if not ordered:
        lrows, rrows = sorted(lrows, key=_key), sorted(rrows, key=_key)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} col {left.columns[j]}: {x!r} != {y!r}\n{a}\n{b}"
