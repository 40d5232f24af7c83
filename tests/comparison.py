"""Comparing results, and the folder of test data.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(rows) -> list:
    """Rows as sorted tuples of comparable values (floats to 6 places)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result: same columns, same multiset of rows."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(res.fetchall())
