"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def rows_of(df: pd.DataFrame, columns: list[str], places: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, folder: str, places: int = 6, min_rows: int = 1) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    con = duck_views(folder)
    want = con.execute(sql).df()
    columns = list(spark_df.columns)
    assert list(want.columns) == columns, (list(want.columns), columns)
    g, w = rows_of(got, columns, places), rows_of(want, columns, places)
    assert len(g) >= min_rows, "empty result"
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} vs {len(w)} rows; only in spark: {sorted(gs - ws, key=repr)[:5]}; "
            f"only in duckdb: {sorted(ws - gs, key=repr)[:5]}"
        )
    return len(g)
