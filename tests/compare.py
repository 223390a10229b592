"""Result comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" and " 00:00:00" in str(v) else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, drop: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in drop]
    assert list(expected.columns) == list(got.columns), (list(expected.columns), list(got.columns))
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"


def assert_close_rows(spark_df, expected: pd.DataFrame) -> None:
    """For results that are not rounded: sums may differ in their last digits with the order of their terms."""
    got = spark_df.toPandas()
    assert list(expected.columns) == list(got.columns), (list(expected.columns), list(got.columns))
    keys_first = sorted(got.columns, key=lambda c: got[c].dtype.kind == "f")
    a, b = rows_of(got, keys_first), rows_of(expected, keys_first)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    same = lambda x, y: math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5) if isinstance(x, float) and isinstance(y, float) else x == y
    diffs = [(x, y) for x, y in zip(a, b) if not all(map(same, x, y))]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
