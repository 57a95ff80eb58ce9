"""Comparison of result tables from Spark and from DuckDB, with float tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "card_txns",
    "txn_scores",
    "card_risk_profiles",
    "nudge_catalogue",
    "short_nudges",
)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            same_value(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[list]:
    return [[_norm(v) for v in r] for r in df[columns].itertuples(index=False, name=None)]


def assert_same(got: DataFrame | pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    g = got.toPandas() if isinstance(got, DataFrame) else got
    cols = list(expected.columns)
    assert list(g.columns) == cols, f"columns {list(g.columns)} != {cols}"
    a, b = rows_of(g, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            assert same_value(u, v, rel=rel), f"row {i} column {c}: {u!r} != {v!r}\n got {x}\n expected {y}"
