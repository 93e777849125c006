"""Comparison of Spark results with expected rows, tolerant of float rounding."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("coords", "runs", "atoms", "systems", "topology_files", "trajectory_files", "atom_lines")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None or a is pd.NA or b is pd.NA:
        return (a is None or a is pd.NA) and (b is None or b is pd.NA)
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _normal(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(df[cols].notna(), None)
    out = [tuple(_normal(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Row multisets agree, columns by name, floats within tolerance."""
    cols = list(want.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    assert len(got) == len(want), (len(got), len(want))
    sort_cols = key or [c for c in cols if want[c].dtype != float]

    def tie_break(v):
        # rows equal in the key columns are ordered by their values, floats
        # rounded well inside the tolerance so that both sides sort alike
        if isinstance(v, float) and not math.isnan(v):
            return (v is None, f"{v:.6e}")
        return (v is None, str(v))

    def keyed(df):
        rows = rows_of(df, cols)
        idx = [cols.index(c) for c in sort_cols]
        return sorted(rows, key=lambda r: (tuple((r[i] is None, str(r[i])) for i in idx),
                                           tuple(tie_break(v) for v in r)))

    for g, w in zip(keyed(got), keyed(want)):
        for c, a, b in zip(cols, g, w):
            assert _same(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r} in {g} vs {w}"
