"""Shared helpers: DuckDB over the same tables, and frame comparison with a float tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "tabfit" / "plans" / "sql"
TABLES = ["landings", "uploads", "inbox_files", "submitters", "submitter_keys"]


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(data_dir: str, views: dict[str, str] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, body in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    return con


def model_views() -> dict[str, str]:
    return {"clean": sql("clean_landings"), "fit": sql("least_squares_fit")}


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rtol, atol=atol) | same_nan | (x == y)
            assert close.all(), (c, g[~close].head(), e[~close].head())
        elif pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            assert (pd.to_datetime(a, utc=True) == pd.to_datetime(b, utc=True)).all(), c
        else:
            av = a.astype(object).where(a.notna(), None).tolist()
            bv = b.astype(object).where(b.notna(), None).tolist()
            assert av == bv, (c, [(x, y) for x, y in zip(av, bv) if x != y][:5])
