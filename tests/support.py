"""Helpers shared by the tests: table folders, DuckDB views, frame comparison."""

from __future__ import annotations

import os
import shutil

import duckdb
import numpy as np
import pandas as pd

TABLES = ("user_info", "restaurant_info", "menu_info", "reviews", "user_comp",
          "user_predict")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def copied(source: str, target: str, **replaced) -> str:
    """A copy of a data folder with some tables replaced by the given frames."""
    os.makedirs(target)
    for name in TABLES:
        if name in replaced:
            replaced[name].coalesce(1).write.parquet(os.path.join(target, f"{name}.parquet"))
        else:
            shutil.copy(os.path.join(source, f"{name}.parquet"), target)
    return target


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(
                lambda v: isinstance(v, (bool, np.bool_))).any():
            out[c] = s.astype("boolean")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats compared with tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns),
                                                     list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got, want = _normalise(got), _normalise(want)
    exact = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])
             or (got[c].dropna() == got[c].dropna().round()).all()]
    order = exact + [c for c in got.columns if c not in exact]
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    want = want.sort_values(order, na_position="first").reset_index(drop=True)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g):
            ok = np.isclose(g.to_numpy(float), w.to_numpy(float), rtol=rtol,
                            atol=atol, equal_nan=True)
        else:
            ok = (g.astype(str) == w.astype(str)).to_numpy()
        bad = np.flatnonzero(~ok)
        assert bad.size == 0, (f"column {c}: {bad.size} rows differ, first "
                               f"{got.iloc[bad[:3]].to_dict('records')} vs "
                               f"{want.iloc[bad[:3]].to_dict('records')}")
