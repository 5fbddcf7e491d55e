"""Compare a Spark result with a DuckDB result as multisets of rows.

Both sides become pandas frames with comparable types; rows are sorted on
every column (doubles rounded for sorting only) and compared column by
column, doubles with a relative tolerance.
"""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ("payouts", "industries", "countries", "scenario_draws", "holiday_calendar")


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table of ``base``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _as_text(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_as_text(x) for x in v])
    return str(v)


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for col in frame.columns:
        s = frame[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[ns]")
        elif pd.api.types.is_datetime64_any_dtype(s.dtype):
            out[col] = s.astype("datetime64[ns]")
        elif pd.api.types.is_bool_dtype(s.dtype):
            out[col] = s.astype("float64")
        elif pd.api.types.is_numeric_dtype(s.dtype):
            out[col] = pd.to_numeric(s, errors="coerce").astype("float64")
        else:
            sample = s.dropna()
            first = sample.iloc[0] if len(sample) else None
            if first is not None and hasattr(first, "year") and hasattr(first, "month"):
                out[col] = pd.to_datetime(s).astype("datetime64[ns]")
            elif first is not None and isinstance(first, (bool, np.bool_)):
                out[col] = s.astype("float64")
            elif first is not None and isinstance(first, (int, float, np.integer, np.floating)) and not isinstance(first, bool):
                out[col] = pd.to_numeric(s, errors="coerce").astype("float64")
            else:
                out[col] = s.map(_as_text).astype(object)
    return pd.DataFrame(out)


def _sorted(frame: pd.DataFrame) -> pd.DataFrame:
    keys = {}
    for col in frame.columns:
        s = frame[col]
        if s.dtype == "float64":
            v = s.to_numpy()
            with np.errstate(divide="ignore", invalid="ignore"):
                mag = np.where(v == 0, 1.0, 10.0 ** (6 - np.floor(np.log10(np.abs(v)))))
            keys[col] = np.round(v * mag) / mag
        elif s.dtype == object:
            keys[col] = s.fillna("\x00<null>")
        else:
            keys[col] = s
    order = pd.DataFrame(keys).sort_values(list(frame.columns), na_position="first").index
    return frame.loc[order].reset_index(drop=True)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    """Assert equal column names and equal rows (as multisets unless ``ordered``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_frame.columns), (list(got.columns), list(duck_frame.columns))
    assert len(got) == len(duck_frame), (len(got), len(duck_frame))
    left, right = _normalise(got), _normalise(duck_frame)
    if not ordered:
        left, right = _sorted(left), _sorted(right)
    for col in left.columns:
        a, b = left[col], right[col]
        if a.dtype == "float64" and b.dtype == "float64":
            same = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rel, atol=1e-6, equal_nan=True)
        else:
            same = (a.astype(object).where(a.notna(), None).to_numpy() == b.astype(object).where(b.notna(), None).to_numpy())
        if not np.all(same):
            i = int(np.argmin(same))
            raise AssertionError(
                f"column {col!r} differs at row {i}:\n spark  {left.iloc[i].to_dict()}\n duckdb {right.iloc[i].to_dict()}"
            )
