"""Comparison helpers for DataFrames, pandas frames and DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from roadpulse.sources.tables import RAW_TABLES


def normalise(pdf: pd.DataFrame, places: int = 6) -> list[tuple]:
    """Rows as sorted tuples: floats rounded, timestamps as UTC text, NaN as None."""
    rows = []
    for rec in pdf.itertuples(index=False):
        out = []
        for v in rec:
            if isinstance(v, float):
                out.append(None if math.isnan(v) else round(v, places) + 0.0)
            elif isinstance(v, pd.Timestamp):
                ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
                out.append(ts.isoformat())
            elif v is None or (not isinstance(v, (list, tuple, dict, str)) and pd.isna(v)):
                out.append(None)
            elif hasattr(v, "isoformat"):
                text = v.isoformat()
                out.append(text if "T" in text else f"{text}T00:00:00")
            elif hasattr(v, "item"):
                out.append(v.item())
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def spark_rows(df, columns=None) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf[columns] if columns else pdf
