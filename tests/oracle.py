"""Run reference SQL in DuckDB over a folder of tables and compare with a DataFrame."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class Result:
    """Columns and rows of a DuckDB query, NaN kept apart from NULL."""

    def __init__(self, columns: list[str], rows: list[tuple]) -> None:
        self.columns = columns
        self.rows = rows


def run_sql(tables_dir: str, sql: str) -> Result:
    cur = duck(tables_dir).execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, (pd.Timestamp,)):
        return ("ts", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        if not hasattr(v, "hour"):
            return ("ts", v.isoformat() + "T00:00:00")
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", round(float(v), 6))
    return ("v", str(v))


def rows_of(df) -> list[tuple]:
    if isinstance(df, DataFrame):
        records = [tuple(r) for r in df.collect()]
    elif isinstance(df, Result):
        records = df.rows
    else:
        records = [tuple(None if (x is pd.NaT) else (x.item() if hasattr(x, "item") else x) for x in row)
                   for row in df.astype(object).where(pd.notna(df), None).itertuples(index=False)]
    return records


def normalized(records: list[tuple]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def assert_same(spark_df: DataFrame, expected, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats compared to 6 decimals."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got = normalized(rows_of(spark_df))
    exp = normalized(rows_of(expected))
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    if mismatches:
        bad = _close_enough(got, exp)
        assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close_enough(got, exp):
    bad = []
    for g, e in zip(got, exp):
        if g == e:
            continue
        ok = len(g) == len(e)
        for a, b in zip(g, e):
            if a == b:
                continue
            if a[0] == "num" and b[0] == "num" and math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6):
                continue
            ok = False
        if not ok:
            bad.append((g, e))
    return bad
