"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark frame and the DuckDB statement, matched on all non-float columns' order."""
    cols, ref = duckdb_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    problems = []
    if len(got) != len(ref):
        problems.append(f"row count {len(got)} != {len(ref)}")

    def key(row):
        return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)

    got_sorted = sorted((tuple(r) for r in got), key=key)
    ref_sorted = sorted(ref, key=key)
    for g, r in zip(got_sorted, ref_sorted):
        for c, a, b in zip(cols, g, r):
            if not _close(a, b, rel, abs_tol):
                problems.append(f"{c}: spark={a!r} ref={b!r} row={g}")
                break
        if len(problems) > 5:
            break
    return problems
