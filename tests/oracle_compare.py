"""Run a job and its DuckDB SQL over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["flow_messages", "flow_records", "producer_runs", "ingest_commits", "address_ranges", "value_domains"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _differ_by_rounding(missing: Counter, extra: Counter, tolerance: float) -> bool:
    """Whether the rows are the same but for the last digits of floating-point numbers."""
    exact = lambda row: str([v for v in row if not isinstance(v, float)])
    pairs = zip(sorted(missing.elements(), key=exact), sorted(extra.elements(), key=exact))
    same = lambda a, b: math.isclose(a, b, rel_tol=tolerance) if isinstance(a, float) and isinstance(b, float) else a == b
    return missing.total() == extra.total() and all(all(map(same, *pair)) for pair in pairs)


def assert_same(df, sql: str, tables_dir: str, tolerance: float = 0) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert (not missing and not extra) or (tolerance and _differ_by_rounding(missing, extra, tolerance)), (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
