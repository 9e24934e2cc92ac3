"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["credit_usage", "workspaces", "accounts", "crm_leads", "crm_contacts", "sent_ledger"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}" if v != 0 else "0")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.9g}" if abs(v) > 2**53 else str(v))
    if hasattr(v, "isoformat"):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return (3, text)
    return (4, str(v))


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"oracle lacks columns {missing}")
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def compare(df, con, sql) -> str | None:
    cols, left = rows_of_spark(df)
    right = rows_of_duck(con, sql, cols)
    if sorted(left) == sorted(right):
        return None
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return f"spark={len(left)} duck={len(right)} only_spark={only_spark} only_duck={only_duck}"
