"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("checks", "units", "shift_codes", "monthly_sales", "check_files", "check_file_rows")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, max_show: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as text; an
    empty list when they hold the same multiset of rows and column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:max_show]
        only_d = list((b - a).elements())[:max_show]
        problems.append(
            f"rows differ: spark {len(s_rows)} sql {len(d_rows)}; "
            f"only in spark {only_s}; only in sql {only_d}"
        )
    return problems
