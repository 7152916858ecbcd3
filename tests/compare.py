"""Row-for-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("quote_lines", "bar_csv_rows", "price_snapshots", "watchlists", "watchlist_requests")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, max_report: int = 5) -> int:
    got_cols = spark_df.columns
    exp_cols, exp = duckdb_rows(tables_dir, sql)
    assert got_cols == list(exp_cols), f"columns differ: {got_cols} vs {exp_cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in exp), key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
    return len(got)
