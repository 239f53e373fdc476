"""Shared test helpers: DuckDB over the stored tables, and row comparison."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("shop_events", "test_predictions", "gbt_trees", "logit_weights", "candidate_report")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", (v - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("f", v)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", round(float(v), 6))
    return ("s", v) if v is not None else ("n",)


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def same_rows(a, b, tol: float = 1e-6) -> bool:
    a, b = normalise(a), normalise(b)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x[0] == "f" and y[0] == "f":
                if abs(x[1] - y[1]) > tol * max(1.0, abs(x[1])):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df):
    """Collect with timestamps as naive UTC datetimes."""
    return [tuple(r) for r in df.collect()]
