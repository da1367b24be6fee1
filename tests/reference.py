"""Run the bundled reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from civicmart.sources.raw import RAW_TABLES


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and (math.isnan(v)):
        return "nan"
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, folder: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows, on the SQL's columns; empty when equal."""
    cols, expected = duckdb_result(sql, folder)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return [f"spark result lacks columns {missing}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        bad = [c for c, x, y in zip(cols, g, e) if not _close(x, y)]
        if bad:
            problems.append(f"{bad}: spark {g} vs sql {e}")
            if len(problems) > 5:
                break
    return problems
