"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("fridge_readings", "incoming_readings", "reading_lines", "training_runs")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, tables_dir: str, sql: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    problems = []
    cols, drows = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(srows), normalise(drows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark={sum(a.values())} sql={sum(b.values())}; "
            f"only spark {only_s}; only sql {only_d}"
        )
    return problems
