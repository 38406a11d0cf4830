"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from order_advisor import schemas

FEED_NAMES = list(schemas.FEEDS)


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every feed table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_result, sql_result, limit: int = 8) -> str | None:
    """``None`` when both hold the same rows (any order), else a short report."""
    s_cols, s_rows = spark_result
    q_cols, q_rows = sql_result
    if sorted(s_cols) != sorted(q_cols):
        return f"columns differ: spark {s_cols} sql {q_cols}"
    order = [q_cols.index(c) for c in s_cols]
    q_rows = [tuple(r[i] for i in order) for r in q_rows]
    s_sorted = sorted(s_rows, key=_key)
    q_sorted = sorted(q_rows, key=_key)
    if s_sorted == q_sorted:
        return None
    from collections import Counter

    cs, cq = Counter(s_sorted), Counter(q_sorted)
    only_s = list((cs - cq).elements())[:limit]
    only_q = list((cq - cs).elements())[:limit]
    return (
        f"{len(s_rows)} spark rows vs {len(q_rows)} sql rows; columns {s_cols}\n"
        f"only in spark: {only_s}\nonly in sql: {only_q}"
    )
