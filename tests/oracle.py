"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "accounts", "captures", "capture_log", "ledger", "corrections", "category_changes",
    "replies", "evidence", "judge_rules", "questions", "question_turns", "spend_requests", "history_files",
)


def duck(base_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of(records: list[dict], cols) -> list:
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def spark_rows(sdf, cols) -> list:
    out = []
    for r in sdf.select(*cols).collect():
        out.append(tuple(_norm(r[c].asDict(recursive=True) if hasattr(r[c], "asDict") else r[c]) for c in cols))
    return sorted(out, key=repr)


def assert_same(sdf, base_dir: str, sql: str, cols=None):
    cols = list(cols or sdf.columns)
    expected = rows_of(duck(base_dir, sql), cols)
    actual = spark_rows(sdf, cols)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
