"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "mm_rows", "sensor_messages", "devices", "state_codes", "index_docs", "app_logs", "payments", "load_runs",
    "orders", "lineitem", "customer", "part", "nation", "region", "supplier",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) > 2**53 else ("i", v)
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _sort_key(v):
    if v[0] == "f":
        return ("f", float(f"{v[1]:.6g}"))
    if v[0] == "l":
        return ("l", tuple(_sort_key(x) for x in v[1]))
    return v


def normalise(rows, cols) -> list:
    out = [tuple(_norm(r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=lambda row: repr(tuple(_sort_key(v) for v in row)))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] in ("f", "i"):
        return math.isclose(a[1], float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "i" and b[0] == "f":
        return math.isclose(float(a[1]), b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    cols, expected = duck_rows(sql, tables_dir)
    got_rows = [r.asDict() for r in spark_df.select(*cols).collect()]
    got = normalise([tuple(r[c] for c in cols) for r in got_rows], cols)
    exp = normalise(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    mism = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
