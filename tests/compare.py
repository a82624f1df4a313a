"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("text_lines", "corpus_lines", "lexicon", "rank_lines", "stage_lines", "file_status")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple(repr(x) if not (isinstance(x, tuple) and len(x) == 2 and x[0] == "f") else ("f",) for x in row)


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f":
        if not (isinstance(b, tuple) and len(b) == 2 and b[0] == "f"):
            return False
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, rel=1e-9) -> tuple[bool, str]:
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        if not close(a, b, rel):
            return False, f"first difference: spark {a!r} vs sql {b!r}"
    return True, ""
