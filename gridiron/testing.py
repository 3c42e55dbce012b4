"""Helpers for checking jobs: canonical row comparison against SQL run in DuckDB.

DuckDB is an independent engine, so agreement between a Spark job and a
separately written SQL statement over the same Parquet files is strong
evidence that both are right.  Rows are compared as multisets; reals with a
small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from gridiron.sources.tables import REPORT_TABLES, TABLES, table_path


def canonical(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, Row):
        return tuple(canonical(x) for x in v)
    if isinstance(v, dict):
        return tuple(canonical(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if hasattr(v, "tolist"):
        return canonical(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return float(v)
    return v


def _sort_key(row: tuple) -> str:
    def rough(v):
        if isinstance(v, float):
            return f"{v:.6e}"
        if isinstance(v, tuple):
            return tuple(rough(x) for x in v)
        return v
    return repr(tuple(rough(x) for x in row))


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(left: Iterable[tuple], right: Iterable[tuple], rel: float = 1e-9,
              abs_: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row collections; returns (equal, first difference)."""
    a = sorted((tuple(canonical(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(canonical(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_):
            return False, f"first differing rows:\n  {x}\n  {y}"
    return True, ""


def duckdb_rows(root: str, sql: str, tables: Sequence[str] = (*TABLES, *REPORT_TABLES)) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each landed table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df: DataFrame, root: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    ok, why = same_rows(df.collect(), expected, rel=rel)
    assert ok, why
