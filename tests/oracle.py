"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` table of ``tables_dir``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # both sides are already rounded to six decimals: allow one unit of the last one
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.5e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_multisets(missing: Counter, extra: Counter) -> bool:
    pool = list(extra.elements())
    for row in missing.elements():
        for i, other in enumerate(pool):
            if _close(row, other):
                del pool[i]
                break
        else:
            return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """(same, message): the two results as multisets, floats rounded to ``digits``."""
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(con.sql(sql).fetchall(), digits)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    missing = want - got
    extra = got - want
    # a float that sits on a rounding boundary may round either way: pair the leftovers
    # whose other fields are equal and whose floats differ by one unit of the last decimal
    if sum(missing.values()) == sum(extra.values()) and _close_multisets(missing, extra):
        return True, f"{sum(got.values())} rows match (one float on a rounding boundary)"
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
