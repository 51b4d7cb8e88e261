"""Compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    """One comparable form per value: floats to 9 digits, NaN as text, UTC naive times."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    columns = [d[0] for d in res.description]
    return columns, Counter(tuple(norm(v) for v in r) for r in res.fetchall())


def assert_same(df, con, sql: str) -> None:
    columns, want = duck_rows(con, sql)
    assert set(columns) <= set(df.columns), f"missing columns {set(columns) - set(df.columns)}"
    got = spark_rows(df, columns)
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    assert got == want, f"spark-only {extra}; sql-only {lack}"
