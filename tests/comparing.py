"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math


def normal(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df, digits: int = 9):
    out = []
    for r in df.collect():
        out.append(tuple(normal(v.asDict(recursive=True) if hasattr(v, "asDict") else v, digits) for v in r))
    return out


def duck_rows(con, sql: str, digits: int = 9):
    return [tuple(normal(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(round(v, 5) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(df, con, sql: str, digits: int = 9):
    """The Spark result and the reference SQL hold the same rows as multisets."""
    got = sorted(spark_rows(df, digits), key=sort_key)
    want = sorted(duck_rows(con, sql, digits), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"


def _close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance (summation order may differ)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
