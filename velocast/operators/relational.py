"""Generic relational operators over DataFrames.

Each is a ``DataFrame -> DataFrame`` transform that chains with
``df.transform``.  Filters compare with literals so that Catalyst pushes
them into the Parquet scan; counts rely on partial (map-side) aggregation,
so a key holding a large share of the rows is reduced on every executor
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the listed columns; names that are absent are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns in table order (not list order); absent names are ignored."""
    wanted = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def _as_date(day: str | dt.date) -> Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def filter_day(df: DataFrame, day: str | dt.date, column: str = "date") -> DataFrame:
    """Rows of one calendar day; a null date never matches."""
    return df.where(F.col(column) == _as_date(day))


def filter_date_range(df: DataFrame, after: str | dt.date, before: str | dt.date, column: str = "date") -> DataFrame:
    """Rows with ``after < date < before``: both bounds are exclusive."""
    c = F.col(column)
    return df.where((c > _as_date(after)) & (c < _as_date(before)))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Exact, case-sensitive match; a null value never matches."""
    return df.where(F.col(column) == F.lit(value))


def count_rows(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """One row per distinct key combination (null is its own group) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def first_by_order(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key group: the row whose ``order`` value is smallest.

    Implemented as ``min(struct(order, ...))`` per group, so duplicates are
    collapsed by partial aggregation before the shuffle and no group is
    ever gathered in one place.  Ties in ``order`` must identify equal rows.
    ``columns`` limits the carried columns (default: all), which keeps the
    aggregation buffer narrow when a job needs only a few of them.
    """
    carried = [c for c in (columns or df.columns) if c not in keys and c != order]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in carried])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    wanted = list(columns or df.columns)
    if order not in wanted:
        wanted = [order, *wanted]
    select = []
    for c in wanted:
        if c in keys:
            select.append(F.col(c))
        else:
            select.append(F.col(f"_first.{c}").alias(c))
    return out.select(*select)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def union_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Append any number of tables by column name, keeping duplicates."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows as a one-row table (``count``), computed by the executors."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def preview(df: DataFrame, rows: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``rows`` rows; with ``order_by`` a deterministic top-k instead of any rows."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(rows)


def date_spine(ranges: DataFrame, start: str, end: str, out: str = "date") -> DataFrame:
    """One row per day in ``[start, end)`` for every row of ``ranges``; none when start >= end.

    Generated with ``sequence`` and ``explode`` inside each row, so spines
    for many ranges are built in parallel without a join.
    """
    s, e = F.col(start).cast("date"), F.col(end).cast("date")
    valid = ranges.where(s < e)
    return valid.select("*", F.explode(F.sequence(s, F.date_sub(e, 1))).alias(out))
