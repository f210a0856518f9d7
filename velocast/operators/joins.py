"""Joins whose broadcast side is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    The count is taken with a ``limit`` so it stops early on a large side.
    Beyond the bound the join is left to the planner (a shuffle join, with
    adaptive execution splitting skewed partitions).
    """
    fits = small.limit(max_rows + 1).count() <= max_rows
    other = F.broadcast(small) if fits else small
    return big.join(other, on=on if isinstance(on, Column) else list(on), how=how)
