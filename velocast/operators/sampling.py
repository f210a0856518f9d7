"""Deterministic row sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def hash_sample(df: DataFrame, key_columns: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a 64-bit hash of the seed and the row's key, mapped to
    [0, 1): the same seed always draws the same rows, different seeds draw
    different ones, and the result does not depend on how the data is
    partitioned or re-computed after an executor loss.  No shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns])
    u = F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))
    return df.where(u < F.lit(fraction))
