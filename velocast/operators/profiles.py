"""k-means over profiles: rows that each hold an array of the same length."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.config import cut_lineage


def _apart(profile: Column, means: list[float]) -> Column:
    """Squared distance of a profile to some means."""
    gaps = F.zip_with(profile, F.array(*map(F.lit, means)), lambda a, b: (a - b) * (a - b))
    return F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x)


def _nearest(profile: Column, centres: dict[int, list[float]]) -> Column:
    """``d, type`` of the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_apart(profile, m).alias("d"), F.lit(k).alias("type")) for k, m in centres.items()]))


def profile_types(profiles: DataFrame, types: int, tolerance: float = 1e-9) -> DataFrame:
    """Add ``type`` (1 to ``types``) and ``type_means`` to rows with an array column ``profile``.

    The first centres are profiles far apart from each other.  Rows move to a
    nearer centre, and centres to the means of their rows, until no row is
    nearer to another centre by more than ``tolerance``.  A type that loses all
    its rows starts anew at the row that is farthest from its own centre.
    There are fewer types only if there are fewer distinct profiles.  Only the
    means, ``types`` times the length of a profile, pass through the driver.
    """
    rows = cut_lineage(profiles)
    first = rows.agg(F.min("profile").alias("p")).first()["p"]
    if first is None:
        return rows.withColumns({"type": F.lit(None).cast("int"), "type_means": F.lit(None).cast("array<double>")})
    size = len(first)

    def farthest(centres: dict[int, list[float]]) -> list[float] | None:
        far = rows.agg(F.max(F.struct(_nearest(F.col("profile"), centres)["d"].alias("d"), "profile")).alias("f")).first()["f"]
        return list(far["profile"]) if far["d"] > 0 else None

    centres = {1: list(first)}
    while len(centres) < types and (other := farthest(centres)):
        centres[len(centres) + 1] = other
    typed = rows.withColumn("type", F.lit(0))
    while True:
        best = _nearest(F.col("profile"), centres)
        own = F.lit(math.inf)
        for k, means in centres.items():
            own = F.when(F.col("type") == k, _apart(F.col("profile"), means)).otherwise(own)
        moves = F.sqrt(F.col("own")) > F.sqrt(F.col("best.d")) + tolerance
        typed = cut_lineage(
            typed.withColumns({"own": own, "best": best})
            .withColumns({"moved": moves, "type": F.when(moves, F.col("best.type")).otherwise(F.col("type"))})
            .drop("own", "best")
        )
        found = typed.groupBy("type").agg(
            F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(size)]).alias("means"), F.count_if("moved").alias("moved")
        ).collect()
        typed = typed.drop("moved")
        means = {r["type"]: list(r["means"]) for r in found}
        lost = centres.keys() - means.keys()
        if not lost and not sum(r["moved"] for r in found):
            break
        centres = means
        for k in sorted(lost):
            if other := farthest(centres):
                centres[k] = other
    return typed.withColumn(
        "type_means", F.element_at(F.create_map(*[x for k, m in centres.items() for x in (F.lit(k), F.array(*map(F.lit, m)))]), F.col("type"))
    )
