"""Connected components of a graph held in DataFrames, by alternating star contraction.

Each round rewires every edge towards the least vertex seen so far: first
each vertex hands its larger neighbours to its least neighbour (large
star), then its smaller ones (small star).  Stars never lose a link and the
number of rounds grows with the logarithm of the graph's size, also on long
chains.  The loop ends only when a round changes nothing, so the labels are
final.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.config import cut_lineage


def _least_per(edges: DataFrame, vertex: str, other: str) -> DataFrame:
    return edges.groupBy(vertex).agg(F.min(other).alias("_least"))


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``hi > lo``."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    large = (
        both.join(_least_per(both, "u", "v"), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("hi"), F.least("u", "_least").alias("lo"))
        .distinct()
    )
    least = _least_per(large, "hi", "lo")
    handed = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("_least").alias("lo"))
    return handed.where(F.col("hi") != F.col("lo")).unionByName(
        least.select("hi", F.col("_least").alias("lo"))
    ).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edge set; equal only when nothing changed."""
    mark: Column = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex id of its connected component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of
    the same comparable type (a struct works).  Self-links, repeated links
    and both directions of a link are allowed; links with a null end are
    ignored.  Returns ``id, label``.
    """
    stars = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    before = _digest(stars)
    while before[0]:
        stars = cut_lineage(_contract(stars))
        after = _digest(stars)
        if after == before:
            break
        before = after
    return vertices.join(stars.withColumnRenamed("hi", "id"), "id", "left").select(
        "id", F.coalesce("lo", "id").alias("label")
    )
