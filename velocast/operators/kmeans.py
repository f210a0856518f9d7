"""Lloyd's k-means, run for many groups at once as DataFrame iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.config import cut_lineage


def kmeans_by_group(
    points: DataFrame,
    groups: Sequence[str],
    ids: Sequence[str],
    points_per_cluster: int,
    iterations: int | None = None,
    tolerance_deg: float = 1e-9,
) -> DataFrame:
    """Cluster ``lat``/``lng`` points within each group into ``ceil(n / points_per_cluster)`` zones.

    Seeds are each group's points with the smallest hash of their ids, so
    runs are repeatable.  Every iteration joins points to their group's
    centroids and keeps the closest.  It ends when no point changes its zone,
    or after ``iterations`` if given.  A point leaves its zone only for a
    centroid that is closer by more than ``tolerance_deg``, so rounding can't
    move it back and forth for ever.  Returns the points with ``zone``
    (1..k), the zone's centroid, which is the mean of its points, and size.
    """
    pts = cut_lineage(
        points.select(*groups, *ids, "lat", "lng").where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    )
    sizes = pts.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    h = F.xxhash64(*[F.col(c) for c in ids])
    w = Window.partitionBy(*groups).orderBy(h, *ids)
    seeded = pts.join(sizes, on=list(groups)).withColumn("_r", F.row_number().over(w))
    k = F.ceil(F.col("_n") / F.lit(points_per_cluster))
    seeds = cut_lineage(
        seeded.where(F.col("_r") <= k).select(
            *groups, F.col("_r").cast("int").alias("zone"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
        )
    )
    key = [*groups, *ids, "lat", "lng"]

    def assign(zoned: DataFrame, cents: DataFrame) -> DataFrame:
        pairs = zoned.withColumnRenamed("zone", "_old").join(cents, on=list(groups))
        apart = F.sqrt(F.pow(F.col("lat") - F.col("c_lat"), 2) + F.pow(F.col("lng") - F.col("c_lng"), 2))
        stays = F.when(F.col("zone") == F.col("_old"), F.lit(tolerance_deg)).otherwise(F.lit(0.0))
        best = pairs.groupBy(*key, "_old").agg(F.min(F.struct((apart - stays).alias("d"), F.col("zone"))).alias("_b"))
        return cut_lineage(best.select(*key, F.col("_b.zone").alias("zone"), (F.col("_b.zone") != F.col("_old")).alias("_moved")))

    def centres(zoned: DataFrame) -> DataFrame:
        return zoned.groupBy(*groups, "zone").agg(
            F.avg("lat").alias("c_lat"), F.avg("lng").alias("c_lng"), F.count(F.lit(1)).alias("zone_size")
        )

    zoned = assign(pts.withColumn("zone", F.lit(0)), seeds)
    done = 1
    while (iterations is None or done < iterations) and not zoned.where("_moved").isEmpty():
        zoned = assign(zoned.drop("_moved"), centres(zoned).drop("zone_size"))
        done += 1
    return zoned.join(centres(zoned), on=[*groups, "zone"]).select(
        *key, "zone", F.col("c_lat").alias("zone_lat"), F.col("c_lng").alias("zone_lng"), "zone_size"
    )
