from __future__ import annotations

import random

import numpy as np
import pytest

from velocast.operators.kmeans import kmeans_by_group


def test_zones_are_finished_however_many_rounds_it_takes(spark):
    # Made-up stations, dense at one end, for which 20 rounds are too few.
    rng = random.Random(0)
    rows = [("g", i, 48 + rng.random() ** 3, 2 + rng.random() / 50) for i in range(600)]
    points = spark.createDataFrame(rows, "grp string, id long, lat double, lng double")

    zones = kmeans_by_group(points, ["grp"], ["id"], 100).toPandas()
    assert len(zones) == len(rows)
    means = zones.groupby("zone")[["lat", "lng"]].mean()
    nearest = np.hypot(*(zones[c].to_numpy()[:, None] - means[c].to_numpy() for c in ("lat", "lng"))).min(1)
    own = np.hypot(zones["lat"] - zones["zone_lat"], zones["lng"] - zones["zone_lng"])
    assert (own <= nearest + 2e-9).all()
