from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from velocast.operators.profiles import profile_types


def assert_settled(found, types):
    profiles, means = np.array(found["profile"].tolist()), found.groupby("type")["profile"].apply(lambda x: np.mean(x.tolist(), 0))
    assert sorted(means.index) == list(range(1, types + 1))
    apart = np.linalg.norm(profiles[:, None] - np.array(means.tolist()), axis=2)
    own = apart[np.arange(len(found)), found["type"].to_numpy() - 1]
    assert (own <= apart.min(1) + 1e-6).all()
    assert np.allclose(np.array(found["type_means"].tolist()), np.array([means[t] for t in found["type"]]))


def test_no_profile_is_nearer_to_another_type(spark):
    rng = random.Random(3)
    rows = [(i, [rng.random() ** 2 for _ in range(6)]) for i in range(300)]
    assert_settled(profile_types(spark.createDataFrame(rows, "id int, profile array<double>"), 5).toPandas(), 5)


def test_fewer_profiles_than_types(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(12)]
    profiles = spark.createDataFrame(rows, "id int, profile array<double>")
    assert_settled(profile_types(profiles, 5).toPandas(), 3)
    assert profile_types(profiles.limit(0), 5).count() == 0
