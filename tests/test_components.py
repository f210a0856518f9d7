from __future__ import annotations

import random

from velocast.operators.components import connected_components


def test_a_long_chain_in_random_order_is_one_component(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    labels = connected_components(spark.range(1002), links).collect()
    assert {r["label"] for r in labels if r["id"] < 1000} == {0}
    assert sorted(r["label"] for r in labels if r["id"] >= 1000) == [1000, 1001]


def test_without_links_every_vertex_is_alone(spark):
    none = spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")
    assert {(r["id"], r["label"]) for r in connected_components(spark.range(3), none).collect()} == {(0, 0), (1, 1), (2, 2)}
