from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from velocast.llm import merkle

SCHEMA = "doc_id long, text string, n_chars long, lang string, path string, `group` int"
FIELDS = ["doc_id", "text", "n_chars"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some leaves and for each leaf its siblings, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
    root, above = tree([digest(*p) for p in pairs])
    return root, [[*pairs[i // 2][: i % 2], *pairs[i // 2][i % 2 + 1 :], *above[i // 2]] for i in range(len(nodes))]


def plain_manifest(rows: list[tuple]) -> dict:
    groups = sorted({r[3] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r for r in rows if r[3] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in groups}
    trees = {g: tree([leaf(r) for r in own[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return {
        (r[0], leaf(r)): (trees[g][0], root, "".join([*trees[g][1][i], *above[k]]))
        for k, g in enumerate(groups)
        for i, r in enumerate(own[g])
    }


def made_up_rows(sizes: dict) -> list[tuple]:
    return [(i * 3 + k, f"é {i}" if i % 5 else None, i, g, "p", 1) for k, (g, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize(
    "sizes",
    [{"aa": 1}, {"aa": 2, None: 1, "": 3}, {"aa": 255, "bb": 256, "cc": 257, "é": 8}, {"large": 3 * 256 + 1, "x": 1, "y": 1}],
    ids=["one leaf", "null and empty group", "around a block", "many blocks"],
)
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = made_up_rows(sizes)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, "lang", ["doc_id"], keep=["group"])
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("path")).alias("siblings"),
                       merkle.folded_root(F.col("leaf"), F.col("path")).alias("folded"), "group").collect()
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["siblings"]) for r in got} == plain_manifest(rows)
    assert all(r["folded"] == r["root"] and r["group"] == 1 for r in got) and len(got) == len(rows)


def test_subtrees_of_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    rows = made_up_rows({"aa": 21, "bb": 5, "cc": 1})
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", ["doc_id"])
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("path")).alias("siblings")).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == plain_manifest(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None), (4, "a", 1, "aa", "", 0), (4, "a", 1, "aa", "", 0), (4, "b", 1, "aa", "", 0), (None, "", 0, "aa", "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = merkle.manifest(table, FIELDS, "lang", ["doc_id"]).collect()
    assert len(got) == len(rows)
    assert {r["root"] for r in got} == {next(iter(plain_manifest(rows).values()))[1]}
    assert merkle.manifest(table.limit(0), FIELDS, "lang", ["doc_id"]).count() == 0


def test_a_changed_row_or_proof_does_not_lead_to_the_root(spark):
    rows = made_up_rows({"aa": 300, "bb": 7})
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", ["doc_id"])
    other = merkle.leaf_digest([F.col("doc_id"), F.lit("changed"), F.lit(0)])
    wrong = found.where((merkle.folded_root(other, F.col("path")) == F.col("root")) | (merkle.folded_root(F.col("leaf"), F.reverse("path")) == F.col("root")))
    assert wrong.count() == 0
