"""Merkle manifest of a table: one digest vouches for all rows, and every row has a short proof.

Rows are leaves, ordered within groups.  Two neighbours at a time are hashed
to a parent until one digest is left for each group; the groups' digests form
a tree of their own, whose root stands for the table.

The leaves of a group are cut into aligned blocks.  A block keeps each level
of its part of the tree as one string of hexadecimal digests of fixed width,
so that parents are hashes of substrings and the sibling of a node is the
substring beside it.  The digests on top of the blocks are the leaves of the
next, much smaller round.  No task holds more than one block of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.config import cut_lineage

WIDTH = 64
#: Levels of the tree in a block, which has 2**LEVELS leaves.
LEVELS = 8


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as ``-`` if null, else its number of UTF-8 bytes, ``:`` and its text."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the manifest's if the row was changed."""

    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, WIDTH)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(path, leaf, parent)


def siblings(path: Column) -> Column:
    """The digests of a proof from the leaf up to the root, as one string."""
    return F.array_join(F.transform(path, lambda step: F.substring(step, 2, WIDTH)), "")


def _with_positions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the rows of each ``group`` from 0 in ``order``, without a task that holds a whole group."""
    keys = ["group", *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = cut_lineage(sorted_rows.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    parts = placed.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("group", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, ["group", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * WIDTH)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * WIDTH + 1, F.lit(2 * WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block of nodes: its ``members`` in order and its ``levels``, the lowest first.

    A block is hashed up to one digest.  If its group has further blocks, a
    last, shorter block goes through as many levels as the full ones.
    """
    block = F.shiftright("position", LEVELS)
    others = [c for c in nodes.columns if c not in ("group", "position")]
    grouped = nodes.groupBy("group", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", *others))).alias("members")
    )
    lone = F.when(F.col("block") > 0, F.lit(False)).otherwise(F.size("members") < 1 << LEVELS)
    needed = F.when(F.size("members") > 1, F.length(F.bin(F.size("members") - 1))).otherwise(0)
    depth = F.when(lone, needed).otherwise(LEVELS)
    lowest = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    levels = F.aggregate(
        F.filter(F.array(*map(F.lit, range(LEVELS))), lambda i: i < F.col("depth")),
        F.array("lowest"),
        lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))),
    )
    return cut_lineage(
        grouped.withColumns({"depth": depth, "lowest": lowest}).select("group", "block", "members", levels.alias("levels"))
    )


def _own_path(levels: Column, position: Column) -> Column:
    """For each level below the top, the side (``<`` or ``>``) and the digest of the sibling; none if it has no sibling."""

    def step(level: Column, height: Column) -> Column:
        place = F.call_function("shiftright", position.bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int"), height)
        beside = F.substring(level, place.bitwiseXOR(F.lit(1)) * WIDTH + 1, F.lit(WIDTH))
        return F.concat(F.when(place % 2 == 1, F.lit("<")).otherwise(F.lit(">")), beside)

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _proofs(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node its ``path``, and what ``above`` tells of its group.

    ``nodes`` has ``group``, ``position``, ``digest`` and any other columns.
    ``above`` takes ``group, digest`` with the root of each group and returns
    ``group, path`` and further columns.
    """
    rounds = [_blocks(nodes)]
    while True:
        tops = rounds[-1].select(
            "group", F.col("block").alias("position"), F.element_at("levels", -1).alias("digest")
        )
        if tops.where("position > 0").isEmpty():
            break
        rounds.append(_blocks(tops))
    known = above(tops.select("group", "digest")).withColumn("position", F.lit(0).cast("long"))
    told = [c for c in known.columns if c not in ("group", "position", "path")]
    for blocks in reversed(rounds):
        joined = blocks.join(known.withColumnRenamed("position", "block"), ["group", "block"])
        with_path = F.transform(
            "members", lambda m: F.struct(m.alias("node"), F.concat(_own_path(F.col("levels"), m["position"]), F.col("path")).alias("path"))
        )
        known = joined.select("group", *told, F.inline(with_path)).select("group", "node.*", "path", *told)
        if blocks is not rounds[0]:
            known = known.drop("digest")
    return known


def manifest(
    rows: DataFrame, fields: Sequence[str], group: str, order: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """A proof for every row: ``order`` and ``keep`` columns, ``leaf``, ``path``, ``subroot`` and ``root``.

    ``fields`` are hashed into the leaf; ``group`` names the column whose
    values have a subtree each (null is a value of its own and comes first).
    Leaves ascend by ``order``, nulls first; rows that are equal in it follow
    each other by their digest.  An empty table has no rows and no root.
    ``path`` holds the siblings from the leaf to the root, see
    :func:`folded_root` and :func:`siblings`.
    """
    carried = F.struct(*[F.col(c) for c in (*order, *keep)])
    leaves = cut_lineage(
        rows.select(
            F.struct(F.col(group).alias("value")).alias("group"),
            F.struct(*[F.col(c) for c in order]).alias("order"),
            leaf_digest([F.col(c) for c in fields]).alias("digest"),
            carried.alias("carried"),
        )
    )

    def to_root(subroots: DataFrame) -> DataFrame:
        one_tree = subroots.select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest")
        top = _proofs(
            _with_positions(one_tree, ["name"]), lambda root: root.select("group", F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
        )
        return cut_lineage(top.select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "path"))

    placed = _with_positions(leaves, ["order", "digest"]).drop("order")
    return _proofs(placed, to_root).select("carried.*", F.col("digest").alias("leaf"), "path", "subroot", "root")
