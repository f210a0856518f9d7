"""Mix the sources of a corpus by temperature.

A source's weight is its share of the tokens raised to an exponent between 1
(as given) and 0 (all sources alike).  The exponent is found by bisection:
the largest one whose weights reach a target entropy, and not so small that
documents are repeated more often than allowed.

The weights are realised without dropping anything: the source that is
repeated least is used once, and the others more often in proportion.  A
part of a pass takes its documents in a random order, which is dealt into
blocks: whole blocks are used while the budget lasts, and single documents of
the last one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.documents import read_documents
from velocast.operators.joins import join_small

BLOCKS = 1024


def mixing_weights(
    tokens: dict[str | None, int], evenness: float = 0.95, max_repeats: float = 4.0
) -> dict[str | None, float]:
    """Weights that sum to 1, for sources with at least one token.

    ``evenness`` is the target entropy as a part of the highest possible.
    ``max_repeats`` limits how often a document is used when every document
    is used at least once; it goes before the entropy.
    """
    sizes = {k: n for k, n in tokens.items() if n > 0}
    total = sum(sizes.values())

    def weights(exponent: float) -> dict[str | None, float]:
        raw = {k: (n / total) ** exponent for k, n in sizes.items()}
        return {k: w / sum(raw.values()) for k, w in raw.items()}

    def entropy(exponent: float) -> float:
        return -sum(w * math.log(w) for w in weights(exponent).values())

    def repeats(exponent: float) -> float:
        uses = [w / sizes[k] for k, w in weights(exponent).items()]
        return max(uses) / min(uses)

    def largest(holds: bool, test) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if test(middle) == holds else (low, middle)
        return low if holds else high

    if len(sizes) < 2:
        return weights(1.0)
    even = evenness * math.log(len(sizes))
    exponent = 1.0 if entropy(1.0) >= even else largest(True, lambda x: entropy(x) >= even)
    if repeats(exponent) > max_repeats:
        exponent = largest(False, lambda x: repeats(x) > max_repeats)
    return weights(exponent)


def word_count(text: Column) -> Column:
    """Words of a text, its stand-in for tokens; every document counts as at least one."""
    return F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def mix_sources(documents: DataFrame, evenness: float = 0.95, max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that the sources' token shares follow :func:`mixing_weights`.

    Returns the columns of ``documents`` and ``mix_pass``, counted from 0:
    every row is there once as pass 0, and again for each further use.
    ``documents`` has ``doc_id, source, text``; a null source is a source of
    its own, a null text counts one token, and rows that are alike in all of
    these are used equally often.
    """
    spark = documents.sparkSession
    sized = documents.select(
        "source",
        word_count(F.coalesce("text", F.lit(""))).alias("tokens"),
        F.xxhash64("doc_id", "source", F.xxhash64("text"), F.lit(seed)).alias("draw"),
    )
    block = F.pmod(F.col("draw"), F.lit(BLOCKS))
    sums = sized.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens"))
    totals = {r["source"]: r["tokens"] for r in sums.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    weights = mixing_weights(totals, evenness, max_repeats)
    least = min((w / totals[k] for k, w in weights.items()), default=1.0)
    uses = {k: divmod(w / totals[k] / least + 1e-9, 1) for k, w in weights.items()}
    budgets = spark.createDataFrame([(k, int(part * totals[k])) for k, (_, part) in uses.items()], "mixed string, budget long")

    def same_source(column: str) -> Column:
        return F.col("source").eqNullSafe(F.col(column))

    # The block in which each source's part of a pass ends, and how many tokens still fit there.
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    ends = (
        sums.withColumn("before", before).join(budgets, same_source("mixed"))
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("tokens") > F.col("budget")))
        .select(F.col("source").alias("ended"), F.col("block").alias("last_block"), (F.col("budget") - F.col("before")).alias("room"))
    )
    ends = {r["ended"]: r for r in ends.collect()}
    last = spark.createDataFrame(list(ends.values()), "ended string, last_block long, room long")
    used = F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
    draws = (
        sized.where(block.isin([r["last_block"] for r in ends.values()]))
        .join(last, same_source("ended") & (block == F.col("last_block")))
        .withColumn("used", used).where("used <= room").groupBy("source").agg(F.max("draw").alias("draw"))
    )
    draws = {r["source"]: r["draw"] for r in draws.collect()}
    plan = spark.createDataFrame(
        [(k, int(n), ends[k]["last_block"], draws.get(k, -(2**63))) for k, (n, _) in uses.items()],
        "mixed string, passes int, last_block long, last_draw long",
    )
    draw = F.xxhash64("doc_id", "source", F.xxhash64("text"), F.lit(seed))
    place = F.pmod(draw, F.lit(BLOCKS))
    again = (place < F.col("last_block")) | ((place == F.col("last_block")) & (draw <= F.col("last_draw")))
    passes = F.sequence(F.lit(0), F.col("passes") - 1 + again.cast("int"))
    return join_small(documents, plan, same_source("mixed")).select(*documents.columns, F.explode(passes).alias("mix_pass"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix of the corpus uses, and how often: ``doc_id, source, mix_pass``."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "source", "mix_pass")
