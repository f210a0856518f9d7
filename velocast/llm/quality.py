"""Score the quality of documents with a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled texts.  Every path from
a root to a node is a rule: a conjunction of bounds on statistics.  A logistic
regression with an absolute penalty then gives most rules no weight, and the
rest becomes one column expression.  Trees and weights are fitted by Spark on
all labelled rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import cut_lineage
from velocast.llm.documents import id_and_text, read_documents, real_id, small_slices
from velocast.llm.text_statistics import STATISTICS, text_statistics
from velocast.llm.toxicity import held_out
from velocast.sources.tables import read_table

#: A bound on one statistic: its name, whether it must lie above, and the limit.
Bound = tuple[str, bool, float]
_BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights, and the log odds of a text to which no rule applies."""

    rules: dict[tuple[Bound, ...], float]
    bias: float

    def score(self) -> Column:
        """The chance of good quality as an expression over the columns :data:`STATISTICS`."""
        weights = [F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules.items()]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-sum(weights, F.lit(self.bias))))


def holds(rule: tuple[Bound, ...]) -> Column:
    """Whether a rule applies to a row of statistics."""
    out = F.lit(True)
    for name, above, limit in rule:
        out = out & (F.col(name) > limit if above else F.col(name) <= limit)
    return out


def tree_rules(description: str) -> list[tuple[Bound, ...]]:
    """The rules of all nodes but the root in the printed form of a fitted tree or forest."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := _BRANCH.fullmatch(line):
            depth, feature, side, limit = found.groups()
            path = [(d, b) for d, b in path if d < len(depth)]
            path.append((len(depth), (STATISTICS[int(feature)], side == ">", float(limit))))
            rules[tuple(dict.fromkeys(b for _, b in path))] = None
        elif "Tree " in line:
            path = []
    return list(rules)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 1 << 20):
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.ascontiguousarray(v)) for v in values.T)], ["doc_id", *STATISTICS]
            )

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return id_and_text(documents).mapInArrow(measure, schema).withColumn("doc_id", real_id())


def fit_rules(
    statistics: DataFrame, labels: DataFrame, trees: int = 30, depth: int = 3, penalty: float = 3e-4, seed: int = 7
) -> RuleModel:
    """Learn from all rows of ``statistics`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    If a document is labelled twice, the higher label counts.  Without both
    labels there are no rules, and everything gets the share of label 1 (one
    half if there is no label at all).
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = cut_lineage(statistics.join(marked, "doc_id").select("label", array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS))
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return RuleModel({}, math.log((good + 1) / (total - good + 1)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird", seed=seed).fit(rows)
    rules = tree_rules(forest.toDebugString)
    applied = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(cut_lineage(applied))
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleModel(weights, float(fitted.intercept))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``; a quarter of the ids is never learned from."""
    statistics = cut_lineage(with_statistics(read_documents(spark, data_dir)))
    model = fit_rules(statistics, read_table(spark, data_dir, "labels").where(~held_out()))
    return statistics.withColumn("score", model.score()).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
