from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velocast.llm import quality
from velocast.llm.text_statistics import STATISTICS, text_statistics


def plain_statistics(text: str) -> dict:
    size = len(text.encode())
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in re.split(r"[\x0A-\x0D]+", text) if x]
    share = lambda found: len(found) / max(1, len(text.encode()))
    different = lambda items: len(set(items)) / max(1, len(items))
    return {
        "n_words": len(words), "capital_share": share(re.findall("[A-Z]", text)), "digit_share": share(re.findall("[0-9]", text)),
        "mark_share": share(re.findall("[.,;:!?]", text)), "sign_share": share(re.findall(r"""["#$%&'()*+/<=>@\[\\\]^_`{|}~-]""", text)),
        "space_share": share(re.findall(r"[\x20\x09-\x0D]", text)),
        "word_length": len("".join(words).encode()) / max(1, len(words)), "different_words": different(words),
        "different_pairs": different(list(zip(words, words[1:]))), "line_length": size / max(1, len(lines)),
        "different_lines": different(lines),
    }


def test_statistics_equal_a_plain_count():
    rng = random.Random(3)
    texts = ["", " \n", "One", "a b a b a b\nx\nx", "x" * 300 + " " + "x" * 299 + "y", "é|é %% 12"]
    texts += ["".join(rng.choices("ab É.,|5\n\t$", k=rng.randrange(1, 400))) for _ in range(200)]
    found = text_statistics(pa.array(["skipped", *texts])[1:])
    for text, row in zip(texts, found):
        assert dict(zip(STATISTICS, row)) == pytest.approx(plain_statistics(text)), text


def test_rules_are_the_paths_of_a_tree():
    # The printed form of a made-up tree.
    tree = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 0 <= 10.5)
   Predict: 0.0
  Else (feature 0 > 10.5)
   If (feature 4 <= 1.0E-4)
    Predict: 1.0
   Else (feature 4 > 1.0E-4)
    Predict: 0.0
"""
    many, few = ("n_words", True, 10.5), ("n_words", False, 10.5)
    assert quality.tree_rules(tree) == [(few,), (many,), (many, ("sign_share", False, 1e-4)), (many, ("sign_share", True, 1e-4))]


def test_junk_is_told_from_prose_that_was_not_learned(spark):
    # Invented prose, and junk with signs, in capitals or with one word over and over.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["an", "er", "th", "on", "re"], k=rng.randint(1, 4)))
    junk = [lambda w: " | ".join(w), lambda w: " ".join(w).upper() + "!!", lambda w: f"{w[0]} " * len(w)]
    make = lambda i: " ".join(w) if (w := [word() for _ in range(rng.randint(20, 90))]) and i % 4 else junk[i // 4 % 3](w)
    rows = [(i, make(i), "clash", int(i % 4 > 0)) for i in range(800)]
    documents = spark.createDataFrame([*[r[:3] for r in rows], (None, None, ""), (801, "", "")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, _, q in rows[:600]] + [(601, None), (None, 1), (5, 1)], "doc_id long, quality int")
    statistics = quality.with_statistics(documents)
    model = quality.fit_rules(statistics, labels, trees=8)
    scores = {r["doc_id"]: r["score"] for r in statistics.select("doc_id", model.score().alias("score")).collect()}
    assert len(scores) == 802 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == bool(q) for i, _, _, q in rows[600:]) > 0.97 * 200
    assert 0 < len(model.rules) < 60


def test_score_is_the_logistic_sum_of_the_rules_that_hold(spark):
    model = quality.RuleModel({(("n_words", True, 2.0), ("digit_share", False, 0.1)): 1.5, (("n_words", False, 2.0),): -2.0}, 0.25)
    texts = spark.createDataFrame([(1, "a b c"), (2, "a"), (3, "1 2 3")], "doc_id int, text string")
    got = {r[0]: r[1] for r in quality.with_statistics(texts).select("doc_id", model.score()).collect()}
    assert got == pytest.approx({i: 1 / (1 + math.exp(-x)) for i, x in ((1, 1.75), (2, -1.75), (3, 0.25))})


def test_without_labels_every_text_scores_the_same(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b c")], "doc_id long, text string")
    statistics = quality.with_statistics(documents)
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert {r[0] for r in statistics.select(quality.fit_rules(statistics, none).score()).collect()} == {0.5}
    assert [r[0] for r in statistics.select(quality.fit_rules(statistics, one).score()).collect()] == pytest.approx([0.75, 0.75])
    assert quality.with_statistics(documents.limit(0)).select(F.count("*")).first()[0] == 0
