"""The rule ensemble separates junk from prose on held-out rows and handles odd ones."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from sensorgrid.llm.quality import Rule, fit_rules, tree_rules
from sensorgrid.llm.statistics import STATISTICS, statistics_of, text_statistics


def test_statistics_by_hand():
    got = dict(zip(STATISTICS, statistics_of(pa.array(["Ab cd ab\nx1\nx1", "", None, "é!"]))))
    assert got["n_words"].tolist() == [5, 0, 0, 1]
    assert got["distinct_words"].tolist() == [3 / 5, 0, 0, 1]
    assert got["word_length"].tolist() == [2, 0, 0, 2]
    assert got["upper_share"].tolist() == [1 / 14, 0, 0, 0]
    assert got["distinct_lines"].tolist()[0] == 2 / 3
    assert got["mark_share"].tolist()[3] == 1 / 3


def test_paths_of_a_described_tree():
    text = "\n".join([
        "  Tree 0 (weight 1.0):", "    If (feature 0 <= 0.5)", "     If (feature 1 <= 2.0)", "      Predict: 0.0",
        "     Else (feature 1 > 2.0)", "      Predict: 1.0", "    Else (feature 0 > 0.5)", "     Predict: 1.0",
    ])
    assert {str(rule) for rule in tree_rules(text, ["a", "b"])} == {"a <= 0.5", "a <= 0.5 and b <= 2", "a <= 0.5 and b > 2", "a > 0.5"}


def test_learns_and_survives_odd_rows(spark):
    # Made-up prose and junk for the test.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [rng.choice("alpha beta gamma delta epsilon zeta of to in the".split()) for _ in range(rng.randint(5, 60))]
        good = i % 4 != 0
        text = " ".join(words) + "." if good else (" ".join(w + "$$$" for w in words) if i % 8 else " ".join(words).upper())
        rows.append((i, text, int(good), "own"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, n_words string")
    stats = text_statistics(docs, carry=["doc_id", "label", "n_words"])
    model = fit_rules(stats.where("doc_id % 3 != 1"))
    assert 0 < len(model.weights) and all(isinstance(rule, Rule) for rule, _ in model.weights)
    held = stats.where("doc_id % 3 = 1").withColumn("good", model.score() >= 0.5)
    assert held.where(F.col("good") != (F.col("label") == 1)).count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 200_000), (3, "word " * 200_000)], "doc_id long, text string")
    assert all(0 <= r[0] <= 1 for r in text_statistics(odd).select(model.score()).collect())


def test_without_labels(spark):
    docs = text_statistics(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, label int"))
    assert docs.select(fit_rules(docs).score()).first()[0] == 0.5
    assert docs.select(fit_rules(docs.withColumn("label", F.lit(1))).score()).first()[0] > 0.5
