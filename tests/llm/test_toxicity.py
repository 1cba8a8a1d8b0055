"""Nearest-example toxicity: exact neighbours, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sensorgrid.llm.toxicity import ExampleIndex, count_terms, fit_examples, score_toxicity


def test_neighbours_equal_a_full_scan():
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 9))) for _ in range(700)]
    rows, terms, counts = count_terms(pa.array(texts), pa.array(vocabulary))
    index = ExampleIndex(list(range(700)), rng.integers(0, 2, 700), rows, terms, counts, vocabulary, block=16)
    dense = np.zeros((700, 30))
    dense[index.examples, np.repeat(np.arange(30), np.diff(index.bounds[:: index.blocks]))] = index.weights
    for query in range(0, 700, 7):
        own = rows == query
        if not own.any():
            continue
        weights = index._scaled(rows[own] * 0, terms[own], counts[own], 1)
        places, cosines = index.nearest(terms[own], weights, 10)
        every = np.round(dense[:, terms[own]] @ weights, 9)
        best = np.lexsort((np.arange(700), -every))[:10]
        best = best[every[best] > 0]
        assert np.allclose(cosines, every[best]) and np.allclose(every[places], every[best])


def test_learns_and_survives_odd_rows(spark):
    # Made-up words for the test: "grubnak" and "zorfle" stand for insults.
    rng = random.Random(2)
    plain = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=rng.randint(3, 30)) + ["grubnak", "zorfles" if i % 2 else "zorfle"] * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    index = fit_examples(docs, docs.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    extra = [(1000, None, 0, None), (1001, "", 0, None), (1002, "grubnak " * 50_000, 1, None), (1002, "grubnak " * 50_000, 1, None), (1003, "zorfling", 1, None)]
    held = docs.where("doc_id % 3 = 1").unionByName(spark.createDataFrame(extra, docs.schema))
    got = score_toxicity(held, index, carry=["doc_id", "toxic", "score"]).collect()
    assert len(got) == 205
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in got)
    assert all(r.evidence for r in got if r.toxic)
    brier = np.mean([(r.score - r.toxic) ** 2 for r in got])
    assert brier < 0.02


def test_frequent_terms_count_on_their_own():
    texts = ["zorflebar zorflefoo alpha", "zorflebar " + "alpha " * 500 + "zorflefoo", "zorflebar alpha", None]
    vocabulary = ["zorfle*", "zorfle*+", "zorflebar"]
    assert [x.tolist() for x in count_terms(pa.array(texts), pa.array(vocabulary))] == [
        [0, 0, 0, 1, 1, 2, 2], [0, 1, 2, 0, 2, 0, 2], [2, 2, 1, 2, 1, 1, 1]
    ]


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    index = fit_examples(docs, labels)
    assert [r.score for r in score_toxicity(docs, index).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), index).count() == 0
