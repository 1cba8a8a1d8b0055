"""Near-duplicate classes equal a comparison of all pairs; signatures estimate weighted similarity."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sensorgrid.llm.dart_minhash import signatures
from sensorgrid.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingle_set(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    return len(a & b) / len(a | b) if a or b else 0.0


def classes_by_hand(rows):
    sets = [shingle_set(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            same = (rows[i][1] or "") == (rows[j][1] or "") if not sets[i] and not sets[j] else similarity(sets[i], sets[j]) >= 0.8
            if same and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(least.get(x, doc_id), doc_id)
    return sorted((doc_id, least[x]) for (doc_id, _), x in zip(rows, label))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(7)
    elements = rng.integers(0, 2**63, 400).astype(np.uint64)
    one = rng.random(400) * 5
    two = np.where(rng.random(400) < 0.7, one, rng.random(400) * 5)
    rows = np.repeat([0, 1, 2], 400)
    signed = signatures(rows, np.tile(elements, 3), np.concatenate([one, two, one]), 4, 3000)
    truth = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert (signed[0] == signed[1]).mean() == pytest.approx(truth, abs=0.06)
    assert (signed[0] == signed[2]).all() and (signed[3] == np.iinfo(np.uint64).max).all()
    assert (signatures(np.array([0]), elements[:1], np.array([1.0]), 1, 224)[0] < np.iinfo(np.uint64).max).all()


@pytest.mark.parametrize("part_rows", [2000, 40])
def test_equals_all_pairs(spark, part_rows):
    # Made-up words; copies are edited at random places.
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for size, copies in [(60, 4), (400, 6), (200, 150), (7, 3), (150, 2)] * 2:
        base = rng.choices(vocabulary, k=size)
        for copy in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2]) * size // 100):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append((", " if copy % 2 else " ").join(words))
    shared = " ".join(rng.choices(vocabulary, k=120))
    texts += [shared + " " + " ".join(rng.choices(vocabulary, k=100)) for _ in range(40)]
    texts += [None, "", "", "--", "- -", "one two", "One, two!", "two one", "long " * 60_000, "long " * 50_000]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    rows += [rows[0], rows[-1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    assert sorted(tuple(r) for r in near_duplicates(docs, part_rows=part_rows).collect()) == classes_by_hand(rows)


@pytest.mark.parametrize("part_rows", [2000, 10])
def test_few_links_around_the_limit_are_lost(spark, part_rows):
    """Made-up texts of which many pairs lie just below and just above the limit."""
    rng = random.Random(4)
    texts = []
    for _ in range(3):
        base = [f"w{rng.randrange(5000)}" for _ in range(600)]
        for _ in range(80):
            words = list(base)
            for place in rng.sample(range(600), 8):
                words[place] = f"new{rng.randrange(10**9)}"
            texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(sets[i], sets[j]) >= 0.8]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), part_rows=part_rows)
    named = {r.doc_id: r.class_id for r in found.collect()}
    assert len(links) > 50 and sum(named[i] != named[j] for i, j in links) <= len(links) // 80


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
