"""Components of similar texts equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from sensorgrid.llm import jaccard_join
from sensorgrid.llm.jaccard_join import join_regions, similar_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = WORD.findall((text or "").translate(UPPER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = [shingle_set(text) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and label[i] != label[j] and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(least.get(x, doc_id), doc_id)
    return sorted((doc_id, len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label))


def edited(rng, words, n):
    words = list(words)
    for place in rng.sample(range(len(words)), n):
        words[place] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("part_rows", [1000, 30])
def test_equals_all_pairs(spark, monkeypatch, part_rows):
    """Made-up texts: copies around the limit, chains of edits, shared passages, odd rows."""
    monkeypatch.setattr(jaccard_join, "PART_ROWS", part_rows)
    rng = random.Random(part_rows)
    words = lambda n: [f"W{rng.randrange(2000)}" for _ in range(n)]
    texts = []
    for size, copies, edits in [(600, 70, 8), (600, 60, 13), (300, 50, 6), (40, 5, 1), (9, 4, 1)]:
        base = words(size)
        texts += [edited(rng, base, edits) for _ in range(copies)]
    chain = words(200)
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = edited(rng, chain, 4).split()
    passage = " ".join(words(100))
    texts += [passage + " " + " ".join(words(60)) for _ in range(60)]
    texts += [None, "", " \n", "one two", "One\ttwo", "two one", "a b c d", "a b c d e", "é É", "É é", "-- --", "word " * 50_000]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    rows += [rows[0], rows[-1], rows[-12]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string").repartition(6)
    assert sorted(map(tuple, similar_components(docs).collect())) == by_hand(rows)


def test_empty_table(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_read_no_rows_made_in_python(spark):
    """Such rows, even none, start Python workers of their own on every executor, beside those that join."""
    seen = spark.sql("SELECT 0L AS region, id FROM range(3)")
    sets = spark.sql("SELECT id, 1L AS n, unhex('0000000000000001') AS shingles FROM range(3)")
    links = join_regions(seen, sets, 0.8)
    assert "LogicalRDD" not in links._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, links.collect())) == [(0, 1), (0, 2)]
