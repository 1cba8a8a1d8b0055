"""Balanced mixing: exact targets by hand, balance, determinism, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorgrid.llm.mixing import land, mix_sources, move_fractions, take_mix, word_count


def targets_by_hand(sizes):
    """Shares by weight with a cap of three times the source, by repeated resharing."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    capped, total = {}, sum(sizes.values())
    while True:
        rest = total - sum(capped.values())
        open_ = [s for s in order if s not in capped]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in above}


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(4)
    sizes, chance = rng.integers(0, 500, 3000), rng.random(3000)
    moved = move_fractions(chance, sizes, rng)
    open_ = (moved > 0) & (moved < 1)
    assert open_.sum() <= 2
    assert moved.sum() == pytest.approx(chance.sum(), abs=1e-3) and moved @ sizes == pytest.approx(chance @ sizes, abs=1e-2)
    assert set(landed := land(moved, sizes, chance)) <= {0.0, 1.0} and landed @ sizes == pytest.approx(chance @ sizes, abs=5)
    kept = np.mean([move_fractions(np.array([0.2, 0.5, 0.7, 0.6]), np.array([1, 5, 9, 2]), np.random.default_rng(i)) for i in range(4000)], axis=0)
    assert np.allclose(kept, [0.2, 0.5, 0.7, 0.6], atol=0.03)


def test_mix(spark):
    rng = random.Random(5)
    rows = []
    for source, count, longest in [("a", 900, 40), ("b", 30, 20), ("B", 200, 60), ("é", 100, 9), (None, 80, 30), ("", 60, 50), ("empty", 5, 0)]:
        rows += [(len(rows) + i, " \n".join(["w"] * rng.randint(min(1, longest), longest)), source, "x") for i in range(count)]
    rows += [rows[0], rows[0], (5000, None, "a", "x"), (5001, "w\u00a0w w", "a", "x"), (5002, "w " * 3000, "B", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size * r.n_rows
        taken[r.source] += r.size * r.n_rows * r.copies
        assert 0 <= r.copies <= 3
    assert sum(r.n_rows for r in got) == len(rows)
    wanted = targets_by_hand(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    assert {s: taken[s] for s in wanted} == pytest.approx(wanted, abs=3)
    copies = {(r.doc_id, r.size): r.copies for r in got}
    expected = Counter(row for row in rows for _ in range(copies[row[0], len(re.findall("[^\x20\x09-\x0d]+", row[1] or ""))]))
    assert Counter(tuple(r) for r in take_mix(docs).collect()) == expected
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.size, r.target, r.copies) for r in mix_sources(docs).collect()) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
    assert mix_sources(docs.limit(0)).count() == 0
    assert spark.range(1).select(word_count(F.lit(" a\x0bb\x00c\u2003d  e"))).first()[0] == 3
