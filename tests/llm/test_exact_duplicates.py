"""Exact duplicates equal a grouping by whole normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sensorgrid.llm.exact_duplicates import exact_duplicates


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_equals_grouping_by_text(spark, filter_bits):
    rng = random.Random(6)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\nb", "a b ", "a b", "a" * 400 + "x", "a" * 400 + "y", "a" * 400 + "y", "é" * 9, "é" * 9]
    texts += ["".join(rng.choice("ab ") for _ in range(rng.randint(0, 8))) for _ in range(300)]
    rows = [(i * 13 % 1009, t, "x") for i, t in enumerate(texts)]
    rows += [rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    wanted = {(i, hashlib.sha256(t.encode()).hexdigest(), min(ids), len(ids)) for t, ids in groups.items() if len(ids) > 1 for i in ids}
    got = [tuple(r) for r in exact_duplicates(docs, prefix=16, filter_bits=filter_bits).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
