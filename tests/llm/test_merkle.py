"""The manifest equals a tree built level by level in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sensorgrid.llm.merkle import digest, folded, merkle_manifest, proof_text


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root and each leaf's siblings, level by level."""
    proofs, nodes, below = [""] * len(leaves), list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for one in below[i]:
                    proofs[one] += "".join(nodes[j] for j in run if j != i)
        below = [[one for i in run for one in below[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """{(id, leaf): (subroot, root, hash of the proof)}"""
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id, leaf_of(doc_id, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    parts = [tree([leaf for _, leaf in sorted(groups[s])]) for s in order]
    root, upper = tree([subroot for subroot, _ in parts])
    return sorted(
        (doc_id, leaf, subroot, root, h(proof + above))
        for s, (subroot, proofs), above in zip(order, parts, upper)
        for (doc_id, leaf), proof in zip(sorted(groups[s]), proofs)
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 16, "": 1}, {"b": 4500, "ä": 257, "z": 256, None: 300, "": 2} | {f"s{i}": 1 + i % 3 for i in range(30)}])
def test_equals_a_tree_built_by_hand(spark, sizes):
    ids = random.Random(3).sample(range(100_000), sum(sizes.values()))
    rows = [(ids.pop(), source, None if i % 50 == 7 else f"Tëxt {i}") for source, n in sizes.items() for i in range(n)]
    rows.append(rows[0])  # a repeated row is a leaf of its own
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, path string").repartition(7)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lit("made up")).otherwise(F.col("text"))
    found = merkle_manifest(docs.withColumn("now", changed), digest("doc_id", "source", "text"), found=digest("doc_id", "source", "now"))
    got = found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256), folded(F.col("leaf"), F.col("path")), folded(F.col("found"), F.col("path"))
    ).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows)
    assert all(r[5] == r.root and (r[6] == r.root) == (r.doc_id % 3 != 0) for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle_manifest(docs, digest("doc_id", "source", "text")).count() == 0
