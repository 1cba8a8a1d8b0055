"""Benchmark phrases found through the FM-index equal a word-by-word search."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.decontamination import benchmark_phrases, find_contamination, is_contaminated
from sensorgrid.llm.fm_index import FMIndex, sorted_suffixes
from sensorgrid.llm.toxicity import fit_examples, score_toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        for first in range(max(1, len(theirs) - window + 1) if theirs else 0):
            phrase = theirs[first : first + window]
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found.add(str(item) if item is not None else "")
    return len(own), len(hit), sorted(found), sorted(hit)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 4), st.integers(1, 5))
def test_index_finds_every_place(symbols, length, step):
    text = np.array(symbols + [0])
    suffixes = sorted_suffixes(text)
    assert sorted(suffixes.tolist()) == list(range(len(text)))
    index = FMIndex(text, 3, sample_every=step)
    phrases = np.array(np.meshgrid(*[[1, 2, 3]] * length)).reshape(length, -1).T
    low, high = index.search(phrases)
    for phrase, first, last in zip(phrases.tolist(), low, high):
        places = [i for i in range(len(text) - length + 1) if text[i : i + length].tolist() == phrase]
        assert sorted(index.locate(np.arange(first, last)).tolist()) == places


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_equals_brute_force(spark, block_bytes):
    items = [(1, "Aa bb CC dd"), (2, "bb cc dd ee ff"), (3, "zz"), (3, "zz"), (4, ""), (5, None), (10, "É1 é1 x"), (None, "qq rr ss"), (7, "-- !")]
    # Made-up words for the test.
    texts = [
        "aa bb cc dd ee ff gg", "x aa, bb; cc-dd", "ZZ", "", None, "zz zz zz", "aa bb", "bb cc", "cc dd ee ff", "É1 é1 x y é1 é1 x",
        "qq rr ss", "aa bb cc dd " * 300, "no match here", "aa bb cc dd ee ff gg", "bb\ncc\tdd ee ff bb cc dd ee",
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark_phrases(bench, window=3), block_bytes=block_bytes, shard_bytes=64)
    got = {r.doc_id: r for r in found.withColumn("bad", is_contaminated()).collect()}
    assert len(got) == len(texts) and found.columns[:2] == ["doc_id", "text"]
    for i, text in enumerate(texts):
        n, hit, names, places = brute_force(text, items, 3)
        assert (got[i].n_words, got[i].n_hit, sorted(got[i]["items"])) == (n, hit, names), text
        assert [p for s in got[i].spans for p in range(s.start, s.end)] == places
        assert got[i].bad == (hit > 0 and 20 * hit >= n)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    row = find_contamination(docs, benchmark_phrases(bench)).first()
    assert (row.n_words, row.n_hit, row.spans, row["items"]) == (3, 0, [], [])
    assert find_contamination(docs.limit(0), benchmark_phrases(docs.withColumnRenamed("doc_id", "item_id"))).count() == 0


def test_carried_texts_are_sent_once(spark):
    """Each copy of the texts takes memory in every task, on both sides."""
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    scored = score_toxicity(docs, fit_examples(docs, docs.selectExpr("doc_id", "1 AS toxic")))
    for rows in (find_contamination(docs, benchmark_phrases(bench)), scored):
        sent = rows._jdf.queryExecution().analyzed().children().head().output()
        assert sent.size() == 2
        assert [(r.doc_id, r.text) for r in rows.collect()] == [(1, "a b c")]
