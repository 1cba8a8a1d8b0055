"""The corpus jobs over whole tables, held against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sensorgrid.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in queries.table(spark, folder, "documents").collect()}


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_contamination(spark, folder, docs):
    phrases = defaultdict(set)
    for item in queries.table(spark, folder, "benchmark").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 12) if own else 0):
            phrases[tuple(own[i : i + 13])].add(str(item.item_id))
    lengths = {len(p) for p in phrases}
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert got.keys() == docs.keys()
    for doc_id, doc in docs.items():
        own, hit, items = words(doc.text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if found := phrases.get(tuple(own[i : i + n])):
                    items |= found
                    hit |= set(range(i, i + n))
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(items))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert any(r.contaminated for r in got.values())


def test_token_files(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    got = {r.doc_id: r for r in queries.token_files(spark, folder).collect()}
    start = 0
    for doc_id in sorted(docs):
        ids = np.array(tokenizer.encode(docs[doc_id].text or "", add_special_tokens=False).ids + [0], "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_exact_duplicate_groups(spark, folder, docs):
    groups = defaultdict(list)
    for doc_id, doc in docs.items():
        groups[re.sub("[\x20\x09-\x0d]+", " ", doc.text or "")].append(doc_id)
    wanted = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, folder).collect()} == wanted


def test_source_mix(spark, folder, docs):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall("[^\x20\x09-\x0d]+", d.text or "")) for i, d in docs.items()}
    taken, wanted = defaultdict(int), {}
    for r in rows:
        source = docs[r.doc_id].source
        taken[source] += r.taken
        wanted[source] = r.target
        assert r.taken <= 3 * r.size
    assert sum(wanted.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - wanted[s]) <= 0.05 * wanted[s] for s in wanted)


def held_out_scores(spark, job, label):
    """(language, label, prediction) of each labelled document that was kept from learning."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r.doc_id: r[label] for r in queries.table(spark, folder, "labels").collect()}
    languages = {r.doc_id: r.lang for r in queries.table(spark, folder, "documents").select("doc_id", "lang").collect()}
    rows = job(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    return [(languages[r.doc_id], truth[r.doc_id], r.predicted) for r in rows if r.held_out and truth.get(r.doc_id) is not None]


def test_quality_on_held_out_documents(spark):
    held = held_out_scores(spark, queries.document_quality, "quality")
    assert np.mean([label == predicted for _, label, predicted in held]) >= 0.97


def test_toxicity_on_held_out_documents(spark):
    held = held_out_scores(spark, queries.document_toxicity, "toxic")
    for language in ("en", "de", "fr", "es"):
        found = [predicted for lang, label, predicted in held if lang == language and label == 1]
        assert len(found) >= 10 and np.mean(found) >= 0.8, language
    assert np.mean([predicted for _, label, predicted in held if label == 0]) <= 0.01


def test_page_languages(spark, folder):
    """Pages declare the language of their text; the fused answer agrees with it nearly always."""
    rows = queries.page_languages(spark, folder).collect()
    assert np.mean([r.lang == r.declared for r in rows if r.declared]) > 0.9


def test_pipeline(spark, folder):
    folder = folder.replace("sf0.001", "sf0.01")
    kept, columns = queries.table(spark, folder, "documents"), None
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = kept.columns
        before = kept.count()
        kept = queries.cut_lineage(stage(spark, kept, folder), "test-stage")
        assert 0 < kept.count() and (number > 2 or kept.count() < before), name
        assert number == 4 or kept.columns == columns
    assert kept.agg({"n_tokens": "sum"}).first()[0] > 0


def test_pipeline_stages_on_odd_rows(spark, folder):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "x y", None, "s", 3), (4, "word " * 50_000, "en", None, 9)]
    odd = spark.createDataFrame(rows, queries.table(spark, folder, "documents").schema).withColumns({"score": F.lit(1), "spans": F.lit("a")})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), folder).count() == 0, name
        if name != "source mix":  # null and empty texts are duplicates
            assert stage(spark, odd, folder).count() == 4 - (name == "near duplicates"), name
    assert set(corpus_pipeline.mix(spark, odd, folder).columns) == set(odd.columns)
