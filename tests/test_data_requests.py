"""Data requests: parameter validation and answers against a Python brute force."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pandas as pd
import pytest
from sensorgrid.plans import jobs
from sensorgrid.sources.tables import read_table
from sensorgrid.sources.workspace import cut_lineage

import models
from conftest import tables


ALLOWED = {"ts", "topic", "value", "unit", "battery", "sample_ms"}
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)")


def _time(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    return datetime.fromisoformat(v.replace("Z", "+00:00"))


def status(params: str):
    def no_constants(_):
        raise ValueError

    try:
        doc = json.loads(params, parse_constant=no_constants)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    if any(k not in doc for k in ("topic", "from", "to", "columns", "order")):
        return "missing_key", None
    lo, hi = _time(doc["from"]), _time(doc["to"])
    limit = doc.get("limit", 1)
    cols = doc["columns"]
    ok = (
        lo is not None and hi is not None
        and doc["order"] in ("asc", "desc") and isinstance(doc["order"], str)
        and isinstance(limit, int) and not isinstance(limit, bool) and limit > 0
        and isinstance(cols, list) and all(isinstance(c, str) for c in cols)
        and isinstance(doc["topic"], str) and models.filter_kind(doc["topic"]) != "bad_filter"
    )
    if not ok:
        return "bad_value", None
    if any(c not in ALLOWED for c in cols):
        return "bad_column", None
    if lo >= hi:
        return "empty_range", None
    return "ok", dict(doc, lo=lo, hi=hi)


HAND = [
    '{"topic": "a/+", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc"}',
    '{"topic": "a/+", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc", "limit": 0}',
    '{"topic": "a/+", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "up"}',
    '{"topic": "a/#/b", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc"}',
    '{"topic": "a", "from": "2026-03-04T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc"}',
    '{"topic": "a", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["humidity"], "order": "asc"}',
    '{"topic": "a", "from": "2026-03-02", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc"}',
    '{"topic": "a", "from": "2026-03-02T00:00:00Z", "columns": ["ts"], "order": "asc"}',
    '{"topic": "a", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": "ts", "order": "asc"}',
    '{"topic": "a", "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc", "limit": 2.5}',
    '{"topic": "a", "from": "2026-03-02T00:00:00Z"',
    "[1, 2]",
    '{"topic": 5, "from": "2026-03-02T00:00:00Z", "to": "2026-03-03T00:00:00Z", "columns": ["ts"], "order": "asc"}',
]


def test_answers_match_brute_force(spark):
    folder = tables("sf0.01")
    values = jobs.reading_values(spark, folder).toPandas()
    values = values[values["format"] != "bad"]
    values["ts"] = pd.to_datetime(values["ts"], utc=True)
    want = []
    for req in read_table(spark, folder, "data_request").collect():
        st, doc = status(req.params)
        if st != "ok":
            continue
        hit = values[values["topic"].map(lambda t: models.matches(doc["topic"], t))]
        hit = hit[(hit["ts"] >= doc["lo"]) & (hit["ts"] < doc["hi"])]
        hit = hit.sort_values(["ts", "seq"], ascending=doc["order"] == "asc")
        if "limit" in doc:
            hit = hit.head(doc["limit"])
        want.extend((req.request_id, rank, int(s)) for rank, s in enumerate(hit["seq"], start=1))
    got = sorted((r.request_id, r.rank, r.seq) for r in jobs.query_dataset(spark, folder).collect())
    assert got == sorted(want)
