"""Language of web pages from several pieces of evidence, fused by Bayes' rule.

* the visible text, by how likely its letter groups are in each language;
* the language that the markup declares, by how often such a declaration is right;
* the address: languages seen on the same host, whose rates lean on those of its
  domain, which lean on those of its suffix (``.fr``), which lean on all pages.

Profiles and rates are counted over the whole corpus by grouped aggregation.  A
page's own text never counts towards the rates that judge it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.llm.url_rules import url_host
from sensorgrid.llm.words import shards, split_words
from sensorgrid.sources.workspace import cut_lineage

BUCKETS = 1 << 15
#: Letter groups overlap and repeat, so each counts as a part of an independent one, and a long text as this many.
MOST_GROUPS = 40.0
GROUP_SHARE = 0.1
LEAN = 5.0

#: What isn't closed is hidden up to the end, so no part of a page is read twice.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\b[^<>]*>?|\Z)|<[^<>]*>", re.S | re.I)
_DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})"

_EVIDENCE = [
    T.StructField("host", T.StringType()),
    T.StructField("declared", T.StringType()),
    T.StructField("guess", T.IntegerType()),
    T.StructField("likely", T.ArrayType(T.DoubleType())),
]


def visible_text(page: str | None) -> str:
    """The page without comments, scripts, styles and tags."""
    return html.unescape(_HIDDEN.sub(" ", page)) if page else ""


def letter_groups(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every three neighbouring bytes of the texts' words, with a space around each word."""
    words, at = split_words(column)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds, letters = np.frombuffer(words.buffers()[1], np.int64), np.frombuffer(words.buffers()[2], np.uint8)
    spaced = np.insert(letters.astype(np.uint32), bounds[:-1], 32)
    spaced = np.append(spaced, np.uint32(32))
    groups = spaced[:-2] << 16 | spaced[1:-1] << 8 | spaced[2:]
    rows = np.searchsorted(bounds[at] + at, np.arange(len(groups)), side="right") - 1
    return rows, ((groups * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """For each language code, the log probability of every letter-group bucket; null codes don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for shard in shards(batch, "text"):
                coded = shard.column("lang").dictionary_encode()
                rows, buckets = letter_groups(shard.column("text"))
                seen = np.bincount(coded.indices.to_numpy()[rows] * BUCKETS + buckets, minlength=len(coded.dictionary) * BUCKETS)
                for code, counts in zip(coded.dictionary.to_pylist(), seen.reshape(-1, BUCKETS)):
                    totals[code] = totals.get(code, 0) + counts
        for code, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([code] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], ["lang", "bucket", "n"])

    texts = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for row in counted.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).toLocalIterator():
        counts = np.full(BUCKETS, 0.5)
        counts[[c.bucket for c in row.counts]] += [c.n for c in row.counts]
        profiles[row.lang] = np.log(counts / counts.sum())
    return dict(sorted(profiles.items()))


def text_likelihood(texts: pa.Array, profiles: np.ndarray) -> np.ndarray:
    """Log likelihood of each text in each language (a row of ``profiles``), damped for long texts."""
    rows, buckets = letter_groups(texts)
    sizes = np.bincount(rows, minlength=len(texts))
    damp = np.minimum(sizes * GROUP_SHARE, MOST_GROUPS) / np.maximum(sizes, 1)
    return np.column_stack([np.bincount(rows, profile[buckets], minlength=len(texts)) * damp for profile in profiles])


def _rates(pages: DataFrame, levels: list[str], codes: list[str]) -> DataFrame:
    """``pages`` with ``prior``: language rates at the last level, each level leaning on the one before.

    ``guess`` is the place of the page's language by its text, null without text.
    """
    votes = [F.count(F.when(F.col("guess") == i, 1)) for i in range(len(codes))]
    own = F.transform(F.sequence(F.lit(0), F.lit(len(codes) - 1)), lambda i: F.when(F.col("guess") == i, 1).otherwise(0))
    pages = pages.withColumn("prior", F.array_repeat(F.lit(1.0 / len(codes)), len(codes)))
    for level in levels:
        counts = cut_lineage(pages.groupBy(F.col(level).alias("_level")).agg(F.array(*votes).alias("_votes")), "language-votes")
        pages = pages.join(counts, F.col(level) == F.col("_level"))
        others = F.zip_with("_votes", own, lambda a, b: a - b)
        rest = F.aggregate(others, F.lit(0).cast("long"), lambda a, b: a + b)
        prior = F.zip_with(others, "prior", lambda n, p: (n + LEAN * p) / (rest + LEAN))
        pages = pages.withColumn("prior", prior).drop("_level", "_votes")
    return pages


def identify_languages(
    pages: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(id, lang, confidence, text_lang, declared) of every page.

    Null pages and addresses are empty: what evidence is missing says nothing.
    Without profiles ``lang`` is null.  Repeated rows each get a result.
    """
    codes = list(profiles)
    if not codes:
        none = F.lit(None).cast("string")
        return pages.select(id_col, none.alias("lang"), F.lit(0.0).alias("confidence"), none.alias("text_lang"), none.alias("declared"))
    table = pages.sparkSession.sparkContext.broadcast(np.array(list(profiles.values())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page) for page in batch.column("html").to_pylist()], pa.string())
            likely = text_likelihood(texts, table.value)
            guess = pa.array(likely.argmax(axis=1), pa.int32(), mask=(likely == 0).all(axis=1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(likely) + 1) * len(codes), pa.int32()), pa.array(likely.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "declared")), guess, lists], ["id", "host", "declared", "guess", "likely"])

    host = F.regexp_replace(url_host(F.col(url_col)), r":\d*$", "")
    declared = F.lower(F.regexp_extract(F.col(html_col), _DECLARED, 1))
    seen = pages.select(F.col(id_col).alias("id"), host.alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), F.col(html_col).alias("html"))
    shape = T.StructType([T.StructField("id", pages.schema[id_col].dataType)] + _EVIDENCE)
    seen = cut_lineage(seen.mapInArrow(read, shape), "page-evidence")
    seen = seen.withColumns({"all": F.lit(""), "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})
    seen = _rates(seen, ["all", "suffix", "domain", "host"], codes)

    right = declaration_rates(seen, codes)
    seen = seen.join(right, "declared", "left")
    known = F.coalesce("says", F.array_repeat(F.lit(0.0), len(codes)))
    total = F.zip_with(F.zip_with("likely", F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b), known, lambda a, b: a + b)
    seen = seen.withColumn("total", total).withColumn("most", F.array_max("total"))
    best = lambda place: F.element_at(F.array(*map(F.lit, codes)), place.cast("int"))
    return seen.select(
        F.col("id").alias(id_col),
        best(F.array_position("total", F.col("most"))).alias("lang"),
        (1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))).alias("confidence"),
        best(F.col("guess") + 1).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )


def declaration_rates(seen: DataFrame, codes: list[str]) -> DataFrame:
    """(declared, says): log probability of each declaration, given each language of the text."""
    votes = [F.count(F.when(F.col("guess") == i, 1)).cast("double").alias(f"_{i}") for i in range(len(codes))]
    counts = cut_lineage(seen.where("declared != ''").groupBy("declared").agg(*votes), "declarations")
    row = counts.agg(F.count("*").alias("n"), *[F.sum(f"_{i}").alias(f"_{i}") for i in range(len(codes))]).first()
    share = lambda i: F.log((F.col(f"_{i}") + 1) / ((row[f"_{i}"] or 0) + row.n + 1))
    says: list[Column] = [share(i) for i in range(len(codes))]
    return counts.select("declared", F.array(*says).alias("says"))
