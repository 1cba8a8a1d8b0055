"""Toxicity by the nearest labelled examples.

Examples are TF-IDF vectors over the terms that stand out in toxic examples:
words, their beginnings, and those of either that a text uses often.
An inverted index keeps, per term, the examples with it and the greatest weight
in each block of examples.  A document looks into the blocks in the order of the
cosine they could reach and stops where no better neighbour can be left, so the
neighbours are exact.  Their votes, weighted by closeness, make the score, and
they are returned as its evidence.

The index holds at most ``max_examples`` examples and is broadcast; every text
is scored, whole and where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.llm.words import shards, split_words
from sensorgrid.sources.workspace import cut_lineage

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
#: Lengths of the word beginnings that are terms.
STEMS = (4, 5, 6, 7, 8)
#: A text uses a term often from this many uses on, if there is also one in so many words.
OFTEN = 2
WORDS_PER_USE = 200
CHANCE = 0.05
#: The weight of the base rate against the neighbours' votes.
DOUBT = 0.05


def word_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[pa.Array]]:
    """Each text's words as (row, code) arrays, the number of words per row, and the terms of each code.

    A word gives itself and its beginnings, each with a star, by which inflected
    and new forms of a known word are recognised.
    """
    words, at = split_words(column)
    coded = words.dictionary_encode()
    known = coded.dictionary
    length = pc.utf8_length(known)
    terms = [known]
    for letters in STEMS:
        stem = joined(pc.utf8_slice_codeunits(known, 0, letters), "*")
        terms.append(pc.if_else(pc.greater(length, letters), stem, pa.scalar(None, known.type)))
    return np.repeat(np.arange(len(at) - 1), np.diff(at)), coded.indices.to_numpy(), np.diff(at), terms


def joined(terms: pa.Array, ending: str) -> pa.Array:
    return pc.binary_join_element_wise(terms, pa.scalar(ending, terms.type), pa.scalar("", terms.type))


def is_frequent(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether a text comes back to a term so often that it is more than a chance hit."""
    return (count >= OFTEN) & (count * WORDS_PER_USE >= words)


def count_terms(column: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of the vocabulary's terms in each text, by row and term.

    A term that a text uses often also counts, with a plus sign, as a term of its own.
    """
    rows, codes, words, terms = word_terms(column)
    size = max(1, len(vocabulary))
    keys, counts = [], []
    for kind in terms:
        options = vocabulary.cast(kind.type)
        plain, often = (
            pc.index_in(names, value_set=options, skip_nulls=True).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            for names in (kind, joined(kind, "+"))
        )
        hit = np.flatnonzero(((plain >= 0) | (often >= 0))[codes]) if len(codes) else np.zeros(0, np.int64)
        pair, count = np.unique(rows[hit] * (size + 1) ** 2 + (plain[codes[hit]] + 1) * (size + 1) + often[codes[hit]] + 1, return_counts=True)
        row, plain, often = pair // (size + 1) ** 2, pair // (size + 1) % (size + 1) - 1, pair % (size + 1) - 1
        frequent = (often >= 0) & is_frequent(count, words[row])
        keys += [row[plain >= 0] * size + plain[plain >= 0], row[frequent] * size + often[frequent]]
        counts += [count[plain >= 0], count[frequent]]
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    return key[order] // size, key[order] % size, count[order]


def term_totals(column: pa.Array, toxic: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Terms with the number of texts, and of toxic texts, that have them; a term may come more than once."""
    rows, codes, words, terms = word_terms(column)
    if not len(codes):
        return
    for kind in terms:
        alike = kind.dictionary_encode()
        size = len(alike.dictionary)
        number = alike.indices.fill_null(size).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
        key, count = np.unique(rows[number < size] * size + number[number < size], return_counts=True)
        row, number = key // max(1, size), key % max(1, size)
        frequent = is_frequent(count, words[row])
        for names, keep in ((alike.dictionary, slice(None)), (joined(alike.dictionary, "+"), frequent)):
            seen = np.bincount(number[keep], minlength=size)
            bad = np.bincount(number[keep], toxic[row[keep]], minlength=size).astype(np.int64)
            found = np.flatnonzero(seen)
            yield names.take(pa.array(found)), seen[found], bad[found]


class ExampleIndex:
    """Block-max inverted index over labelled examples."""

    def __init__(self, ids: list, toxic: np.ndarray, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, vocabulary: list[str], block: int = 64):
        self.vocabulary, self.block = vocabulary, block
        n, seen = len(ids), np.bincount(terms, minlength=len(vocabulary))
        self.idf = np.log((1 + n) / (1 + seen)) + 1
        weights = self._scaled(rows, terms, counts, n)
        empty = np.bincount(rows, minlength=n) == 0
        self.base = (toxic[empty].sum() + toxic.mean() if n else 0.5) / (empty.sum() + 1)
        heaviest = np.full(n, len(vocabulary))
        order = np.lexsort((weights, rows))
        heaviest[rows[order]] = terms[order]
        place = np.empty(n, np.int64)
        by_term = np.argsort(heaviest, kind="stable")  # alike examples share blocks
        place[by_term] = np.arange(n)
        self.ids, self.toxic = np.array(ids)[by_term], toxic[by_term].astype(float)
        order = np.lexsort((place[rows], terms))
        self.examples, self.weights = place[rows][order], weights[order]
        blocks = max(1, -(-n // block))
        cell = terms[order] * blocks + self.examples // block
        self.bounds = np.searchsorted(cell, np.arange(len(vocabulary) * blocks + 1)).reshape(-1)
        most = np.zeros(len(vocabulary) * blocks)
        np.maximum.at(most, cell, self.weights)
        self.most, self.blocks = most.reshape(len(vocabulary), blocks), blocks

    def _scaled(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        raw = (1 + np.log(counts)) * self.idf[terms]
        return raw / np.sqrt(np.bincount(rows, raw * raw, minlength=n))[rows]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term; of equal ones the first."""
        reach = weights @ self.most[terms]
        order = np.argsort(-reach, kind="stable")
        order = order[reach[order] > 0]
        places, scores = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) and (len(scores) < k or reach[order[at]] >= scores[-1] - 1e-9):
            cells = (terms[:, None] * self.blocks + order[at : at + step][None, :]).ravel()
            first, size = self.bounds[cells], self.bounds[cells + 1] - self.bounds[cells]
            ends = np.cumsum(size)
            posts = np.arange(ends[-1]) + np.repeat(first - ends + size, size)
            found, where = np.unique(self.examples[posts], return_inverse=True)
            cosine = np.bincount(where, self.weights[posts] * np.repeat(np.repeat(weights, len(cells) // len(terms)), size))
            places, scores = np.append(places, found), np.append(scores, np.round(cosine, 9))
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            at, step = at + step, step * 2
        return places, scores

    def vote(self, column: pa.Array, k: int) -> tuple[np.ndarray, list[list[dict]]]:
        """A score and the neighbours behind it for each text; without a known term the base rate."""
        scores = np.full(len(column), self.base)
        evidence: list[list[dict]] = [[] for _ in range(len(column))]
        if not self.vocabulary:
            return scores, evidence
        rows, terms, counts = count_terms(column, pa.array(self.vocabulary, pa.large_string()))
        weights = self._scaled(rows, terms, counts, len(column))
        found, starts = np.unique(rows, return_index=True)
        for row, first, last in zip(found, starts, np.append(starts[1:], len(rows))):
            places, cosines = self.nearest(terms[first:last], weights[first:last], k)
            votes = cosines**2
            scores[row] = (votes @ self.toxic[places] + DOUBT * self.base) / (votes.sum() + DOUBT)
            evidence[row] = [
                {"id": i, "toxic": bool(y), "cosine": float(c)} for i, y, c in zip(self.ids[places].tolist(), self.toxic[places], cosines)
            ]
        return scores, evidence


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of labelled documents; ``labels`` has the id and a 0/1 label, null labels don't count.

    Of more than ``max_examples`` labelled ids those with the least hash are
    taken.  Of equal texts one stays.  A term is kept if it turns up in toxic
    examples more often than chance allows, given how many terms there are.
    """
    id_name, label_name = labels.columns
    chosen = labels.where(F.col(label_name).isNotNull() & F.col(id_name).isNotNull()).groupBy(F.col(id_name).alias("id")).agg(F.max(label_name).cast("int").alias("label"))
    chosen = cut_lineage(chosen.orderBy(F.xxhash64("id"), "id").limit(max_examples), "example-ids")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    texts = cut_lineage(texts, "examples")
    firsts = texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.min("id").alias("id")).select("id")
    texts = texts.join(F.broadcast(firsts), "id", "left_semi")

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (shard for whole in batches for shard in shards(whole, "text")):
            for terms, seen, bad in term_totals(batch.column("text"), batch.column("label").to_numpy()):
                yield pa.RecordBatch.from_arrays([terms.cast(pa.string()), pa.array(seen), pa.array(bad)], ["term", "seen", "bad"])

    totals = texts.agg(F.count("*").alias("n"), F.sum("label").alias("bad")).first()
    vocabulary: list[str] = []
    if totals.bad and totals.bad < totals.n:
        terms = texts.mapInArrow(list_terms, "term string, seen long, bad long").groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
        terms = cut_lineage(terms, "example-terms")
        rate, good = totals.bad / totals.n, F.col("seen") - F.col("bad")
        part = lambda n, share: F.when(n > 0, n * F.log(n / (F.col("seen") * share))).otherwise(0.0)
        surprise = part(F.col("bad"), rate) + part(good, 1 - rate)
        telling = (F.col("bad") > 2 * rate * F.col("seen")) & (surprise > float(np.log(max(1, terms.count()) / CHANCE)))
        vocabulary = sorted(r.term for r in terms.where(telling).select("term").collect())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (shard for whole in batches for shard in shards(whole, "text")):
            rows, terms, counts = count_terms(batch.column("text"), pa.array(vocabulary, pa.large_string()))
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], ["id", "label", "terms", "counts"])

    id_type = dict((f.name, f.dataType) for f in texts.schema.fields)["id"]
    shape = T.StructType([T.StructField("id", id_type), T.StructField("label", T.IntegerType())] + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("terms", "counts")])
    examples = sorted(texts.mapInArrow(weigh, shape).collect(), key=lambda r: r.id)
    rows = np.repeat(np.arange(len(examples)), [len(r.terms) for r in examples]).astype(np.int64)
    flat = lambda name: np.array([x for r in examples for x in r[name]], np.int64)
    return ExampleIndex([r.id for r in examples], np.array([r.label for r in examples], float), rows, flat("terms"), flat("counts"), vocabulary)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text", carry: list[str] | None = None, k: int = NEIGHBOURS) -> DataFrame:
    """The ``carry`` columns (default: all) with ``score`` and ``evidence``, which replace columns of that name.

    Null and empty texts, and texts without a telling term, get the rate of
    toxic examples among examples without one.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c not in ("score", "evidence")]
    shared = docs.sparkSession.sparkContext.broadcast(index)
    known = {f.name: f.dataType for f in docs.schema.fields}
    text = text_col if text_col in kept else "__text"  # a carried text is not sent a second time
    id_type = T.LongType() if not len(index.ids) or index.ids.dtype.kind in "iu" else T.StringType()
    neighbour = T.StructType([T.StructField("id", id_type), T.StructField("toxic", T.BooleanType()), T.StructField("cosine", T.DoubleType())])
    arrow = pa.list_(pa.struct([("id", pa.int64() if id_type == T.LongType() else pa.string()), ("toxic", pa.bool_()), ("cosine", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (shard for whole in batches for shard in shards(whole, text)):
            scores, evidence = shared.value.vote(batch.column(text), k)
            columns = [batch.column(i) for i in range(len(kept))] + [pa.array(scores), pa.array(evidence, arrow)]
            yield pa.RecordBatch.from_arrays(columns, kept + ["score", "evidence"])

    shape = T.StructType([T.StructField(c, known[c]) for c in kept] + [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(neighbour))])
    extra = [] if text in kept else [F.col(text_col).alias(text)]
    return docs.select(*kept, *extra).mapInArrow(score, shape)
