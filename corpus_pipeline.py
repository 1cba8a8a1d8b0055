"""From raw documents to training data: filter, deduplicate, decontaminate, mix, tokenise.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables): the
documents that the step before kept and the folder with the other tables.  All
but the last return documents; the last returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm.decontamination import benchmark_phrases, find_contamination, is_contaminated
from sensorgrid.llm.marks import without
from sensorgrid.llm.mixing import take_mix
from sensorgrid.llm.near_duplicates import near_duplicates
from sensorgrid.llm.queries import TOXIC, table, tokenised, training_labels
from sensorgrid.llm.toxicity import fit_examples, score_toxicity
from sensorgrid.sources.workspace import cut_lineage


def packed(docs: DataFrame) -> DataFrame:
    """(doc, text): all columns but the text in one, so that results can't replace them and texts travel once."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents that ``packed`` took in, with their ``columns``."""
    return rows.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose nearest labelled examples don't mark them as toxic."""
    index = fit_examples(docs, training_labels(spark, tables, "toxic"))
    return unpacked(score_toxicity(packed(docs), index).where(F.col("score") < TOXIC), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the least id."""
    dropped = near_duplicates(docs).where("class_id != doc_id").select("doc_id")
    return without(docs, "doc_id", cut_lineage(dropped, "dropped"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    phrases = benchmark_phrases(table(spark, tables, "benchmark"))
    return unpacked(find_contamination(packed(docs), phrases).where(~is_contaminated()), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return take_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The index and digests of the token files that hold all documents."""
    return tokenised(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token records", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next reads it."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
