"""Jobs over a folder of tables: each applies one operator to the whole of its table.

Tables are read from ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm.decontamination import benchmark_phrases, find_contamination, is_contaminated
from sensorgrid.llm.exact_duplicates import exact_duplicates, normalised
from sensorgrid.llm.jaccard_join import similar_components
from sensorgrid.llm.language import identify_languages, language_profiles
from sensorgrid.llm.mixing import mix_sources
from sensorgrid.llm.near_duplicates import near_duplicates
from sensorgrid.llm.pseudonyms import pseudonymise
from sensorgrid.llm.quality import fit_rules
from sensorgrid.llm.statistics import text_statistics
from sensorgrid.llm.token_records import read_token_records, write_token_records
from sensorgrid.llm.toxicity import fit_examples, score_toxicity
from sensorgrid.llm.url_rules import judge_urls
from sensorgrid.sources.workspace import cut_lineage, fresh_dir

TOKENIZER = "byte_bpe_50k.json"
TOXIC = 0.7
GOOD = 0.5
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def training_labels(spark: SparkSession, tables: str, label: str) -> DataFrame:
    return table(spark, tables, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", label)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of 13 words from the benchmark, and of which items."""
    phrases = benchmark_phrases(table(spark, tables, "benchmark"))
    found = find_contamination(table(spark, tables, "documents"), phrases, carry=["doc_id"])
    items = F.sort_array("items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    mixed = mix_sources(table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def private_values(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with personal numbers and dates replaced by pseudonyms.

    The key is read from ``spark.sensorgrid.pseudonym.key``.  Without one, a key
    is drawn, and pseudonyms are linked within this run only.
    """
    key = spark.conf.get("spark.sensorgrid.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymise(table(spark, tables, "documents"), key.encode()).select("doc_id", "text", "n_replaced")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates(table(spark, tables, "documents"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token records, then read them back and digest them."""
    return tokenised(table(spark, tables, "documents"))


def tokenised(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token records under the checkpoint folder and give what the files hold."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "token-records")
    write_token_records(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, the one that stays of all with its text, and a digest of the text."""
    docs = table(spark, tables, "documents")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    found = exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(found, ["doc_id", "text_sha256"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (keep == F.col("doc_id")).alias("kept"), "text_sha256"
    )


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each web page, with letter profiles counted from the documents."""
    return identify_languages(table(spark, tables, "pages"), language_profiles(table(spark, tables, "documents")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for each document from rules learnt from the labelled ones."""
    stats = cut_lineage(text_statistics(table(spark, tables, "documents"), carry=["doc_id"]), "statistics")
    labels = training_labels(spark, tables, "quality").withColumnRenamed("quality", "label")
    model = fit_rules(stats.join(labels, "doc_id"))
    return scored(stats.withColumn("score", model.score()), GOOD)


def scored(docs: DataFrame, least: float) -> DataFrame:
    """(doc_id, held_out, score, predicted) from documents with a score."""
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document from its nearest labelled examples."""
    docs = table(spark, tables, "documents")
    index = fit_examples(docs, training_labels(spark, tables, "toxic"))
    return scored(score_toxicity(docs, index, carry=["doc_id"]), TOXIC)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def similar_document_components(spark: SparkSession, tables: str) -> DataFrame:
    """The component of each document under exact links between similar texts."""
    return similar_components(table(spark, tables, "documents"))
