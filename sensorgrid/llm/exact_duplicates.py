"""Exact duplicates by progressive refinement.

Texts are first grouped by length, then by a hash of their beginning, and only
groups that still hold several texts have their whole content hashed.  The
surviving groups are marked in a bit table of fixed size that every task gets,
so the second reading drops all other texts at the scan.  What moves between
tasks is a few numbers per document, never its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.marks import BITS, with_marks
from sensorgrid.sources.workspace import cut_lineage

PREFIX = 256


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = PREFIX, filter_bits: int = BITS
) -> DataFrame:
    """Rows (id, digest, keep_id, group_size) of the documents whose normalised text occurs more than once.

    ``keep_id`` is the smallest id with that text and ``digest`` its SHA-256.
    Null counts as the empty text.  Repeated rows count as members of their
    group and appear once in the result; an empty table gives an empty one.
    """
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    sized = text.withColumns({"size": F.length("text"), "head": F.xxhash64(F.substring("text", 1, prefix))})
    heads = cut_lineage(sized.select("size", "head"), "text-heads")
    sizes = heads.groupBy("size").agg(F.count("*").alias("n")).where("n > 1")
    alike = heads.join(sizes, "size", "left_semi").groupBy("size", "head").agg(F.count("*").alias("n")).where("n > 1")

    key = F.xxhash64("size", "head")
    left = with_marks(sized, key, alike.select(key), "alike", filter_bits).where("alike")

    whole = cut_lineage(left.select("id", F.sha2("text", 256).alias("digest")), "text-digests")
    groups = whole.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return whole.distinct().join(groups, "digest").select(F.col("id").alias(id_col), "digest", "keep_id", "group_size")
