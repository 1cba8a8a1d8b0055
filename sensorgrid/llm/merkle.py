"""A Merkle manifest: one digest for a dataset, and for each record the proof that it belongs to it.

Records of a group form a tree in the order of their ids, and the groups' roots
form one more tree on top.  A node is the SHA-256 of its up to 16 children, as
lowercase hex text.

Aligned blocks of leaves are hashed on their own.  Then blocks exchange what they
know, as in a butterfly network: in each round, up to 16 blocks that stand at the
same place of neighbouring subtrees swap these subtrees' roots, and each of them
hashes the parent for itself.  So every block collects its own proof on the way up,
no row holds more than 16 digests of a level, and nothing has to be sent down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.sources.workspace import cut_lineage

FANOUT = 16
BLOCK = FANOUT**2


def digest(*columns: str) -> Column:
    """SHA-256 of a record's fields: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it equals the dataset's root only for an unchanged record."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_text(path: Column) -> Column:
    """All digests of a path, from the leaf's siblings upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _step(nodes: Column, at: Column) -> Column:
    """The siblings left and right of node ``at`` in its run of 16."""
    first = at - at % FANOUT
    left = F.slice(nodes, first + 1, at - first)
    right = F.slice(nodes, at + 2, FANOUT - 1 - at % FANOUT)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in ``tree``, from 0 in the given order, and the tree's ``total``.

    Rows are sorted in ranges, so that a large tree is spread over many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = cut_lineage(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33)), "ordered")
    runs = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    runs = runs.select("tree", "range", (F.col("first") - before).alias("zero"), F.sum("n").over(tree).alias("total"))
    return ranged.join(runs, ["tree", "range"]).withColumn("place", F.col("row") - F.col("zero")).drop("range", "row", "zero")


def _exchange(parts: DataFrame) -> DataFrame:
    """Parts (tree, place, total, digest) with the ``path`` from each to its tree's root, which replaces ``digest``."""
    most = parts.agg(F.max("total")).first()[0] or 0
    known = parts.withColumn("path", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
    width = 1
    while width < most:
        # The last subtree may be short: its last part also answers in the places that it lacks.
        own, seat = F.expr(f"place div {width}"), F.col("place") % width
        seats = F.when((F.col("place") == F.col("total") - 1) & (F.col("total") > width), F.sequence(seat, F.lit(width - 1).cast("long"))).otherwise(F.array(seat))
        asked = known.withColumn("own", own).withColumn("seat", F.explode(seats))
        group = Window.partitionBy("tree", F.expr(f"own div {FANOUT}"), "seat")
        met = asked.withColumn("run", F.sort_array(F.collect_list(F.struct("own", "digest")).over(group))).where(F.col("seat") == seat)
        side = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["digest"]), "")
        step = F.struct(side(lambda x: x["own"] < F.col("own")).alias("left"), side(lambda x: x["own"] > F.col("own")).alias("right"))
        met = met.withColumn("step", F.when(F.col("total") > width, step)).drop("run", "own", "seat")
        known = met.select(
            "tree",
            "place",
            "total",
            F.when(F.col("step").isNull(), F.col("digest")).otherwise(F.sha2(F.concat("step.left", "digest", "step.right"), 256)).alias("digest"),
            F.when(F.col("step").isNull(), F.col("path")).otherwise(F.concat("path", F.array("step"))).alias("path"),
        )
        width *= FANOUT
    return cut_lineage(known, "paths")


def merkle_manifest(records: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "source", found: Column | None = None) -> DataFrame:
    """(id, group, leaf, found, subroot, root, path) of every record.

    ``leaf`` is the record's digest and ``found`` one to hold against the manifest
    (default: the same).  Groups are ordered by their text, null first; records in
    a group by id, null first, then by digest, so repeated rows stand side by side.
    ``path`` has the siblings' digests on each level: ``folded`` recomputes the
    root from them.  An empty table gives an empty manifest.
    """
    rows = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        leaf.alias("leaf"),
        (leaf if found is None else found).alias("found"),
    )
    members = F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "found")))
    blocks = _placed(rows, "id", "leaf", "found").groupBy("tree", "total", F.expr(f"place div {BLOCK}").alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("leaves", F.col("members.leaf"))
    runs = F.transform(F.sequence(F.lit(1), F.size("leaves"), F.lit(FANOUT)), lambda i: F.sha2(F.array_join(F.slice("leaves", i, FANOUT), ""), 256))
    blocks = cut_lineage(blocks.withColumn("runs", runs), "blocks")

    top = F.when(F.col("total") == 1, F.col("leaves")[0]).when(F.col("total") <= FANOUT, F.col("runs")[0])
    top = top.otherwise(F.sha2(F.array_join("runs", ""), 256))
    parts = blocks.select("tree", F.col("block").alias("place"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"), top.alias("digest"))
    parts = _exchange(parts)
    groups = _placed(parts.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    names = groups.select("place", "group")
    groups = _exchange(groups.select("tree", "place", "total", "digest")).join(names, "place")
    above = parts.join(groups.select(F.col("group").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("upper")), "tree")
    above = above.select("tree", F.col("place").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("path", "upper").alias("above"))

    levels = F.when(F.col("total") > FANOUT, 2).when(F.col("total") > 1, 1).otherwise(0)

    def proven(member: Column, at: Column) -> Column:
        steps = F.slice(F.array(_step(F.col("leaves"), at), _step(F.col("runs"), F.floor(at / FANOUT).cast("int"))), F.lit(1), levels)
        return F.struct(member["id"].alias(id_col), member["leaf"].alias("leaf"), member["found"].alias("found"), F.concat(steps, F.col("above")).alias("path"))

    proofs = blocks.join(above, ["tree", "block"]).select("tree", "subroot", "root", F.explode(F.transform("members", proven)).alias("one"))
    group = F.when(F.col("tree") != "", F.substr("tree", F.lit(2)))
    return proofs.select(f"one.{id_col}", group.alias(group_col), "one.leaf", "one.found", "subroot", "root", "one.path")
