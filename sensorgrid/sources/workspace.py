"""Where jobs keep checkpoints and intermediate tables.

Jobs never invent a local temporary folder: they use the shared folder the
cluster names in ``spark.checkpoint.dir`` and give every run a fresh
sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = found if found else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sensorgrid/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from that table.

    Later stages read the files (with column pruning and filter pushdown)
    instead of re-running the plan, and a lost executor only costs a re-read.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
