"""Ordered computations that stay parallel when one key holds most rows.

A window ``partitionBy(key).orderBy(ts)`` puts every row of a key into one
task; when a single topic carries a third of all messages, that task is the
whole job.  The helpers here split each key's rows into time (or sequence)
buckets, run the window inside ``(key, bucket)``, and fix up each bucket's
first row from a small per-bucket summary table.  That summary has one row
per non-empty bucket, so its size is bounded by the time span, not by the
data volume.

Every order passed in must be ascending and total (end with a unique column
such as ``seq``) so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.time import MICROS_PER_DAY, bucket_number
from sensorgrid.sources.workspace import cut_lineage

_BUCKET = "_bucket"


def time_bucket(ts: str = "ts", micros: int = MICROS_PER_DAY) -> Column:
    """Bucket key for an order that starts with timestamp column ``ts``."""
    return bucket_number(ts, micros)


def number_bucket(col: str, width: int) -> Column:
    """Bucket key for an order that starts with integer column ``col``."""
    return F.floor(F.col(col) / width)


def equal_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "range", ranges: int | None = None) -> DataFrame:
    """``df``, stored, with ``out``: numbers of ranges with about equally many rows, rising in the key's order.

    As a bucket for the helpers here they split a key wherever its rows are dense,
    where buckets of time would put one busy day into one task.  Their number follows
    the size of the input unless ``ranges`` gives it.
    """
    number = [] if ranges is None else [ranges]
    return cut_lineage(df.repartitionByRange(*number, *keys, *order).withColumn(out, F.spark_partition_id()), "ranges")


def nearest_known(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str, ahead: bool = False
) -> DataFrame:
    """Add ``out``: the last ``value`` that isn't null up to this row of the key, or the first from it on if ``ahead``."""
    keys = list(keys)
    # Looking ahead is looking back in reverse order: a frame that ends at the current row grows with it,
    # while one that begins there would be read to its end again for every row.
    sequence = F.desc if ahead else F.asc
    ordered = Window.partitionBy(*keys, _BUCKET).orderBy(*[sequence(c) for c in order])
    across = Window.partitionBy(*keys).orderBy(sequence(_BUCKET))
    near, beyond = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow), across.rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn(_BUCKET, bucket).withColumn("_near", F.last(value, ignorenulls=True).over(near))
    staged = staged.withColumn("_edge", F.lead(F.lit(1)).over(ordered).isNull())
    carry = staged.filter("_edge").select(*keys, _BUCKET, F.last("_near", ignorenulls=True).over(beyond).alias("_carry"))
    joined = staged.join(carry, [*keys, _BUCKET], "left")
    return joined.withColumn(out, F.coalesce("_near", "_carry")).drop(_BUCKET, "_near", "_edge", "_carry")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c``: its value on the previous row of the key, in ``order``.

    The first row of a key gets NULLs.  The bucket tails come from the same
    window as the in-bucket values, so both sides of the fix-up join read one
    shuffle of the input.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    staged = (
        df.withColumn(_BUCKET, bucket)
        .withColumn("_first_in_bucket", F.lag(F.lit(1)).over(inner).isNull())
        .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(inner).isNull())
    )
    for c in cols:
        staged = staged.withColumn(f"_in_{c}", F.lag(c).over(inner))
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = staged.filter("_last_in_bucket").select(
        *keys, _BUCKET, *[F.lag(c).over(across).alias(f"_carry_{c}") for c in cols]
    )
    joined = staged.join(carry, [*keys, _BUCKET], "left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_first_in_bucket"), F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}")),
        )
    return joined.drop(
        _BUCKET,
        "_first_in_bucket",
        "_last_in_bucket",
        *[f"_in_{c}" for c in cols],
        *[f"_carry_{c}" for c in cols],
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    A bucket's total is the running sum on its last row, taken from the same
    window, so the totals need no second pass over the input.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (
        df.withColumn(_BUCKET, bucket)
        .withColumn("_v", value)
        .withColumn("_in_sum", F.sum("_v").over(upto))
        .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(ordered).isNull())
    )
    before = (
        Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = staged.filter("_last_in_bucket").select(
        *keys, _BUCKET, F.coalesce(F.sum("_in_sum").over(before), F.lit(0)).alias("_carry")
    )
    joined = staged.join(carry, [*keys, _BUCKET], "left")
    return joined.withColumn(out, F.col("_carry") + F.col("_in_sum")).drop(
        _BUCKET, "_v", "_in_sum", "_carry", "_last_in_bucket"
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the key's rows strictly before this one."""
    keys = list(keys)
    ordered = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    staged = (
        df.withColumn(_BUCKET, bucket)
        .withColumn("_in_max", F.max(value).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(ordered).isNull())
    )
    before = (
        Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = staged.filter("_last_in_bucket").select(
        *keys,
        _BUCKET,
        F.max(F.greatest("_in_max", value)).over(before).alias("_carry"),
    )
    joined = staged.join(carry, [*keys, _BUCKET], "left")
    return joined.withColumn(out, F.greatest("_carry", "_in_max")).drop(
        _BUCKET, "_in_max", "_carry", "_last_in_bucket"
    )


def positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in ``order``.

    With no keys this is a dense global numbering that never funnels all
    rows through one task.
    """
    return running_sum(df, keys, order, F.lit(1).cast("long"), bucket, out)
