"""Event-time windows over streams: idle bursts, push periods and moving averages.

Rows arrive in arrival order, not time order.  A watermark trails the latest
event time by the lateness allowance; a window is emitted once, when the
watermark passes its end (append mode), and rows older than the watermark are
dropped and counted by Spark in ``numRowsDroppedByWatermark``.  State and
progress live in the checkpoint, so a restarted query resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorgrid.functions.readings import JSON, PROTOBUF, with_reading

DEFAULT_LATENESS = "5 days"


def _ordered_texts() -> F.Column:
    return F.transform(
        F.sort_array(F.collect_list(F.struct("ts", "seq", "text"))), lambda r: r["text"]
    ).alias("texts")


def idle_sessions_stream(
    deliveries: DataFrame, idle: str = "1 second", lateness: str = DEFAULT_LATENESS, slot: str = "1 hour"
) -> DataFrame:
    """Bursts per queue from a delivery stream: ``session_window`` with gap ``idle``.

    Spark's session window keeps rows exactly ``idle`` apart together and
    ends a session ``idle`` after its last row, which are the burst rules.

    All sessions of a key are kept by one task, so a busy queue is cut into time
    slots.  A second session window brings together the pieces of a queue that
    may go on across the edge of a slot; all others pass it one by one.
    """
    gap, size = _micros(deliveries, idle), _micros(deliveries, slot)
    number = F.floor(F.unix_micros("ts") / F.lit(size))
    pieces = (
        deliveries.withWatermark("ts", lateness)
        .groupBy("topic_filter", number.alias("slot"), F.session_window("ts", idle).alias("w"))
        .agg(F.count("*").alias("n"), _ordered_texts())
    )
    start, end, after = F.unix_micros("w.start"), F.unix_micros("w.end"), (F.col("slot") + 1) * size
    goes_on = end >= after
    alone = ~goes_on & (start >= F.col("slot") * size + gap)
    # A piece is placed at its end, so it has to reach the end of any piece that the next slot can begin with.
    reach = F.when(goes_on, after + size + gap - end + 1).otherwise(1)
    runs = (
        pieces.withColumn("at", F.window_time("w"))
        .withColumn("own", F.when(alone, start))
        .withColumn("reach", F.make_interval(secs=(reach / F.lit(1_000_000)).cast("decimal(18,6)")))
        .groupBy("topic_filter", "own", F.session_window("at", F.col("reach")).alias("run"))
        .agg(F.sort_array(F.collect_list(F.struct("w.start", "w.end", "n", "texts"))).alias("pieces"))
    )
    return runs.select("topic_filter", F.inline(_joined("pieces")))


def _joined(pieces: str) -> F.Column:
    """Bursts (start_ts, end_ts, n, texts) from a queue's pieces in time order; one that begins by the end of another continues it."""
    every = F.col(pieces)
    begins = F.filter(
        F.sequence(F.lit(0), F.size(every) - 1), lambda i: (i == 0) | (F.get(every, i)["start"] > F.get(every, i - 1)["end"])
    )

    def burst(parts: F.Column) -> F.Column:
        return F.struct(
            F.get(parts, F.lit(0))["start"].alias("start_ts"),
            F.element_at(parts, -1)["end"].alias("end_ts"),
            F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + part["n"]).alias("n"),
            F.flatten(F.transform(parts, lambda part: part["texts"])).alias("texts"),
        )

    upto = F.concat(F.slice(begins, 2, F.size(every)), F.array(F.size(every)))
    parts = F.zip_with(begins, upto, lambda first, last: F.slice(every, first + 1, last - first))
    return F.transform(parts, burst)


def periodic_batches_stream(
    deliveries: DataFrame, period: str = "5 seconds", lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Epoch-aligned push periods per queue from a delivery stream, each emitted once."""
    batches = (
        deliveries.withWatermark("ts", lateness)
        .groupBy("topic_filter", F.window("ts", period).alias("w"))
        .agg(F.count("*").alias("n"), _ordered_texts())
    )
    return batches.select("topic_filter", F.col("w.start").alias("window_start"), "n", "texts")


def _micros(df: DataFrame, duration: str) -> int:
    """An interval such as ``5 minutes`` in microseconds."""
    start = F.timestamp_micros(F.lit(0))
    end = start + F.expr(f"INTERVAL {duration}")
    return df.sparkSession.range(1).select(F.unix_micros(end)).first()[0]


def sliding_averages_stream(
    messages: DataFrame,
    length: str = "1 hour",
    slide: str = "5 minutes",
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Moving mean of readings per topic over ``length`` windows advancing every ``slide``.

    Messages are deduplicated on ``seq`` within the allowance before they are
    decoded, so a copy landed twice counts once.

    A reading lies in many windows, but state has no row for each of them: windows
    that start in the same span of about ``length`` share one row with a count and a
    sum for each.  So they are emitted together, when the last of them has ended.
    """
    readings = with_reading(
        messages.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .select("seq", "ts", "topic", "payload")
    ).filter(F.col("format").isin(JSON, PROTOBUF))
    reach, step = _micros(messages, length), _micros(messages, slide)
    shared = -(-reach // step)
    span = shared * step
    block = F.window("ts", f"{2 * span} microseconds", f"{span} microseconds")
    since = F.unix_micros("ts") - F.unix_micros(F.col("w.start"))
    inside = [F.col("since").between(i * step, i * step + reach - 1) for i in range(shared)]
    placed = readings.select("topic", "ts", "value", block.alias("w")).select("topic", "w", "value", since.alias("since"))
    sums = placed.filter(F.col("since") < span - step + reach).groupBy("topic", "w").agg(
        *[F.count_if(x).alias(f"n{i}") for i, x in enumerate(inside)],
        *[F.sum(F.when(x, F.col("value"))).alias(f"sum{i}") for i, x in enumerate(inside)],
    )
    first = F.unix_micros("w.start")
    each = [
        F.struct(
            F.timestamp_micros(first + i * step).alias("window_start"),
            F.col(f"n{i}").alias("n"),
            F.try_divide(f"sum{i}", f"n{i}").alias("avg_value"),
        )
        for i in range(shared)
    ]
    return sums.select("topic", F.inline(F.array(*each))).filter("n > 0")


def append_to(result: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to a Parquet table with exactly-once file-sink commits."""
    writer = (
        result.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
