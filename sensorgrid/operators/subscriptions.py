"""Subscription requests: id-list parsing, resolution to topic filters, and intervals.

A request carries a comma-separated list of sensor ids.  Parsing is all or
nothing; acting on the ids is not: ids resolve one by one, and the first
unknown sensor (or one whose topic is not a usable filter) stops the rest of
the request.  Subscribe and unsubscribe then turn into half-open intervals
``[start_ts, end_ts)`` per topic filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from sensorgrid.functions.topics import is_bad_filter
from sensorgrid.operators.ordering import previous_row, time_bucket
from sensorgrid.operators.registry import live
from sensorgrid.sources.workspace import cut_lineage

SUBSCRIBE, UNSUBSCRIBE = "subscribe", "unsubscribe"
OK, MALFORMED, NOT_FOUND, BAD_FILTER, SKIPPED = "ok", "malformed", "not_found", "bad_filter", "skipped"

_TOKEN = r"^[+-]?[0-9]+\z"


def parse_id_list(ids: Column) -> Column:
    """Struct ``(malformed, ids)`` for a raw id list; NULL list gives NULL.

    Tokens are trimmed of spaces and tabs; each must then be an optional sign
    and ASCII digits that fit a BIGINT.  Anything else (empty token, ``1.0``,
    ``1_0``, full-width digits, letters) rejects the whole list.
    """
    tokens = F.transform(F.split(ids, ",", -1), lambda t: F.btrim(t, F.lit(" \t")))
    bad = F.exists(tokens, lambda t: ~t.rlike(_TOKEN) | t.try_cast("bigint").isNull())
    return F.when(
        ids.isNotNull(),
        F.struct(bad.alias("malformed"), F.transform(tokens, lambda t: t.try_cast("bigint")).alias("ids")),
    )


def parse_sensor_ids(requests: DataFrame) -> DataFrame:
    """``seq, ts, action, pos, sensor_id, status`` per token; one ``malformed`` row per bad request.

    Requests without a list give no rows.  Order and duplicate ids are kept.
    """
    parsed = requests.filter(F.col("sensor_ids").isNotNull()).withColumn(
        "_p", parse_id_list(F.col("sensor_ids"))
    )
    malformed = parsed.filter(F.col("_p.malformed")).select(
        "seq",
        "ts",
        "action",
        F.lit(0).alias("pos"),
        F.lit(None).cast("long").alias("sensor_id"),
        F.lit(MALFORMED).alias("status"),
    )
    tokens = parsed.filter(~F.col("_p.malformed")).select(
        "seq", "ts", "action", F.posexplode("_p.ids").alias("_i", "sensor_id")
    )
    ok = tokens.select(
        "seq",
        "ts",
        "action",
        (F.col("_i") + 1).cast("int").alias("pos"),
        "sensor_id",
        F.lit(OK).alias("status"),
    )
    return ok.unionByName(malformed)


def resolve_requests(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """``seq, ts, pos, action, sensor_id, topic, status`` per token of well-formed requests.

    ``not_found`` when the id is not live, ``bad_filter`` when its topic is not
    a usable filter, ``skipped`` for every token after the first of those.
    The per-request window holds one request's ids only.
    """
    tokens = parsed.filter(F.col("status") == OK).drop("status")
    topics = live(registry).select("sensor_id", F.col("topic").alias("_topic"))
    joined = tokens.join(topics, "sensor_id", "left")
    own = (
        F.when(F.col("_topic").isNull(), F.lit(NOT_FOUND))
        .when(is_bad_filter("_topic"), F.lit(BAD_FILTER))
        .otherwise(F.lit(OK))
    )
    first_failure = F.min(F.when(F.col("_own") != OK, F.col("pos"))).over(Window.partitionBy("seq"))
    return (
        joined.withColumn("_own", own)
        .withColumn("_fail", first_failure)
        .select(
            "seq",
            "ts",
            "pos",
            "action",
            "sensor_id",
            F.when(F.col("_fail").isNull() | (F.col("pos") <= F.col("_fail")), F.col("_own"))
            .otherwise(F.lit(SKIPPED))
            .alias("status"),
            "_topic",
        )
        .withColumn("topic", F.when(F.col("status") == OK, F.col("_topic")))
        .drop("_topic")
    )


def intervals_from_events(
    events: DataFrame, order: list[str], bucket_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Half-open intervals per filter from ``topic_filter, action, seq, ts, source`` events.

    Subscribe opens a closed filter and unsubscribe closes an open one; all
    other events change nothing.  After dropping those no-ops the events of a
    filter alternate open, close, open, ...: each close pairs with the change
    just before it, and a filter whose last change is an open is still open.
    ``order`` must start with ``ts``.
    """
    bucket = time_bucket("ts", bucket_micros)
    marked = previous_row(events, ["topic_filter"], order, ["action"], bucket)
    changes = marked.filter(F.col("action") != F.coalesce("prev_action", F.lit(UNSUBSCRIBE))).drop(
        "prev_action"
    )
    changes = cut_lineage(changes, "subscription-changes")
    paired = previous_row(changes, ["topic_filter"], order, ["seq", "ts"], bucket, prefix="open_")
    closed = paired.filter(F.col("action") == UNSUBSCRIBE).select(
        "topic_filter",
        F.col("open_seq"),
        F.col("open_ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.col("seq").alias("close_seq"),
        F.col("source").alias("closed_by"),
    )
    last = changes.groupBy("topic_filter").agg(
        F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], "action", "seq", "ts")).alias(
            "_last"
        )
    )
    still_open = last.filter(F.col("_last.action") == SUBSCRIBE).select(
        "topic_filter",
        F.col("_last.seq").alias("open_seq"),
        F.col("_last.ts").alias("start_ts"),
        F.lit(None).cast("timestamp").alias("end_ts"),
        F.lit(None).cast("long").alias("close_seq"),
        F.lit(None).cast("string").alias("closed_by"),
    )
    return closed.unionByName(still_open)


def request_events(resolved: DataFrame) -> DataFrame:
    """Subscribe/unsubscribe events of resolved ids, one per token."""
    return resolved.filter(F.col("status") == OK).select(
        F.col("topic").alias("topic_filter"),
        "action",
        "seq",
        "ts",
        "pos",
        F.lit(0).alias("kind"),
        F.lit(UNSUBSCRIBE).alias("source"),
    )


def subscription_intervals(resolved: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``topic_filter, open_seq, start_ts, end_ts, close_seq`` from resolved requests in (ts, seq, pos) order."""
    return intervals_from_events(request_events(resolved), ["ts", "seq", "pos"], bucket_micros).drop(
        "closed_by"
    )


def intervals_with_deletions(
    resolved: DataFrame, deletions: DataFrame, bucket_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Intervals where deleting a sensor also unsubscribes its topic.

    ``deletions`` is ``seq, ts, topic`` of accepted deletes.  At equal ``ts``
    requests come before deletions, then ``seq`` orders each kind.
    ``closed_by`` is ``unsubscribe``, ``delete`` or NULL while open.
    """
    dels = deletions.select(
        F.col("topic").alias("topic_filter"),
        F.lit(UNSUBSCRIBE).alias("action"),
        "seq",
        "ts",
        F.lit(0).alias("pos"),
        F.lit(1).alias("kind"),
        F.lit("delete").alias("source"),
    )
    events = cut_lineage(request_events(resolved).unionByName(dels), "subscription-events")
    return intervals_from_events(events, ["ts", "kind", "seq", "pos"], bucket_micros)


def active_at(intervals: DataFrame, at: Column) -> DataFrame:
    """``topic_filter, since``: filters subscribed at instant ``at``."""
    return intervals.filter(
        (F.col("start_ts") <= at) & (F.col("end_ts").isNull() | (at < F.col("end_ts")))
    ).select("topic_filter", F.col("start_ts").alias("since"))


def closed_by_unsubscribe(intervals: DataFrame) -> DataFrame:
    """``seq, topic_filter, start_ts`` for each interval an unsubscribe closed."""
    return intervals.filter(F.col("close_seq").isNotNull()).select(
        F.col("close_seq").alias("seq"), "topic_filter", "start_ts"
    )


def concurrency_by_hour(intervals: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
    """Open subscriptions at each hour start, with openings and closings within the hour.

    Open at ``h`` = intervals started at or before ``h`` minus those ended at
    or before ``h``; both are running sums over a grid of hours, so the
    intervals are only aggregated, never compared pairwise with the grid.
    """
    spark = intervals.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    hour_us = F.lit(MICROS_PER_HOUR)

    def ceil_hour(c: str) -> Column:
        return F.timestamp_micros(F.ceil(F.unix_micros(F.col(c)) / hour_us) * hour_us)

    def floor_hour(c: str) -> Column:
        return F.timestamp_micros(F.floor(F.unix_micros(F.col(c)) / hour_us) * hour_us)

    started_by = intervals.groupBy(ceil_hour("start_ts").alias("hour")).agg(F.count("*").alias("s"))
    ended_by = (
        intervals.filter(F.col("end_ts").isNotNull())
        .groupBy(ceil_hour("end_ts").alias("hour"))
        .agg(F.count("*").alias("e"))
    )
    opened = intervals.groupBy(floor_hour("start_ts").alias("hour")).agg(F.count("*").alias("opened"))
    closed = (
        intervals.filter(F.col("end_ts").isNotNull())
        .groupBy(floor_hour("end_ts").alias("hour"))
        .agg(F.count("*").alias("closed"))
    )
    before_grid_start = intervals.select(
        F.count_if(ceil_hour("start_ts") < first_hour).alias("s0"),
        F.count_if(ceil_hour("end_ts") < first_hour).alias("e0"),
    )
    s0 = before_grid_start.select("s0").scalar()
    e0 = before_grid_start.select("e0").scalar()
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(started_by, "hour", "left")
        .join(ended_by, "hour", "left")
        .join(opened, "hour", "left")
        .join(closed, "hour", "left")
        .select(
            "hour",
            (
                s0
                - e0
                + F.sum(F.coalesce("s", F.lit(0))).over(upto)
                - F.sum(F.coalesce("e", F.lit(0))).over(upto)
            ).alias("open_at_start"),
            F.coalesce("opened", F.lit(0)).alias("opened"),
            F.coalesce("closed", F.lit(0)).alias("closed"),
        )
    )


def request_outcomes(requests: DataFrame, parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per request: ``absent``, ``malformed``, ``ok`` (every id resolved) or ``partial``, with counts."""
    counts = resolved.groupBy("seq").agg(
        F.count("*").alias("n_ids"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.count_if(F.col("status") == NOT_FOUND).alias("n_not_found"),
        F.count_if(F.col("status") == BAD_FILTER).alias("n_bad_filter"),
        F.count_if(F.col("status") == SKIPPED).alias("n_skipped"),
    )
    bad = parsed.filter(F.col("status") == MALFORMED).select("seq", F.lit(True).alias("_malformed"))
    joined = requests.select("seq", "action", "sensor_ids").join(bad, "seq", "left").join(
        counts, "seq", "left"
    )
    status = (
        F.when(F.col("sensor_ids").isNull(), F.lit("absent"))
        .when(F.col("_malformed"), F.lit(MALFORMED))
        .when(F.col("n_ok") == F.col("n_ids"), F.lit(OK))
        .otherwise(F.lit("partial"))
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "seq",
        "action",
        status.alias("status"),
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("n_ids", "n_ok", "n_not_found", "n_bad_filter", "n_skipped")
        ],
    )
