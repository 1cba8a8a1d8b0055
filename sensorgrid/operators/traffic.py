"""Reports over raw broker traffic: volumes, duplicates, lateness, retained state, registry coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.readings import JSON, PROTOBUF
from sensorgrid.functions.readings import BAD as BAD_READING
from sensorgrid.functions.text import utf8_text
from sensorgrid.functions.time import utc_day, utc_hour
from sensorgrid.operators.ordering import number_bucket, running_max_before
from sensorgrid.operators.registry import LIVE, live

SEQ_BUCKET = 1 << 16


def payload_bytes() -> Column:
    return F.coalesce(F.length("payload"), F.lit(0))


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and retained messages per exact topic and UTC hour.

    Input needs ``topic, ts, payload_len, retain`` with one row per message;
    computing the length before deduplicating keeps payloads out of the shuffle.
    """
    return messages.groupBy("topic", utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("messages"),
        F.sum("payload_len").cast("long").alias("payload_bytes"),
        F.count_if(F.col("retain")).alias("retained"),
    )


def top_topics(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest topics, ties broken by topic in byte order.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its best ``k`` and only those meet in one task.
    """
    counts = messages.groupBy("topic").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("topic").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("topic").asc()))
    return top.select(rank.cast("int").alias("rank"), "topic", "messages")


def duplicates(messages: DataFrame) -> DataFrame:
    """Sequence numbers landed more than once, with their copy count."""
    return (
        messages.groupBy("seq")
        .agg(F.count("*").alias("copies"), F.first("topic").alias("topic"))
        .filter(F.col("copies") > 1)
        .select("seq", "topic", "copies")
    )


def late_arrivals(messages: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Per topic: messages, how many arrived after a later-stamped one, and the worst lateness.

    Arrival order is ``seq``.  The latest earlier timestamp per topic is a
    running maximum computed per ``seq`` range with a carried-in value.
    """
    with_max = running_max_before(
        messages.select("topic", "seq", "ts"), ["topic"], ["seq"], "ts", number_bucket("seq", seq_bucket), "_seen"
    )
    lateness = (F.unix_micros("_seen") - F.unix_micros("ts")) / F.lit(1_000_000)
    return with_max.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(lateness > 0).alias("late"),
        F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0.0)).alias("max_lateness_s"),
    )


def retained_snapshot(messages: DataFrame) -> DataFrame:
    """The retained message per topic: latest retained by ``(ts, seq)``, unless it is empty."""
    latest = (
        messages.filter(F.col("retain"))
        .groupBy("topic")
        .agg(F.max(F.struct("ts", "seq", "payload")).alias("_r"))
    )
    return latest.filter(F.length("_r.payload") > 0).select(
        "topic", F.col("_r.seq").alias("seq"), F.col("_r.ts").alias("ts"), F.col("_r.payload").alias("payload")
    )


def payload_quality(messages_with_format: DataFrame) -> DataFrame:
    """Per topic and UTC day: JSON, Protobuf and bad readings, invalid UTF-8 and empty payloads.

    Input needs ``topic, ts, payload, format``.
    """
    return messages_with_format.groupBy("topic", utc_day("ts").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("format") == JSON).alias("json"),
        F.count_if(F.col("format") == PROTOBUF).alias("protobuf"),
        F.count_if(F.col("format") == BAD_READING).alias("bad"),
        F.count_if(utf8_text("payload").isNull()).alias("bad_utf8"),
        F.count_if(F.coalesce(F.length("payload"), F.lit(0)) == 0).alias("empty"),
    )


def distinct_topics_per_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct topics per UTC day (relative error ``rsd``).

    The sketch is idempotent under repeated rows, so no deduplication pass is
    needed, and it merges map-side.
    """
    return messages.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("topic", rsd).cast("double").alias("est_topics")
    )


def topic_activity(messages: DataFrame) -> DataFrame:
    """``topic, messages, first_ts, last_ts``; aggregated before any join with the registry."""
    return messages.groupBy("topic").agg(
        F.count("*").alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def last_seen(registry: DataFrame, activity: DataFrame) -> DataFrame:
    """Per live sensor: messages on its exact topic and their first and last time."""
    return live(registry).select("sensor_id", "topic").join(activity, "topic", "left").select(
        "sensor_id",
        "topic",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        "first_ts",
        "last_ts",
    )


def silent_sensors(
    registry: DataFrame, messages: DataFrame, window_start: Column, window_end: Column
) -> DataFrame:
    """Live sensors with no message in ``[window_start, window_end)``, with their last message ever."""
    per_topic = messages.groupBy("topic").agg(
        F.max("ts").alias("last_ts"),
        F.count_if((F.col("ts") >= window_start) & (F.col("ts") < window_end)).alias("_recent"),
    )
    return (
        live(registry)
        .select("sensor_id", "topic")
        .join(per_topic, "topic", "left")
        .filter(F.coalesce("_recent", F.lit(0)) == 0)
        .select("sensor_id", "topic", "last_ts")
    )


def deleted_sensor_traffic(sensor: DataFrame, activity: DataFrame) -> DataFrame:
    """Topics whose stored sensors are all deleted but which still carry messages.

    Id lists are collected only for those topics, never for a busy live topic.
    """
    dead = (
        sensor.groupBy(F.col("sensor_topic").alias("topic"))
        .agg(F.count_if(F.col("sensor_delete_yn") == LIVE).alias("_live"))
        .filter(F.col("_live") == 0)
        .select("topic")
    )
    ids = (
        sensor.select(F.col("sensor_topic").alias("topic"), "id")
        .join(dead, "topic", "left_semi")
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list("id")).alias("sensor_ids"))
    )
    return ids.join(activity, "topic").select("topic", "messages", "last_ts", "sensor_ids")


def enrich(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Each message with every live sensor registered on its exact topic."""
    sensors = live(registry).select("topic", "sensor_id", "sensor_type", "eqp_id")
    return messages.select("seq", "ts", "topic").join(sensors, "topic").select(
        "seq", "ts", "sensor_id", "sensor_type", "eqp_id"
    )


def date_partition_summary(stored: DataFrame) -> DataFrame:
    """Per stored date partition: messages, sequence range and distinct topics."""
    return stored.groupBy("day").agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.count_distinct("topic").alias("topics"),
    )


def with_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("day", utc_day("ts"))


def store_by_date(messages: DataFrame, path: str) -> None:
    """Write distinct messages under ``day=<UTC date>`` partitions of ``path``.

    Dynamic partition overwrite replaces exactly the dates being written, so
    writing the same input again leaves the same partitions and rows, and
    other dates stay untouched.
    """
    (
        with_day(messages)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def kafka_offset_gaps(records: DataFrame) -> DataFrame:
    """Per Kafka partition: offset range, distinct offsets, and offsets missing inside the range."""
    return (
        records.groupBy("partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_distinct("offset").alias("records"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
    )


def filter_fanout_daily(routed: DataFrame) -> DataFrame:
    """Per subscribed filter and UTC day: routed messages and the distinct topics they came from.

    Shows how much traffic each subscription pulls in, and how widely a
    wildcard filter fans out across topics.
    """
    return routed.groupBy("topic_filter", utc_day("ts").alias("day")).agg(
        F.count("*").alias("messages"), F.count_distinct("topic").alias("topics")
    )


def sensor_uptime(registry: DataFrame, messages: DataFrame, first_hour: Column, hours: int) -> DataFrame:
    """Per live sensor: hours of the period ``[first_hour, first_hour + hours)`` with traffic on its topic.

    Messages are reduced to distinct ``(topic, hour)`` pairs before the join,
    so the registry meets at most one row per topic and hour.
    """
    end = F.timestamp_micros(F.unix_micros(first_hour) + F.lit(hours * 3_600_000_000))
    active_hours = (
        messages.filter((F.col("ts") >= first_hour) & (F.col("ts") < end))
        .select("topic", utc_hour("ts").alias("hour"))
        .distinct()
        .groupBy("topic")
        .agg(F.count("*").alias("hours_with_traffic"))
    )
    return (
        live(registry)
        .select("sensor_id", "topic")
        .join(active_hours, "topic", "left")
        .select(
            "sensor_id",
            "topic",
            F.coalesce("hours_with_traffic", F.lit(0)).cast("long").alias("hours_with_traffic"),
            (F.coalesce("hours_with_traffic", F.lit(0)) / F.lit(float(hours))).alias("uptime"),
        )
    )


def multi_filter_traffic(routed: DataFrame) -> DataFrame:
    """Per exact topic: routed messages, how many went to more than one open filter at once, and the copies sent.

    ``routed`` holds one row per ``(topic_filter, seq)`` with ``topic`` and
    ``by_wildcard``.  A topic shared by several sensors' subscriptions, or
    matched by overlapping wildcards, is sent once per filter; ``deliveries``
    minus ``routed_messages`` is the traffic the overlap adds.  The first
    aggregation spreads on ``(topic, seq)``; the second runs map-side partial
    counts, so a topic holding much of the traffic does not land whole in one
    task.
    """
    per_message = routed.groupBy("topic", "seq").agg(
        F.count("*").alias("filters"), F.count_if("by_wildcard").alias("wildcard_filters")
    )
    return per_message.groupBy("topic").agg(
        F.count("*").alias("routed_messages"),
        F.count_if(F.col("filters") > 1).alias("multi_filter_messages"),
        F.sum("filters").cast("long").alias("deliveries"),
        F.sum("wildcard_filters").cast("long").alias("wildcard_deliveries"),
        F.max("filters").cast("long").alias("max_filters"),
    )
