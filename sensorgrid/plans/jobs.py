"""Named batch jobs over a directory of platform tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is
collected.  Jobs that persist results (quarantines, registry versions,
partitioned message stores, JSON responses) write under a fresh folder in the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.

Shared steps are functions here too, so every job states its whole plan and
Catalyst sees one query per job: projections reach the Parquet scans and
repeated sub-plans reuse their exchanges.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.functions.readings import with_reading
from sensorgrid.functions.text import utf8_status, utf8_text
from sensorgrid.functions.time import utc_day
from sensorgrid.operators import archive, data_requests, delivery, readings, registry, routing, subscriptions, timelines, traffic
from sensorgrid.sources import kafka, registry_store
from sensorgrid.sources.tables import (
    BROKER_MESSAGE,
    COMMAND_LANDING,
    DATA_REQUEST,
    KAFKA_RECORD,
    SENSOR,
    SENSOR_COMMAND,
    STREAM_REQUEST,
    distinct_messages,
    read_table,
)
from sensorgrid.sources.workspace import cut_lineage, fresh_dir

# Parameters the reports are run with.
SNAPSHOT_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)
MONTH_FIRST_HOUR = datetime(2026, 3, 2, tzinfo=timezone.utc)
MONTH_LAST_HOUR = datetime(2026, 3, 31, 23, tzinfo=timezone.utc)
FINAL_DAY = (datetime(2026, 3, 31, tzinfo=timezone.utc), datetime(2026, 4, 1, tzinfo=timezone.utc))
SAMPLE_ID_LIST = "1, 3, 4, 9"
WARMUP_S = 5.0
IDLE_S = 1.0
PERIOD_S = 5.0


def ts_lit(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- inputs


def sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as exported, in its stored layout."""
    return read_table(spark, tables_dir, SENSOR)


def registry_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with the live flag as a boolean."""
    return registry.from_stored(sensor_rows(spark, tables_dir))


def commands_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry change log as landed, retried copies included."""
    return read_table(spark, tables_dir, SENSOR_COMMAND)


def requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription requests as landed."""
    return read_table(spark, tables_dir, STREAM_REQUEST)


def messages_of(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct messages with only ``columns`` (plus ``seq``) carried through the dedup shuffle."""
    raw = read_table(spark, tables_dir, BROKER_MESSAGE)
    keep = ["seq", *[c for c in columns if c != "seq"]] if columns else raw.columns
    return distinct_messages(raw.select(*keep))


def readings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded reading per distinct message."""
    return readings.reading_values(messages_of(spark, tables_dir, "ts", "topic", "payload"))


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id lists split into ordered sensor ids, or one malformed row per request."""
    return subscriptions.parse_sensor_ids(requests_of(spark, tables_dir))


def resolved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested id mapped to its topic filter against the live registry."""
    return subscriptions.resolve_requests(parsed_requests(spark, tables_dir), registry_of(spark, tables_dir))


def raw_messages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Message rows as landed, copies included, with only ``columns`` (plus ``seq``)."""
    return read_table(spark, tables_dir, BROKER_MESSAGE).select("seq", *[c for c in columns if c != "seq"])


def intervals_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription intervals, stored once: several later stages read them."""
    return cut_lineage(
        subscriptions.subscription_intervals(resolved_requests(spark, tables_dir)), "intervals"
    )


def resume_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each queue resumes: the warm-up after every accepted subscribe request for its filter."""
    subscribed = resolved_requests(spark, tables_dir).filter((F.col("status") == subscriptions.OK) & (F.col("action") == "subscribe"))
    return subscribed.select(F.col("topic").alias("topic_filter"), F.timestamp_micros(F.unix_micros("ts") + int(WARMUP_S * 1_000_000)).alias("ts"))


def deliveries_of(spark: SparkSession, tables_dir: str, intervals: DataFrame | None = None) -> DataFrame:
    """Routed valid-text messages, stored once before the ordered queue computations."""
    intervals = intervals_of(spark, tables_dir) if intervals is None else intervals
    return cut_lineage(
        routing.deliveries(raw_messages(spark, tables_dir, "ts", "topic", "payload"), intervals),
        "deliveries",
    )


def drained_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drain outcome of every delivery, stored once for the backlog reports."""
    intervals = intervals_of(spark, tables_dir)
    return cut_lineage(
        delivery.drain_until_idle(deliveries_of(spark, tables_dir, intervals), intervals, WARMUP_S, IDLE_S),
        "drained",
    )


def applied_log(spark: SparkSession, tables_dir: str) -> registry.AppliedLog:
    """The command log applied to the registry snapshot."""
    return registry.apply_commands(registry_of(spark, tables_dir), commands_of(spark, tables_dir))


# ---------------------------------------------------------------- registry jobs


def registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with the live flag as a boolean."""
    return registry_of(spark, tables_dir)


def registry_list_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live sensor with id, name, type, topic and equipment id."""
    return registry.list_live(registry_of(spark, tables_dir))


def written_records(records: DataFrame, out: str, fields: str) -> DataFrame:
    """Write the ``json`` column as JSON lines and give the lines back, led by some of their ``fields``."""
    records.select("json").write.text(out)
    lines = records.sparkSession.read.text(out).withColumnRenamed("value", "json")
    return lines.select(F.from_json("json", fields).alias("record"), "json").select("record.*", "json")


def registry_json_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list endpoint's response, written as JSON lines and returned."""
    out = fresh_dir(spark, "registry_json_list")
    return written_records(registry.to_json_list(registry_of(spark, tables_dir)), out, "sensorId bigint").toDF("sensor_id", "json")


def registry_read_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details of every sensor id named in a well-formed request, or not found."""
    ids = parsed_requests(spark, tables_dir).filter(F.col("status") == subscriptions.OK)
    return registry.lookup_ids(registry_of(spark, tables_dir), ids)


def registry_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export in the stored layout and read it back: the round trip keeps every row."""
    out = fresh_dir(spark, "registry_export")
    registry_store.export_stored(registry_of(spark, tables_dir), out)
    return spark.read.schema(sensor_rows(spark, tables_dir).schema).parquet(out)


def command_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate commands: accepted and rejected ones go to a table each, all statuses are returned."""
    checked = registry.validate_commands(commands_of(spark, tables_dir))
    checked.filter(F.col("status") != registry.OK).write.parquet(fresh_dir(spark, "command_quarantine"))
    checked.filter(F.col("status") == registry.OK).drop("status").write.parquet(fresh_dir(spark, "accepted_commands"))
    return checked.select("seq", "op", "status")


def registry_command_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of each registry command when the log is applied in order."""
    return applied_log(spark, tables_dir).statuses.select("seq", "op", "status", "sensor_id", "topic")


def registry_apply_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the log and write the result as a new registry version named by the last command."""
    commands = commands_of(spark, tables_dir)
    log = registry.apply_commands(registry_of(spark, tables_dir), commands)
    root = fresh_dir(spark, "registry_versions")
    registry_store.write_version(registry_of(spark, tables_dir), root, 0)
    registry_store.write_version(log.registry, root, commands.select(F.max("seq")).scalar())
    return registry_store.read_latest(spark, root)


def registry_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as it stood at the snapshot instant, from the commands up to then."""
    commands = commands_of(spark, tables_dir).filter(F.col("ts") <= ts_lit(SNAPSHOT_AT))
    return registry.apply_commands(registry_of(spark, tables_dir), commands).registry


def registry_create_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid creates with their new ids; the registry with the new rows is written as a new version."""
    base = registry_of(spark, tables_dir)
    commands = commands_of(spark, tables_dir)
    created = cut_lineage(registry.create_sensors(base, commands), "created_sensors")
    root = fresh_dir(spark, "registry_versions")
    registry_store.write_version(registry.append_created(base, created), root, commands.select(F.max("seq")).scalar())
    return created


def registry_update_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final fields of live sensors changed by valid update commands alone."""
    return registry.update_sensors(registry_of(spark, tables_dir), commands_of(spark, tables_dir))


def registry_delete_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after soft-deleting the live sensors named by delete commands."""
    return registry.delete_sensors(registry_of(spark, tables_dir), commands_of(spark, tables_dir))


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history, written as a table and returned."""
    base = registry_of(spark, tables_dir)
    hist = registry.history(base, registry.apply_commands(base, commands_of(spark, tables_dir)))
    out = fresh_dir(spark, "registry_history")
    hist.write.parquet(out)
    return spark.read.schema(hist.schema).parquet(out)


def registry_store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to insert or update in the relational store to bring it to the registry after all commands."""
    before = registry_of(spark, tables_dir)
    out = fresh_dir(spark, "registry_store_changes")
    registry_store.write_changes(registry.store_changes(before, applied_log(spark, tables_dir).registry), out)
    return spark.read.parquet(out)


def command_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry commands per UTC day, operation and outcome."""
    statuses = applied_log(spark, tables_dir).statuses
    return statuses.groupBy(utc_day("ts").alias("day"), "op", "status").agg(
        F.count_distinct("seq").alias("commands")
    )


def topic_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose stored topic differs from type/equipment."""
    return registry.topic_mismatches(sensor_rows(spark, tables_dir))


def shared_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics held by two or more live sensors (unsubscribing one closes it for all)."""
    return registry.shared_topics(registry_of(spark, tables_dir))


def wildcard_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sensors whose topic, used as a filter, is a wildcard or unusable."""
    return registry.wildcard_sensors(registry_of(spark, tables_dir))


def live_sensors_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live and deleted sensors, and live topics, per stored sensor type."""
    return registry.sensors_by_type(registry_of(spark, tables_dir))


def sensor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sensors grouped by shared topics or equipment, transitively."""
    return registry.sensor_groups(registry_of(spark, tables_dir))


# ---------------------------------------------------------------- subscription jobs


def parse_sensor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered sensor ids of each well-formed request; malformed requests flagged."""
    return parsed_requests(spark, tables_dir).select("seq", "pos", "sensor_id", "status")


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested id: its topic, or why the request stopped there."""
    return resolved_requests(spark, tables_dir).select("seq", "pos", "action", "sensor_id", "topic", "status")


def subscription_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open intervals during which each topic filter is subscribed."""
    return intervals_of(spark, tables_dir)


def unsubscribe_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription intervals where deleting a sensor also unsubscribes its topic."""
    base = registry_of(spark, tables_dir)
    log = registry.apply_commands(base, commands_of(spark, tables_dir))
    deletions = registry.deletion_topics(base, log)
    return subscriptions.intervals_with_deletions(resolved_requests(spark, tables_dir), deletions)


def active_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic filters subscribed at the snapshot instant, with the time they opened."""
    return subscriptions.active_at(intervals_of(spark, tables_dir), ts_lit(SNAPSHOT_AT))


def subscription_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open subscriptions at each hour of the month, with openings and closings."""
    return subscriptions.concurrency_by_hour(
        intervals_of(spark, tables_dir), ts_lit(MONTH_FIRST_HOUR), ts_lit(MONTH_LAST_HOUR)
    )


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: absent, malformed, fully resolved or stopped part-way, with counts."""
    reqs = requests_of(spark, tables_dir)
    parsed = subscriptions.parse_sensor_ids(reqs)
    resolved = subscriptions.resolve_requests(parsed, registry_of(spark, tables_dir))
    return subscriptions.request_outcomes(reqs, parsed, resolved)


def disconnect_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscriptions each unsubscribe request actually closed."""
    return subscriptions.closed_by_unsubscribe(intervals_of(spark, tables_dir))


# ---------------------------------------------------------------- routing and delivery jobs


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message routed to each open subscription whose filter matches its topic."""
    return routing.route(raw_messages(spark, tables_dir, "ts", "topic"), intervals_of(spark, tables_dir)).select(
        "topic_filter", "seq", "ts", "topic", "by_wildcard"
    )


def topic_filter_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered filters against observed topics, with each topic's distinct messages."""
    reg = registry.live(registry_of(spark, tables_dir))
    filters = reg.select(F.col("topic").alias("topic_filter")).distinct()
    activity = traffic.topic_activity(messages_of(spark, tables_dir, "ts", "topic"))
    pairs = routing.filter_topic_pairs(filters, activity.select("topic"))
    return pairs.join(activity.select("topic", "messages"), "topic").select("topic_filter", "topic", "messages")


def unregistered_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message topics that no live sensor's filter would receive."""
    reg = registry.live(registry_of(spark, tables_dir))
    filters = reg.select(F.col("topic").alias("topic_filter")).distinct()
    activity = traffic.topic_activity(messages_of(spark, tables_dir, "ts", "topic"))
    unmatched = routing.unmatched_topics(filters, activity.select("topic"))
    return activity.join(unmatched, "topic").select("topic", "messages", "first_ts", "last_ts")


def sensor_messages_for_ids(spark: SparkSession, tables_dir: str, id_list: str = SAMPLE_ID_LIST) -> DataFrame:
    """Every valid-text message of the sensors in one id list, whatever the subscription state."""
    request = spark.range(1).select(
        F.lit(0).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(subscriptions.SUBSCRIBE).alias("action"),
        F.lit(id_list).alias("sensor_ids"),
    )
    resolved = subscriptions.resolve_requests(
        subscriptions.parse_sensor_ids(request), registry_of(spark, tables_dir)
    ).filter(F.col("status") == subscriptions.OK)
    filters = resolved.select(F.col("topic").alias("topic_filter")).distinct()
    landed = read_table(spark, tables_dir, BROKER_MESSAGE)
    pairs = routing.filter_topic_pairs(filters, landed.select("topic").distinct())
    ids = resolved.select("sensor_id", F.col("topic").alias("topic_filter")).distinct()
    wanted = pairs.join(ids, "topic_filter").select("sensor_id", "topic").distinct()
    # Only messages of these sensors are compared for repeats.
    found = distinct_messages(landed.join(wanted, "topic").select("sensor_id", "seq", "ts", "payload"))
    texts = found.select("sensor_id", "seq", "ts", utf8_text("payload").alias("text"))
    return texts.filter(F.col("text").isNotNull())


def drain_until_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each queued delivery is sent by a drain with warm-up and idle cut-off."""
    return drained_of(spark, tables_dir)


def idle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of each queue separated by more than one idle second."""
    return delivery.idle_sessions(deliveries_of(spark, tables_dir), IDLE_S)


def periodic_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queue's deliveries grouped into five-second push periods."""
    return delivery.periodic_batches(deliveries_of(spark, tables_dir), PERIOD_S)


def backlog_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undelivered messages of each queue right after every enqueue."""
    return delivery.backlog_depth(drained_of(spark, tables_dir))


def backlog_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queue's greatest backlog and when it was first reached."""
    return delivery.backlog_peak(delivery.backlog_depth(drained_of(spark, tables_dir)))


def delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue: messages enqueued and delivered, and how long they waited."""
    return delivery.delivery_delay(drained_of(spark, tables_dir))


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All queues as one feed in arrival order, numbered from 1."""
    return delivery.merge_feeds(deliveries_of(spark, tables_dir))


def json_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push records as JSON lines, written and returned."""
    out = fresh_dir(spark, "json_feed")
    return written_records(delivery.json_feed(deliveries_of(spark, tables_dir)), out, "topic_filter string, seq bigint")


def interval_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed messages and payload bytes per subscription interval, zero when idle."""
    intervals = intervals_of(spark, tables_dir)
    msgs = raw_messages(spark, tables_dir, "ts", "topic", "payload").withColumn(
        "_bytes", traffic.payload_bytes()
    ).drop("payload")
    routed = routing.route(msgs, intervals, interval_columns=("open_seq",))
    usage = routed.groupBy("topic_filter", "open_seq").agg(
        F.count("*").alias("messages"), F.sum("_bytes").cast("long").alias("payload_bytes")
    )
    return intervals.select("topic_filter", "open_seq").join(usage, ["topic_filter", "open_seq"], "left").select(
        "topic_filter",
        "open_seq",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("payload_bytes", F.lit(0)).cast("long").alias("payload_bytes"),
    )


# ---------------------------------------------------------------- payload jobs


def decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message decoded as strict UTF-8, undecodable ones marked."""
    msgs = messages_of(spark, tables_dir, "payload")
    return msgs.select("seq", utf8_status("payload").alias("status"), utf8_text("payload").alias("text"))


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one log row per message to the log table and return the table."""
    msgs = messages_of(spark, tables_dir, "ts", "topic", "payload", "qos", "retain")
    rows = msgs.select(
        "seq",
        "ts",
        "topic",
        "qos",
        "retain",
        utf8_status("payload").alias("status"),
        utf8_text("payload").alias("text"),
    )
    out = fresh_dir(spark, "message_log")
    rows.write.mode("append").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def decode_protobuf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary payloads decoded as the Protobuf reading record."""
    return readings.decode_protobuf(messages_of(spark, tables_dir, "payload"))


def reading_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per distinct message from JSON text or binary payloads."""
    return readings_of(spark, tables_dir)


def reading_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count, extremes, mean and deviation per topic and hour."""
    return readings.hourly_stats(readings_of(spark, tables_dir))


def reading_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers per topic; the decoded readings are stored once because moments and rows both read them."""
    return readings.outliers(cut_lineage(readings.good_readings(readings_of(spark, tables_dir)), "readings"))


def reading_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile per topic."""
    return readings.daily_quantiles(readings_of(spark, tables_dir))


def type_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rolled up per sensor type (first topic level) and day."""
    return readings.type_daily_rollup(readings_of(spark, tables_dir))


def device_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device sample time against broker receive time per topic."""
    return readings.clock_skew(readings_of(spark, tables_dir))


def low_battery_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics whose latest reported battery level is below 20 percent."""
    return readings.low_battery(readings_of(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than an hour between consecutive messages of a topic."""
    return readings.gaps(messages_of(spark, tables_dir, "ts", "topic"))


def reading_unit_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics whose decoded unit changes over time, with the first and last unit and when it changed."""
    spans = cut_lineage(readings.unit_spans(readings_of(spark, tables_dir)), "unit_spans")
    return readings.unit_drift(spans)


def reading_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's mean reading forecast for the next hour."""
    return readings.forecast_next_hour(readings_of(spark, tables_dir))


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the per-type model, keep it as a table, and score every reading against it."""
    values = cut_lineage(readings.good_readings(readings_of(spark, tables_dir)), "readings")
    model = cut_lineage(readings.type_model(values), "anomaly_model")
    return readings.score_readings(values, model)


def payload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and broken payloads per topic and day by format."""
    msgs = messages_of(spark, tables_dir, "ts", "topic", "payload")
    with_format = with_reading(msgs).select("topic", "ts", "payload", "format")
    return traffic.payload_quality(with_format)


# ---------------------------------------------------------------- traffic jobs


def topic_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and retained messages per topic and hour."""
    rows = raw_messages(spark, tables_dir, "ts", "topic", "payload", "retain").select(
        "seq", "ts", "topic", "retain", traffic.payload_bytes().alias("payload_len")
    )
    return traffic.hourly_counts(distinct_messages(rows))


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest topics by distinct messages."""
    return traffic.top_topics(messages_of(spark, tables_dir, "topic"))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the bridge landed more than once."""
    return traffic.duplicates(read_table(spark, tables_dir, BROKER_MESSAGE).select("seq", "topic"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages that arrived after later-stamped ones, and by how much."""
    return traffic.late_arrivals(messages_of(spark, tables_dir, "ts", "topic"))


def retained_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained message a new subscriber would get per topic."""
    raw = read_table(spark, tables_dir, BROKER_MESSAGE).filter(F.col("retain"))
    return traffic.retained_snapshot(distinct_messages(raw.select("seq", "ts", "topic", "payload", "retain")))


def distinct_topics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active topics per day."""
    return traffic.distinct_topics_per_day(read_table(spark, tables_dir, BROKER_MESSAGE).select("ts", "topic"))


def sensor_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live sensor: messages on its topic and the first and last of them."""
    activity = traffic.topic_activity(messages_of(spark, tables_dir, "ts", "topic"))
    return traffic.last_seen(registry_of(spark, tables_dir), activity)


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sensors with no message during the final day."""
    start, end = FINAL_DAY
    msgs = read_table(spark, tables_dir, BROKER_MESSAGE).select("ts", "topic")
    return traffic.silent_sensors(registry_of(spark, tables_dir), msgs, ts_lit(start), ts_lit(end))


def deleted_sensor_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic still arriving on topics whose sensors are all deleted."""
    activity = traffic.topic_activity(messages_of(spark, tables_dir, "ts", "topic"))
    return traffic.deleted_sensor_traffic(sensor_rows(spark, tables_dir), activity)


def enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with the live sensors registered on its exact topic."""
    return traffic.enrich(messages_of(spark, tables_dir, "ts", "topic"), registry_of(spark, tables_dir))


def messages_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store distinct messages partitioned by UTC date, then summarise each stored partition.

    Dynamic partition overwrite replaces exactly the dates being written, so
    rewriting the same input leaves the same partitions.
    """
    out = fresh_dir(spark, "messages_by_date")
    traffic.store_by_date(messages_of(spark, tables_dir), out)
    return traffic.date_partition_summary(spark.read.parquet(out))


def kafka_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets missing inside each Kafka partition's observed range."""
    return traffic.kafka_offset_gaps(read_table(spark, tables_dir, KAFKA_RECORD).select("partition", "offset"))


def ingest_kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka records to message rows; records without a usable key are quarantined."""
    records = read_table(spark, tables_dir, KAFKA_RECORD)
    quarantine = fresh_dir(spark, "kafka_quarantine")
    kafka.quarantined(records).write.parquet(quarantine)
    return kafka.to_messages(records)


# ---------------------------------------------------------------- data requests


def data_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each data request is valid, and why not."""
    return data_requests.request_status(read_table(spark, tables_dir, DATA_REQUEST))


def query_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows answering each valid data request, also written as JSON records beside a status for every request."""
    data_request_status(spark, tables_dir).write.parquet(fresh_dir(spark, "data_answers_status"))
    answers = cut_lineage(
        data_requests.answer(
            read_table(spark, tables_dir, DATA_REQUEST),
            raw_messages(spark, tables_dir, "ts", "topic", "payload"),
            stage=cut_lineage,
        ),
        "data_answers",
    )
    records = data_requests.answer_json(answers).select("json")
    records.write.option("compression", "gzip").text(fresh_dir(spark, "data_answers_json"))
    return answers


# ---------------------------------------------------------------- command arrivals


def command_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry commands that arrived more than once: the copies, and the seconds from first to last."""
    micros = F.unix_micros("landed_ts")
    arrivals = read_table(spark, tables_dir, COMMAND_LANDING).groupBy("seq")
    found = arrivals.agg(F.count("*").alias("copies"), ((F.max(micros) - F.min(micros)) / 1e6).alias("span_s"))
    return found.where("copies > 1")


def client_command_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: arrivals, distinct commands and rejected ones, to find faulty or abusive clients."""
    sent = read_table(spark, tables_dir, COMMAND_LANDING).groupBy("client_id", "seq").agg(F.count("*").alias("landings"))
    rejected = registry_command_status(spark, tables_dir).where(F.col("status") != registry.OK).select("seq").distinct()
    marked = sent.join(rejected.withColumn("rejected", F.lit(1)), "seq", "left")
    return marked.groupBy("client_id").agg(
        F.sum("landings").alias("landings"), F.count("*").alias("commands"), F.count("rejected").alias("rejected")
    )


# ---------------------------------------------------------------- usage reports


def filter_fanout_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed messages and source topics per subscribed filter and day."""
    return traffic.filter_fanout_daily(route_messages(spark, tables_dir))


def subscription_duplicate_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: routed messages sent to more than one open filter at once, and the copies that adds."""
    return traffic.multi_filter_traffic(route_messages(spark, tables_dir))


def sensor_uptime_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the month's hours in which each live sensor's exact topic carried a message."""
    hours = int((MONTH_LAST_HOUR - MONTH_FIRST_HOUR).total_seconds() // 3600) + 1
    return traffic.sensor_uptime(
        registry_of(spark, tables_dir), raw_messages(spark, tables_dir, "ts", "topic"), ts_lit(MONTH_FIRST_HOUR), hours
    )


# ---------------------------------------------------------------- readings over time


def sensor_reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the sensors that held its topic when it was sent."""
    base = registry_of(spark, tables_dir)
    versions = registry.history(base, registry.apply_commands(base, commands_of(spark, tables_dir)))
    return timelines.credit_sensors(readings.good_readings(readings_of(spark, tables_dir)), versions)


def equipment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known value of each of a machine's measurements, for every hour in which it sent any."""
    return timelines.equipment_timeline(readings.good_readings(readings_of(spark, tables_dir)))


def machine_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each two measurements of a machine move together, hour by hour."""
    return timelines.machine_correlations(readings.good_readings(readings_of(spark, tables_dir)))


def energy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy use per power meter and day, from irregular readings."""
    return timelines.energy_daily(readings.good_readings(readings_of(spark, tables_dir)))


def telemetry_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Readings of the MQTT bridge and Kafka in one archive by date; give ``folder`` to add to an earlier one."""
    folder = folder or fresh_dir(spark, "telemetry_archive")
    archive.archive_readings(messages_of(spark, tables_dir, "ts", "topic", "payload"), read_table(spark, tables_dir, KAFKA_RECORD), folder)
    return archive.read_archive(spark, folder)
