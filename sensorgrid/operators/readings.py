"""Sensor readings decoded from payloads, and the analytic jobs over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.protobuf import with_decoded_readings
from sensorgrid.functions.readings import JSON, PROTOBUF, is_json_payload, with_reading
from sensorgrid.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day, utc_hour
from sensorgrid.operators.ordering import previous_row, time_bucket

ORDER = ["ts", "seq"]


def reading_values(messages: DataFrame) -> DataFrame:
    """``seq, ts, topic, format, eqp_id, sample_ms, value, unit, battery`` per message."""
    return with_reading(messages.select("seq", "ts", "topic", "payload")).drop("payload")


def good_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("format").isin(JSON, PROTOBUF))


def decode_protobuf(messages: DataFrame) -> DataFrame:
    """``seq, status, eqp_id, sample_ms, value, unit, battery`` for every non-JSON payload.

    NaN values are kept; undecodable records are ``bad_protobuf`` with NULL fields.
    """
    binary = with_decoded_readings(messages.filter(~is_json_payload("payload")).select("seq", "payload"))
    return binary.select(
        "seq",
        F.when(F.col("_pb_ok"), F.lit("ok")).otherwise(F.lit("bad_protobuf")).alias("status"),
        *[F.col(f"_pb_{c}").alias(c) for c in ("eqp_id", "sample_ms", "value", "unit", "battery")],
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Count, minimum, maximum, mean and sample standard deviation per topic and UTC hour."""
    return good_readings(readings).groupBy("topic", utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def outliers(readings: DataFrame, min_readings: int = 30, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their topic's mean.

    Per-topic moments are a grouped aggregate joined back on ``topic``; only
    topics with at least ``min_readings`` readings are judged.
    """
    good = good_readings(readings)
    stats = (
        good.groupBy("topic")
        .agg(F.count("*").alias("_n"), F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
        .filter((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
    )
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (
        good.join(stats, "topic")
        .filter(F.abs(F.col("value") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
        .select("seq", "topic", "value", z.alias("z"))
    )


def gaps(messages: DataFrame, min_gap_s: float = 3600.0, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Consecutive messages of a topic further apart than ``min_gap_s`` seconds."""
    with_prev = previous_row(
        messages.select("topic", "ts", "seq"), ["topic"], ORDER, ["ts"], time_bucket("ts", bucket_micros)
    )
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000)
    return (
        with_prev.filter(F.col("prev_ts").isNotNull())
        .withColumn("gap_s", gap)
        .filter(F.col("gap_s") > F.lit(min_gap_s))
        .select("topic", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_s")
    )


def daily_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 95th and 99th percentiles per topic and UTC day.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot topic is
    summarised map-side; the rank error is at most ``1 / accuracy`` of ``n``.
    """
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        good_readings(readings)
        .groupBy("topic", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("topic", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def type_daily_rollup(readings: DataFrame) -> DataFrame:
    """Per first topic level and UTC day: readings, distinct topics, mean and maximum."""
    return (
        good_readings(readings)
        .groupBy(F.substring_index("topic", "/", 1).alias("sensor_type"), utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("topic").alias("topics"),
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def clock_skew(readings: DataFrame) -> DataFrame:
    """Device sample time minus broker receive time (ms) per topic."""
    skew = F.col("sample_ms") - F.floor(F.unix_micros("ts") / 1000)
    return (
        good_readings(readings)
        .filter(F.col("sample_ms").isNotNull() & (F.col("sample_ms") != 0))
        .groupBy("topic")
        .agg(
            F.count("*").alias("n"),
            F.avg(skew).alias("avg_skew_ms"),
            F.min(skew).cast("long").alias("min_skew_ms"),
            F.max(skew).cast("long").alias("max_skew_ms"),
        )
    )


def low_battery(readings: DataFrame, below: int = 20) -> DataFrame:
    """Topics whose latest binary reading that reports a battery level is below ``below`` percent."""
    latest = (
        readings.filter((F.col("format") == PROTOBUF) & (F.col("battery") > 0))
        .groupBy("topic")
        .agg(F.max(F.struct("ts", "seq", "battery")).alias("_l"))
    )
    return latest.filter(F.col("_l.battery") < below).select(
        "topic", F.col("_l.seq").alias("seq"), F.col("_l.ts").alias("ts"), F.col("_l.battery").alias("battery")
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """``topic, hour, n, mean`` of good readings."""
    return good_readings(readings).groupBy("topic", utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean")
    )


def forecast_next_hour(readings: DataFrame, half_life_hours: float = 24.0) -> DataFrame:
    """Forecast each topic's mean reading for the hour after the last one in the data.

    A straight line is fitted to all of the topic's hourly means, in which an
    hour counts half as much as one ``half_life_hours`` later, and read one hour
    past the topic's last.  Without a slope, as with a single hour, it is level.
    """
    means = hourly_means(readings).withColumn("x", F.unix_micros("hour") / F.lit(MICROS_PER_HOUR))
    lasts = means.groupBy("topic").agg(F.max("x").alias("last"))
    next_hour = means.agg((F.max("x") + 1).alias("next"))
    age = F.col("last") - F.col("x")
    weight = F.pow(F.lit(0.5), age / F.lit(half_life_hours))
    sums = means.join(lasts, "topic").withColumns({"w": weight, "x": -age}).groupBy("topic").agg(
        F.count("*").alias("hours_used"),
        F.sum("w").alias("w"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("x"),
        (F.sum(F.col("w") * F.col("mean")) / F.sum("w")).alias("y"),
        (F.sum(F.col("w") * F.col("x") * F.col("x")) / F.sum("w")).alias("xx"),
        (F.sum(F.col("w") * F.col("x") * F.col("mean")) / F.sum("w")).alias("xy"),
    )
    spread = F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread > 1e-9, (F.col("xy") - F.col("x") * F.col("y")) / spread).otherwise(0.0)
    return sums.select(
        "topic",
        F.timestamp_micros((F.lit(next_hour.scalar()) * F.lit(MICROS_PER_HOUR)).cast("long")).alias("forecast_hour"),
        "hours_used",
        slope.alias("slope"),
        (F.col("y") + slope * (1 - F.col("x"))).alias("forecast"),
    )


def type_model(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Normal behaviour per sensor type (first topic level): median and median absolute deviation.

    Both are robust to the spikes being searched for.  The MAD needs the
    median first, so it is a second grouped pass over the readings joined to
    the per-type medians.
    """
    good = good_readings(readings).withColumn("sensor_type", F.substring_index("topic", "/", 1))
    medians = good.groupBy("sensor_type").agg(
        F.count("*").alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    mad = (
        good.join(medians.select("sensor_type", "median"), "sensor_type")
        .groupBy("sensor_type")
        .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, accuracy).alias("mad"))
    )
    return medians.join(mad, "sensor_type")


def score_readings(readings: DataFrame, model: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Robust z-score of each reading against its type's model; anomalous beyond ``threshold``.

    ``1.4826 * MAD`` estimates the standard deviation of normal data.  A type
    whose MAD is zero flags any reading that differs from its median.
    """
    good = good_readings(readings).withColumn("sensor_type", F.substring_index("topic", "/", 1))
    scale = F.lit(1.4826) * F.col("mad")
    diff = F.col("value") - F.col("median")
    score = F.when(scale > 0, diff / scale).when(diff == 0, F.lit(0.0)).otherwise(
        F.signum(diff) * F.lit(float("inf"))
    )
    return good.join(model.select("sensor_type", "median", "mad"), "sensor_type").select(
        "seq",
        "ts",
        "topic",
        "sensor_type",
        "value",
        score.alias("score"),
        (F.abs(score) > F.lit(threshold)).alias("is_anomaly"),
    )



def unit_spans(readings: DataFrame) -> DataFrame:
    """``topic, unit, first, last, n``: each unit's first and last ``(ts, seq)`` and count on a topic.

    Only decoded readings with a unit count; blank units count as missing.
    Map-side partial aggregates reduce the readings before the shuffle, so a
    topic holding much of the traffic is never sorted in one task.
    """
    order = F.struct("ts", "seq")
    return (
        good_readings(readings)
        .filter(F.trim("unit") != "")
        .groupBy("topic", "unit")
        .agg(F.min(order).alias("first"), F.max(order).alias("last"), F.count("*").alias("n"))
    )


def unit_drift(spans: DataFrame) -> DataFrame:
    """Topics whose decoded unit changes: first and last unit, and when another unit first appeared.

    ``spans`` comes from ``unit_spans`` and is read twice, so callers with an
    expensive input store it first.  Returns ``topic, units, first_unit,
    first_ts, last_unit, last_ts, changed_ts, readings`` for topics with more
    than one distinct unit; ``changed_ts`` is the earliest reading whose unit
    differs from the topic's first unit, which is the earliest first
    appearance among the topic's other units.  Ties in ``ts`` are broken by
    ``seq``.
    """
    per_topic = (
        spans.groupBy("topic")
        .agg(
            F.count("*").alias("units"),
            F.min_by("unit", "first").alias("first_unit"),
            F.min("first").alias("first"),
            F.max_by("unit", "last").alias("last_unit"),
            F.max("last").alias("last"),
            F.sum("n").alias("readings"),
        )
        .filter(F.col("units") > 1)
    )
    changed = (
        spans.join(per_topic.select("topic", "first_unit"), "topic")
        .filter(F.col("unit") != F.col("first_unit"))
        .groupBy("topic")
        .agg(F.min("first.ts").alias("changed_ts"))
    )
    return per_topic.join(changed, "topic").select(
        "topic",
        "units",
        "first_unit",
        F.col("first.ts").alias("first_ts"),
        "last_unit",
        F.col("last.ts").alias("last_ts"),
        "changed_ts",
        F.col("readings").cast("long").alias("readings"),
    )
