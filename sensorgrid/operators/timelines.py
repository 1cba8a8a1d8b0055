"""Readings lined up in time: with the registry, with other measurements of a machine, and as energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_hour
from sensorgrid.operators.ordering import equal_ranges, nearest_known, previous_row, time_bucket
from sensorgrid.sources.workspace import cut_lineage

#: Sums of so many values can't overflow if each is divided by it first; a power of two loses no digit.
_HEADROOM = float(2**64)
#: Relative differences up to this come from the order in which values were added up.
_ROUNDING = 1e-12
_VERSION = ["version", "sensor_name", "sensor_type", "eqp_id", "valid_to"]


def credit_sensors(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Each reading with every sensor that held its topic, exactly so written, when it was sent.

    ``versions`` are rows of the registry's history.  A sensor that held the topic
    once is checked against that one span.  For a sensor that came back to it, the
    latest version before the reading is looked up in time order, so a reading meets
    one version of a sensor and not all.
    """
    spans = versions.filter("active AND (valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to)")
    spans = spans.select("topic", "sensor_id", "valid_from", F.struct(*_VERSION).alias("held"))
    counts = spans.groupBy("topic", "sensor_id").agg(F.count("*").alias("_spans"))
    spans = cut_lineage(spans.join(counts, ["topic", "sensor_id"]), "sensor-spans")
    held = spans.select("topic").distinct()
    rows = cut_lineage(readings.select("seq", "ts", "topic", "value").join(held, "topic", "left_semi"), "held-readings")

    once = rows.join(spans.filter("_spans = 1").drop("_spans"), "topic").filter("valid_from IS NULL OR valid_from <= ts").drop("valid_from")

    often = spans.filter("_spans > 1")
    asked = rows.join(often.select("topic", "sensor_id").distinct(), "topic").withColumn("_kind", F.lit(1))
    starts = often.select("topic", "sensor_id", F.col("valid_from").alias("ts"), F.col("held").alias("_held"), F.lit(0).alias("_kind"))
    keys, order = ["topic", "sensor_id"], ["ts", "_kind", "seq"]
    events = equal_ranges(asked.unionByName(starts, allowMissingColumns=True), keys, order, "_range")
    found = nearest_known(events, keys, order, "_held", F.col("_range"), "held").filter("_kind = 1")

    both = once.unionByName(found.select(*once.columns)).filter("held IS NOT NULL AND (held.valid_to IS NULL OR ts < held.valid_to)")
    return both.select("seq", "sensor_id", "held.version", "ts", "topic", "held.sensor_name", "held.sensor_type", "held.eqp_id", "value")


def by_machine(readings: DataFrame) -> DataFrame:
    """``eqp_id, sensor_type, hour, ts, seq, value`` of readings whose topic names measurement and machine.

    These stand before and after the first ``/``.  Broker topics, which start with
    ``$``, and topics without ``/`` are left out.
    """
    return readings.filter(F.col("topic").contains("/") & ~F.col("topic").startswith("$")).select(
        F.expr("substring(topic, instr(topic, '/') + 1)").alias("eqp_id"),
        F.substring_index("topic", "/", 1).alias("sensor_type"),
        utc_hour("ts").alias("hour"),
        "ts",
        "seq",
        "value",
    )


def equipment_timeline(readings: DataFrame, bucket_micros: int = 30 * MICROS_PER_DAY) -> DataFrame:
    """All measurements of a machine for each hour in which it sent any, with last known values carried on."""
    machine = by_machine(readings).select("eqp_id", "sensor_type", "hour", F.struct("ts", "seq", "value").alias("one"))
    measured = ["eqp_id", "sensor_type"]
    latest = machine.groupBy(*measured, "hour").agg(F.max("one").alias("one"))
    hourly = cut_lineage(latest.select(*measured, "hour", F.struct("one.ts", "one.value").alias("last")), "hourly-values")
    # The search below uses its rows twice. Only if nulls are gone before can both uses share one shuffle.
    hourly = hourly.filter("eqp_id IS NOT NULL AND sensor_type IS NOT NULL AND hour IS NOT NULL")
    hours = hourly.select("eqp_id", "hour").distinct()
    types = hourly.groupBy(*measured).agg(F.min("hour").alias("_first"))
    grid = hours.join(types, "eqp_id").filter(F.col("hour") >= F.col("_first")).join(hourly, [*measured, "hour"], "left")
    known = nearest_known(grid, measured, ["hour"], "last", time_bucket("hour", bucket_micros), "known")
    return known.select("eqp_id", "hour", "sensor_type", F.col("known.value").alias("value"), F.col("known.ts").alias("value_ts"))


def machine_correlations(readings: DataFrame, least_hours: int = 12) -> DataFrame:
    """Pearson correlation of the hourly means of each two measurements of a machine.

    A pair counts with at least ``least_hours`` hours in which both were measured,
    and if both changed.  Values are taken relative to the largest of their pair, so
    neither huge nor tiny ones are lost to the limits of floating point.
    """
    finite = by_machine(readings).filter(~F.isnan("value") & (F.abs("value") != float("inf")))
    hourly = finite.groupBy("eqp_id", "hour", "sensor_type").agg((F.avg(F.col("value") / _HEADROOM) * _HEADROOM).alias("mean"))
    hourly = cut_lineage(hourly, "hourly-means")
    first, second = (hourly.select("eqp_id", "hour", F.col("sensor_type").alias(f"type_{x}"), F.col("mean").alias(x)) for x in "ab")
    pair = ["eqp_id", "type_a", "type_b"]
    both = first.join(second, ["eqp_id", "hour"]).filter("type_a < type_b")
    largest = [F.max(F.abs(x)).over(Window.partitionBy(*pair)) for x in "ab"]
    scaled = both.select(*pair, *[F.when(most > 0, F.col(x) / most).otherwise(0.0).alias(x) for x, most in zip("ab", largest)])
    spread = [F.max(x) - F.min(x) for x in "ab"]
    together = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))  # corr fails on constant values
    found = scaled.groupBy(*pair).agg(F.count("*").alias("hours"), F.least(*spread).alias("_spread"), together.alias("_corr"))
    found = found.filter((F.col("hours") >= least_hours) & (F.col("_spread") > _ROUNDING))
    return found.select(*pair, "hours", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_corr")).alias("correlation"))


def energy_daily(readings: DataFrame) -> DataFrame:
    """Energy per power topic and UTC day in kWh, and the hours of the day that readings cover.

    A value in kW holds until the topic's next reading; what spans midnight is split.
    """
    power = readings.filter((F.col("unit") == "kW") & ~F.isnan("value") & (F.abs("value") != float("inf"))).select("topic", "ts", "seq", "value")
    order = ["ts", "seq"]
    spans = previous_row(equal_ranges(power, ["topic"], order), ["topic"], order, ["ts", "value"], F.col("range"))
    start, end = F.unix_micros("prev_ts"), F.unix_micros("ts")
    spans = spans.filter("prev_ts < ts").select("topic", F.col("prev_value").alias("kw"), start.alias("start"), end.alias("end"))
    days = F.sequence(F.floor(F.col("start") / MICROS_PER_DAY), F.floor((F.col("end") - 1) / MICROS_PER_DAY))
    split = spans.withColumn("_day", F.explode(days))
    held = F.least("end", (F.col("_day") + 1) * MICROS_PER_DAY) - F.greatest("start", F.col("_day") * MICROS_PER_DAY)
    return split.withColumn("held", held).groupBy("topic", F.date_from_unix_date(F.col("_day").cast("int")).alias("day")).agg(
        (F.sum(F.col("kw") * F.col("held")) / MICROS_PER_HOUR).alias("kwh"), (F.sum("held") / MICROS_PER_HOUR).alias("covered_h")
    )
