"""Plan shapes: pushdown and pruning reach the scans, routing uses equi-joins, windows are partitioned."""

from __future__ import annotations

import contextlib
import io
import re

from sensorgrid.plans import jobs

from conftest import tables


def executed(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_routing_prunes_payload_and_avoids_nested_loops(spark):
    plan = formatted(jobs.route_messages(spark, tables("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "topic" in line]
    assert scans and all("payload" not in line for line in scans)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_time_filter_is_pushed_to_the_command_scan(spark):
    plan = formatted(jobs.registry_as_of(spark, tables("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(ts", plan)


def test_windows_over_queue_rows_are_partitioned(spark):
    for name in ("drain_until_idle", "idle_sessions", "backlog_depth", "reading_gaps", "late_arrivals"):
        plan = executed(getattr(jobs, name)(spark, tables("sf0.001")))
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert spec.strip(), f"{name} has a window over all rows"


def test_message_dedup_is_a_hash_aggregate(spark):
    plan = formatted(jobs.topic_hourly_counts(spark, tables("sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_registry_log_is_applied_once_for_deletions(spark):
    closed = jobs.unsubscribe_deleted(spark, tables("sf0.001"))
    assert "sensor_command.parquet" not in closed._jdf.queryExecution().toString()


def test_readings_are_decoded_once_for_their_sensors(spark):
    credited = jobs.sensor_reading_history(spark, tables("sf0.001"))
    assert "MapInArrow" not in credited._jdf.queryExecution().toString()


def test_hours_of_machines_are_shuffled_once_for_their_last_values(spark):
    timeline = jobs.equipment_timeline(spark, tables("sf0.001"))
    timeline.collect()
    plan = timeline._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"HashAggregate\(keys=\[eqp_id#\d+, hour#\d+\]", plan)) == 2, "the hours of a machine are gathered in two places"
    assert "ReusedExchange" in plan
