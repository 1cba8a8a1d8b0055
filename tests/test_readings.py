"""Reading analytics against pandas brute force over the decoded readings."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

from sensorgrid.operators import readings
from sensorgrid.plans import jobs

from conftest import tables


@pytest.fixture(scope="module")
def decoded(spark):
    folder = tables("sf0.01")
    frame = jobs.reading_values(spark, folder).toPandas()
    frame["ts"] = pd.to_datetime(frame["ts"], utc=True)
    return folder, frame


def good(frame):
    return frame[frame["format"].isin(["json", "protobuf"])].copy()


def test_hourly_stats(spark, decoded):
    folder, frame = decoded
    g = good(frame)
    g["hour"] = g["ts"].dt.floor("h")
    want = g.groupby(["topic", "hour"])["value"].agg(["count", "min", "max", "mean", "std"])
    got = jobs.reading_hourly_stats(spark, folder).toPandas()
    got["hour"] = pd.to_datetime(got["hour"], utc=True)
    got = got.set_index(["topic", "hour"]).sort_index()
    want = want.sort_index()
    assert len(got) == len(want)
    assert (got["n"].values == want["count"].values).all()
    np.testing.assert_allclose(got["avg_value"].values, want["mean"].values, rtol=1e-9)
    np.testing.assert_allclose(got["stddev_value"].fillna(-1).values, want["std"].fillna(-1).values, rtol=1e-6)


def test_outliers(spark, decoded):
    folder, frame = decoded
    g = good(frame)
    stats = g.groupby("topic")["value"].agg(n="count", mean="mean", sd=lambda v: v.std(ddof=0))
    j = g.join(stats, on="topic")
    j = j[(j["n"] >= 30) & (j["sd"] > 0) & ((j["value"] - j["mean"]).abs() > 3 * j["sd"])]
    got = jobs.reading_outliers(spark, folder).toPandas()
    assert sorted(got["seq"]) == sorted(j["seq"])


def test_quantiles_within_rank_error(spark, decoded):
    folder, frame = decoded
    g = good(frame)
    g["day"] = g["ts"].dt.date
    got = jobs.reading_quantiles_approx(spark, folder).toPandas()
    groups = {k: np.sort(v["value"].values) for k, v in g.groupby(["topic", "day"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.topic, row.day)]
        n = len(values)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            assert lo - 1 - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_clock_skew_and_battery(spark, decoded):
    folder, frame = decoded
    g = good(frame)
    g = g[g["sample_ms"].notna() & (g["sample_ms"] != 0)].copy()
    g["skew"] = g["sample_ms"].astype("int64") - (g["ts"].astype("int64") // 1_000_000)
    want = g.groupby("topic")["skew"].agg(["count", "min", "max"])
    got = jobs.device_clock_skew(spark, folder).toPandas().set_index("topic").sort_index()
    assert (got["n"].values == want.sort_index()["count"].values).all()
    assert (got["min_skew_ms"].values == want.sort_index()["min"].values).all()

    pb = frame[(frame["format"] == "protobuf") & (frame["battery"] > 0)].sort_values(["ts", "seq"])
    last = pb.groupby("topic").tail(1)
    want_low = set(last[last["battery"] < 20]["topic"])
    assert {r.topic for r in jobs.low_battery_sensors(spark, folder).collect()} == want_low


def test_type_rollup(spark, decoded):
    folder, frame = decoded
    g = good(frame)
    g["sensor_type"] = g["topic"].str.split("/").str[0]
    g["day"] = g["ts"].dt.date
    want = g.groupby(["sensor_type", "day"]).agg(n=("value", "count"), topics=("topic", "nunique"))
    got = jobs.type_daily_rollup(spark, folder).toPandas().set_index(["sensor_type", "day"]).sort_index()
    assert (got["n"].values == want.sort_index()["n"].values).all()
    assert (got["topics"].values == want.sort_index()["topics"].values).all()


def test_forecast_matches_weighted_least_squares(spark, decoded):
    folder, frame = decoded
    g = good(frame)
    g["hour"] = g["ts"].dt.floor("h")
    means = g.groupby(["topic", "hour"])["value"].mean().rename("mean").reset_index()
    got = {r.topic: r for r in jobs.reading_forecast(spark, folder).collect()}
    for topic, part in list(means.groupby("topic"))[:40]:
        x = (part["hour"] - part["hour"].max()).dt.total_seconds().values / 3600
        if len(part) > 1:
            slope, level = np.polyfit(x, part["mean"].values, 1, w=0.5 ** (-x / 48))
        else:
            slope, level = 0.0, part["mean"].iloc[0]
        assert math.isclose(got[topic].forecast, level + slope, rel_tol=1e-6, abs_tol=1e-6)


def test_forecast_holds_out_a_trend(spark):
    hours = pd.date_range("2026-03-02", periods=30, freq="h", tz="UTC")
    rows = [(i, h.to_pydatetime(), "t/1", "json", None, None, 2.0 * i + 1.0, None, None) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, topic string, format string, eqp_id string, "
                                     "sample_ms long, value double, unit string, battery long")
    train = df.filter(df.seq < 29)
    got = readings.forecast_next_hour(train).collect()[0]
    assert math.isclose(got.forecast, 2.0 * 29 + 1.0, rel_tol=1e-9)


def test_anomaly_model_flags_injected_spikes(spark):
    base = np.random.default_rng(7).normal(50.0, 1.0, 400)
    values = list(base) + [50.0 * 10, -40.0]
    rows = [(i, pd.Timestamp("2026-03-02", tz="UTC").to_pydatetime(), "vib/e1" if i % 2 else "vib/e2", "protobuf",
             "e", 0, float(v), "mm/s", 50) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, topic string, format string, eqp_id string, "
                                     "sample_ms long, value double, unit string, battery long")
    scored = readings.score_readings(df, readings.type_model(df)).collect()
    flagged = {r.seq for r in scored if r.is_anomaly}
    assert flagged == {400, 401}


def drift_by_scan(rows):
    """Unit drift by walking each topic's good readings in (ts, seq) order."""
    by_topic: dict = {}
    for r in rows:
        if r["format"] in ("json", "protobuf") and r["unit"] is not None and r["unit"].strip() != "":
            by_topic.setdefault(r["topic"], []).append(r)
    out = {}
    for topic, rs in by_topic.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        units = {r["unit"] for r in rs}
        if len(units) < 2:
            continue
        changed = next(r["ts"] for r in rs if r["unit"] != rs[0]["unit"])
        out[topic] = dict(topic=topic, units=len(units), first_unit=rs[0]["unit"], first_ts=rs[0]["ts"],
                          last_unit=rs[-1]["unit"], last_ts=rs[-1]["ts"], changed_ts=changed, readings=len(rs))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unit_drift_equals_sequential_scan(spark, scale):
    folder = tables(scale)
    want = drift_by_scan([r.asDict() for r in jobs.reading_values(spark, folder).collect()])
    got = {r.topic: r.asDict() for r in jobs.reading_unit_drift(spark, folder).collect()}
    assert got == want


def test_unit_drift_hand_written(spark):
    t = [datetime(2026, 3, 2, 0, m, tzinfo=timezone.utc) for m in range(6)]
    rows = [
        (1, t[0], "a", "json", "C"),
        (2, t[1], "a", "json", " "),  # a blank unit is missing, not a change
        (4, t[2], "a", "json", "K"),
        (3, t[2], "a", "protobuf", "F"),  # same instant as seq 4: seq 3 comes first
        (5, t[3], "a", "bad", "X"),  # undecodable rows carry no unit
        (6, t[4], "a", "json", "C"),
        (7, t[0], "b", "json", "ppm"),
        (8, t[5], "b", "json", "ppm"),
        (9, t[1], "c", "json", None),
    ]
    frame = spark.createDataFrame(rows, "seq long, ts timestamp, topic string, format string, unit string")
    got = [r.asDict() for r in readings.unit_drift(readings.unit_spans(frame)).collect()]
    assert got == [dict(topic="a", units=3, first_unit="C", first_ts=t[0].replace(tzinfo=None), last_unit="C",
                        last_ts=t[4].replace(tzinfo=None), changed_ts=t[2].replace(tzinfo=None), readings=4)]
