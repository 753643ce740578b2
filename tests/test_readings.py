"""Time series of devices against plain versions, on random messages made up for these tests."""

import datetime as dt
import json
import random
from collections import defaultdict
from statistics import mean, stdev

import pytest

from rulecast.operators import readings, state, stats

START = dt.datetime(2025, 3, 1)
COLUMNS = "msg_seq BIGINT, arrived_at TIMESTAMP, route STRING, project STRING, thing_type STRING, thing_id STRING, payload STRING"


def messages(seed=3, n=1500):
    """Two devices over 20 days, in bursts and with ties in time."""
    draw, at, rows = random.Random(seed), START, []
    for seq in range(n):
        at += dt.timedelta(seconds=draw.choice([0, 1, 60, 1800, 3600, 3 * 3600]), microseconds=draw.choice([0, 1]))
        payload = {"temp": draw.gauss(20, 1) + (9 if draw.random() < 0.02 else 0), "flat": 0.1 if seq % 400 else 0.2,
                   "on": draw.random() < 0.5, "text": "7", "none": None, "deep": {"temp": 1}}
        if draw.random() < 0.3:
            del payload["on"]
        rows.append((seq, at, draw.choice(["telemetry", "alert", "state_update"]), "p", "lamp", draw.choice("ab"), payload))
    return rows + [(n, at, "telemetry", "p", "lamp", "+", {"temp": 1}), (n + 1, at, "request_device", "p", "lamp", "a", {"temp": 1})]


@pytest.fixture(scope="module")
def sent():
    return messages()


@pytest.fixture(scope="module")
def routed(spark, sent):
    shuffled = random.Random(1).sample(sent, len(sent))
    return spark.createDataFrame([(*m[:6], json.dumps(m[6])) for m in shuffled], COLUMNS).cache()


def series(sent, kinds):
    """(device, field) -> [(arrived_at, msg_seq, value)] in message order."""
    found = defaultdict(list)
    for seq, at, route, _, _, device, payload in sorted(sent, key=lambda m: (m[1], m[0])):
        for field, value in payload.items():
            if device != "+" and route != "request_device" and type(value) in kinds:
                found[device, field].append((at, seq, value))
    return found


def test_hourly_readings(routed, sent):
    want = {}
    for (device, field), values in series(sent, (int, float)).items():
        hours = defaultdict(list)
        for at, _, value in values:
            hours[at.replace(minute=0, second=0, microsecond=0)].append(value)
        want |= {(device, field, h): (len(v), min(v), max(v), pytest.approx(mean(v)), v[-1]) for h, v in hours.items()}
    got = {(r.thing_id, r.field, r.hour): tuple(r[5:]) for r in readings.device_readings_hourly(routed).collect()}
    assert got == want


@pytest.mark.parametrize("days", [1, 7])
def test_anomalies(routed, sent, days):
    want = {}
    for (_, field), values in series(sent, (int, float)).items():
        for at, seq, value in values:
            base = [v for t, _, v in values if at - dt.timedelta(days=days) <= t < at]
            if len(base) < 20:
                continue
            middle, off = (base[0], 0.0) if len(set(base)) == 1 else (mean(base), stdev(base))
            if abs(value - middle) > 3 * off:
                want[seq, field] = (value, len(base), pytest.approx(middle), pytest.approx(off))
    got = {(r.msg_seq, r.field): (r.value, r.baseline_n, r.baseline_avg, r.baseline_sd) for r in readings.reading_anomalies(routed, days).collect()}
    assert got == want and {field for _, field in want} == {"temp", "flat"}


def test_switch_times(routed, sent):
    want = defaultdict(lambda: [0.0, 0.0, 0])
    for (device, _), values in series(sent, (bool,)).items():
        for (at, _, value), (until, _, following) in zip(values, values[1:]):
            want[device, until.date()][2] += following and not value
            while at < until:
                midnight = dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time())
                want[device, at.date()][0 if value else 1] += (min(until, midnight) - at).total_seconds()
                at = midnight
    got = {(r.thing_id, r.day): [r.on_s, r.off_s, r.starts] for r in readings.device_on_time_daily(routed).collect()}
    assert got == {key: pytest.approx(row) for key, row in want.items() if row[0] + row[1] > 0}


def test_incidents(spark, routed, sent):
    """Message n is passed on n % 3 times."""
    want = []
    for device in "ab":
        last = None
        for seq, at, route, _, _, of, _ in sorted(sent, key=lambda m: (m[1], m[0])):
            if route == "alert" and of == device:
                if last is None or at - last > dt.timedelta(hours=1):
                    want.append([device, at, at, 0, 0])
                want[-1][2:] = [at, want[-1][3] + 1, want[-1][4] + seq % 3]
                last = at
    passed_on = spark.createDataFrame([(m[0],) for m in sent for _ in range(m[0] % 3)], "msg_seq BIGINT")
    got = stats.alert_incidents(routed.where("route = 'alert'"), passed_on)
    assert sorted(list(r)[2:] for r in got.collect()) == sorted(want)


def test_lag_percentiles_are_lags_that_occur(spark):
    def at(lag):
        return (START - dt.timedelta(seconds=lag)).strftime("%Y-%m-%dT%H:%M:%S.000Z")

    times = [at(5), at(5), at(-1), at(100), at(7), "2025-02-30T00:00:00.000Z", "yesterday", None, at(900)]
    rows = [(i, START, "telemetry", "p", "lamp", "a", json.dumps({"at": t})) for i, t in enumerate(times)]
    fired = spark.createDataFrame([(i,) for i in [*range(8), 0, 0]], "msg_seq BIGINT")  # the last message fired nothing
    row, = stats.rule_latency_hourly(spark.createDataFrame(rows, COLUMNS), fired).collect()
    assert tuple(row) == ("p", START, 5, -1.0, 5.0, 100.0, 100.0)


def test_age_of_states_in_replies(spark):
    minute = lambda m: START + dt.timedelta(minutes=m)
    events = [("state_update", "a", 1), ("request_device", "a", 3), ("request_type", "+", 4), ("state_update", "b", 5),
              ("request_type", "+", 6), ("request_device", "c", 7), ("request_device", "d", 8), ("state_update", "d", 9)]
    rows = [(i, minute(m), route, "p", "lamp", device, "{}") for i, (route, device, m) in enumerate(events)]
    stored = [("p", "lamp", "b", "{}", int(START.replace(tzinfo=dt.timezone.utc).timestamp())), ("p", "lamp", "c", "{}", None)]
    snapshot = spark.createDataFrame(stored, "project STRING, thing_type STRING, thing_id STRING, payload STRING, epoch_s BIGINT")
    got = state.state_request_latency(spark.createDataFrame(rows, COLUMNS), snapshot)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "request_device", 1, 120.0, 120.0), (2, "request_type", 3, 180.0, 240.0),
        (4, "request_type", 3, 60.0, 300.0), (5, "request_device", 1, None, None)]
