import datetime as dt

from helpers import assert_same

from rulecast.operators import state
from rulecast.plans import jobs


def test_route_messages(spark, sf001):
    cols = ["msg_seq", "arrived_at", "route", "topic", "kind", "project", "thing_type",
            "thing_id", "verb", "n", "payload"]
    assert_same(jobs.route_messages(spark, sf001), sf001, "route_messages", cols, {"payload"})


def test_route_messages_odd(spark, odd):
    cols = ["msg_seq", "route", "topic", "n", "thing_id", "payload"]
    assert_same(jobs.route_messages(spark, odd), odd, "route_messages", cols, {"payload"})


def test_scan_state(spark, odd):
    cols = ["project", "thing_type", "thing_id", "payload", "epoch_s"]
    assert_same(jobs.scan_state(spark, odd), odd, "scan_state", cols, {"payload"})


def test_latest_state(spark, sf001):
    cols = ["project", "thing_type", "thing_id", "payload", "msg_seq", "arrived_at", "updates"]
    assert_same(jobs.latest_state(spark, sf001), sf001, "latest_state", cols, {"payload"})


def test_state_lookup_device(spark, sf001):
    cols = ["msg_seq", "destination", "body", "source_seq"]
    assert_same(jobs.state_lookup_device(spark, sf001), sf001, "state_lookup_device", cols, {"body"})


def test_state_lookup_type(spark, sf001):
    cols = ["msg_seq", "destination", "body"]
    assert_same(jobs.state_lookup_type(spark, sf001), sf001, "state_lookup_type", cols, {"body"})


def test_replies_are_made_after_the_join(spark):
    """Many requests over one type: each gets the state as of then, and replies with their payloads don't pass a join."""
    at = lambda n: dt.datetime(2025, 3, 1) + dt.timedelta(minutes=n)
    rows = [(n, at(n), "request_type", "p", "t", "+", None) for n in range(250)]
    rows += [(1000, at(99.5), "state_update", "p", "t", "a", '{"x":1}'), (1001, at(149.5), "state_update", "p", "t", "a", '{"x":2}')]
    routed = spark.createDataFrame(rows, "msg_seq BIGINT, arrived_at TIMESTAMP, route STRING, project STRING, thing_type STRING, thing_id STRING, payload STRING")
    stored = spark.createDataFrame([("p", "t", "b", "{}", 1)], "project STRING, thing_type STRING, thing_id STRING, payload STRING, epoch_s BIGINT")
    replies = state.state_lookup_type(routed, stored)
    got = sorted((r["msg_seq"], r["body"]) for r in replies.collect())
    want = [(n, "{}") for n in range(250)] + [(n, '{"x":1}' if n < 150 else '{"x":2}') for n in range(100, 250)]
    assert got == sorted(want)
    plan = replies._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Generate inline") < plan.find("Join")
