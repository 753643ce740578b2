"""Sinks, actions and reports on a few messages and rules made up for these tests, with results written by hand."""

import datetime as dt
import json

import pytest

from rulecast.plans import jobs

PARAMS = "params ARRAY<STRUCT<name STRING, value STRING>>"
DOCUMENT = f"project STRING, kafka_topic STRING, query STRING, action STRING, payload_schema STRING, {PARAMS}"


def at(day, hour):
    return dt.datetime(2025, 3, day, hour)


MESSAGES = [
    (at(1, 10), "$alert/p/lamp/a", {"lux": 5}),
    (at(1, 11), "$alert/p/lamp/b", {"lux": 50}),
    (at(1, 12), "$iot/p/lamp/a", {"lux": 60}),
    (at(3, 12), "$iot/p/lamp/a", {"lux": "high"}),
    (at(5, 12), "$iot/p/pump/c", {"rpm": {"now": 1}, "odd name": 1, "b`c": 2.5, "x:y": None}),
    (at(5, 12), "$iot/p/pump/c", {"rpm": {"old": 7}, "odd name": "x", "b`c": 2, "x:y": [1]}),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    feed = [(i, 0, i, when, None, json.dumps({"topic": topic, "message": [payload]})) for i, (when, topic, payload) in enumerate(MESSAGES)]
    put("feed", [*feed, feed[0]], "msg_seq BIGINT, src_partition INT, src_offset BIGINT, arrived_at TIMESTAMP, msg_key STRING, body STRING")
    put("device_state", [], "doc_id STRING, project STRING, thing_type STRING, epoch_s BIGINT, state STRING")
    put("time_rules", [(1, "twelve", "mqtt", "noon", '"hello"')],
        "time_rule_id BIGINT, bucket STRING, action STRING, republish_topic STRING, message STRING")
    post = [("url", "u"), ("number", "1"), ("key1", "K"), ("value1", "V")]
    store = [("mongoServer", "s"), ("mongoDB", "d"), ("mongoCollection", "c")]
    put("message_rules", [
        (1, "p", "$alert/p", "SELECT lux FROM message WHERE lux > 40", "http", None, post),
        (2, "p", "$alert/p", "SELECT lux FROM message", "mongodb", None, store),
        (3, "p", "$iot/p/lamp", "SELECT lux FROM message WHERE lux > 55", "mqtt", None, [("republish_topic", "out")]),
    ], f"rule_id BIGINT, {DOCUMENT}")
    put("rule_edits", [
        (1, 3, at(2, 0), "upsert", "p", "$iot/p/lamp", "SELECT lux FROM message WHERE lux = 'high'", "mqtt", None, []),
        (2, 9, at(2, 0), "upsert", "p", "$alert/p", "SELECT 1 AS one FROM message", "email", None, []),
        (3, 1, at(2, 0), "delete", "p", None, None, None, None, None),
    ], f"edit_id BIGINT, rule_id BIGINT, edited_at TIMESTAMP, op STRING, {DOCUMENT}")
    return base


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_web_posts_carry_headers(spark, folder):
    post, = jobs.action_http(spark, folder).collect()
    assert (post.msg_seq, post.rule_id, post.destination, post.body) == (1, 1, "u", '{"lux":50}')
    assert [tuple(h) for h in post.headers] == [("K", "V")]


def test_archive_holds_payloads(spark, folder):
    archived = jobs.sink_archive(spark, folder)
    assert rows(archived, "msg_seq", "rule_id", "server", "database", "collection", "payload") == [
        (0, 2, "s", "d", "c", '{"lux":5}'), (1, 2, "s", "d", "c", '{"lux":50}')]
    assert rows(jobs.archive_collection_counts(spark, folder)) == [("d", "c", dt.date(2025, 3, 1), 2)]


def test_outbox_ids_are_stable(spark, folder):
    first, again = (rows(jobs.sink_outbox(spark, folder).where("source = 'rule'"), "msg_seq", "channel", "destination", "action_id") for _ in range(2))
    assert first == again and [r[:3] for r in first] == [(1, "http", "u"), (2, "mqtt", "out")]
    assert len({r[3] for r in first}) == 2


def test_activity(spark, folder):
    """In India noon is half past six in UTC; that hour has a due rule and no message."""
    counts = {r.hour_start: (r.messages, r.rule_matches, r.time_rules_due) for r in jobs.activity_counts(
        spark, folder, ("2025-03-01 00:00:00", "2025-03-02 00:00:00")).collect()}
    assert counts == {at(1, 6): (0, 0, 1), at(1, 10): (1, 2, 0), at(1, 11): (1, 2, 0), at(1, 12): (1, 1, 0), at(3, 12): (1, 1, 0), at(5, 12): (2, 0, 0)}


def test_unhandled_alerts(spark, folder):
    """The first alert is only stored; the second is posted."""
    assert rows(jobs.unhandled_alerts(spark, folder)) == [(0, at(1, 10), "p", "lamp", "a", 2, 1)]


def test_device_outages(spark, folder):
    day = 24 * 3600.0
    assert rows(jobs.device_outages(spark, folder)) == [
        ("p", "lamp", "a", at(1, 12), at(3, 12), 2 * day), ("p", "lamp", "a", at(3, 12), None, 2 * day), ("p", "lamp", "b", at(1, 11), None, 4 * day + 3600)]


def test_rule_edit_impact(spark, folder):
    assert rows(jobs.rule_edit_impact(spark, folder)) == [
        (1, "deleted", "http", None, 1, 0, 0, 1), (3, "edited", "mqtt", "mqtt", 1, 1, 1, 1), (9, "created", None, "email", 0, 2, 2, 0)]


def test_types_merge_and_conflicts_show(spark, folder):
    """Objects merge field by field, fractions win over whole numbers, anything else becomes text."""
    data = jobs.source_json_infer(spark, folder)
    last = data.where("msg_seq = 5").first()["data"].asDict(recursive=True)
    assert last == {"b`c": 2.0, "lux": None, "odd name": "x", "rpm": {"now": None, "old": 7}, "x:y": [1]}
    assert rows(jobs.payload_type_conflicts(spark, folder)) == [
        ("lux", "number", 3, "string"), ("lux", "string", 1, "string"), ("odd name", "number", 1, "string"), ("odd name", "string", 1, "string")]
