"""Jobs that write tables: what the tables hold is what the job returns."""

import datetime as dt
import json

import pytest

from rulecast.plans import jobs
from rulecast.sinks import tables as sinks

PARAMS = "params ARRAY<STRUCT<name STRING, value STRING>>"
RULE = f"project STRING, kafka_topic STRING, query STRING, action STRING, payload_schema STRING, {PARAMS}"


@pytest.fixture
def written(monkeypatch):
    """Names the folder that each job writes to."""
    roots = []
    make = jobs.work_dir
    monkeypatch.setattr(jobs, "work_dir", lambda spark, name: roots.append(make(spark, name)) or roots[-1])
    return lambda spark, table: sinks.read_table(spark, roots[-1], table)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A few messages, states and rules made up for these tests."""
    base = str(tmp_path_factory.mktemp("tables"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    at = lambda minute: dt.datetime(2025, 3, 1, 10, minute)
    body = lambda topic, *payload: json.dumps({"topic": topic, "message": list(payload)})
    bodies = [
        body("$state/p/lamp/a/update", {"lux": 5}),
        body("$state/p/lamp/a/request", {}),
        body("$state/p/lamp/+/request", {}),
        body("$iot/p/lamp/a", {"lux": 9}),
        "{broken",
    ]
    put("feed", [(i, 0, i, at(i), None, text) for i, text in enumerate(bodies)],
        "msg_seq BIGINT, src_partition INT, src_offset BIGINT, arrived_at TIMESTAMP, msg_key STRING, body STRING")
    put("device_state", [("p/lamp/b", "p", "lamp", 7, '[{"lux":1}]')],
        "doc_id STRING, project STRING, thing_type STRING, epoch_s BIGINT, state STRING")
    rule = ("p", "$iot/p/lamp/a", "SELECT lux FROM message", "mqtt", None, [("republish_topic", "out")])
    put("message_rules", [(1, *rule), (2, *rule)], f"rule_id BIGINT, {RULE}")
    put("rule_edits", [(1, 2, at(0), "delete", "p", None, None, None, None, None), (2, 3, at(1), "upsert", *rule)],
        f"edit_id BIGINT, rule_id BIGINT, edited_at TIMESTAMP, op STRING, {RULE}")
    return base


def test_state_replies_are_in_the_outbox(spark, folder, written):
    found = {(r["msg_seq"], r["kind"], r["destination"], r["body"]) for r in jobs.state_reply_job(spark, folder).collect()}
    a, b = "$state/p/lamp/a/response", "$state/p/lamp/b/response"
    assert {row[:3] for row in found} == {(0, "echo", a), (1, "device", a), (2, "type", a), (2, "type", b)}
    outbox = written(spark, "outbox").collect()
    assert {(r["msg_seq"], r["kind"], r["destination"], r["body"]) for r in outbox} == found
    assert {r["source"] for r in outbox if r["kind"] == "echo"} == {"state_echo"}
    assert len({r["action_id"] for r in outbox}) == 4


def test_snapshot_is_written(spark, folder, written):
    found = {(r["thing_id"], r["payload"], r["msg_seq"]) for r in jobs.device_state_merge(spark, folder).collect()}
    assert found == {("a", '{"lux":5}', 0), ("b", '{"lux":1}', None)}
    assert written(spark, "state").count() == 2


def test_edited_rules_are_written(spark, folder, written):
    found = {(r["rule_id"], r["edit_id"]) for r in jobs.rule_store_upsert(spark, folder).collect()}
    assert found == {(1, None), (3, 2)}
    assert {r["rule_id"] for r in written(spark, "rules").collect()} == {1, 3}


def test_ingestion_counts_routes(spark, folder, written):
    assert jobs.ingest_feed(spark, folder).count() == 4
    counts = {r["route"]: r["messages"] for r in written(spark, "route_counts").collect()}
    assert counts == {"state_update": 1, "request_device": 1, "request_type": 1, "telemetry": 1, "bad_json": 1}


def test_rule_actions_are_in_the_outbox(spark, folder, written):
    found = jobs.message_rule_actions(spark, folder).collect()
    assert {(r["msg_seq"], r["rule_id"], r["channel"], r["destination"]) for r in found} == {(3, 1, "mqtt", "out"), (3, 2, "mqtt", "out")}
    assert {(r["source"], r["rule_id"]) for r in written(spark, "outbox").collect()} == {("rule", 1), ("rule", 2)}
