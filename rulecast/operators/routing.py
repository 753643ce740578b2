"""Decode broker records and give each exactly one route by its topic.

Routes, first match wins (comparisons exact, no trimming or case folding):

    bad_json         body is null or not one valid JSON value
    bad_topic        no string "topic", or fewer than three segments
    state_response   state, 5 segments, verb response
    request_ignored  state, 5 segments, verb request, type '+'
    request_type     state, 5 segments, verb request, id '+'
    request_device   state, 5 segments, verb request
    bad_payload      the first element of "message" is missing or not an object
    alert            alert, 4 segments
    state_update     state, 5 segments, verb update, neither type nor id '+'
    telemetry        anything else (wildcard updates, alerts of other lengths ...)

Requests need no payload: they are routed before the payload is checked.
Every function here is a narrow transformation except the copy removal in
`route_messages`, which shuffles once on msg_seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecast.functions import json as J
from rulecast.functions.topic import named_segments
from rulecast.sources.tables import source_messages

REJECT_ROUTES = ("bad_json", "bad_topic", "bad_payload")
REQUEST_ROUTES = ("request_device", "request_type")
RULE_ROUTES = ("alert", "state_update", "telemetry")

ROUTE_COLUMNS = [
    "msg_seq", "arrived_at", "route", "topic", "kind", "project", "thing_type",
    "thing_id", "verb", "n", "payload",
]


def _route(valid: Column, topic: Column, n: Column, kind: Column, thing_type: Column,
           thing_id: Column, verb: Column, payload_is_object: Column) -> Column:
    state5 = (kind == "state") & (n == 5)
    request = state5 & (verb == "request")
    return (
        F.when(~valid, "bad_json")
        .when(topic.isNull() | (n < 3), "bad_topic")
        .when(state5 & (verb == "response"), "state_response")
        .when(request & (thing_type == "+"), "request_ignored")
        .when(request & (thing_id == "+"), "request_type")
        .when(request, "request_device")
        .when(~payload_is_object, "bad_payload")
        .when((kind == "alert") & (n == 4), "alert")
        .when(state5 & (verb == "update") & (thing_type != "+") & (thing_id != "+"), "state_update")
        .otherwise("telemetry")
    )


def decode(records: DataFrame, body: str = "raw") -> DataFrame:
    """Add envelope columns and the route to records holding a JSON `body` column.

    Adds: valid, topic, n, kind, project, thing_type, thing_id, verb,
    message (JSON text of the top-level "message"), n_elements, payload
    (first element as JSON text when it is an object) and route.
    """
    v = J.parse(F.col(body))
    decoded = records.withColumn("_v", v).withColumn("valid", F.col("_v").isNotNull())
    topic = J.as_string(J.get(F.col("_v"), "$.topic"))
    first = J.get(F.col("_v"), "$.message[0]")
    decoded = (
        decoded.withColumn("topic", topic)
        .withColumn("_first", F.to_json(first))
        .select("*", *named_segments(F.col("topic")))
        .withColumn("payload", F.when(F.col("_first").startswith("{"), F.col("_first")))
    )
    route = _route(
        F.col("valid"), F.col("topic"), F.col("n"), F.col("kind"), F.col("thing_type"),
        F.col("thing_id"), F.col("verb"), F.col("payload").isNotNull(),
    )
    # A test that always holds, but which Spark can't move: without it a filter on
    # the route would be copied into the decoding and parse the record many times.
    decoded = decoded.withColumn("route", F.when(F.spark_partition_id() >= 0, route))
    # The payload is only read on routes that go past the payload check.
    keep_payload = ~F.col("route").isin("bad_json", "bad_topic", "state_response",
                                         "request_ignored", "request_type",
                                         "request_device", "bad_payload")
    return decoded.withColumn("payload", F.when(keep_payload, F.col("payload"))).drop("_first")


def _records(feed: DataFrame) -> DataFrame:
    return feed.select("msg_seq", "arrived_at", F.col("body").alias("raw"))


def route_messages(feed: DataFrame) -> DataFrame:
    """One routed row per distinct broker record (see module doc).

    Records are decoded before redelivered copies are dropped. Copies share their
    route, so a later filter on the route applies before the shuffle: jobs that
    read one route move only its messages.
    """
    return decode(_records(feed)).select(*ROUTE_COLUMNS).dropDuplicates(["msg_seq", "route"])


def routed_with_body(feed: DataFrame) -> DataFrame:
    """Routed rows that also keep the raw body, for quarantine and ingestion."""
    return decode(_records(feed)).select(*ROUTE_COLUMNS, F.col("raw").alias("body")).dropDuplicates(["msg_seq", "route"])


def filter_valid_json(feed: DataFrame) -> DataFrame:
    """Records whose body is one valid JSON value, body unchanged."""
    src = source_messages(feed)
    return src.where(J.parse(F.col("raw")).isNotNull()).select("msg_seq", F.col("raw").alias("body"))


def project_envelope(feed: DataFrame) -> DataFrame:
    """Topic (when a JSON string) and the JSON text of "message" of valid envelopes."""
    src = source_messages(feed).withColumn("_v", J.parse(F.col("raw"))).where(F.col("_v").isNotNull())
    return src.select(
        "msg_seq",
        J.as_string(J.get(F.col("_v"), "$.topic")).alias("topic"),
        F.to_json(J.get(F.col("_v"), "$.message")).alias("message"),
    )


def parse_topic(feed: DataFrame) -> DataFrame:
    """Named topic segments of every valid envelope with a string topic."""
    env = project_envelope(feed).where(F.col("topic").isNotNull())
    return env.select("msg_seq", "topic", *named_segments(F.col("topic"))).select(
        "msg_seq", "topic", "n", "kind", "project", "thing_type", "thing_id", "verb"
    )


def first_payload(feed: DataFrame) -> DataFrame:
    """First element of the message list of envelopes that carry one, checked to be an object."""
    src = source_messages(feed).withColumn("_v", J.parse(F.col("raw"))).where(F.col("_v").isNotNull())
    msg = J.get(F.col("_v"), "$.message")
    src = src.withColumn("_m", msg).where(F.col("_m").isNotNull())
    first = F.to_json(J.get(F.col("_m"), "$[0]"))
    n_el = F.size(F.try_variant_get(F.col("_m"), "$", "array<variant>"))
    out = src.select(
        "msg_seq",
        F.when(n_el >= 0, n_el).cast("int").alias("n_elements"),
        F.when(first.startswith("{"), first).alias("payload"),
    )
    return out.withColumn("is_object", F.col("payload").isNotNull())


def filter_state_requests(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route").isin(*REQUEST_ROUTES)).select(
        "msg_seq", "arrived_at", "route", "project", "thing_type", "thing_id"
    )


def filter_rule_inputs(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route").isin(*RULE_ROUTES)).select(
        "msg_seq", "arrived_at", "route", "project", "topic", "payload"
    )


def alert_records(routed: DataFrame) -> DataFrame:
    """One alert log record per alert message, stamped with its broker time."""
    return routed.where(F.col("route") == "alert").select(
        "project", "msg_seq", "arrived_at",
        F.concat(F.col("thing_type"), F.lit("/"), F.col("thing_id")).alias("device_name"),
        F.array(F.col("payload")).alias("message"),
    )


def state_records(routed: DataFrame) -> DataFrame:
    """One stored-state document per accepted state update."""
    return routed.where(F.col("route") == "state_update").select(
        "msg_seq",
        F.concat_ws("/", "project", "thing_type", "thing_id").alias("doc_id"),
        "project", "thing_type", "thing_id",
        F.unix_seconds(F.col("arrived_at")).alias("epoch_s"),
        F.concat(F.lit("["), F.col("payload"), F.lit("]")).alias("state"),
    )


def quarantine(routed_body: DataFrame) -> DataFrame:
    """Records the engine cannot use, with the route that rejected them as the reason."""
    return routed_body.where(F.col("route").isin(*REJECT_ROUTES)).select(
        "msg_seq", "arrived_at", "body", F.col("route").alias("reason")
    )


def usable_messages(routed: DataFrame) -> DataFrame:
    return routed.where(~F.col("route").isin(*REJECT_ROUTES))
