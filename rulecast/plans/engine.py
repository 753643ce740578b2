"""The whole engine over one batch of records.

`process_batch` is shared by the backfill (the full feed as one batch) and
the streaming engine (each micro-batch). For a batch it:

1. decodes and routes the records; rejects go to the `rejects` table and
   usable messages to `messages`;
2. logs alerts (`alerts`);
3. answers state requests as of each request and echoes every update, then
   writes the devices whose state changed (`state_changes`) or, from time to
   time, the whole next snapshot (`state`);
4. matches and evaluates message rules, writes fired mqtt/email/http actions
   to the outbox, mongodb archives to `archive`, failures to `rule_errors`;
5. fires the hourly rules whose ticks fall in the batch's time range.

Every table is written per batch and replaced whole when repeated, so a
retried batch leaves the same rows. Outbox rows carry a stable `action_id`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.operators import actions, routing, rule_sql, rules, state, time_rules
from rulecast.sinks import tables as sinks

OUTBOX_COLUMNS = ["source", "msg_seq", "rule_id", "tick", "channel", "destination", "headers", "body"]
HEADERS_TYPE = actions.HEADERS_TYPE


@dataclass
class BatchOutputs:
    outbox: DataFrame
    routed: DataFrame


def reply_rows(replies: DataFrame, source: Column, *more: str) -> DataFrame:
    """State replies in outbox form, with `more` of their columns after it."""
    return replies.select(
        source.alias("source"), "msg_seq", F.lit(None).cast("bigint").alias("rule_id"),
        F.lit(None).cast("timestamp").alias("tick"), F.lit("mqtt").alias("channel"), "destination",
        F.array().cast(HEADERS_TYPE).alias("headers"), "body", *more)


def outbox_rows(rule_actions: DataFrame | None, replies: DataFrame | None, echoes: DataFrame | None,
                timed: DataFrame | None) -> DataFrame:
    """All outgoing messages in outbox form (see OUTBOX_COLUMNS)."""
    empty = F.array().cast(HEADERS_TYPE)
    parts = []
    if rule_actions is not None:
        parts.append(rule_actions.select(
            F.lit("rule").alias("source"), "msg_seq", "rule_id", F.lit(None).cast("timestamp").alias("tick"),
            "channel", "destination", "headers", "body"))
    if replies is not None:
        parts.append(reply_rows(replies, F.lit("state_reply")))
    if echoes is not None:
        parts.append(reply_rows(echoes, F.lit("state_echo")))
    if timed is not None:
        parts.append(timed.select(
            F.lit("time_rule").alias("source"), F.lit(None).cast("bigint").alias("msg_seq"),
            F.col("time_rule_id").alias("rule_id"), "tick", F.lit("mqtt").alias("channel"), "destination",
            empty.alias("headers"), "body"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_action_id(outbox: DataFrame) -> DataFrame:
    """Outbox rows with a stable id from the fields that identify each message."""
    return outbox.withColumn("action_id", sinks.action_id(
        F.col("source"), F.col("msg_seq"), F.col("rule_id"), F.col("tick"), F.col("destination")))


def process_batch(spark: SparkSession, records: DataFrame, snapshot: DataFrame, rule_set: DataFrame,
                  time_rule_set: DataFrame, tick_table: DataFrame | None, root: str, batch_id: int,
                  work: str, whole_state: bool = True) -> BatchOutputs:
    """Run the engine on one batch of distinct records and write every sink.

    records: msg_seq, arrived_at, raw (one row per record).
    snapshot: the device state before the batch (scan_state form).
    rule_set: scan_rules form. time_rule_set: scan_time_rules form.
    tick_table: the hourly ticks this batch fires (None for none).
    whole_state: write the state of all devices, not only of those that changed.
    """
    decoded = routing.decode(records)
    routed_body = decoded.select(*routing.ROUTE_COLUMNS, F.col("raw").alias("body"))
    routed_path = f"{work}/routed"
    routed_body.write.mode("overwrite").partitionBy("route").parquet(routed_path)
    routed_body = spark.read.parquet(routed_path).select(*routing.ROUTE_COLUMNS, "body")
    routed = routed_body.drop("body")

    sinks.write_batch(routing.quarantine(routed_body), root, "rejects", batch_id)
    sinks.write_batch(routing.usable_messages(routed), root, "messages", batch_id)
    sinks.write_batch(routing.alert_records(routed), root, "alerts", batch_id)

    replies = state.state_lookup_device(routed, snapshot).select("msg_seq", "destination", "body").unionByName(
        state.state_lookup_type(routed, snapshot))
    echoes = state.state_echo(routed)
    changed = state.latest_state(routed).select(*state.DEVICE, "payload", F.unix_seconds("arrived_at").alias("epoch_s"), "msg_seq")
    sinks.write_batch(changed, root, "state_changes", batch_id)
    if whole_state:
        sinks.write_batch(state.device_state_merge(routed, snapshot), root, "state", batch_id)

    matches = rules.match_rules(routing.filter_rule_inputs(routed), rule_set)
    ev = rule_sql.evaluate(spark, matches, f"{work}/rules")
    fired = ev.results.where(F.col("n_rows") > 0).select("msg_seq", "rule_id", "result")
    dispatched = actions.dispatch_actions(fired, rule_set)
    sinks.write_batch(actions.archive_records(dispatched, routed), root, "archive", batch_id)
    errors = ev.failures.groupBy("rule_id").agg(
        F.countDistinct("msg_seq").alias("failed"), F.min("reason").alias("reason"))
    sinks.write_batch(errors, root, "rule_errors", batch_id)
    rule_out = actions.rule_actions(dispatched, rule_set)

    timed = None
    if tick_table is not None:
        due = time_rules.time_rules_due(time_rule_set, tick_table)
        timed = time_rules.time_rule_publish(due, time_rules.action_timed_publish(time_rule_set))

    outbox = with_action_id(outbox_rows(rule_out, replies, echoes, timed))
    sinks.write_batch(outbox, root, "outbox", batch_id)
    return BatchOutputs(sinks.read_table(spark, root, "outbox").where(F.col("batch_id") == batch_id), routed)
