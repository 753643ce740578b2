"""Batch jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the engine's tables
(`feed`, `device_state`, `message_rules`, `rule_edits`, `time_rules`, one
Parquet file each) and returns a DataFrame. Jobs that write tables write
under the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.functions import json as J
from rulecast.operators import actions, readings, routing, rule_sql, rules, state, stats, time_rules
from rulecast.plans import engine
from rulecast.session import configure, work_dir
from rulecast.sinks import tables as sinks
from rulecast.sources import tables


# The zone whose local hours name the time-rule buckets.
LOCAL_ZONE = "Asia/Kolkata"

# The hours [start, end) that hourly rules fire for unless a caller names others, in UTC.
SPAN = ("2025-03-01 00:00:00", "2025-03-29 00:00:00")


def _routed(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return routing.route_messages(tables.read_feed(spark, base))


def _routed_table(spark: SparkSession, base: str) -> DataFrame:
    """The routed feed written once under the checkpoint folder, partitioned by
    route, for jobs that read it several times: each read then prunes to the
    routes and columns it needs instead of decoding the feed again."""
    path = work_dir(spark, "routed")
    _routed(spark, base).write.partitionBy("route").parquet(path)
    return spark.read.parquet(path).select(*routing.ROUTE_COLUMNS)


def _written(spark: SparkSession, rows: DataFrame, root: str, table: str) -> DataFrame:
    """Write the rows as the only batch of a sink table; returns them as read back."""
    sinks.write_batch(rows, root, table, 0)
    return sinks.read_table(spark, root, table).select(rows.columns)


def _snapshot(spark: SparkSession, base: str) -> DataFrame:
    return state.scan_state(tables.read_table(spark, base, "device_state"))


# ---- reading and routing -------------------------------------------------

def source_messages(spark: SparkSession, base: str) -> DataFrame:
    """Broker records with a declared schema, redelivered copies removed."""
    configure(spark)
    return tables.source_messages(tables.read_feed(spark, base))


def route_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record decoded and given exactly one route."""
    return _routed(spark, base)


def filter_valid_json(spark: SparkSession, base: str) -> DataFrame:
    """Records whose body is one valid JSON value."""
    configure(spark)
    return routing.filter_valid_json(tables.read_feed(spark, base))


def project_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Topic and message list of each valid envelope."""
    configure(spark)
    return routing.project_envelope(tables.read_feed(spark, base))


def parse_topic(spark: SparkSession, base: str) -> DataFrame:
    """Named segments of every envelope topic."""
    configure(spark)
    return routing.parse_topic(tables.read_feed(spark, base))


def first_payload(spark: SparkSession, base: str) -> DataFrame:
    """First payload of each envelope, checked to be an object."""
    configure(spark)
    return routing.first_payload(tables.read_feed(spark, base))


def filter_state_requests(spark: SparkSession, base: str) -> DataFrame:
    """State requests the engine answers: one device or a whole type."""
    return routing.filter_state_requests(_routed(spark, base))


def filter_rule_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Messages message rules may see: alerts, state updates and telemetry."""
    return routing.filter_rule_inputs(_routed(spark, base))


def alert_records(spark: SparkSession, base: str) -> DataFrame:
    """One alert log record per alert message."""
    return routing.alert_records(_routed(spark, base))


def state_records(spark: SparkSession, base: str) -> DataFrame:
    """One state document per accepted state update."""
    return routing.state_records(_routed(spark, base))


# ---- device state --------------------------------------------------------

def scan_state(spark: SparkSession, base: str) -> DataFrame:
    """Stored device state, one usable state per device."""
    configure(spark)
    return _snapshot(spark, base)


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Each device's last reported state from the feed's updates."""
    return state.latest_state(_routed(spark, base))


def state_lookup_device(spark: SparkSession, base: str) -> DataFrame:
    """Single-device requests answered with the state as of the request."""
    return state.state_lookup_device(_routed_table(spark, base), _snapshot(spark, base))


def state_lookup_type(spark: SparkSession, base: str) -> DataFrame:
    """Type-wide requests answered once per device holding state by then."""
    return state.state_lookup_type(_routed_table(spark, base), _snapshot(spark, base))


def state_echo(spark: SparkSession, base: str) -> DataFrame:
    """The new state published after every accepted update."""
    return state.state_echo(_routed(spark, base))


def state_reply_job(spark: SparkSession, base: str) -> DataFrame:
    """All state replies, written to the outbox: device lookups, type-wide lookups and echoes."""
    replies = state.state_replies(_routed_table(spark, base), _snapshot(spark, base))
    source = F.when(F.col("kind") == "echo", "state_echo").otherwise("state_reply")
    rows = engine.with_action_id(engine.reply_rows(replies, source, "kind"))
    return _written(spark, rows, work_dir(spark, "replies"), "outbox").select("msg_seq", "kind", "destination", "body")


def device_state_merge(spark: SparkSession, base: str) -> DataFrame:
    """The next state snapshot, written out: stored state with the feed's updates merged in."""
    merged = state.device_state_merge(_routed(spark, base), _snapshot(spark, base))
    return _written(spark, merged, work_dir(spark, "snapshot"), "state")


def reply_topic(spark: SparkSession, base: str) -> DataFrame:
    """The reply topic of every device holding state at the end of the feed."""
    return state.reply_topics(_routed_table(spark, base), _snapshot(spark, base))


def state_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state version of every device with its validity interval."""
    return state.state_history(_routed_table(spark, base), _snapshot(spark, base))


def unanswered_requests(spark: SparkSession, base: str) -> DataFrame:
    """Single-device requests that found no state."""
    return state.unanswered_requests(_routed_table(spark, base), _snapshot(spark, base))


def type_reply_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Number of replies each type-wide request produces."""
    return state.type_reply_fanout(_routed_table(spark, base), _snapshot(spark, base))


def state_request_latency(spark: SparkSession, base: str) -> DataFrame:
    """How old the states were that each answered request got."""
    return state.state_request_latency(_routed_table(spark, base), _snapshot(spark, base))


# ---- message rules -------------------------------------------------------

@dataclass
class RuleRun:
    routed: DataFrame
    rules: DataFrame
    matches: DataFrame
    evaluation: rule_sql.Evaluation
    work: str

    @property
    def fired(self) -> DataFrame:
        return self.evaluation.results.where(F.col("n_rows") > 0).select("msg_seq", "rule_id", "result")

    def dispatched(self) -> DataFrame:
        return actions.dispatch_actions(self.fired, self.rules)


def _rule_inputs(spark: SparkSession, base: str, mode: str = "substring"):
    routed = _routed(spark, base)
    scanned = rules.scan_rules(tables.read_table(spark, base, "message_rules"))
    matches = rules.match_rules(routing.filter_rule_inputs(routed), scanned, mode)
    return routed, scanned, matches


def run_rules(spark: SparkSession, base: str, with_counts: bool = False,
              rules_df: DataFrame | None = None, work: str | None = None) -> RuleRun:
    """Match and evaluate every rule over the feed; results are materialized
    under the checkpoint folder and shared by all rule outputs."""
    routed, scanned, matches = _rule_inputs(spark, base)
    if rules_df is not None:
        scanned = rules_df
        matches = rules.match_rules(routing.filter_rule_inputs(routed), scanned)
    work = work or work_dir(spark, "rules")
    ev = rule_sql.evaluate(spark, matches, work, with_counts=with_counts)
    return RuleRun(routed, scanned, matches, ev, work)


def scan_rules(spark: SparkSession, base: str) -> DataFrame:
    """Stored message rules, marked valid when complete enough to run."""
    configure(spark)
    return rules.scan_rules(tables.read_table(spark, base, "message_rules")).drop("params")


def match_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule-eligible messages paired with every rule whose pattern occurs in the topic."""
    _, _, m = _rule_inputs(spark, base)
    return m.select("msg_seq", "rule_id", "project", "topic")


def match_rules_subtree(spark: SparkSession, base: str) -> DataFrame:
    """Pairs where the topic equals the pattern or lies below it."""
    _, _, m = _rule_inputs(spark, base, "subtree")
    return m.select("msg_seq", "rule_id", "project", "topic")


def rule_sql_per_message(spark: SparkSession, base: str) -> DataFrame:
    """Each matched rule's SQL run on its one message; the first result row of fired pairs."""
    return run_rules(spark, base).fired


def rule_filter_project(spark: SparkSession, base: str) -> DataFrame:
    """Results of the rules that are plain filters and projections."""
    res = run_rules(spark, base).evaluation.results
    return res.where((F.col("form") == "simple") & (F.col("n_rows") > 0)).select("msg_seq", "rule_id", "result")


def rule_first_row(spark: SparkSession, base: str) -> DataFrame:
    """Row count and first row of every matched pair whose query runs."""
    res = run_rules(spark, base, with_counts=True).evaluation.results
    return res.select("msg_seq", "rule_id", "n_rows",
                      F.when(F.col("n_rows") > 0, F.col("result")).alias("first_row"))


def _rule_errors(run: RuleRun) -> DataFrame:
    fails = run.evaluation.failures.groupBy("rule_id").agg(
        F.countDistinct("msg_seq").alias("failed"), F.min("reason").alias("reason"))
    matched = run.evaluation.pairs.groupBy("rule_id").agg(F.count(F.lit(1)).alias("matched"))
    return fails.join(matched, "rule_id").select("rule_id", "failed", "matched", "reason")


def rule_errors(spark: SparkSession, base: str) -> DataFrame:
    """Rules whose SQL fails on some message, with how often and why."""
    return _rule_errors(run_rules(spark, base))


def dispatch_actions(spark: SparkSession, base: str) -> DataFrame:
    """Fired rules routed to the channel their action names."""
    return run_rules(spark, base).dispatched().select("msg_seq", "rule_id", "channel")


def action_republish(spark: SparkSession, base: str) -> DataFrame:
    """Fired mqtt rules as messages republished to the rule's topic."""
    return actions.action_republish(run_rules(spark, base).dispatched())


def action_email(spark: SparkSession, base: str) -> DataFrame:
    """Fired email rules as form-encoded mail requests."""
    return actions.action_email(run_rules(spark, base).dispatched())


def action_http_headers(spark: SparkSession, base: str) -> DataFrame:
    """Each http rule's numbered key/value fields as an ordered header list."""
    configure(spark)
    return actions.action_http_headers(rules.scan_rules(tables.read_table(spark, base, "message_rules")))


def action_http(spark: SparkSession, base: str) -> DataFrame:
    """Fired http rules as webhook posts with their headers."""
    run = run_rules(spark, base)
    return actions.action_http(run.dispatched(), run.rules)


def message_rule_actions(spark: SparkSession, base: str) -> DataFrame:
    """Every rule action over the feed, written to the outbox: mqtt, email and http messages.

    Also writes the archive rows of mongodb rules and the rule errors."""
    run = run_rules(spark, base)
    disp = run.dispatched()
    sinks.write_batch(actions.archive_records(disp, run.routed), run.work, "archive", 0)
    sinks.write_batch(_rule_errors(run), run.work, "rule_errors", 0)
    acts = actions.rule_actions(disp, run.rules)
    rows = engine.with_action_id(engine.outbox_rows(acts, None, None, None))
    return _written(spark, rows, run.work, "outbox").select(acts.columns)


def sink_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the payload of every fired mongodb rule; a replay adds nothing."""
    run = run_rules(spark, base)
    rows = actions.archive_records(run.dispatched(), run.routed)
    sinks.write_batch(rows, run.work, "archive", 0)
    return sinks.read_table(spark, run.work, "archive").drop("batch_id")


def rule_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per valid rule: messages matched, fired on and failed on."""
    run = run_rules(spark, base)
    matched = run.evaluation.pairs.groupBy("rule_id").agg(F.count(F.lit(1)).alias("matched"))
    fired = run.fired.groupBy("rule_id").agg(F.count(F.lit(1)).alias("fired"))
    failed = run.evaluation.failures.groupBy("rule_id").agg(F.countDistinct("msg_seq").alias("failed"))
    valid = run.rules.where(F.col("valid")).select("rule_id", "project")
    out = valid.join(matched, "rule_id", "left").join(fired, "rule_id", "left").join(failed, "rule_id", "left")
    return out.select("rule_id", "project", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                              for c in ("matched", "fired", "failed")])


def rule_fire_rates_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per project and UTC day: rule matches, how many fired, and the rate."""
    run = run_rules(spark, base)
    fired = run.fired.select("msg_seq", "rule_id", F.lit(1).alias("_f"))
    pairs = run.matches.select("msg_seq", "rule_id", "project", F.to_date("arrived_at").alias("day"))
    out = pairs.join(fired, ["msg_seq", "rule_id"], "left").groupBy("project", "day").agg(
        F.count(F.lit(1)).alias("matched"), F.count("_f").alias("fired"))
    return out.withColumn("rate", (F.col("fired") / F.col("matched")).cast("double"))


def unhandled_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that no rule passed on to anyone, with how many rules matched and fired."""
    run = run_rules(spark, base)
    passed_on = actions.rule_actions(run.dispatched(), run.rules).select("msg_seq")
    count = lambda pairs, name: pairs.groupBy("msg_seq").agg(F.count("*").alias(name))
    alerts = run.routed.where(F.col("route") == "alert").select("msg_seq", "arrived_at", *state.DEVICE)
    out = alerts.join(passed_on, "msg_seq", "left_anti").join(count(run.evaluation.pairs, "matched"), "msg_seq", "left")
    return out.join(count(run.fired, "fired"), "msg_seq", "left").fillna(0, ["matched", "fired"])


def alert_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Each device's alerts grouped into incidents, with the notifications they caused."""
    run = run_rules(spark, base)
    return stats.alert_incidents(run.routed.where(F.col("route") == "alert"), actions.rule_actions(run.dispatched(), run.rules))


def email_digest_daily(spark: SparkSession, base: str) -> DataFrame:
    """One digest per recipient and day of all mails that rules would send."""
    run = run_rules(spark, base)
    return actions.email_digest_daily(run.dispatched(), run.routed)


def rule_latency_hourly(spark: SparkSession, base: str) -> DataFrame:
    """How long messages that fired a rule took from the device's clock to arrival, per project and hour."""
    run = run_rules(spark, base)
    return stats.rule_latency_hourly(run.routed, run.fired)


def rule_edit_impact(spark: SparkSession, base: str) -> DataFrame:
    """On how many messages each edited rule would start or stop firing.

    The edited rules run in both versions, side by side in one evaluation.
    """
    stored, edits = (tables.read_table(spark, base, name) for name in ("message_rules", "rule_edits"))
    edited = edits.select("rule_id").distinct()
    before, after = (rows.select(rules.RULE_COLUMNS).join(edited, "rule_id", "left_semi")
                     for rows in (stored, rules.rule_store_upsert(stored, edits)))
    version = lambda rows, n: rows.withColumn("rule_id", 2 * F.col("rule_id") + n)
    run = run_rules(spark, base, rules_df=rules.scan_rules(version(before, 0).unionByName(version(after, 1))))
    rule, is_after = F.shiftright("rule_id", 1), F.col("rule_id").bitwiseAND(1) == 1
    fired = run.fired.groupBy(rule.alias("rule_id"), "msg_seq").agg(F.max(~is_after).alias("old"), F.max(is_after).alias("new"))
    counts = fired.groupBy("rule_id").agg(*(F.count_if(F.expr(test)).alias(name) for name, test in (
        ("fired_before", "old"), ("fired_after", "new"), ("started", "new AND NOT old"), ("stopped", "old AND NOT new"))))
    known = lambda rows, name: rows.select("rule_id", F.col("action").alias(f"action_{name}"), F.lit(True).alias(name))
    both = known(before, "before").join(known(after, "after"), "rule_id", "full")
    change = F.when(F.col("before").isNull(), "created").when(F.col("after").isNull(), "deleted").otherwise("edited")
    return both.join(counts, "rule_id", "left").fillna(0).select(
        "rule_id", change.alias("change"), "action_before", "action_after", "fired_before", "fired_after", "started", "stopped")


def archive_collection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Archived payloads per database, collection and day, counted from the stored archive."""
    archive, arrived = sink_archive(spark, base), _routed(spark, base).select("msg_seq", F.to_date("arrived_at").alias("day"))
    return archive.join(arrived, "msg_seq").groupBy("database", "collection", "day").agg(F.count("*").alias("payloads"))


def rule_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Rules saved more than once under different ids."""
    configure(spark)
    return rules.rule_duplicates(tables.read_table(spark, base, "message_rules"))


def rule_store_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The rule set after applying the edit log to the stored rules, written as the new rule table."""
    configure(spark)
    merged = rules.rule_store_upsert(tables.read_table(spark, base, "message_rules"),
                                     tables.read_table(spark, base, "rule_edits"))
    return _written(spark, merged, work_dir(spark, "rule-store"), "rules")


def row_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Matched payloads typed by the rule's declared schema, serialized back to JSON."""
    _, scanned, m = _rule_inputs(spark, base)
    return rule_sql.typed_json(m.where(F.col("payload_schema").isNotNull()), scanned)


def source_json_infer(spark: SparkSession, base: str) -> DataFrame:
    """Rule-eligible payloads typed under one schema merged across all of them."""
    msgs = routing.filter_rule_inputs(_routed(spark, base)).select("msg_seq", "project", "payload")
    return rule_sql.typed_payloads(msgs).select("msg_seq", "project", "data")


def payload_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Payload fields whose values have several JSON types, with the type they merge to."""
    return rule_sql.type_conflicts(routing.filter_rule_inputs(_routed(spark, base)))


def payload_schema_infer(spark: SparkSession, base: str) -> DataFrame:
    """Payload fields and types inferred per schema-less rule from its matches."""
    _, _, m = _rule_inputs(spark, base)
    return rule_sql.infer_rule_schemas(m.where(F.col("payload_schema").isNull()))


# ---- hourly rules --------------------------------------------------------

def _time_rules(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return time_rules.scan_time_rules(tables.read_table(spark, base, "time_rules"))


def _ticks(spark: SparkSession, span: tuple[str, str]) -> DataFrame:
    return time_rules.ticks(spark, *span, LOCAL_ZONE)


def scan_time_rules(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rules with the hour of day their bucket names."""
    return _time_rules(spark, base)


def hour_slot(spark: SparkSession, base: str) -> DataFrame:
    """Each record's local arrival hour and its bucket word."""
    configure(spark)
    return time_rules.hour_slot(tables.source_messages(tables.read_feed(spark, base)), LOCAL_ZONE)


def time_rules_due(spark: SparkSession, base: str, span: tuple[str, str] = SPAN) -> DataFrame:
    """Which hourly rules are due at each local hour of the span, with or without messages."""
    return time_rules.time_rules_due(_time_rules(spark, base), _ticks(spark, span))


def action_timed_publish(spark: SparkSession, base: str) -> DataFrame:
    """The message each hourly mqtt rule publishes."""
    return time_rules.action_timed_publish(_time_rules(spark, base))


def time_rule_publish(spark: SparkSession, base: str, span: tuple[str, str] = SPAN) -> DataFrame:
    """Every hourly rule fired once per local hour of the span, written to the outbox."""
    tr = _time_rules(spark, base)
    pub = time_rules.time_rule_publish(time_rules.time_rules_due(tr, _ticks(spark, span)),
                                       time_rules.action_timed_publish(tr))
    root = work_dir(spark, "time-rules")
    rows = engine.with_action_id(engine.outbox_rows(None, None, None, pub))
    sinks.write_batch(rows, root, "outbox", 0)
    back = sinks.read_table(spark, root, "outbox")
    return back.select(F.col("rule_id").alias("time_rule_id"), "tick", "destination", "body")


def time_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rules due, and those publishing, in each hour of the day."""
    return time_rules.time_rule_counts(spark, _time_rules(spark, base))


# ---- reports ---------------------------------------------------------------

def route_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Messages per route in each UTC hour of arrival."""
    return stats.route_counts_hourly(_routed(spark, base))


def activity_counts(spark: SparkSession, base: str, span: tuple[str, str] = SPAN) -> DataFrame:
    """Messages, rule matches and due hourly rules per UTC hour."""
    routed, _, matches = _rule_inputs(spark, base)
    due = time_rules.time_rules_due(_time_rules(spark, base), _ticks(spark, span))
    return stats.activity_counts(routed, matches, due)


def redelivery_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once, per broker partition."""
    configure(spark)
    return stats.redelivery_duplicates(tables.read_feed(spark, base))


def producer_retries(spark: SparkSession, base: str) -> DataFrame:
    """Messages repeating an earlier body within a minute."""
    configure(spark)
    return stats.producer_retries(tables.source_messages(tables.read_feed(spark, base)))


def late_device_time(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose device time lags arrival by more than an hour."""
    return stats.late_device_time(_routed(spark, base))


def device_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each device's last arrival, message count and last route."""
    return stats.device_last_seen(_routed(spark, base))


def device_outages(spark: SparkSession, base: str) -> DataFrame:
    """Every silence of more than 24 hours of each device."""
    return stats.device_outages(_routed(spark, base))


def device_readings_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric reading of every device as an hourly time series."""
    return readings.device_readings_hourly(_routed(spark, base))


def reading_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings far outside the device's own range of the week before."""
    return readings.reading_anomalies(_routed(spark, base))


def device_on_time_daily(spark: SparkSession, base: str) -> DataFrame:
    """How long and how often each switch of a device was on per day."""
    return readings.device_on_time_daily(_routed(spark, base))


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Stored devices that sent nothing during the feed."""
    return stats.silent_devices(_routed(spark, base), _snapshot(spark, base))


def hot_device_skew(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest devices and their share of traffic."""
    return stats.hot_device_skew(_routed(spark, base))


def alert_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per project, device and day."""
    return stats.alert_counts_daily(routing.alert_records(_routed(spark, base)))


def project_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each project's daily messages, devices, alerts, updates and requests."""
    return stats.project_traffic_daily(_routed(spark, base))


def approx_devices_per_project(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active devices per project and day."""
    return stats.approx_devices_per_project(_routed(spark, base))


def approx_reading_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated quantiles of each device type's main reading."""
    return stats.approx_reading_quantiles(_routed(spark, base))


def approx_top_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices sending more than one percent of messages."""
    return stats.approx_top_devices(_routed(spark, base))


def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Payload field presence, nulls and JSON kinds per device type."""
    return stats.payload_field_profile(_routed(spark, base))


def unwrap_json_field(spark: SparkSession, base: str) -> DataFrame:
    """Values of stored documents extracted by JSON path."""
    configure(spark)

    st = tables.read_table(spark, base, "device_state")
    tr = tables.read_table(spark, base, "time_rules")
    sv = J.parse(F.col("state"))
    first = F.when(F.to_json(sv).startswith("["), F.to_json(J.get(sv, "$[0]")))
    states = st.select(F.lit("state").alias("kind"), F.col("doc_id").alias("id"), first.alias("value"))
    msgs = tr.select(F.lit("time_rule").alias("kind"), F.col("time_rule_id").cast("string").alias("id"),
                     J.unwrap(J.parse(F.col("message"))).alias("value"))
    return states.unionByName(msgs)


# ---- sinks and the whole engine -------------------------------------------

def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Records the engine cannot use, with the reason; also written to the rejects table."""
    configure(spark)
    rej = routing.quarantine(routing.routed_with_body(tables.read_feed(spark, base)))
    root = work_dir(spark, "quarantine")
    sinks.write_batch(rej, root, "rejects", 0)
    return sinks.read_table(spark, root, "rejects").drop("batch_id")


def ingest_feed(spark: SparkSession, base: str) -> DataFrame:
    """Decode and route the feed; store usable messages, quarantine the rest and count both by route."""
    configure(spark)
    routed_body = routing.routed_with_body(tables.read_feed(spark, base))
    root = work_dir(spark, "ingest")
    sinks.write_batch(routing.usable_messages(routed_body.drop("body")), root, "messages", 0)
    sinks.write_batch(routing.quarantine(routed_body), root, "rejects", 0)
    messages = sinks.read_table(spark, root, "messages").select(*routing.ROUTE_COLUMNS)
    routes = messages.select("route").unionAll(sinks.read_table(spark, root, "rejects").select("reason"))
    sinks.write_batch(routes.groupBy("route").agg(F.count("*").alias("messages")), root, "route_counts", 0)
    return messages


def sink_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert records appended to the per-project log; a replay adds nothing."""
    alerts = routing.alert_records(_routed(spark, base))
    root = work_dir(spark, "alerts")
    sinks.write_batch(alerts, root, "alerts", 0)
    return sinks.read_table(spark, root, "alerts").select(
        "project", "msg_seq", "arrived_at", "device_name", "message")


def sink_state(spark: SparkSession, base: str) -> DataFrame:
    """The merged state written back as stored documents; rewriting is idempotent."""
    docs = state.state_documents(state.device_state_merge(_routed(spark, base), _snapshot(spark, base)))
    root = work_dir(spark, "state")
    sinks.write_batch(docs, root, "state", 0)
    return sinks.read_table(spark, root, "state").select("doc_id", "project", "thing_type", "epoch_s", "state")


def backfill(spark: SparkSession, base: str, span: tuple[str, str] = SPAN) -> tuple[DataFrame, str, DataFrame]:
    """Run the whole engine once over the full feed. Returns the outbox as
    read back, the folder holding every sink table, and the routed feed."""
    configure(spark)
    root = work_dir(spark, "engine")
    records = tables.source_messages(tables.read_feed(spark, base))
    out = engine.process_batch(
        spark, records, _snapshot(spark, base),
        rules.scan_rules(tables.read_table(spark, base, "message_rules")),
        _time_rules(spark, base), _ticks(spark, span), root, 0, f"{root}/_work")
    sinks.write_batch(state.state_documents(sinks.read_table(spark, root, "state")), root, "state_documents", 0)
    return out.outbox, root, out.routed


def rules_engine_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every outgoing message of one batch run of the whole engine."""
    outbox, _, _ = backfill(spark, base)
    return outbox.select(*engine.OUTBOX_COLUMNS)


def sink_outbox(spark: SparkSession, base: str) -> DataFrame:
    """The outbox as written, with stable action ids."""
    outbox, _, _ = backfill(spark, base)
    return outbox.select(*engine.OUTBOX_COLUMNS, "action_id")


def outbox_channel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Outgoing messages per source, channel and project."""
    outbox, _, routed = backfill(spark, base)
    proj = routed.select("msg_seq", "project")
    return outbox.join(proj, "msg_seq", "left").groupBy("source", "channel", "project").agg(
        F.count(F.lit(1)).alias("rows"))
