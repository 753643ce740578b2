"""The engine on a live feed: Structured Streaming jobs over broker records.

Every job reads a streaming DataFrame in the feed layout (see
`rulecast.sources.tables.read_feed_stream` and `read_kafka_feed`), removes
redelivered copies with a checkpointed `dropDuplicates` on `msg_seq`, and
writes its tables so that a restart from the checkpoint, or a micro-batch
executed twice, leaves every row exactly once:

* single-table outputs in append mode use the Parquet file sink, whose
  commit log makes them exactly-once;
* multi-table outputs use `foreachBatch` and `sinks.write_batch`, which
  replaces a batch's folder when the same batch id is written again;
* running aggregates use update mode and write each batch's changed rows
  under its batch id; readers take the newest version of each key.

`start_*` functions start a query and return the `StreamingQuery`;
`read_*` functions read a job's result table back. `trigger` is passed to
`DataStreamWriter.trigger` (default: a micro-batch every second; tests use
`{"availableNow": True}`). Spark turns adaptive plans off in a stream's own
session; each batch function turns them on again for what it does with its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulecast.operators import actions, routing, rule_sql, rules, state, time_rules
from rulecast.plans import engine
from rulecast.session import configure
from rulecast.sinks import tables as sinks
from rulecast.sources.tables import source_messages

DEFAULT_TRIGGER = {"processingTime": "1 second"}

# RocksDB keeps large keyed state (one key per record for de-duplication,
# one per device for live state) off the JVM heap. A batch saves what it changed,
# not the whole state.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_streams(spark: SparkSession) -> SparkSession:
    """Engine settings plus the state store the streaming jobs rely on."""
    configure(spark)
    for k, v in STREAM_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def distinct_records(feed_stream: DataFrame) -> DataFrame:
    """One row per broker record: redelivered copies dropped by `msg_seq`.

    Copies may come arbitrarily late, so the de-duplication state is kept for
    every record seen; it lives in the checkpointed state store and survives
    restarts.
    """
    return source_messages(feed_stream)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(**(trigger or DEFAULT_TRIGGER))


def _start(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query with about two state partitions per core.

    Each partition of the state has a fixed cost in every micro-batch, however few
    records come in. The checkpoint keeps their number, also on a larger cluster.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(16, 2 * spark.sparkContext.defaultParallelism))))
    try:
        return writer.start()  # the query takes a copy of the session's settings
    finally:
        spark.conf.set(key, before)


# ---- records, rejects, alerts ----------------------------------------------

def start_dedup(feed_stream: DataFrame, out: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Write one row per distinct record to a Parquet table (exactly once)."""
    recs = distinct_records(feed_stream)
    return _start(recs.sparkSession, _writer(recs, checkpoint, trigger, "dedup").format("parquet").option("path", out))


def start_ingest(feed_stream: DataFrame, root: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Route the live feed; usable messages to `messages`, the rest to
    `rejects` with the reason, and per-batch route counts to `route_counts`."""

    def batch(df: DataFrame, batch_id: int) -> None:
        configure(df.sparkSession)
        routed_body = routing.decode(df).select(*routing.ROUTE_COLUMNS, F.col("raw").alias("body")).persist()
        routed = routed_body.drop("body")
        sinks.write_batch(routing.quarantine(routed_body), root, "rejects", batch_id)
        sinks.write_batch(routing.usable_messages(routed), root, "messages", batch_id)
        sinks.write_batch(routed.groupBy("route").agg(F.count(F.lit(1)).alias("messages")),
                          root, "route_counts", batch_id)
        routed_body.unpersist()

    recs = distinct_records(feed_stream)
    return _start(recs.sparkSession, _writer(recs, checkpoint, trigger, "ingest").foreachBatch(batch))


def start_alerts(feed_stream: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append alert records to a log with a folder per project (exactly once)."""
    alerts = routing.alert_records(routing.decode(distinct_records(feed_stream))).withColumn("by_project", F.col("project"))
    return _start(alerts.sparkSession, _writer(alerts, checkpoint, trigger, "alerts").format("parquet")
                  .partitionBy("by_project").option("path", out))


# ---- running aggregates -----------------------------------------------------

def _upsert_batches(key: list[str], root: str, table: str):
    """foreachBatch function writing a batch's changed aggregate rows."""

    def batch(df: DataFrame, batch_id: int) -> None:
        configure(df.sparkSession)
        sinks.write_batch(df, root, table, batch_id)

    return batch


def read_upserted(spark: SparkSession, root: str, table: str, key: list[str]) -> DataFrame:
    """The newest version of each key of an update-mode table."""
    t = sinks.read_table(spark, root, table)
    cols = [c for c in t.columns if c not in key and c != "batch_id"]
    newest = t.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return newest.select(*key, "_v.*")


HOUR_COUNT_KEY = ["project", "window_start"]


def start_project_hour_counts(feed_stream: DataFrame, root: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Messages and alerts per project in hourly windows of arrival time.

    A streaming aggregate in update mode; no watermark, so a record arriving
    late still lands in its own window. The state holds one row per project
    and hour.
    """
    routed = routing.decode(distinct_records(feed_stream)).where(
        F.col("project").isNotNull() & ~F.col("route").isin("bad_json", "bad_topic"))
    counts = routed.groupBy("project", F.window("arrived_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("route") == "alert", 1)).alias("alerts"),
    ).select("project", F.col("w.start").alias("window_start"), "messages", "alerts")
    return _start(counts.sparkSession, _writer(counts, checkpoint, trigger, "project_hour_counts").outputMode("update")
                  .foreachBatch(_upsert_batches(HOUR_COUNT_KEY, root, "project_hour_counts")))


def read_project_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_upserted(spark, root, "project_hour_counts", HOUR_COUNT_KEY)


def start_device_state(feed_stream: DataFrame, root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Every device's last state, live: a streaming `max_by` per device in
    update mode. The greatest (arrived_at, msg_seq) wins even when it came in
    an earlier batch; state never expires."""
    routed = routing.decode(distinct_records(feed_stream))
    upd = routed.where(F.col("route") == "state_update")
    latest = upd.groupBy(*state.DEVICE).agg(
        F.max_by(F.struct("payload", "msg_seq", "arrived_at"),
                 F.struct("arrived_at", "msg_seq")).alias("s"),
        F.count(F.lit(1)).alias("updates"),
    ).select(*state.DEVICE, "s.payload", "s.msg_seq", "s.arrived_at", "updates")
    return _start(latest.sparkSession, _writer(latest, checkpoint, trigger, "device_state").outputMode("update")
                  .foreachBatch(_upsert_batches(state.DEVICE, root, "live_state")))


def read_device_state(spark: SparkSession, root: str) -> DataFrame:
    return read_upserted(spark, root, "live_state", state.DEVICE)


# ---- hourly rules from a clock ----------------------------------------------

def start_time_rules(clock_stream: DataFrame, time_rule_set: DataFrame, root: str, checkpoint: str,
                     zone: str, since: dt.datetime | None = None, until: dt.datetime | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Fire hourly rules from a stream of clock readings (`timestamp` column).

    Each micro-batch fires every local hour that began after those of earlier
    batches and up to its newest reading, however long the engine or the clock
    was down. The `clock` table keeps how far each batch came, so a reading seen
    twice fires nothing new and a repeated batch writes the same rows again.
    `since`/`until` bound the hours fired ([since, until)); without `since`, the
    first reading starts them. Rows go to the `time_rule_out` table.
    """
    publishing = time_rules.action_timed_publish(time_rule_set)
    text = lambda seconds: dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = configure(df.sparkSession)
        first, last = df.agg(F.min(F.unix_timestamp("timestamp")), F.max(F.unix_timestamp("timestamp"))).first()
        if last is None:
            return
        earlier = sinks.read_before(spark, root, "clock", batch_id)
        if earlier is not None:
            begin = earlier.first()["until"]
        else:
            begin = int(since.timestamp()) if since is not None else first
        begin += -begin % 900  # hours begin on a quarter of an hour in every zone
        end = last + 1 if until is None else min(last + 1, int(until.timestamp()))
        if begin < end:
            ticks = time_rules.ticks(spark, text(begin), text(end), zone)
            fired = ticks.join(publishing, "hour").select("time_rule_id", "tick", "destination", "body")
            sinks.write_batch(fired, root, "time_rule_out", batch_id)
        reached = spark.createDataFrame([(max(begin, end),)], "until BIGINT")
        sinks.write_batch(reached, root, "clock", batch_id)

    return _start(clock_stream.sparkSession, _writer(clock_stream, checkpoint, trigger, "time_rules").foreachBatch(batch))


# ---- message rules ------------------------------------------------------------

def rule_versions(message_rules: DataFrame, rule_edits: DataFrame) -> DataFrame:
    """Every version of every rule with the arrival interval it governs.

    The stored rule is in force until its first edit; each instant with edits
    starts a version holding the last edit of that instant (`edit_id`
    breaks ties). A delete starts a gap. `valid_from` is inclusive (null for
    the stored version), `valid_to` exclusive (null for the current one).
    """
    cols = rules.RULE_COLUMNS[1:]
    per_instant = rule_edits.groupBy("rule_id", "edited_at").agg(
        F.max_by(F.struct("op", "edit_id", *cols), "edit_id").alias("e"))
    edits = per_instant.select(
        "rule_id", F.col("edited_at").alias("valid_from"), F.col("e.op").alias("op"),
        *[F.col(f"e.{c}").alias(c) for c in cols])
    base = message_rules.select(
        "rule_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("upsert").alias("op"), *cols)
    w = Window.partitionBy("rule_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = base.unionByName(edits).withColumn("valid_to", F.lead("valid_from").over(w))
    return versions.where(F.col("op") == "upsert").drop("op")


def in_force(versions: DataFrame, messages: DataFrame) -> DataFrame:
    """The versions that can apply to some of the messages, by time alone."""
    first, last = messages.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(last)))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first))))


def match_rules_as_of(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Pair messages with the rule versions in force at their arrival."""
    valid = versions.where(F.col("kafka_topic").isNotNull() & F.col("query").isNotNull()
                           & F.col("action").isNotNull())
    side = valid.select("rule_id", F.col("project").alias("_rp"), "kafka_topic", "query", "action",
                        "payload_schema", "params", "valid_from", "valid_to")
    applies = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("arrived_at"))) & (
        F.col("valid_to").isNull() | (F.col("arrived_at") < F.col("valid_to")))
    cond = (F.col("project") == F.col("_rp")) & rules.pattern_matches(
        F.col("topic"), F.col("kafka_topic"), "substring") & applies
    return messages.join(side, cond).drop("_rp", "valid_from", "valid_to")


def start_rule_refresh(feed_stream: DataFrame, read_rules, read_edits, root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Evaluate streamed messages against the rules in force at their arrival.

    `read_rules()` and `read_edits()` return the rule store and its edit log;
    they are called again for every micro-batch, so an edit saved while the
    stream runs applies to later messages without a restart, and never to
    messages that arrived before it.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = configure(df.sparkSession)
        routed = routing.decode(df).select(*routing.ROUTE_COLUMNS).persist()
        versions = rule_versions(read_rules(), read_edits())
        matches = match_rules_as_of(routing.filter_rule_inputs(routed), in_force(versions, routed))
        ev = rule_sql.evaluate(spark, matches, f"{root}/_work/rules-{batch_id}")
        fired = ev.results.where(F.col("n_rows") > 0).select("msg_seq", "rule_id", "result")
        sinks.write_batch(fired, root, "rule_results", batch_id)
        routed.unpersist()

    recs = distinct_records(feed_stream)
    return _start(recs.sparkSession, _writer(recs, checkpoint, trigger, "rule_refresh").foreachBatch(batch))


def start_rule_outbox(feed_stream: DataFrame, rule_set: DataFrame, root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write rule actions (mqtt, email, http) to the outbox, mongodb archive
    rows to `archive` and failures to `rule_errors`, per micro-batch. A batch
    executed twice replaces its own partitions, so each action is kept once."""

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = configure(df.sparkSession)
        routed = routing.decode(df).select(*routing.ROUTE_COLUMNS).persist()
        matches = rules.match_rules(routing.filter_rule_inputs(routed), rule_set)
        ev = rule_sql.evaluate(spark, matches, f"{root}/_work/rules-{batch_id}")
        fired = ev.results.where(F.col("n_rows") > 0).select("msg_seq", "rule_id", "result")
        disp = actions.dispatch_actions(fired, rule_set)
        sinks.write_batch(actions.archive_records(disp, routed), root, "archive", batch_id)
        errors = ev.failures.groupBy("rule_id").agg(
            F.countDistinct("msg_seq").alias("failed"), F.min("reason").alias("reason"))
        sinks.write_batch(errors, root, "rule_errors", batch_id)
        out = engine.with_action_id(engine.outbox_rows(actions.rule_actions(disp, rule_set), None, None, None))
        sinks.write_batch(out, root, "outbox", batch_id)
        routed.unpersist()

    recs = distinct_records(feed_stream)
    return _start(recs.sparkSession, _writer(recs, checkpoint, trigger, "rule_outbox").foreachBatch(batch))


# ---- the whole engine -----------------------------------------------------------

def snapshot_before(spark: SparkSession, root: str, batch_id: int, initial: DataFrame) -> DataFrame:
    """Device state before `batch_id`: the newest snapshot an earlier batch wrote,
    else the stored state, and on top of it what later batches changed. A batch
    that runs again sees the same state."""
    columns = [*state.DEVICE, "payload", "epoch_s"]
    last = sinks.last_before(spark, root, "state", batch_id)
    base = initial if last is None else sinks.read_table(spark, root, "state").where(F.col("batch_id") == last)
    changes = sinks.read_between(spark, root, "state_changes", last, batch_id)
    if changes is None:
        return base.select(columns)
    every = base.select(*columns, F.lit(-1).cast("long").alias("batch")).unionByName(
        changes.select(*columns, F.col("batch_id").cast("long").alias("batch")))
    newest = every.groupBy(*state.DEVICE).agg(F.max_by(F.struct("payload", "epoch_s"), "batch").alias("s"))
    return newest.select(*state.DEVICE, "s.*")


def start_engine(feed_stream: DataFrame, initial_state: DataFrame, rule_set: DataFrame, root: str,
                 checkpoint: str, trigger: dict | None = None, read_rules=None,
                 snapshot_every: int = 100) -> StreamingQuery:
    """The whole engine on every micro-batch (see `rulecast.plans.engine`).

    A batch answers requests from the state before it plus its own updates, and
    writes the devices it changed; every `snapshot_every`-th batch also writes
    the state of all devices, so that few changes have to be read. With `read_rules`, the
    rule set is re-read for every batch. Hourly rules run as their own clock
    query (`start_time_rules`) into the same root.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = configure(df.sparkSession)
        snap = snapshot_before(spark, root, batch_id, initial_state)
        current = rules.scan_rules(read_rules()) if read_rules is not None else rule_set
        engine.process_batch(spark, df, snap, current, None, None, root, batch_id,
                             f"{root}/_work/batch-{batch_id}", whole_state=batch_id % snapshot_every == snapshot_every - 1)

    recs = distinct_records(feed_stream)
    return _start(recs.sparkSession, _writer(recs, checkpoint, trigger, "engine").foreachBatch(batch))


def read_outbox(spark: SparkSession, root: str, time_rule_out: str | None = None) -> DataFrame:
    """The engine's outbox: message-driven rows plus hourly-rule rows."""
    out = sinks.read_table(spark, root, "outbox").select(*engine.OUTBOX_COLUMNS, "action_id")
    if time_rule_out is not None:
        timed = spark.read.parquet(time_rule_out)
        out = out.unionByName(engine.with_action_id(engine.outbox_rows(None, None, None, timed)))
    return out
