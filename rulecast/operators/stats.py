"""Traffic, quality and skew reports over the routed feed.

All reports aggregate with map-side partial aggregation, so a hot device or
project is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulecast.functions import json as J
from rulecast.operators.asof import bucket_of, position
from rulecast.operators.routing import RULE_ROUTES

DEVICE = ["project", "thing_type", "thing_id"]

# The main reading of each device type: the payload field its quantiles describe.
MAIN_READING = {
    "thermo": "temp", "meter": "kwh", "pump": "rpm", "valve": "pct",
    "lamp": "lux", "door": "opens", "hvac": "setpoint", "tank": "level",
}


def with_device(routed: DataFrame) -> DataFrame:
    """Messages that name one device (thing_id present and not '+')."""
    return routed.where(F.col("thing_id").isNotNull() & (F.col("thing_id") != "+"))


def route_counts_hourly(routed: DataFrame) -> DataFrame:
    return routed.groupBy(F.date_trunc("hour", "arrived_at").alias("hour_start"), "route").agg(
        F.count(F.lit(1)).alias("messages"))


def redelivery_duplicates(feed: DataFrame) -> DataFrame:
    """Rows, distinct records, copies and the largest copy count per broker partition."""
    per_record = feed.groupBy("src_partition", "msg_seq").agg(F.count(F.lit(1)).alias("_c"))
    out = per_record.groupBy("src_partition").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("records"), F.max("_c").alias("max_copies"))
    return out.select("src_partition", F.col("rows").cast("bigint"), "records",
                      (F.col("rows") - F.col("records")).cast("bigint").alias("copies"),
                      F.col("max_copies").cast("bigint"))


def producer_retries(records: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Messages repeating an earlier message's exact body at most
    `window_seconds` after it, with the earliest such original.

    Rows are partitioned by (body, time bucket of the window's width); each
    bucket also receives a copy of the previous bucket's rows, so a range
    window over the partition sees every candidate. No body, however often
    repeated, lands in one task whole, and no pairs are formed.
    """
    width = window_seconds
    base = records.where(F.col("raw").isNotNull() & (F.col("raw") != "")).select(
        "msg_seq", "arrived_at", F.col("raw").alias("body"),
        bucket_of(F.col("arrived_at"), width).alias("_b"), F.unix_micros("arrived_at").alias("_us"))
    own = base.withColumn("_own", F.lit(True))
    carried = base.withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("body", "_b").orderBy("_us").rangeBetween(-width * 1_000_000, 0)
    both = own.unionByName(carried).withColumn(
        "_first", F.min(F.struct("_us", "msg_seq", "arrived_at")).over(w))
    hits = both.where(F.col("_own") & (F.col("_first.msg_seq") != F.col("msg_seq")))
    return hits.select(
        "msg_seq", F.col("_first.msg_seq").alias("original_seq"),
        ((F.col("_us") - F.col("_first._us")) / 1e6).cast("double").alias("gap_s"))


AT_FORMAT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def device_lag(messages: DataFrame) -> DataFrame:
    """Messages whose payload has a valid device time `at`, with `device_time` and `lag_s`, its distance to arrival."""
    at = J.as_string(J.get(F.try_parse_json(F.col("payload")), "$.at"))
    time = F.try_to_timestamp(F.regexp_replace("_at", "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"))
    lag = (F.unix_micros("arrived_at") - F.unix_micros("device_time")) / 1e6
    timed = messages.withColumn("_at", at).where(F.col("_at").rlike(AT_FORMAT)).withColumn("device_time", time)
    return timed.where(F.col("device_time").isNotNull()).withColumn("lag_s", lag).drop("_at")


def late_device_time(routed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Readings whose device time `at` lags their arrival by more than the threshold."""
    lags = device_lag(routed.where(F.col("route").isin(*RULE_ROUTES)))
    return lags.where(F.col("lag_s") > threshold_seconds).select("msg_seq", *DEVICE, "device_time", "lag_s")


def rule_latency_hourly(routed: DataFrame, fired: DataFrame) -> DataFrame:
    """Spread of the lag between device time and arrival, per project and hour, of messages that fired a rule.

    Percentiles are lags that occur. Equal lags are counted before they are
    ranked, and ranking reads an hour's lags in order without holding them.
    """
    lags = device_lag(routed.join(fired.select("msg_seq").distinct(), "msg_seq", "left_semi"))
    group = ["project", F.date_trunc("hour", "arrived_at").alias("hour")]
    counts = lags.groupBy(*group, "lag_s").agg(F.count("*").alias("n"))
    hours = Window.partitionBy("project", "hour")
    ranked = counts.select("*", F.sum("n").over(hours.orderBy("lag_s")).alias("up_to"), F.sum("n").over(hours).alias("of"))
    reached = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("of") * percent, F.col("lag_s")))
    return ranked.groupBy("project", "hour").agg(
        F.sum("n").alias("messages"), F.min("lag_s").alias("min_s"), reached(50).alias("p50_s"),
        reached(90).alias("p90_s"), F.max("lag_s").alias("max_s"))


def device_last_seen(routed: DataFrame) -> DataFrame:
    return with_device(routed).groupBy(*DEVICE).agg(
        F.count(F.lit(1)).alias("messages"), F.max("arrived_at").alias("last_seen"),
        F.max_by("route", position(F.col("arrived_at"), F.col("msg_seq"))).alias("last_route"))


def silent_devices(routed: DataFrame, snapshot: DataFrame) -> DataFrame:
    seen = with_device(routed).select(*DEVICE).distinct()
    return snapshot.join(seen, DEVICE, "left_anti").select(*DEVICE, "epoch_s")


def hot_device_skew(routed: DataFrame, top: int = 10) -> DataFrame:
    """The `top` devices by message count and their share of device traffic."""
    counts = with_device(routed).groupBy(*DEVICE).agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages").alias("t")).collect()[0]["t"] or 0
    best = counts.orderBy(F.desc("messages"), *DEVICE).limit(top)
    w = Window.orderBy(F.desc("messages"), *DEVICE)
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), *DEVICE, "messages",
        (F.col("messages") / F.lit(total if total else None)).cast("double").alias("share"))


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("project", "device_name", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"))


def project_traffic_daily(routed: DataFrame) -> DataFrame:
    has_dev = F.col("thing_id").isNotNull() & (F.col("thing_id") != "+")
    dev = F.when(has_dev, F.struct(*DEVICE))
    return routed.where(F.col("project").isNotNull()).groupBy("project", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(dev).alias("devices"),
        F.count(F.when(F.col("route") == "alert", 1)).alias("alerts"),
        F.count(F.when(F.col("route") == "state_update", 1)).alias("updates"),
        F.count(F.when(F.col("route").isin("request_device", "request_type"), 1)).alias("requests"),
    )


def approx_devices_per_project(routed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per project and day."""
    return with_device(routed).groupBy("project", F.to_date("arrived_at").alias("day")).agg(
        F.approx_count_distinct(F.concat_ws("\u0001", *DEVICE), rsd).cast("double").alias("devices_est"))


def approx_reading_quantiles(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each type's main reading
    (numeric JSON values only) with Spark's mergeable quantile sketch."""
    field = F.coalesce(*[F.when(F.col("thing_type") == t, F.lit(f)) for t, f in MAIN_READING.items()])
    msgs = routed.where(F.col("route").isin(*RULE_ROUTES) & F.col("thing_type").isin(*MAIN_READING))
    pv = F.try_parse_json(F.col("payload"))
    per_type = [
        F.when(F.col("thing_type") == t, F.try_variant_get(pv, f"$.{f}", "variant")) for t, f in MAIN_READING.items()
    ]
    v = F.coalesce(*per_type)
    kind = F.schema_of_variant(v)
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    vals = msgs.select("thing_type", field.alias("_f"), F.when(numeric, F.try_variant_get(v, "$", "double")).alias("x"))
    q = vals.where(F.col("x").isNotNull()).groupBy("thing_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("thing_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_devices(routed: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Devices sending more than `fraction` of device messages, with counts.

    Counts are exact (a partial aggregate per device), which is within any
    estimate's error bound and costs one shuffle of per-device counts."""
    counts = with_device(routed).groupBy(*DEVICE).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("t")).collect()[0]["t"] or 0
    return counts.where(F.col("_c") > F.lit(fraction * total)).select(
        *DEVICE, F.col("_c").cast("double").alias("count_est"))


def payload_field_profile(routed: DataFrame) -> DataFrame:
    """Per device type and top-level payload field: how often it appears, is
    null, and holds each JSON kind."""
    msgs = routed.where(F.col("route").isin(*RULE_ROUTES))
    entries = msgs.select(
        "thing_type",
        F.explode(F.map_entries(F.try_variant_get(F.try_parse_json(F.col("payload")), "$",
                                                  "map<string,variant>"))).alias("e"))
    t = F.schema_of_variant(F.col("e.value"))
    return entries.groupBy("thing_type", F.col("e.key").alias("field")).agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(t == "VOID", 1)).alias("nulls"),
        F.count(F.when((t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"), 1)).alias("numbers"),
        F.count(F.when(t == "STRING", 1)).alias("strings"),
        F.count(F.when(t == "BOOLEAN", 1)).alias("booleans"),
        F.count(F.when(t.startswith("OBJECT"), 1)).alias("objects"),
        F.count(F.when(t.startswith("ARRAY"), 1)).alias("arrays"),
    )


def activity_counts(routed: DataFrame, matches: DataFrame, due: DataFrame) -> DataFrame:
    """Per UTC hour: messages received, rule matches and hourly rules due.

    Three partial aggregates on a small key (the hour), joined so an hour
    with only one kind of activity keeps zeros for the others.
    """
    hour = "hour_start"
    msgs = routed.groupBy(F.date_trunc("hour", "arrived_at").alias(hour)).agg(
        F.count(F.lit(1)).alias("messages"))
    pairs = matches.groupBy(F.date_trunc("hour", "arrived_at").alias(hour)).agg(
        F.count(F.lit(1)).alias("rule_matches"))
    timed = due.groupBy(F.date_trunc("hour", "tick").alias(hour)).agg(
        F.count(F.lit(1)).alias("time_rules_due"))
    out = msgs.join(pairs, hour, "full").join(timed, hour, "full")
    return out.select(hour, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("messages", "rule_matches", "time_rules_due")])


LIFE_ROUTES = ("telemetry", "alert", "state_update", "bad_payload")


def device_outages(routed: DataFrame, hours: int = 24) -> DataFrame:
    """Every silence of more than `hours` of each device; the last may still go on.

    Messages of one device within one span of that length are never further
    apart, so only the first and last of each span are compared. Counts are
    combined before the shuffle, and a busy device has few rows left after it.
    """
    device, span = ["project", "thing_type", "thing_id"], hours * 3_600_000_000
    now = routed.agg(F.max("arrived_at")).first()[0]
    life = routed.where(F.col("route").isin(*LIFE_ROUTES) & F.col("thing_id").isNotNull() & (F.col("thing_id") != "+"))
    spans = life.groupBy(*device, F.floor(F.unix_micros("arrived_at") / span).alias("span")).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from"))
    gaps = spans.withColumn("silent_until", F.lead("first").over(Window.partitionBy(*device).orderBy("span")))
    silent = F.unix_micros(F.coalesce("silent_until", F.lit(now).cast("timestamp"))) - F.unix_micros("silent_from")
    return gaps.where(silent > span).select(*device, "silent_from", "silent_until", (silent / 1_000_000).alias("silent_s"))


def alert_incidents(alerts: DataFrame, notifications: DataFrame, hours: int = 1) -> DataFrame:
    """Alerts of one device, each at most `hours` after the one before, as one incident.

    `notifications` has a row with `msg_seq` for each message sent on. Alerts
    within one span of that length always belong together, so they are combined
    before the shuffle and only spans are compared.
    """
    span = hours * 3_600_000_000
    sent = notifications.groupBy("msg_seq").agg(F.count("*").alias("sent"))
    spans = alerts.join(sent, "msg_seq", "left").groupBy(*DEVICE, F.floor(F.unix_micros("arrived_at") / span).alias("span")).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count("*").alias("alerts"), F.sum("sent").alias("sent"))
    in_order = Window.partitionBy(*DEVICE).orderBy("span")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > span
    numbered = spans.withColumn("apart", apart).withColumn("incident", F.count_if("apart").over(in_order))
    return numbered.groupBy(*DEVICE, "incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.coalesce(F.sum("sent"), F.lit(0)).alias("notifications")).drop("incident")
