"""Device state: the stored snapshot, the feed's updates, replies and history.

A device key is `(project, thing_type, thing_id)`, compared exactly. Message
order is ascending `(arrived_at, msg_seq)`; a late update never overrides a
newer one, and a request only sees updates earlier than itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulecast.functions import json as J
from rulecast.functions.topic import reply_topic
from rulecast.operators.asof import DEFAULT_BUCKET_SECONDS, bucket_of, last_event_before, numbered, position

DEVICE = ["project", "thing_type", "thing_id"]

#: Consecutive requests of a type that are answered together.
REQUESTS_AT_ONCE = 100


def scan_state(device_state: DataFrame) -> DataFrame:
    """One usable stored state per device.

    `project/type/id` documents and older `type/id` ones (the project comes
    from the collection) both give a key; the first element of the stored
    array must be an object. The three-segment form wins when both exist.
    """
    seg = F.split(F.col("doc_id"), "/", -1)
    n = F.size(seg)
    first = F.to_json(J.get(J.parse(F.col("state")), "$[0]"))
    docs = device_state.select(
        "project",
        F.when(n == 3, F.get(seg, 1)).when(n == 2, F.get(seg, 0)).alias("thing_type"),
        F.when(n == 3, F.get(seg, 2)).when(n == 2, F.get(seg, 1)).alias("thing_id"),
        F.when(first.startswith("{"), first).alias("payload"),
        "epoch_s",
        F.struct((n == 3).alias("full"), F.col("doc_id")).alias("_rank"),
    ).where(F.col("thing_id").isNotNull() & F.col("payload").isNotNull())
    best = docs.groupBy(*DEVICE).agg(F.max_by(F.struct("payload", "epoch_s"), "_rank").alias("s"))
    return best.select(*DEVICE, "s.payload", "s.epoch_s")


def state_updates(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "state_update").select(*DEVICE, "msg_seq", "arrived_at", "payload")


def latest_state(routed: DataFrame) -> DataFrame:
    """Last update per device in message order, and the number of updates.

    max_by and count aggregate map-side, so a hot device is combined before
    the shuffle.
    """
    upd = state_updates(routed)
    agg = upd.groupBy(*DEVICE).agg(
        F.max_by(F.struct("payload", "msg_seq", "arrived_at"),
                 position(F.col("arrived_at"), F.col("msg_seq"))).alias("s"),
        F.count(F.lit(1)).alias("updates"),
    )
    return agg.select(*DEVICE, "s.payload", "s.msg_seq", "s.arrived_at", "updates")


def epoch(at: Column) -> Column:
    """Seconds since 1970, exact to the microsecond."""
    return (F.unix_micros(at) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(20,6)")


def stored_epoch() -> Column:
    return F.col("epoch_s").cast("decimal(20,6)").alias("since_s")


def _state_as_of(points: DataFrame, routed: DataFrame, snapshot: DataFrame,
                 bucket_seconds: int) -> DataFrame:
    """Points (device key + request position) with `payload`, `source_seq` and
    `since_s` (in seconds since 1970) of the device's state as of the point:
    last earlier update, else stored."""
    events = state_updates(routed).select(
        *DEVICE, "arrived_at", "msg_seq", F.struct("payload", "msg_seq", epoch(F.col("arrived_at")).alias("since_s")).alias("value")
    )
    found = last_event_before(points, events, DEVICE, "value", bucket_seconds)
    snap = snapshot.select(*DEVICE, F.struct("payload", F.lit(None).cast("long").alias("msg_seq"), stored_epoch()).alias("_snap"))
    return found.join(snap, DEVICE, "left").withColumn("last", F.coalesce("last", "_snap")).select(
        *points.columns, "last.payload", F.col("last.msg_seq").alias("source_seq"), "last.since_s")


def state_lookup_device(routed: DataFrame, snapshot: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Reply to each single-device request with the device's state as of the request."""
    req = routed.where(F.col("route") == "request_device").select(*DEVICE, "arrived_at", "msg_seq")
    st = _state_as_of(req, routed, snapshot, bucket_seconds).where(F.col("payload").isNotNull())
    return st.select(
        "msg_seq", reply_topic(F.col("project"), F.col("thing_type"), F.col("thing_id")).alias("destination"),
        F.col("payload").alias("body"), "source_seq",
    )


def _type_states(routed: DataFrame, snapshot: DataFrame, bucket_seconds: int) -> DataFrame:
    """For each type-wide request, the state of every device of the type that holds one by then.

    The requests of a type are numbered in message order. A state that was
    reported after request i and replaced after request j answers the requests
    i+1 to j. States join with lists of consecutive requests, and become one row per
    reply only after that: replies, each with a whole payload, are never shuffled.
    """
    kind = ["project", "thing_type"]
    req = numbered(routed.where(F.col("route") == "request_type").select(*kind, "arrived_at", "msg_seq"), kind, bucket_seconds)
    requests = req.groupBy(*kind).agg(F.max("nth").alias("_requests"))
    counted = last_event_before(
        state_updates(routed).join(requests, kind, "left_semi"),
        req.select(*kind, "arrived_at", "msg_seq", F.struct("nth").alias("value")), kind, "value", bucket_seconds)
    states = counted.select(*DEVICE, F.coalesce("last.nth", F.lit(0)).alias("_after"), "payload", epoch(F.col("arrived_at")).alias("since_s"),
                            position(F.col("arrived_at"), F.col("msg_seq")).alias("_pos"))
    stored = snapshot.select(*DEVICE, F.lit(0).cast("long").alias("_after"), "payload", stored_epoch(),
                             F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("seq")).alias("_pos"))
    # Of the states between two requests, only the last one is ever asked for.
    asked = states.unionByName(stored).groupBy(*DEVICE, "_after").agg(F.max_by(F.struct("payload", "since_s"), "_pos").alias("state"))
    following = F.lead("_after").over(Window.partitionBy(*DEVICE).orderBy("_after"))
    spans = asked.withColumn("_next", following).join(requests, kind).withColumn("_until", F.coalesce("_next", "_requests"))
    group = lambda nth: F.floor((nth - 1) / REQUESTS_AT_ONCE)
    lists = req.groupBy(*kind, group(F.col("nth")).alias("_group")).agg(F.collect_list(F.struct("nth", "arrived_at", "msg_seq")).alias("_asked"))
    asked_in = F.explode(F.sequence(group(F.col("_after") + 1), group(F.col("_until")))).alias("_group")
    answers = spans.where("_after < _until").select(*DEVICE, "state.*", "_after", "_until", asked_in).join(lists, [*kind, "_group"])
    own = F.filter("_asked", lambda r: (r["nth"] > F.col("_after")) & (r["nth"] <= F.col("_until")))
    return answers.select(*DEVICE, "payload", "since_s", F.inline(own))


def state_lookup_type(routed: DataFrame, snapshot: DataFrame,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Reply to each type-wide request once per device of the type holding state by then."""
    return _type_states(routed, snapshot, bucket_seconds).select(
        "msg_seq", reply_topic(F.col("project"), F.col("thing_type"), F.col("thing_id")).alias("destination"),
        F.col("payload").alias("body"),
    )


def state_request_latency(routed: DataFrame, snapshot: DataFrame,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number of replies to each answered request, and the age of the states in them."""
    one = routed.where(F.col("route") == "request_device").select(*DEVICE, "arrived_at", "msg_seq")
    one = _state_as_of(one, routed, snapshot, bucket_seconds).where(F.col("payload").isNotNull())
    answers = lambda rows, route: rows.select("msg_seq", F.lit(route).alias("route"), (epoch(F.col("arrived_at")) - F.col("since_s")).alias("age"))
    both = answers(one, "request_device").unionByName(answers(_type_states(routed, snapshot, bucket_seconds), "request_type"))
    return both.groupBy("msg_seq", "route").agg(
        F.count("*").alias("replies"), F.min("age").cast("double").alias("min_age_s"), F.max("age").cast("double").alias("max_age_s"))


def state_echo(routed: DataFrame) -> DataFrame:
    """Publish each accepted update as the device's new state."""
    return state_updates(routed).select(
        "msg_seq", reply_topic(F.col("project"), F.col("thing_type"), F.col("thing_id")).alias("destination"),
        F.col("payload").alias("body"),
    )


def state_replies(routed: DataFrame, snapshot: DataFrame,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    dev = state_lookup_device(routed, snapshot, bucket_seconds).select(
        "msg_seq", F.lit("device").alias("kind"), "destination", "body")
    typ = state_lookup_type(routed, snapshot, bucket_seconds).select(
        "msg_seq", F.lit("type").alias("kind"), "destination", "body")
    echo = state_echo(routed).select("msg_seq", F.lit("echo").alias("kind"), "destination", "body")
    return dev.unionByName(typ).unionByName(echo)


def device_state_merge(routed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Next snapshot: the latest update replaces a device's stored state whole."""
    latest = latest_state(routed).select(
        *DEVICE, F.col("payload").alias("_up"), F.col("msg_seq").alias("_seq"),
        F.unix_seconds(F.col("arrived_at")).alias("_up_epoch"),
    )
    merged = snapshot.join(latest, DEVICE, "full")
    has_update = F.col("_seq").isNotNull()
    return merged.select(
        *DEVICE,
        F.when(has_update, F.col("_up")).otherwise(F.col("payload")).alias("payload"),
        F.when(has_update, F.col("_up_epoch")).otherwise(F.col("epoch_s")).alias("epoch_s"),
        F.col("_seq").alias("msg_seq"),
    )


def state_documents(merged: DataFrame) -> DataFrame:
    """Merged state in stored document form."""
    return merged.select(
        F.concat_ws("/", *DEVICE).alias("doc_id"), "project", "thing_type", "epoch_s",
        F.concat(F.lit("["), F.col("payload"), F.lit("]")).alias("state"),
    )


def reply_topics(routed: DataFrame, snapshot: DataFrame) -> DataFrame:
    keys = snapshot.select(*DEVICE).unionByName(latest_state(routed).select(*DEVICE)).distinct()
    return keys.withColumn("topic", reply_topic(F.col("project"), F.col("thing_type"), F.col("thing_id")))


def state_history(routed: DataFrame, snapshot: DataFrame,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every state version of every device with its validity interval.

    Version 0 is the stored state; updates follow as versions 1, 2, ... in
    message order. Numbering uses per-bucket counts and a running sum over
    buckets, so a hot device is numbered without one task seeing all its rows.
    """
    b = "_bucket"
    upd = state_updates(routed).withColumn(b, bucket_of(F.col("arrived_at"), bucket_seconds))
    pos = position(F.col("arrived_at"), F.col("msg_seq"))
    in_bucket = Window.partitionBy(*DEVICE, b).orderBy(pos)
    upd = upd.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_next_in", F.lead("arrived_at").over(in_bucket))

    counts = upd.groupBy(*DEVICE, b).agg(F.count(F.lit(1)).alias("_cnt"), F.min("arrived_at").alias("_first"))
    by_key = Window.partitionBy(*DEVICE).orderBy(b)
    counts = counts.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_next_first", F.lead("_first").over(by_key))
    versions = upd.join(counts, [*DEVICE, b]).select(
        *DEVICE, (F.col("_before") + F.col("_rn")).cast("int").alias("version"), "payload",
        F.col("arrived_at").alias("valid_from"),
        F.coalesce("_next_in", "_next_first").alias("valid_to"), "msg_seq",
    )
    first_update = counts.groupBy(*DEVICE).agg(F.min("_first").alias("_f"))
    stored = snapshot.join(first_update, DEVICE, "left").select(
        *DEVICE, F.lit(0).alias("version"), "payload",
        F.timestamp_seconds(F.col("epoch_s")).alias("valid_from"),
        F.col("_f").alias("valid_to"), F.lit(None).cast("bigint").alias("msg_seq"),
    )
    return stored.unionByName(versions)


def unanswered_requests(routed: DataFrame, snapshot: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Single-device requests that found no state, and whether state came later."""
    req = routed.where(F.col("route") == "request_device").select(*DEVICE, "arrived_at", "msg_seq")
    st = _state_as_of(req, routed, snapshot, bucket_seconds).where(F.col("payload").isNull())
    last_upd = state_updates(routed).groupBy(*DEVICE).agg(
        F.max(position(F.col("arrived_at"), F.col("msg_seq"))).alias("_lastpos"))
    out = st.join(last_upd, DEVICE, "left")
    later = F.coalesce(F.col("_lastpos") > position(F.col("arrived_at"), F.col("msg_seq")), F.lit(False))
    return out.select("msg_seq", *DEVICE, later.alias("later_state"))


def type_reply_fanout(routed: DataFrame, snapshot: DataFrame,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    req = routed.where(F.col("route") == "request_type").select("msg_seq", "project", "thing_type")
    replies = state_lookup_type(routed, snapshot, bucket_seconds).groupBy("msg_seq").agg(
        F.count(F.lit(1)).alias("replies"))
    return req.join(replies, "msg_seq", "left").select(
        "msg_seq", "project", "thing_type", F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"))
