"""Turn fired rules into outgoing messages, and report on rule outcomes.

A fired rule is a matched (message, rule) pair whose query returned a row.
Its action picks a channel: `mqtt` republishes the result JSON, `email`
form-encodes a mail request, `http` posts the result with the rule's headers
and `mongodb` archives the message's original payload. Any other action
(`MQTT`, `sms`, `noop`, ...) does nothing and is not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecast.operators.rules import param, param_present

CHANNELS = ("mqtt", "mongodb", "email", "http")
HEADERS_TYPE = "array<struct<name:string,value:string>>"
EMAIL_SEPARATOR = "\n\nMessage obtained from device is : \n"


def dispatch_actions(fired: DataFrame, rules: DataFrame) -> DataFrame:
    """Fired pairs whose action names a channel exactly (case-sensitive)."""
    acts = rules.select("rule_id", "action", "params")
    return fired.join(acts, "rule_id").where(F.col("action").isin(*CHANNELS)).select(
        "msg_seq", "rule_id", F.col("action").alias("channel"), "result", "params"
    )


def action_republish(dispatched: DataFrame) -> DataFrame:
    """mqtt: the result JSON sent to the rule's republish_topic."""
    topic = F.get(
        F.filter(F.col("params"), lambda p: (p["name"] == "republish_topic") & p["value"].isNotNull()), 0
    )["value"]
    return dispatched.where(F.col("channel") == "mqtt").select(
        "msg_seq", "rule_id", topic.alias("destination"), F.col("result").alias("body")
    ).where(F.col("destination").isNotNull())


def form_encode(text):
    """application/x-www-form-urlencoded UTF-8 encoding (space becomes '+')."""
    return F.url_encode(text)


def action_email(dispatched: DataFrame) -> DataFrame:
    """email: a form-encoded request with to, subject and the rule's message
    followed by the result JSON."""
    to = F.coalesce(param("to"), F.lit(""))
    subject = F.coalesce(param("subject"), F.lit(""))
    message = F.concat(F.coalesce(param("message"), F.lit("")), F.lit(EMAIL_SEPARATOR), F.col("result"))
    body = F.concat(
        F.lit("to="), form_encode(to), F.lit("&subject="), form_encode(subject),
        F.lit("&message="), form_encode(message),
    )
    return dispatched.where(F.col("channel") == "email").select(
        "msg_seq", "rule_id", param("to").alias("destination"), body.alias("body")
    )


def email_digest_daily(dispatched: DataFrame, arrivals: DataFrame) -> DataFrame:
    """All mails to one recipient on one UTC day as a single text with a line per subject.

    Each line has the subject, its number of mails and the result in the latest
    of them. Mails without a recipient are left out. `arrivals` gives the
    `arrived_at` of each `msg_seq`.
    """
    mails = dispatched.where(F.col("channel") == "email").select(
        "msg_seq", "rule_id", param("to").alias("destination"), F.coalesce(param("subject"), F.lit("")).alias("subject"), "result")
    sent = mails.where("destination != ''").join(arrivals.select("msg_seq", "arrived_at"), "msg_seq")
    subjects = sent.groupBy("destination", F.to_date("arrived_at").alias("day"), "subject").agg(
        F.count("*").alias("mails"), F.max_by("result", F.struct("arrived_at", "msg_seq", "rule_id")).alias("latest"))
    digests = subjects.groupBy("destination", "day").agg(
        F.sum("mails").alias("mails"), F.sort_array(F.collect_list(F.struct("subject", "mails", "latest"))).alias("all"))
    line = lambda s: F.format_string("%s (%d): %s", s["subject"], s["mails"], s["latest"])
    return digests.select(
        "destination", "day", "mails", F.transform("all", lambda s: F.struct(s["subject"].alias("subject"), s["mails"].alias("mails"))).alias("subjects"),
        F.array_join(F.transform("all", line), "\n").alias("body"))


def header_count():
    """The rule's `number` field as an integer when it is a decimal integer."""
    n = F.regexp_replace(param("number"), r"^\s+|\s+$", "")
    return F.when(n.rlike(r"^-[0-9]+$"), F.lit(-1).cast("decimal(38,0)")).when(n.rlike(r"^\+?[0-9]+$"), F.coalesce(n.cast("decimal(38,0)"), F.lit(str(10 ** 37)).cast("decimal(38,0)")))


def action_http_headers(rules: DataFrame) -> DataFrame:
    """(rule_id, position, name, value) for http rules: key<i>/value<i> pairs
    for i in 1..number, skipping positions without a key.

    Built from the rule's own fields, so a large `number` costs nothing.
    """
    http = rules.where(F.col("action") == "http").select("rule_id", "params", header_count().alias("_n"))
    entries = http.where(F.col("_n").isNotNull()).select(
        "rule_id", "_n", F.posexplode("params").alias("_pos", "_p"))
    keyed = entries.select(
        "rule_id", "_n", "_pos", F.col("_p.name").alias("_name"), F.col("_p.value").alias("_value"),
        F.regexp_extract(F.col("_p.name"), r"^(key|value)([1-9][0-9]{0,9})$", 1).alias("_kind"),
        F.regexp_extract(F.col("_p.name"), r"^(key|value)([1-9][0-9]{0,9})$", 2).alias("_i"),
    ).where(F.col("_kind") != "").withColumn("_i", F.col("_i").try_cast("int")).where(F.col("_i") <= F.col("_n"))
    firsts = keyed.groupBy("rule_id", "_i", "_kind").agg(F.min_by("_value", "_pos").alias("_v"))
    pivot = firsts.groupBy("rule_id", "_i").agg(
        F.max(F.when(F.col("_kind") == "key", F.struct(F.col("_v").alias("v")))).alias("_k"),
        F.max(F.when(F.col("_kind") == "value", F.struct(F.col("_v").alias("v")))).alias("_val"),
    )
    return pivot.where(F.col("_k.v").isNotNull()).select(
        "rule_id", F.col("_i").alias("position"), F.col("_k.v").alias("name"), F.col("_val.v").alias("value")
    )


def action_http(dispatched: DataFrame, rules: DataFrame) -> DataFrame:
    """http: the result JSON posted to the rule's url with its ordered headers.

    A rule whose `number` is not a decimal integer fails and posts nothing."""
    headers = action_http_headers(rules).groupBy("rule_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "name", "value"))).alias("_h"))
    headers = headers.select("rule_id", F.transform("_h", lambda h: F.struct(h["name"].alias("name"),
                                                                               h["value"].alias("value"))).alias("_h"))
    http = dispatched.where(F.col("channel") == "http").where(
        param_present("url") & header_count().isNotNull())
    return http.join(headers, "rule_id", "left").select(
        "msg_seq", "rule_id", param("url").alias("destination"),
        F.coalesce(F.col("_h"), F.array().cast(HEADERS_TYPE)).alias("headers"),
        F.col("result").alias("body"),
    )


def archive_records(dispatched: DataFrame, payloads: DataFrame) -> DataFrame:
    """mongodb: the message's original payload, for the collection the rule names."""
    mongo = dispatched.where(F.col("channel") == "mongodb").select(
        "msg_seq", "rule_id", param("mongoServer").alias("server"), param("mongoDB").alias("database"),
        param("mongoCollection").alias("collection"),
    )
    return mongo.join(payloads.select("msg_seq", "payload"), "msg_seq")


def rule_actions(dispatched: DataFrame, rules: DataFrame) -> DataFrame:
    """All outgoing rule messages: mqtt, email and http, one per fired pair."""
    empty = F.array().cast(HEADERS_TYPE)
    mqtt = action_republish(dispatched).select("msg_seq", "rule_id", F.lit("mqtt").alias("channel"),
                                               "destination", empty.alias("headers"), "body")
    mail = action_email(dispatched).select("msg_seq", "rule_id", F.lit("email").alias("channel"),
                                           "destination", empty.alias("headers"), "body")
    http = action_http(dispatched, rules).select("msg_seq", "rule_id", F.lit("http").alias("channel"),
                                                 "destination", "headers", "body")
    return mqtt.unionByName(mail).unionByName(http)
