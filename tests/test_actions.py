"""Action encoders against plain-Python statements of the same rules, on made-up rules."""

import datetime as dt

from pyspark.sql import functions as F

from rulecast.operators import actions, rules

PARAMS = "ARRAY<STRUCT<name: STRING, value: STRING>>"
RULES_DDL = ("rule_id BIGINT, project STRING, kafka_topic STRING, query STRING, action STRING, "
             f"payload_schema STRING, params {PARAMS}")


def form_encode(text: str) -> str:
    keep = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.-*_")
    out = []
    for b in text.encode("utf-8"):
        c = chr(b)
        out.append(c if c in keep else "+" if c == " " else f"%{b:02X}")
    return "".join(out)


def _rules(spark, rows):
    full = [(rid, "p", "", "SELECT 1", action, None, params) for rid, action, params in rows]
    return rules.scan_rules(spark.createDataFrame(full, RULES_DDL))


def test_http_headers(spark):
    # Made-up http rules: blanks around the count, a missing key, repeated names, bad counts.
    rs = _rules(spark, [
        (1, "http", [("url", "u"), ("number", " 3 "), ("key1", "a"), ("value1", "x"), ("key2", "b"),
                     ("key3", None), ("value3", "z"), ("key4", "d"), ("value4", "w")]),
        (2, "http", [("number", "2"), ("key2", "first"), ("key2", "second"), ("value2", "v")]),
        (3, "http", [("number", "0"), ("key1", "a")]),
        (4, "http", [("number", "two"), ("key1", "a")]),
        (5, "mqtt", [("number", "1"), ("key1", "a")]),
        (6, "http", [("number", "007"), ("key7", "k"), ("value7", "é")]),
    ])
    got = sorted(tuple(r) for r in actions.action_http_headers(rs).collect())
    assert got == [(1, 1, "a", "x"), (1, 2, "b", None), (2, 2, "first", "v"), (6, 7, "k", "é")]


def test_email_body(spark):
    rs = _rules(spark, [
        (1, "email", [("to", "ops@example.org"), ("subject", "Hot! 100%"), ("message", "Temp high ~ check")]),
        (2, "email", [("subject", "no recipient")]),
    ])
    result = '{"t": "Zürich *", "v": 1}'
    fired = spark.createDataFrame([(10, 1, result), (11, 2, result)], "msg_seq BIGINT, rule_id BIGINT, result STRING")
    got = {r["rule_id"]: r for r in actions.action_email(actions.dispatch_actions(fired, rs)).collect()}
    sep = "\n\nMessage obtained from device is : \n"
    assert got[1]["destination"] == "ops@example.org"
    assert got[1]["body"] == ("to=" + form_encode("ops@example.org") + "&subject=" + form_encode("Hot! 100%")
                              + "&message=" + form_encode("Temp high ~ check" + sep + result))
    assert got[2]["destination"] is None
    assert got[2]["body"] == "to=&subject=" + form_encode("no recipient") + "&message=" + form_encode(sep + result)


def test_dispatch_is_case_sensitive(spark):
    rs = _rules(spark, [(1, "MQTT", []), (2, "mqtt", [("republish_topic", "out/t")]), (3, "sms", []),
                        (4, "mqtt", [])])
    fired = spark.createDataFrame([(1, i, "{}") for i in (1, 2, 3, 4)], "msg_seq BIGINT, rule_id BIGINT, result STRING")
    disp = actions.dispatch_actions(fired, rs)
    assert sorted(r["rule_id"] for r in disp.collect()) == [2, 4]
    rep = actions.action_republish(disp).collect()
    assert [(r["rule_id"], r["destination"]) for r in rep] == [(2, "out/t")]


def test_subtree_matching(spark):
    msgs = spark.createDataFrame(
        [(1, "p", "$iot/p/t/d1"), (2, "p", "$iot/p/t/d1/raw"), (3, "p", "$iot/p/t/d10"), (4, "q", "$iot/p/t/d1")],
        "msg_seq BIGINT, project STRING, topic STRING")
    rs = spark.createDataFrame([(7, "p", "$iot/p/t/d1", "SELECT 1", "mqtt", None, []),
                                (8, "p", "", "SELECT 1", "mqtt", None, [])], RULES_DDL)
    sub = rules.match_rules(msgs, rules.scan_rules(rs), "subtree")
    assert sorted((r["msg_seq"], r["rule_id"]) for r in sub.collect()) == [(1, 7), (2, 7)]
    by_substring = rules.match_rules(msgs, rules.scan_rules(rs), "substring")
    assert sorted((r["msg_seq"], r["rule_id"]) for r in by_substring.collect()) == [
        (1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (3, 8)]


def test_digest_per_recipient_and_day(spark):
    """Made-up mails: two rules share a subject, one has none, one has no recipient."""
    rs = _rules(spark, [
        (1, "email", [("to", "ops@example.org"), ("subject", "Hot")]),
        (2, "email", [("to", "ops@example.org"), ("subject", "Hot")]),
        (3, "email", [("to", "ops@example.org")]),
        (4, "email", [("to", ""), ("subject", "lost")]),
    ])
    fired = [(10, 1, '{"t":1}'), (11, 1, '{"t":2}'), (10, 2, '{"t":3}'), (11, 3, '{"t":4}'), (11, 4, "{}"), (12, 1, '{"t":5}')]
    fired = spark.createDataFrame(fired, "msg_seq BIGINT, rule_id BIGINT, result STRING")
    day = lambda d, hour: dt.datetime(2025, 3, d, hour)
    arrivals = spark.createDataFrame([(10, day(1, 12)), (11, day(1, 9)), (12, day(2, 0))], "msg_seq BIGINT, arrived_at TIMESTAMP")
    digests = actions.email_digest_daily(actions.dispatch_actions(fired, rs), arrivals).orderBy("day").collect()
    assert [(r.destination, r.day.day, r.mails, [tuple(s) for s in r.subjects], r.body) for r in digests] == [
        ("ops@example.org", 1, 4, [("", 1), ("Hot", 3)], ' (1): {"t":4}\nHot (3): {"t":3}'),
        ("ops@example.org", 2, 1, [("Hot", 1)], 'Hot (1): {"t":5}')]
