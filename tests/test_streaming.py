"""The live engine's state log and rule versions, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from rulecast.operators import rules
from rulecast.plans import engine
from rulecast.sinks import tables as sinks
from rulecast.sources import tables
from rulecast.streaming import engine as live

RULES = "rule_id BIGINT, project STRING, kafka_topic STRING, query STRING, action STRING, payload_schema STRING, params ARRAY<STRUCT<name: STRING, value: STRING>>"
DAY = dt.datetime(2025, 3, 1)


def update(seq, device, temp, minute):
    return seq, DAY + dt.timedelta(minutes=minute), '{"topic":"$state/p/t/%s/update","message":[{"temp":%d}]}' % (device, temp)


def test_state_is_kept_as_changes(spark, tmp_path):
    """Each batch writes the devices it changed; snapshots in between change nothing for readers."""
    initial = spark.createDataFrame([("p", "t", "a", '{"temp":0}', 1), ("p", "t", "z", '{"temp":9}', 1)],
                                    "project STRING, thing_type STRING, thing_id STRING, payload STRING, epoch_s BIGINT")
    rule_set = rules.scan_rules(spark.createDataFrame([], RULES))
    batches = [[update(1, "a", 1, 1), update(2, "b", 2, 2)], [update(3, "b", 3, 3)], [update(4, "c", 4, 4)]]
    want = [{"a": 0, "z": 9}, {"a": 1, "b": 2, "z": 9}, {"a": 1, "b": 3, "z": 9}, {"a": 1, "b": 3, "c": 4, "z": 9}]
    root = str(tmp_path)

    def state_before(b):
        rows = live.snapshot_before(spark, root, b, initial).select("thing_id", F.get_json_object("payload", "$.temp").cast("int"))
        return dict(map(tuple, rows.collect()))

    for b, records in enumerate(batches):
        df = spark.createDataFrame(records, "msg_seq BIGINT, arrived_at TIMESTAMP, raw STRING")
        for _ in range(2):  # a repeated batch changes nothing
            assert state_before(b) == want[b]
            engine.process_batch(spark, df, live.snapshot_before(spark, root, b, initial), rule_set, None, None, root, b,
                                 f"{root}/_work/{b}", whole_state=b == 1)
    assert state_before(3) == want[3]
    changed = sinks.read_table(spark, root, "state_changes").groupBy("batch_id").count()
    assert dict(map(tuple, changed.collect())) == {0: 2, 1: 1, 2: 1}
    assert {r[0] for r in sinks.read_table(spark, root, "state").select("batch_id").distinct().collect()} == {1}


def test_rule_versions_in_force(spark):
    """A batch reads the versions that were in force during it, however long the edit log is."""
    none = [None] * 2
    stored = spark.createDataFrame([(1, "p", "$iot/p", "SELECT 1", "mqtt", None, [])], RULES)
    edits = [(n, 1, DAY + dt.timedelta(hours=n), "upsert", "p", "$iot/p", f"SELECT {n}", "mqtt", None, []) for n in range(2, 50)]
    edits.append((50, 1, DAY + dt.timedelta(hours=50), "delete", "p", *none, None, None, None))
    log = spark.createDataFrame(edits, "edit_id BIGINT, rule_id BIGINT, edited_at TIMESTAMP, op STRING, project STRING, " + RULES.split("project STRING, ")[1])
    versions = live.rule_versions(stored, log)

    def applied(*hours):
        messages = spark.createDataFrame([(n, DAY + dt.timedelta(hours=h), "p", "$iot/p/t/d", "{}") for n, h in enumerate(hours)],
                                         "msg_seq BIGINT, arrived_at TIMESTAMP, project STRING, topic STRING, payload STRING")
        some = live.in_force(versions, messages)
        matched = live.match_rules_as_of(messages, some).orderBy("msg_seq").collect()
        return some.count(), [r["query"] for r in matched]

    assert applied(1) == (1, ["SELECT 1"])
    assert applied(10, 11.5) == (2, ["SELECT 10", "SELECT 11"])
    assert applied(60) == (0, [])


def test_small_files_share_a_batch(spark, tmp_path):
    """Many small files make one micro-batch, and the state has few partitions whatever batch jobs use."""
    feed = spark.range(40).selectExpr("id AS msg_seq", "0 AS src_partition", "id AS src_offset", "timestamp_seconds(id) AS arrived_at",
                                      "'k' AS msg_key", "'{}' AS body")
    feed.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in tables.FEED_SCHEMA.split(", "))).repartition(8).write.parquet(f"{tmp_path}/feed")
    live.configure_streams(spark)
    key, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(key, "150")
    try:
        stream = tables.read_feed_stream(spark, f"{tmp_path}/feed", max_bytes_per_trigger=1 << 30)
        live.start_dedup(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
        assert spark.conf.get(key) == "150"
    finally:
        spark.conf.set(key, before)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 40
    assert [p.name for p in (tmp_path / "checkpoint/commits").iterdir() if p.name.isdigit()] == ["0"]
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) < 150
