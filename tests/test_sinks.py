"""Sink tables keep values as they are and replace a batch whole."""

from pyspark.sql import functions as F

from rulecast.plans import engine
from rulecast.sinks import tables as sinks


def test_rewritten_batch_leaves_no_old_rows(spark, tmp_path):
    schema = "project STRING, message STRING"
    write = lambda rows, batch: sinks.write_batch(spark.createDataFrame(rows, schema), str(tmp_path), "alerts", batch)
    write([("007", "a"), ("", "b"), (None, "c"), ("gone", "d")], 0)
    write([("other", "e")], 1)
    write([("007", "a"), ("", "b"), (None, "c")], 0)
    kept = {(r["project"], r["message"]) for r in sinks.read_table(spark, str(tmp_path), "alerts").collect()}
    assert kept == {("007", "a"), ("", "b"), (None, "c"), ("other", "e")}


def test_newest_earlier_batch(spark, tmp_path):
    assert sinks.read_before(spark, str(tmp_path), "clock", 3) is None
    for batch in (0, 2, 3):
        sinks.write_batch(spark.createDataFrame([(batch,)], "until BIGINT"), str(tmp_path), "clock", batch)
    assert sinks.read_before(spark, str(tmp_path), "clock", 3).first()["until"] == 2


def test_outbox_ids_differ_and_take_little_room(spark, tmp_path):
    """Made-up replies of 200 devices to the same 100 requests."""
    nth = F.col("id") % 100
    replies = spark.range(0, 20_000, numPartitions=1).select(
        F.lit("state_reply").alias("source"), (16_492_678_000_000 + nth * 7919).alias("msg_seq"), F.lit(None).cast("bigint").alias("rule_id"),
        F.lit(None).cast("timestamp").alias("tick"), F.concat(F.lit("$state/p/lamp/la"), F.floor(F.col("id") / 100), F.lit("/response")).alias("destination"))
    sinks.write_batch(engine.with_action_id(replies), str(tmp_path), "outbox", 0)
    assert sinks.read_table(spark, str(tmp_path), "outbox").select("action_id").distinct().count() == 20_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 30 * 20_000
