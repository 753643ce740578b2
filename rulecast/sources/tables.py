"""Readers for the engine's inputs, each with a declared schema.

The broker feed is read as `(msg_seq, src_partition, src_offset, arrived_at,
msg_key, body)`; the rule, time-rule and state stores are small tables read
whole. Declaring schemas keeps reads stable across files and lets the
streaming engine read the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "msg_seq BIGINT, src_partition INT, src_offset BIGINT, arrived_at TIMESTAMP, "
    "msg_key STRING, body STRING"
)
PARAMS_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"
RULES_SCHEMA = (
    "rule_id BIGINT, project STRING, kafka_topic STRING, query STRING, action STRING, "
    f"payload_schema STRING, params {PARAMS_TYPE}"
)
RULE_EDITS_SCHEMA = (
    "edit_id BIGINT, rule_id BIGINT, edited_at TIMESTAMP, op STRING, project STRING, "
    "kafka_topic STRING, query STRING, action STRING, payload_schema STRING, "
    f"params {PARAMS_TYPE}"
)
TIME_RULES_SCHEMA = (
    "time_rule_id BIGINT, bucket STRING, action STRING, republish_topic STRING, message STRING"
)
DEVICE_STATE_SCHEMA = (
    "doc_id STRING, project STRING, thing_type STRING, epoch_s BIGINT, state STRING"
)

SCHEMAS = {
    "feed": FEED_SCHEMA,
    "message_rules": RULES_SCHEMA,
    "rule_edits": RULE_EDITS_SCHEMA,
    "time_rules": TIME_RULES_SCHEMA,
    "device_state": DEVICE_STATE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     recursive: bool = False, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The broker feed as a stream of Parquet files in the feed layout.

    New files are picked up in the order they appear. `max_files_per_trigger` or
    `max_bytes_per_trigger` bounds the size of a micro-batch; the
    latter keeps the number of batches low when the feed comes in many small files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def read_kafka_feed(spark: SparkSession, options: dict[str, str], partitions: int = 10_000) -> DataFrame:
    """The broker feed read from Kafka, mapped to the feed layout.

    `options` are the Kafka source options (`kafka.bootstrap.servers`,
    `subscribe`, ...). A record is identified by (partition, offset), so
    `msg_seq` packs both into one number, which holds for topics of up to
    `partitions` partitions; `arrived_at` is the broker
    timestamp. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.when(F.col("partition") < partitions, F.col("offset") * partitions + F.col("partition"))
        .otherwise(F.raise_error(F.lit("the topic has more partitions than given"))).cast("long").alias("msg_seq"),
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("long").alias("src_offset"),
        F.col("timestamp").cast("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("body"),
    )


def source_messages(feed: DataFrame) -> DataFrame:
    """The engine's raw input: one row per broker record.

    A redelivered record repeats an earlier row exactly, msg_seq included, so
    dropping copies by msg_seq keeps one row per record; producer retries carry
    a new msg_seq and stay. The partial aggregate runs map-side, so copies are
    collapsed before the shuffle.
    """
    return feed.select(
        "msg_seq", "src_partition", "src_offset", "arrived_at", F.col("body").alias("raw")
    ).dropDuplicates(["msg_seq"])
