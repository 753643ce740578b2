"""As-of lookups over message order that stay balanced when one key is hot.

Message order is ascending `(arrived_at, msg_seq)`. A lookup asks, for each
point, for the last event of the same key strictly earlier in that order.

A window partitioned by key alone would put all rows of a hot device (a tenth
or more of the feed) into one task. Instead rows are split into time buckets:

1. a window over `(key, bucket)` finds the last earlier event inside the
   point's own bucket;
2. an aggregate gives the last event of each `(key, bucket)`, and a window
   over those aggregates, partitioned by key and ordered by bucket, carries
   the last event of all earlier buckets forward; this table has at most one
   row per key and bucket, so even a hot key has few rows there;
3. points with no event in their own bucket take the carried value.

Every step shuffles on `(key, bucket)` or works on the small per-bucket table,
so no task holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 600


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def position(ts: Column, seq: Column) -> Column:
    return F.struct(ts.alias("at"), seq.alias("seq"))


def numbered(events: DataFrame, keys: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number the events of each key 1, 2, ... in message order, as `nth`.

    Events are numbered within their bucket; the counts of earlier buckets come on top.
    """
    b = "_bucket"
    at = events.withColumn(b, bucket_of(F.col("arrived_at"), bucket_seconds))
    order = Window.partitionBy(*keys, b).orderBy(position(F.col("arrived_at"), F.col("msg_seq")))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = at.groupBy(*keys, b).agg(F.count("*").alias("_n"))
    counts = counts.select(*keys, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return at.withColumn("_nth", F.row_number().over(order)).join(counts, [*keys, b]).select(
        *events.columns, (F.col("_before") + F.col("_nth")).alias("nth"))


def last_event_before(points: DataFrame, events: DataFrame, keys: list[str], value: str,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Attach to each point the last earlier event of its key.

    points: `keys`, `arrived_at`, `msg_seq` and any other columns.
    events: `keys`, `arrived_at`, `msg_seq` and a struct column `value`.
    Returns points with a struct column `last` (null when no earlier event).
    The point's own `(arrived_at, msg_seq)` must not equal an event's.
    """
    b = "_bucket"
    point_cols = [c for c in points.columns if c not in keys]
    ev = events.select(
        *keys, bucket_of(F.col("arrived_at"), bucket_seconds).alias(b),
        position(F.col("arrived_at"), F.col("msg_seq")).alias("_pos"),
        F.col(value).alias("_val"), F.lit(None).cast("struct<x:int>").alias("_pt"),
    )
    pt = points.select(
        *keys, bucket_of(F.col("arrived_at"), bucket_seconds).alias(b),
        position(F.col("arrived_at"), F.col("msg_seq")).alias("_pos"),
        F.lit(None).cast(ev.schema["_val"].dataType).alias("_val"),
        F.struct(*[F.col(c) for c in point_cols]).alias("_pt"),
    )
    ev = ev.withColumn("_pt", F.lit(None).cast(pt.schema["_pt"].dataType))

    within = Window.partitionBy(*keys, b).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    merged = ev.unionByName(pt).withColumn("_in", F.last("_val", ignorenulls=True).over(within))
    hits = merged.where(F.col("_pt").isNotNull())

    per_bucket = ev.groupBy(*keys, b).agg(F.max_by("_val", "_pos").alias("_blast"))
    need = hits.where(F.col("_in").isNull()).select(*keys, b).distinct()
    carry_w = Window.partitionBy(*keys).orderBy(b).rangeBetween(Window.unboundedPreceding, -1)
    carry = (
        need.join(per_bucket, [*keys, b], "full")
        .withColumn("_carry", F.last("_blast", ignorenulls=True).over(carry_w))
        .select(*keys, b, "_carry")
    )
    out = hits.join(carry, [*keys, b], "left").select(
        *keys, "_pt.*", F.coalesce("_in", "_carry").alias("last")
    )
    return out
