"""What devices measure over time: hourly rollups, unusual readings and switch times.

A reading is a top-level payload field holding a JSON number, a switch reading
one holding true or false. Series are one per device and field. Where a series
needs its neighbours in time, windows run within one hour of it and a small
table of hours carries the rest over, so a busy device is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rulecast.functions import json as J
from rulecast.operators.asof import position
from rulecast.operators.routing import RULE_ROUTES
from rulecast.operators.stats import DEVICE, with_device

SERIES = [*DEVICE, "field"]
HOUR = 3_600_000_000


def reported_fields(routed: DataFrame, kind: str, of_type: str) -> DataFrame:
    """One row per device message and top-level payload field of a JSON kind, with its value."""
    fields = F.map_entries(F.try_variant_get(F.try_parse_json(F.col("payload")), "$", "map<string,variant>"))
    entries = with_device(routed).where(F.col("route").isin(*RULE_ROUTES)).select(
        "msg_seq", "arrived_at", *DEVICE, F.explode(fields).alias("entry"))
    value = F.col("entry.value")
    return entries.where(J.kind(value) == kind).select(
        "msg_seq", "arrived_at", *DEVICE, F.col("entry.key").alias("field"), F.try_variant_get(value, "$", of_type).alias("value"))


def device_readings_hourly(routed: DataFrame) -> DataFrame:
    """Number, range, mean and last value of each series per UTC hour."""
    last = F.max_by("value", position(F.col("arrived_at"), F.col("msg_seq")))
    return reported_fields(routed, "number", "double").groupBy(*SERIES, F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.count("*").alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), last.alias("last_value"))


def summary(value: Column, over: WindowSpec | None = None) -> Column:
    """Number, mean, squared deviations from it, and range of some values."""
    of = lambda total: total if over is None else total.over(over)
    n = of(F.count(value))
    parts = {"n": n, "mean": of(F.avg(value)), "spread": of(F.var_pop(value)) * n, "low": of(F.min(value)), "high": of(F.max(value))}
    return F.struct(*(part.alias(name) for name, part in parts.items()))


def merged(summaries: Column) -> Column:
    """One summary of all values behind an array of summaries."""
    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(
            n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
            (a["spread"] + b["spread"] + apart * apart * a["n"] * b["n"] / n).alias("spread"),
            F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))

    none = F.expr("named_struct('n', 0L, 'mean', 0D, 'spread', 0D, 'low', CAST(NULL AS DOUBLE), 'high', CAST(NULL AS DOUBLE))")
    return F.aggregate(F.filter(summaries, lambda s: s["n"] > 0), none, add)


def reading_anomalies(routed: DataFrame, days: int = 7, least: int = 20, deviations: float = 3.0) -> DataFrame:
    """Readings more than `deviations` standard deviations off the mean of the `days` before them.

    A reading's baseline is every earlier reading of its series that is at most
    `days` old; with fewer than `least` there is no verdict. If all of them are
    equal, any other value stands out. The baseline is put together from the
    start of the reading's own hour, the whole hours before, and the end of the
    hour in which it begins, whose readings are sent along to the own hour.
    """
    span = days * 24
    at = F.unix_micros("arrived_at")
    readings = reported_fields(routed, "number", "double").select(
        "*", at.alias("at"), F.floor(at / HOUR).alias("hour"), F.lit(True).alias("own"))
    ended = readings.select(*SERIES, "value", (F.col("at") + span * HOUR).alias("at"), (F.col("hour") + span).alias("hour"), F.lit(False).alias("own"))
    hour = Window.partitionBy(*SERIES, "hour")
    earlier = hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    still_in = hour.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = readings.unionByName(ended, allowMissingColumns=True).select(
        "*", summary(F.when(F.col("own"), F.col("value")), earlier).alias("newest"),
        summary(F.when(~F.col("own"), F.col("value")), still_in).alias("oldest")).where("own")

    hours = readings.groupBy(*SERIES, "hour").agg(summary(F.col("value")).alias("hourly"))
    before = Window.partitionBy(*SERIES).orderBy("hour").rangeBetween(1 - span, -1)
    hours = hours.select(*SERIES, "hour", merged(F.collect_list("hourly").over(before)).alias("between"))

    # As a generated row the baseline is worked out once, however often it is used.
    baseline = F.inline(F.array(merged(F.array("oldest", "between", "newest"))))
    judged = near.join(hours, [*SERIES, "hour"]).select("msg_seq", "field", *DEVICE, "arrived_at", "value", baseline)
    same = F.col("low") == F.col("high")
    judged = judged.where(F.col("n") >= max(least, 2)).select(
        "msg_seq", "field", *DEVICE, "arrived_at", "value", F.col("n").alias("baseline_n"),
        F.when(same, F.col("low")).otherwise(F.col("mean")).alias("baseline_avg"),
        F.when(same, 0.0).otherwise(F.sqrt(F.col("spread") / (F.col("n") - 1))).alias("baseline_sd"))
    return judged.where(F.abs(F.col("value") - F.col("baseline_avg")) > deviations * F.col("baseline_sd"))


def device_on_time_daily(routed: DataFrame) -> DataFrame:
    """Seconds each switch was on and off per UTC day, and how often it was turned on.

    A value holds until the next reading of the switch, over midnight and days
    of silence too. Nothing is known before the first reading and after the last.
    """
    switches = reported_fields(routed, "boolean", "boolean").withColumn("hour", F.date_trunc("hour", "arrived_at"))
    in_order = Window.partitionBy(*SERIES, "hour").orderBy("arrived_at", "msg_seq")
    held = F.unix_micros(F.lead("arrived_at").over(in_order)) - F.unix_micros("arrived_at")
    steps = switches.select("*", held.alias("held"), (F.col("value") & ~F.lag("value").over(in_order)).alias("start"))
    place, reading = position(F.col("arrived_at"), F.col("msg_seq")), F.struct("arrived_at", "value")
    within = lambda on: F.coalesce(F.sum(F.when(F.col("value") == on, F.col("held"))), F.lit(0))
    hours = steps.groupBy(*SERIES, "hour").agg(
        within(True).alias("on"), within(False).alias("off"), F.count_if("start").alias("starts"),
        F.min_by(reading, place).alias("first"), F.max_by(reading, place).alias("last"))

    by_hour = Window.partitionBy(*SERIES).orderBy("hour")
    turned_on = F.col("first.value") & ~F.lag("last.value").over(by_hour)
    until = F.coalesce(F.lead("first.arrived_at").over(by_hour), F.col("last.arrived_at"))
    hours = hours.select("*", F.coalesce(turned_on.cast("int"), F.lit(0)).alias("more"), until.alias("until"))
    # From an hour's last reading to the next one, cut at midnight; the hour's own times go with the first day.
    days = hours.select("*", F.posexplode(F.sequence(F.to_date("hour"), F.to_date("until"))).alias("i", "day"))
    start = F.greatest("last.arrived_at", F.col("day").cast("timestamp"))
    end = F.least("until", F.date_add("day", 1).cast("timestamp"))
    gap, own = F.unix_micros(end) - F.unix_micros(start), F.col("i") == 0
    micros = lambda name, on: F.sum(F.when(own, F.col(name)).otherwise(0) + F.when(F.col("last.value") == on, gap).otherwise(0))
    out = days.groupBy(*SERIES, "day").agg(
        micros("on", True).alias("on"), micros("off", False).alias("off"),
        F.sum(F.when(own, F.col("starts") + F.col("more")).otherwise(0)).alias("starts"))
    return out.where("on + off > 0").select(*SERIES, "day", (F.col("on") / 1e6).alias("on_s"), (F.col("off") / 1e6).alias("off_s"), "starts")
