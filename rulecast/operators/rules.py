"""Message rules: loading the store, applying edits, and matching rules to messages.

A rule belongs to a project and carries a topic pattern (`kafka_topic`), a
Spark SQL query over a one-row relation `message`, an action and the
action's fields (`params`, an ordered list of name/value pairs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE_COLUMNS = ["rule_id", "project", "kafka_topic", "query", "action", "payload_schema", "params"]


def scan_rules(message_rules: DataFrame) -> DataFrame:
    """Every stored rule, marked valid when pattern, query and action are present.

    Values are kept as stored; an incomplete rule is invalid on its own and
    never affects other rules of its project.
    """
    valid = F.col("kafka_topic").isNotNull() & F.col("query").isNotNull() & F.col("action").isNotNull()
    return message_rules.select(*RULE_COLUMNS, valid.alias("valid"))


def param(name: str, params: Column | None = None) -> Column:
    """Value of the first action field called `name` (null when absent)."""
    params = F.col("params") if params is None else params
    return F.get(F.filter(params, lambda p: p["name"] == F.lit(name)), 0)["value"]


def param_present(name: str, params: Column | None = None) -> Column:
    params = F.col("params") if params is None else params
    return F.exists(params, lambda p: p["name"] == F.lit(name))


def rule_store_upsert(message_rules: DataFrame, rule_edits: DataFrame,
                      as_of: Column | None = None) -> DataFrame:
    """Apply the edit log to the stored rules, giving the rule set in force.

    Edits apply in `(edited_at, edit_id)` order; only the last edit of each
    rule matters, since an upsert replaces the whole document and a delete
    removes it. `as_of`, when given, is a condition on `edited_at` selecting
    the edits already saved.
    """
    edits = rule_edits if as_of is None else rule_edits.where(as_of)
    last = edits.groupBy("rule_id").agg(
        F.max_by(F.struct(*RULE_COLUMNS[1:], "op", "edit_id"), F.struct("edited_at", "edit_id")).alias("e")
    )
    base = message_rules.select(*RULE_COLUMNS)
    joined = base.alias("b").join(last.alias("l"), "rule_id", "full")
    upserted = F.col("l.e.op") == "upsert"
    edited = F.col("l.e").isNotNull()
    cols = [
        F.when(edited, F.col(f"l.e.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in RULE_COLUMNS[1:]
    ]
    out = joined.where(~edited | upserted).select("rule_id", *cols, F.col("l.e.edit_id").alias("edit_id"))
    return out


def rule_duplicates(message_rules: DataFrame) -> DataFrame:
    """Rules saved more than once: every rule but the smallest id of its twins."""
    key = [F.col(c) for c in RULE_COLUMNS[1:]]
    w = Window.partitionBy(F.xxhash64(*key), *key)
    first = message_rules.withColumn("same_as", F.min("rule_id").over(w))
    return first.where(F.col("rule_id") != F.col("same_as")).select("rule_id", "same_as")


def pattern_matches(topic: Column, pattern: Column, mode: str) -> Column:
    """Topic matching: `substring` (the pattern occurs anywhere in the topic,
    first character included, '+' and '#' literal) or `subtree` (equal, or
    the pattern followed by '/')."""
    if mode == "substring":
        return F.instr(topic, pattern) > 0
    if mode == "subtree":
        return (topic == pattern) | (F.length(pattern) > 0) & F.startswith(topic, F.concat(pattern, F.lit("/")))
    raise ValueError(f"unknown matching mode {mode!r}")


def match_rules(messages: DataFrame, rules: DataFrame, mode: str = "substring") -> DataFrame:
    """Pair rule-eligible messages with every valid rule of their project whose
    pattern matches the full topic.

    A join on the project with the pattern test as a further condition. Spark
    knows the size of the stored rules and sends them to every task if they are
    small, as they usually are; otherwise it splits hot projects.
    """
    valid = rules.where(F.col("valid")).select(
        "rule_id", F.col("project").alias("_rp"), "kafka_topic", "query", "action",
        "payload_schema", "params",
    )
    cond = (F.col("project") == F.col("_rp")) & pattern_matches(F.col("topic"), F.col("kafka_topic"), mode)
    return messages.join(valid, cond).drop("_rp")
