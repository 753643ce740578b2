"""Idempotent table sinks.

Every sink table is Parquet with one folder per batch. Writing the same batch
again (a retried micro-batch, a rerun backfill) replaces that folder, so it
neither adds copies nor leaves old rows. Readers see the union of all batches.

Tables:
    outbox      outgoing messages, with a stable `action_id`
    alerts      per-project alert log, partitioned by project
    archive     payloads archived by mongodb rules, by database and collection
    rejects     quarantined records with the reason
    messages    stored usable messages, by route
    rule_errors rules that failed, with the reason
    state       device state snapshots; snapshot b is the whole state after batch b
    state_changes    the devices whose state each batch changed
    state_documents  the same as stored documents
    route_counts     messages per route
    rules            the message rules after their edits
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = {
    "outbox": [],  # by far the largest table: folders would have every task sort its rows first
    "alerts": ["project"],
    "archive": ["database", "collection"],
    "rejects": ["reason"],
    "messages": ["route"],
    "rule_errors": [],
    "state": [],
}


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one batch of a sink table; rewriting a batch replaces all of it.

    The columns that name folders are copies: folder names lose the difference
    between empty text and null, and between `007` and 7.
    """
    folders = {f"by_{c}": F.col(c) for c in PARTITIONS.get(table, [])}
    if folders:
        df = df.withColumns(folders).hint("rebalance", *folders)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*folders).parquet(f"{root}/{table}/batch_id={int(batch_id)}")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All batches of a sink table."""
    rows = spark.read.parquet(f"{root}/{table}")
    return rows.drop(*(f"by_{c}" for c in PARTITIONS.get(table, [])))


def _existing(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All batches of a sink table; None if nothing was written yet."""
    try:
        return read_table(spark, root, table)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def last_before(spark: SparkSession, root: str, table: str, batch_id: int) -> int | None:
    """The id of the newest batch of a sink table before `batch_id`; None if there is none."""
    rows = _existing(spark, root, table)
    return None if rows is None else rows.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]


def read_before(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame | None:
    """The newest batch of a sink table before `batch_id`; None if there is none."""
    last = last_before(spark, root, table, batch_id)
    return None if last is None else read_table(spark, root, table).where(F.col("batch_id") == last)


def read_between(spark: SparkSession, root: str, table: str, after: int | None, before: int) -> DataFrame | None:
    """The batches of a sink table after one and before another; None if nothing was written yet."""
    rows = _existing(spark, root, table)
    return None if rows is None else rows.where((F.col("batch_id") > (-1 if after is None else after)) & (F.col("batch_id") < before))


def action_id(*cols) -> F.Column:
    """A stable id for an outgoing message: the fields that identify it, of which only the last may hold a slash.

    Neighbouring messages share most of it, so that it takes little room in a stored table.
    """
    *first, last = (c.cast("string") for c in cols)
    return F.concat_ws("/", *(F.coalesce(c, F.lit("")) for c in first), last)
