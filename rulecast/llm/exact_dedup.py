"""Exact de-duplication of documents by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulecast.llm.tables import staged
from rulecast.llm.words import WHITE


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 128
) -> DataFrame:
    """Group documents whose texts are equal when ASCII white space is left out.

    Rows are grouped by the first `hash_bits` bits of the content's SHA-256;
    contents that share these bits are compared byte by byte and kept apart.
    Of each group the row with the most characters stays, then the smallest id
    (null ids last), then exactly one of rows that repeat both.

    Null text counts as empty; empty texts are equal to each other. Returns one
    row per input row: `id_col`, keep_id, group_size, kept, text_sha256. No
    other input column is read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.col("content"), 256)
    read = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("size"),
        F.regexp_replace(text, WHITE, "").alias("content"),
    ).withColumn("digest", F.unhex(digest)).withColumn("key", F.unhex(F.substring(digest, 1, hash_bits // 4)))

    # Copies meet on the map side already, so a text with many copies moves few times.
    contents = read.select("key", "content").distinct()
    clashes = staged(contents.groupBy("key").count().where("count > 1").select("key"), "clashes")
    if clashes.isEmpty():
        parted = read.withColumn("part", F.lit(0))
    else:
        order = Window.partitionBy("key").orderBy("content")
        apart = contents.join(clashes, "key", "left_semi").withColumn("part", F.row_number().over(order))
        parted = read.join(apart, ["key", "content"], "left").fillna(0, ["part"])

    rows = staged(
        parted.select("id", "size", "digest", "key", "part", F.monotonically_increasing_id().alias("row")), "digests"
    )
    best = F.struct(-F.col("size"), F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))
    groups = staged(rows.groupBy("key", "part").agg(F.min(best).alias("best"), F.count("*").alias("n")), "groups")
    return rows.join(groups, ["key", "part"]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
