"""Mixing sources of documents to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulecast.llm.tables import staged
from rulecast.llm.words import WORD


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """Words each source gives to the mix.

    `sizes` has one row per source: source, source_size. Sources in code point
    order (null last) take the weights in turn and share `share` times all
    words by them. A source gives at most `most` times its size; what is over
    goes to the others by weight.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    # With sources by the level at which they are full, those under the common
    # level are full and the rest share what remains by weight.
    full_at = F.col("source_size") * most / F.col("weight")
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = weighted.withColumn("full_at", full_at).withColumn(
        "level",
        (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole)
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("source_size") * most, F.coalesce(common * F.col("weight"), F.lit(0.0))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: Sequence[float] = (3, 1, 2),
    most: float = 2.0,
    merit_col: str | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    bins: int = 16_384,
) -> DataFrame:
    """How often each document goes into a mix with set shares of its sources.

    A document is expected in the mix `target / source_size` times, more or
    less by its merit where `merit_col` names one (a number above 0). The whole
    part of that is certain. For one more copy, Pareto order sampling ranks a
    source's documents by random odds divided by the odds of the remaining
    part and takes them in this order until the source's target is met. A source
    without words gives nothing.

    Size is the number of words; null text has none. Null sources form one
    source. Rows with equal id and text draw the same number and are told
    apart by position only. An empty table gives an empty result. Returns one
    row per input row: `id_col`, source, size, source_size, target, copies,
    taken. Same input and seed, same mix.
    """
    merit = F.greatest(F.coalesce(F.col(merit_col).cast("double"), F.lit(1.0)), F.lit(1e-6)) if merit_col else F.lit(1.0)
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col(text_col)), F.lit(1 << 52))
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            merit.alias("merit"),
            ((drawn + 0.5) / float(1 << 52)).alias("draw"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    sums = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.try_divide(F.sum(F.col("size") * F.col("merit")), F.sum("size")).alias("usual")
    )
    targets = source_targets(sums, share, weights, most)
    sources = staged(
        targets.join(sums.select(F.col("source").alias("of"), "usual"), F.col("source").eqNullSafe(F.col("of"))).drop("of"),
        "targets",
    )

    expected = F.try_divide(F.col("target") * F.col("merit"), F.col("source_size") * F.col("usual"))
    odds = lambda p: p / (1 - p)
    ranked = (
        rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("expected", F.least(F.coalesce(expected, F.lit(0.0)), F.lit(most)))
        .withColumn("whole", F.floor("expected"))
        .withColumn("part", F.col("expected") - F.col("whole"))
        .withColumn("rank", F.when(F.col("part") > 0, odds(F.col("draw")) / odds(F.col("part"))))
        # Equal steps of rank / (1 + rank) hold few enough documents each to sort.
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * bins))
    )
    in_order = Window.partitionBy("source").orderBy(F.col("bin").asc_nulls_first())
    levels = (
        ranked.groupBy("source", "bin")
        .agg(
            F.sum(F.when(F.col("bin").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
            F.sum(F.col("whole") * F.col("size")).alias("certain"),
            F.first("target").alias("target"),
        )
        .withColumn("open", F.col("target") - F.sum("certain").over(Window.partitionBy("source")))
        .withColumn("after", F.sum("words").over(in_order))
    )
    over = F.col("after") > F.col("open")
    cuts = staged(
        levels.groupBy(F.col("source").alias("of")).agg(
            F.min(F.when(over, F.col("bin"))).alias("cut"),
            F.max(F.when(over, F.col("open") - F.col("after") + F.col("words"))).alias("left"),
        ),
        "cuts",
    )
    rows = ranked.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    # Only the bin in which a source meets its target is sorted.
    so_far = Window.partitionBy("source").orderBy("rank", "id", "size", "row")
    at_cut = F.coalesce(F.col("bin") == F.col("cut"), F.lit(False))
    sorted_ones = rows.where(at_cut).withColumn("more", F.sum("size").over(so_far) - F.col("size") / 2 <= F.col("left"))
    others = rows.where(~at_cut).withColumn("more", F.col("bin").isNotNull() & (F.col("cut").isNull() | (F.col("bin") < F.col("cut"))))
    return (
        sorted_ones.unionByName(others)
        .withColumn("copies", F.col("whole") + F.col("more").cast("int"))
        .select(
            F.col("id").alias(id_col),
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
