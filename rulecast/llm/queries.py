"""The operators applied to a folder of tables.

Each function takes (spark, folder) and returns one operator's result over its
whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.llm.alignment import aligned_tokens, link_strengths, with_strengths
from rulecast.llm.exact_dedup import exact_duplicates
from rulecast.llm.language import fit_language_model, identify_languages
from rulecast.llm.lines import drop_repeated_lines
from rulecast.llm.mixing import mix_sources
from rulecast.llm.negatives import hard_negatives
from rulecast.llm.neighbours import nearest_neighbours
from rulecast.llm.packing import pack_documents
from rulecast.llm.passages import remove_repeated_passages
from rulecast.llm.quality import fit_quality_model, score_quality
from rulecast.llm.rules import apply_rules, fit_rules
from rulecast.llm.secrets import KINDS, find_secrets, span_text
from rulecast.llm.tables import held_out, staged


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_folder(folder: str | None = None) -> Path:
    """Where the tokenizers' files are: `folder` or else TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"])


def tokenizer_json(folder: str | None = None) -> str:
    """The word-level tokenizer's file."""
    return (tokenizer_folder(folder) / "word_bpe_49k.json").read_text(encoding="utf-8")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Equal documents, which of them stays, and the digest of their content."""
    return exact_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix half as large again as the corpus."""
    mix = mix_sources(documents(spark, folder), share=1.5, weights=(3, 1, 2), most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with a checksum of their ids."""
    packed = pack_documents(documents(spark, folder), tokenizer_json(), capacity=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; 0.3 is enough to keep it.

    A fifth of the ids is never learned from.
    """
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of the ids is never learned from."""
    docs = documents(spark, folder)
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets: known formats, and runs that look random."""
    found = find_secrets(documents(spark, folder))
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(span_text(known), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    left = remove_repeated_passages(documents(spark, folder), length=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier line repeats or nearly repeats."""
    return drop_repeated_lines(documents(spark, folder)).select("doc_id", "lines_removed", "text")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    files = tokenizer_folder()
    aligned = aligned_tokens(
        documents(spark, folder), (files / "byte_bpe_50k.json").read_text(encoding="utf-8"), (files / "piece_bpe_32k.model").read_bytes()
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    links = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counted = with_strengths(links, link_strengths(links))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of the labels moved on by one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), lambda vec_id: vec_id % 100 == 0)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words, symbols and repetitions, and whether it is worth keeping.

    A fifth of the ids is never learned from.
    """
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    return apply_rules(docs, fit_rules(docs, labels.where(~held_out(F.col("doc_id")))))
