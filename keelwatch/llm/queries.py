"""Predefined queries that run the operators with default settings on the full tables of a corpus directory."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.chat_trees import ChatForest
from keelwatch.llm.decontamination import find_contamination
from keelwatch.llm.line_dedup import dedup_lines
from keelwatch.llm.main_text import extract_main_text
from keelwatch.llm.mixing import Mixture
from keelwatch.llm.quality_classifier import QualityClassifier, describe
from keelwatch.llm.quality_rules import QualityRules
from keelwatch.llm.simhash import find_near_duplicate_groups
from keelwatch.llm.tables import read_corpus_table
from keelwatch.llm.token_shards import BY_ID, TokenFolder
from keelwatch.session import new_scratch_path

END_OF_DOCUMENT = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_token_manifest` on all documents."""
    return build_token_manifest(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
    )


def build_token_manifest(
    documents: DataFrame, output_dir: str, order_by: Sequence[str] = BY_ID
) -> DataFrame:
    """Write token shards, then read back each document's location and the CRC-32 of its 32-bit token ids."""
    shards = TokenFolder(documents.sparkSession, output_dir).write(
        documents, END_OF_DOCUMENT, order_by=order_by
    )
    return shards.summaries(
        "ids_crc32 bigint",
        lambda token_ids: zlib.crc32(token_ids.astype("<u4", copy=False)),
    )


def build_conversation_manifest(conversations: DataFrame) -> DataFrame:
    """Format the conversations and return the sizes and digests of each one's turns and loss text."""
    entry = F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("entry")
    conversation_turns = (
        ChatForest.build(conversations)
        .turns()
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", entry, "loss_text"))).alias(
                "turns"
            ),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("turns.loss_text", "")
    return conversation_turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns.entry", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled mixture the same size as the corpus, weighting each source by the square root of its size."""
    return Mixture().mix(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within two words, from every document."""
    deduplicated = dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed").cast("bigint").alias("n_removed"),
        F.size(F.array_remove("removed.distance", 0)).cast("bigint").alias("n_near"),
        F.col("removed.line").alias("removed_lines"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages", spread=True))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules calibrated for its language."""
    assessed = QualityRules().assess(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "stratum",
        "factor",
        failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. A third of the ids are held out; their labels are never used."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    document_stats = describe(_read_documents(spark, data_dir))
    classifier = QualityClassifier.fit(
        document_stats, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return classifier.score(document_stats).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "ridge_score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread=True)
