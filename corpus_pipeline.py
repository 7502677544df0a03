"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and benchmark
tables. All stages but the last preserve the input columns. Each result is materialized as Parquet before the next
stage reads it, so losing an executor recomputes at most part of one stage.

Edge cases: the first stage drops null, empty and short texts, and the second drops duplicates, keeping the smallest
doc_id per group. A null language or source is treated as a regular value, and a null n_chars has zero weight in the
mixture. Long texts are not truncated, extra columns pass through to the last stage, and an empty corpus produces an
empty token stream.
"""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.llm.decontamination import drop_contaminated
from keelwatch.llm.mixing import Mixture
from keelwatch.llm.quality_rules import QualityRules
from keelwatch.llm.queries import build_token_manifest
from keelwatch.llm.simhash import drop_near_duplicates
from keelwatch.llm.tables import materialize, read_corpus_table
from keelwatch.llm.token_shards import AS_STORED
from keelwatch.session import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds validated against the labels."""
    return QualityRules().keep(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Upsampled copies keep their doc_id."""
    return Mixture().mix(docs).to(docs.schema)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to compressed token shards in the shared directory and return a manifest of row locations.

    The shuffled order from the mixing stage is preserved so that copies of a document stay spread out.
    """
    return build_token_manifest(docs, new_scratch_path(spark, "tokens"), AS_STORED)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
