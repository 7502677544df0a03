"""Helpers for building small test corpora. All texts, addresses and conversations in this directory are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.staging import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two\twords",
    "ÉCOLE école \u00a0 \u2003x 漢字 😀 a\x00b\x0bc\x1cd\r\ne",
]
# Column names that operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "found",
    "count",
    "words",
    "k",
    "cdf",
    "size",
    "target",
    "digest",
    "stratum",
    "part",
    "a.b",
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate random lowercase words, deterministic for a given seed. Duplicate words are rare."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with the rows distributed across multiple partitions."""
    return create_literal_df(spark, rows, schema).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(
            spark,
            [(*row, "en", "web", len(row[1] or "")) for row in rows],
            DOCUMENT_SCHEMA,
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in :data:`CONFLICTING_COLUMNS`."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
