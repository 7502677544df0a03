"""A persistent embedding store with one entry per content ID."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.clock import timestamp_literal
from keelwatch.functions.numeric import all_of
from keelwatch.jobs.loads import UpsertTable
from keelwatch.operators.columns import filter_by_values
from keelwatch.operators.similarity.embeddings import (
    DRIFT_DISTANCE,
    is_valid_vector,
    length,
    search,
)
from keelwatch.operators.similarity.neighbours import Effort
from keelwatch.operators.staging import stage
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store, hash_bucket_partition

_ID_DIGITS = 16
_CALL_ORDER = ["stored_at", "vector_id", "is_deleted"]


def content_id(model_name: Column | str, features: Column | str) -> Column:
    """Build an ID from the model name and a hash of the features that ignores key order.

    Returns null if the features are not a JSON object.
    """
    return F.concat(
        model_name,
        F.lit("_"),
        F.substring(F.md5(js.canonicalize_object(features)), 1, _ID_DIGITS),
    )


class VectorStore:
    """Stores the latest call per content ID. Deletes are kept as tombstones so a replayed put cannot undo them."""

    def __init__(self, store: Store, dimension: int):
        self.dimension = dimension
        self.calls = UpsertTable(
            store.table("vectors", hash_bucket_partition("model_name")),
            ["content_id"],
            _CALL_ORDER,
        )
        self.rejected = store.table("rejected_vectors")

    def apply(self, call_log: DataFrame) -> None:
        """Upsert a batch of put and delete calls. Invalid calls are written to ``rejected`` with a reason."""
        is_put = F.col("operation") == "put"
        rejection_reason = F.when(F.col("content_id").isNull(), "features").when(
            is_put & ~is_valid_vector("embedding", self.dimension), "embedding"
        )
        checked_calls = stage(
            call_log.where(F.col("operation").isin("put", "delete"))
            .withColumn("content_id", content_id("model_name", "features"))
            .withColumns({"reason": rejection_reason, "length": length("embedding")})
        )
        unit_vector = F.transform(
            "embedding", lambda x: (x / F.col("length")).cast("float")
        )
        valid_calls = checked_calls.where(F.col("reason").isNull()).select(
            "vector_id",
            "content_id",
            "model_name",
            F.col("logged_at").alias("stored_at"),
            F.when(is_put, unit_vector).alias("embedding"),
            "features",
            (~is_put).alias("is_deleted"),
        )
        rejected_calls = checked_calls.where(F.col("reason").isNotNull()).select(
            "vector_id", "model_name", "operation", "reason"
        )
        run_concurrently(
            call_log.sparkSession,
            [
                lambda: self.calls.add(valid_calls),
                lambda: self.rejected.insert_new(rejected_calls, ["vector_id"]),
            ],
        )

    def delete(self, content_ids: DataFrame, deleted_at: datetime) -> None:
        """Soft-delete entries whose ``content_id`` is in ``content_ids``, if stored at or before ``deleted_at``."""
        tombstones = (
            self.calls.read()
            .join(content_ids.select("content_id"), "content_id", "left_semi")
            .withColumns(
                {
                    "stored_at": timestamp_literal(deleted_at),
                    "embedding": F.lit(None).cast("array<float>"),
                    "is_deleted": F.lit(True),
                }
            )
        )
        self.calls.add(tombstones)

    def entries(self) -> DataFrame:
        """Return the non-deleted entries. Embeddings are normalized to unit length."""
        return self.calls.read().where(~F.col("is_deleted")).drop("is_deleted")

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        model_name: str | None = None,
        own_model: bool = False,
        metadata: Mapping[str, str] | None = None,
        effort: Effort = Effort(),
    ) -> DataFrame:
        """Return the k nearest entries by cosine distance for each query (vector_id, vector), with their features.

        ``model_name`` restricts candidates to one model, and ``own_model`` to each query's own ``model_name``.
        ``metadata`` requires their features to contain the given string values. ``is_drift`` is true when even the
        nearest candidate is farther away than ``DRIFT_DISTANCE``.
        """
        entries = filter_by_values(
            self.entries(), model_name=model_name
        ).withColumnRenamed("embedding", "vector")
        if metadata:
            feature_values = js.extract_string_fields("features", *metadata)
            entries = entries.where(
                all_of(feature_values[key] == value for key, value in metadata.items())
            )
        neighbours = search(
            queries, entries, k, matching=["model_name"] * own_model, effort=effort
        )
        neighbour_details = entries.withColumnRenamed("vector_id", "neighbour_id")
        is_drift = (
            F.min("distance").over(Window.partitionBy("query_id")) > DRIFT_DISTANCE
        )
        matches = neighbours.withColumn("is_drift", is_drift).join(
            neighbour_details, "neighbour_id"
        )
        entry_columns = ["model_name", "neighbour_id", "content_id", "stored_at"]
        return matches.select(
            "query_id", "rank", *entry_columns, "distance", "is_drift", "features"
        )
