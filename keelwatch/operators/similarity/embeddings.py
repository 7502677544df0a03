"""Vector search over stored embeddings, with drift and quality metrics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.numeric import positive_or_null
from keelwatch.functions.randomness import DEFAULT_SEED
from keelwatch.operators.similarity.metrics import (
    Cosine,
    DotProduct,
    SquaredEuclidean,
    unit,
)
from keelwatch.operators.similarity.neighbours import Effort, NeighbourJoin
from keelwatch.operators.staging import stage
from keelwatch.operators.tiles import JoinSide, chunks, map_tiles, to_matrix

METRICS = {
    "cosine": Cosine(),
    "euclidean": SquaredEuclidean(),
    "dot_product": DotProduct(),
}

# A vector has drifted if its cosine distance to every stored vector exceeds this threshold.
DRIFT_DISTANCE = 0.8
# Softmax temperature used to scale cosine similarities in the contrastive losses.
TEMPERATURE = 0.07

_FREQUENCIES = 4_096
_LOSS_BLOCK_ROWS = 8_192

Embedder = Callable[[Sequence[str]], np.ndarray]


def length(vector: Column | str) -> Column:
    """Return the L2 norm of an array column in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check that an array has exactly ``dimension`` elements, all finite and at least one non-zero."""
    return (
        F.coalesce(F.array_size(vector) == dimension, F.lit(False))
        & positive_or_null(length(vector)).isNotNull()
    )


def logged_vectors(
    log_df: DataFrame, operation: str, dimension: int, metadata: Sequence[str] = ()
) -> DataFrame:
    """Return the valid vectors logged for a vector store operation, with ``metadata`` fields from ``features``."""
    valid_df = log_df.where(
        (F.col("operation") == operation) & is_valid_vector("embedding", dimension)
    )
    if metadata:
        valid_df = valid_df.withColumn(
            "_metadata", js.extract_string_fields("features", *metadata)
        ).select(*log_df.columns, "_metadata.*")
    return valid_df.withColumnRenamed("embedding", "vector")


def search(
    searches: DataFrame,
    stored: DataFrame,
    k: int = 10,
    metric: str = "cosine",
    matching: Sequence[str] = (),
    effort: Effort = Effort(),
) -> DataFrame:
    """Return the k nearest stored vectors for each search, among those with equal values in the ``matching`` columns.

    The filter is applied before ranking, and nulls never match.
    """
    return prepare_search_join(searches, stored, matching).nearest(
        k, METRICS[metric], effort
    )


def prepare_search_join(
    searches: DataFrame, stored: DataFrame, matching: Sequence[str] = ()
) -> NeighbourJoin:
    """Stage both inputs of :func:`search` for reuse with different search settings."""
    if matching:
        searches = searches.dropna(subset=list(matching))
        stored = stored.dropna(subset=list(matching))
    queries = searches.withColumnRenamed("vector_id", "query_id")
    return NeighbourJoin.of(
        queries, stored.withColumnRenamed("vector_id", "neighbour_id"), matching
    )


def find_novel_vectors(
    current: DataFrame, stored: DataFrame, threshold: float = DRIFT_DISTANCE
) -> DataFrame:
    """Return the current vectors that are farther than ``threshold`` from every stored vector of the same model."""
    nearest_df = search(
        current, stored, k=1, matching=["model_name"], effort=Effort(enough=threshold)
    ).select(
        F.col("query_id").alias("vector_id"),
        F.col("neighbour_id").alias("nearest_id"),
        F.col("distance").alias("drift_score"),
    )
    drifted_df = nearest_df.where(F.round("drift_score", Cosine.decimals) > threshold)
    return current.select("vector_id", "model_name").join(drifted_df, "vector_id")


def embed_texts(df: DataFrame, key: str, embed: Embedder) -> DataFrame:
    """Embed the ``text`` column in batches and return ``vector_id`` and ``vector``.

    ``embed`` maps a batch of texts to a matrix. Null texts and all-zero or non-finite embeddings are dropped.
    """

    def embed_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.asarray(embed(batch["text"].tolist()), dtype=np.float64)
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            if is_valid.any():
                yield pd.DataFrame(
                    {
                        "vector_id": batch[key][is_valid],
                        "vector": list(vectors[is_valid]),
                    }
                )

    texts_df = df.where(F.col("text").isNotNull()).select(key, "text")
    return texts_df.mapInPandas(embed_batches, "vector_id bigint, vector array<double>")


def max_mean_discrepancy(
    stored: DataFrame, current: DataFrame, dimension: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the squared maximum mean discrepancy (MMD) between each model's stored and current unit vectors.

    The kernel is ``exp(-squared distance)``. Random Fourier features (Rahimi and Recht 2007) turn its mean
    over all pairs into a distance between two mean vectors, so the cost is linear in the number of rows.
    The relative error is a few percent.
    """
    group_cols = ["model_name", "is_current"]

    def sum_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies = np.random.default_rng(seed).normal(
            0, np.sqrt(2), (dimension, _FREQUENCIES)
        )
        for batch in batches:
            partial_sums = []
            for group_key, group in batch.groupby(group_cols):
                vectors = unit(np.array(group["vector"].tolist(), dtype=float))
                sums = np.zeros(2 * _FREQUENCIES)
                for chunk in chunks(len(vectors), _FREQUENCIES):
                    phases = (vectors[chunk] @ frequencies).astype(np.float32)
                    sums += np.concatenate(
                        [
                            trig_fn(phases).sum(axis=0, dtype=float)
                            for trig_fn in (np.cos, np.sin)
                        ]
                    )
                partial_sums.append((*group_key, len(group), sums))
            yield pd.DataFrame(partial_sums, columns=[*group_cols, "n", "sums"])

    def sum_for_dataset(is_current: bool, name: str) -> Column:
        return F.sum(F.when(F.col("is_current") == is_current, F.col(name)))

    combined_df = stored.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )
    mean_diff = sum_for_dataset(False, "sum") / sum_for_dataset(
        False, "n"
    ) - sum_for_dataset(True, "sum") / sum_for_dataset(True, "n")
    return (
        combined_df.select(*group_cols, "vector")
        .sortWithinPartitions(*group_cols)
        .mapInPandas(
            sum_features,
            "model_name string, is_current boolean, n bigint, sums array<double>",
        )
        .select(*group_cols, "n", F.posexplode("sums").alias("feature", "sum"))
        .groupBy("model_name", "feature")
        .agg(
            sum_for_dataset(False, "n").alias("stored_size"),
            sum_for_dataset(True, "n").alias("current_size"),
            mean_diff.alias("gap"),
        )
        .where(F.col("gap").isNotNull())
        .groupBy("model_name", "stored_size", "current_size")
        .agg((F.sum(F.col("gap") ** 2) / _FREQUENCIES).alias("mmd_squared"))
    )


def contrastive_losses(
    vectors: DataFrame, temperature: float = TEMPERATURE
) -> DataFrame:
    """Compute contrastive losses for each batch; lower is better.

    ``info_nce`` (van den Oord et al. 2018) uses same-``category`` positives and normalises over the whole batch.
    ``paired_loss`` (Chen et al. 2020) uses same-``item`` positives and excludes the anchor from the denominator.
    """
    batched_df = vectors.where(F.col("batch_id").isNotNull()).select(
        "batch_id", "vector_id", "vector", "category", "item"
    )
    join_side = JoinSide(stage(batched_df), "vector_id", _LOSS_BLOCK_ROWS)

    def sum_affinities(anchors: pa.Table, candidates: pa.Table) -> dict[str, object]:
        anchor_vectors, candidate_vectors = (
            unit(to_matrix(side["vector"])) for side in (anchors, candidates)
        )
        matchers = {
            name: _equality_matcher(anchors, candidates, name)
            for name in ("vector_id", "category", "item")
        }
        sums = {
            name: np.empty(len(anchor_vectors))
            for name in ("others", "category", "item")
        }
        for chunk in chunks(len(anchor_vectors), len(candidate_vectors)):
            # Subtract the maximum logit (self-similarity) so that exp cannot overflow at any temperature.
            affinity = np.exp(
                anchor_vectors[chunk] / temperature @ candidate_vectors.T
                - 1 / temperature
            )
            affinity[matchers["vector_id"](chunk)] = 0
            sums["others"][chunk] = affinity.sum(axis=1)
            for name in ("category", "item"):
                sums[name][chunk] = affinity.sum(axis=1, where=matchers[name](chunk))
        return {
            "batch_id": anchors["batch_id"],
            "vector_id": anchors["vector_id"],
            **sums,
        }

    schema = (
        "batch_id bigint, vector_id bigint, others double, category double, item double"
    )
    return (
        map_tiles(join_side, join_side, ["batch_id"], sum_affinities, schema)
        .groupBy("batch_id", "vector_id")
        .agg(*(F.sum(name).alias(name) for name in ("others", "category", "item")))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("num_vectors"),
            F.avg(F.log((F.col("others") + 1) / positive_or_null("category"))).alias(
                "info_nce"
            ),
            F.avg(F.log(F.col("others") / positive_or_null("item"))).alias(
                "paired_loss"
            ),
        )
    )


def _equality_matcher(
    left: pa.Table, right: pa.Table, name: str
) -> Callable[[slice], np.ndarray]:
    """Return a function that maps a slice of ``left`` to its equality mask against ``right``. Nulls never match."""
    codes = (
        pa.chunked_array(left[name].chunks + right[name].chunks)
        .combine_chunks()
        .dictionary_encode()
        .indices
    )
    left_codes = codes[: left.num_rows].fill_null(-1).to_numpy()
    right_codes = codes[left.num_rows :].fill_null(-2).to_numpy()
    return lambda chunk: left_codes[chunk, None] == right_codes
