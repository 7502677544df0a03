"""Vector store queries: similarity search, embedding drift and quality, and collection maintenance."""

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.jobs import retention
from keelwatch.jobs.loads import split_by_time
from keelwatch.jobs.vector_store import VectorStore
from keelwatch.operators.similarity import embeddings
from keelwatch.operators.similarity.neighbours import APPROXIMATE
from keelwatch.plans.defaults import AS_OF, EMBEDDING_DIMENSION, LOAD_CUTOFFS
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store

# Lowercases ASCII letters, keeps digits and replaces all other bytes with spaces.
_TOKEN_TRANSLATION_TABLE = bytes(
    code if bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()


def hashed_word_counts(texts: Sequence[str]) -> np.ndarray:
    """Example custom embedder: count words in 256 hash buckets, indexed by the first byte of each word's MD5."""
    get_bucket = cache(
        lambda word: hashlib.md5(word, usedforsecurity=False).digest()[0]
    )
    vectors = np.zeros((len(texts), 256))
    for vector, text in zip(vectors, texts):
        buckets = bytes(
            map(
                get_bucket,
                text.encode(errors="replace")
                .translate(_TOKEN_TRANSLATION_TABLE)
                .split(),
            )
        )
        vector[:] = np.bincount(np.frombuffer(buckets, np.uint8), minlength=256)
    return vectors


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest stored vectors for each query by cosine, Euclidean and dot-product distance."""
    search_join = embeddings.prepare_search_join(
        *_read_search_and_stored_vectors(spark, data_dir)
    )
    return search_join.nearest(10, embeddings.METRICS)


def knn_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest stored vectors with the same model and category as each query."""
    queries, stored_vectors = _read_search_and_stored_vectors(
        spark, data_dir, ["category"]
    )
    return embeddings.search(
        queries, stored_vectors, matching=["model_name", "category"]
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each query.

    Probes all index cells that extend well within the query's tenth-neighbour distance.
    """
    return embeddings.search(
        *_read_search_and_stored_vectors(spark, data_dir), effort=APPROXIMATE
    )


def semantic_search(
    spark: SparkSession, data_dir: str, embed: embeddings.Embedder = hashed_word_counts
) -> DataFrame:
    """Find the ten English documents nearest to each benchmark text, using the given embedding function."""
    documents = read_table(spark, data_dir, "documents", spread=True).where(
        F.col("lang") == "en"
    )
    neighbours = embeddings.search(
        embeddings.embed_texts(
            read_table(spark, data_dir, "benchmark"), "item_id", embed
        ),
        embeddings.embed_texts(documents, "doc_id", embed),
    )
    return neighbours.withColumnsRenamed(
        {"query_id": "item_id", "neighbour_id": "doc_id"}
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query vectors that are far from all stored vectors for their model."""
    return embeddings.find_novel_vectors(
        *_read_search_and_stored_vectors(spark, data_dir)
    )


def embedding_mmd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's multivariate drift between stored and query vectors by maximum mean discrepancy."""
    queries, stored_vectors = _read_search_and_stored_vectors(spark, data_dir)
    return embeddings.max_mean_discrepancy(stored_vectors, queries, EMBEDDING_DIMENSION)


def contrastive_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label-based and paired-view contrastive losses for each batch of stored vectors."""
    _, stored_vectors = _read_search_and_stored_vectors(
        spark, data_dir, ["category", "item"]
    )
    return embeddings.contrastive_losses(stored_vectors)


def embedding_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged puts and deletes to a new vector store and return the remaining entries."""
    return _build_vector_store(spark, data_dir).entries().drop("features")


def vector_store_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged puts and deletes, then find each query's ten nearest entries from the same model."""
    queries, _ = _read_search_and_stored_vectors(spark, data_dir)
    return (
        _build_vector_store(spark, data_dir)
        .search(queries, own_model=True)
        .drop("features")
    )


def embedding_cleanup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the embeddings from all puts, expire those older than 30 days and summarise each model's collection."""
    store = Store.scratch(spark)
    entries = read_table(spark, data_dir, "embedding_log").where(
        "operation = 'put' AND embedding IS NOT NULL"
    )
    retention.EMBEDDING_POLICY.table(store, "embeddings").append(entries)
    return retention.expire_embeddings(store, "embeddings", as_of)


def _build_vector_store(spark: SparkSession, data_dir: str) -> VectorStore:
    store = VectorStore(Store.scratch(spark), EMBEDDING_DIMENSION)
    for batch in split_by_time(
        read_table(spark, data_dir, "embedding_log"), "logged_at", LOAD_CUTOFFS
    ):
        store.apply(batch)
    return store


def _read_search_and_stored_vectors(
    spark: SparkSession, data_dir: str, metadata_keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    log = read_table(spark, data_dir, "embedding_log", spread=True)
    return (
        embeddings.logged_vectors(log, "search", EMBEDDING_DIMENSION, metadata_keys),
        embeddings.logged_vectors(log, "put", EMBEDDING_DIMENSION, metadata_keys),
    )
