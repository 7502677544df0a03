"""Near-duplicate document detection with SimHash (Charikar 2002).

Text is lowercased (A-Z only) and split on ASCII whitespace. Every sequence of ``shingle`` words is joined by spaces and
hashed with XXH64; a shorter text is a single shingle. A fingerprint bit is set if it is set in more than half of the
hashes. Documents whose fingerprints differ in at most ``distance`` bits are linked and grouped into connected
components. Fingerprints are deduplicated before the search, so large groups of exact duplicates add no search cost.

Edge cases: null or blank text has fingerprint zero and is matched like any other. Repeated rows are exact duplicates.
Null ids sort last, so a component has a null id only if all its documents do. Long texts are not truncated, empty input
gives an empty result, and extra columns are ignored.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.components import connected_components
from keelwatch.llm.pigeonring import BITS, find_near_duplicate_edges
from keelwatch.llm.tables import (
    passthrough_columns,
    document_key,
    materialize,
    restore_columns,
)
from keelwatch.llm.texts import apply_text_kernel

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle: int = SHINGLE_SIZE,
    distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return the doc_id, ``fingerprint`` and connected component of each row of ``documents`` (doc_id, text).

    The fingerprint is stored as a signed integer. ``component_id`` is the smallest doc_id in the component and
    ``component_size`` is its row count.
    """
    members = _assign_components(documents, shingle, distance)
    components = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    grouped = members.join(materialize(components, "components"), "root")
    return grouped.select("key.doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle: int = SHINGLE_SIZE,
    distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each connected component."""
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    canonical_keys = (
        _assign_components(documents, shingle, distance)
        .groupBy("root")
        .agg(min_key.alias("key"))
    )
    # Use flat, non-null join keys so that the join and dropDuplicates share a single shuffle of the texts.
    join_keys = {"id": F.zeroifnull("key.doc_id"), "hash": F.xxhash64("key")}
    keyed_documents = documents.select(
        *passthrough_columns(documents), document_key()
    ).withColumns(join_keys)
    canonical_documents = keyed_documents.join(
        canonical_keys.withColumns(join_keys).hint("merge"),
        list(join_keys),
        "left_semi",
    )
    return restore_columns(
        canonical_documents.dropDuplicates(list(join_keys)), documents
    )


def simhash(text: bytes, shingle: int = SHINGLE_SIZE) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
        )
        hashes = b"".join(
            [
                xxhash.xxh64_digest(content, HASH_SEED)
                for content in map(b" ".join, shingles)
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _assign_components(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Return each row's key, its fingerprint and the ``root`` fingerprint of its connected component."""
    if shingle < 1:
        raise ValueError("A shingle has at least one word")
    fingerprint = apply_text_kernel(
        lambda texts: [simhash(text, shingle) for text in texts], "bigint", "text"
    )
    fingerprints = materialize(
        documents.select(document_key(), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(
            fingerprints.select("fingerprint").distinct(), distance
        )
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))
