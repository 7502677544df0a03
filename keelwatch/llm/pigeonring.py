"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao 2018).

The bits are split into a ring of m = distance + 1 segments. If two fingerprints are within the distance, there is a
start segment from which every *chain* of l consecutive segments differs in at most l * distance / m bits. For a
distance of 3 the chain thresholds are 0, 1, 2 and 3 bits; the pigeonhole principle provides only the first.

The principle is used for both indexing and filtering. The index has one mask for each way to distribute the differing
bits allowed in the first chains over half segments, and fingerprints that match under a mask share a *bucket*. For a
distance of 3 that gives 20 keys of 32 bits, whereas single segments would give 16-bit keys and buckets that grow with
the corpus. Within a bucket, candidates are pruned chain by chain, and only the remaining ones get the full Hamming check.

An oversized bucket is split, without losing matches, by applying the pigeonhole principle to its unmasked bits.
Fingerprints are distinct, so splitting terminates, and pairwise comparison is limited to ``max_bucket_rows`` per bucket.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.staging import stage, stage_with_metric, union_all

BITS = 64
MAX_DISTANCE = 7
BUCKET_ROWS = 256

_INDEXED_CHAIN = 3
_BUCKET_KEY = ["first", "mask", "key"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (a, b) between near duplicates among distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``distance`` would. Each task reduces its matches
    to a spanning forest, so there are fewer edges than bucket entries.
    """
    if not 0 <= distance <= MAX_DISTANCE or max_bucket_rows < 2**distance:
        raise ValueError(
            f"The distance is 0 to {MAX_DISTANCE} bits, and a bucket holds at least 2 ** distance rows"
        )
    masks = [
        F.struct(
            F.lit(start_segment).alias("first"),
            F.lit(_to_signed(mask)).cast("bigint").alias("mask"),
        )
        for start_segment, mask in index_masks(distance)
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*masks)))
    small_buckets = []
    while True:
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = stage(entries.groupBy(*_BUCKET_KEY).count().where("count > 1"))
        candidates, largest_size = stage_with_metric(
            entries.join(bucket_sizes, _BUCKET_KEY), F.max("count")
        )
        small_buckets.append(
            candidates.where(F.col("count") <= max_bucket_rows).select(
                *_BUCKET_KEY, "fingerprint"
            )
        )
        if (largest_size or 0) <= max_bucket_rows:
            break
        refined_mask = F.explode(_refine_mask(F.col("mask"), distance + 1)).alias(
            "mask"
        )
        # Deduplicate: different splits can produce the same mask, and duplicates would keep a bucket oversized forever.
        entries = (
            candidates.where(F.col("count") > max_bucket_rows)
            .select("fingerprint", "first", refined_mask)
            .distinct()
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, bucket_ids in _iter_complete_buckets(batches):
            yield pa.record_batch(
                _find_spanning_edges(rows[:, -1], rows[:, 0], bucket_ids, distance),
                names=["a", "b"],
            )

    buckets = (
        union_all(small_buckets)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(find_partition_edges, "a bigint, b bigint")


def index_masks(distance: int) -> list[tuple[int, int]]:
    """Return the (start segment, mask) pairs of the index.

    Two fingerprints that meet every chain threshold from a start segment match under at least one of its masks.
    """
    n_segments, masks = distance + 1, []
    half_masks = _segment_masks(2 * n_segments)
    chain_length = min(_INDEXED_CHAIN, n_segments)
    for start_segment in range(n_segments):
        ring = [
            half_masks[(2 * start_segment + half) % len(half_masks)]
            for half in range(2 * chain_length)
        ]
        for excluded in combinations(
            range(len(ring)), _chain_threshold(chain_length, distance)
        ):
            if all(
                sum(half < 2 * length for half in excluded)
                <= _chain_threshold(length, distance)
                for length in range(chain_length)
            ):
                masks.append(
                    (
                        start_segment,
                        sum(
                            bits
                            for half, bits in enumerate(ring)
                            if half not in excluded
                        ),
                    )
                )
    return masks


def filter_candidates(
    differences: np.ndarray,
    start_segments: np.ndarray,
    chains: np.ndarray,
    distance: int,
) -> np.ndarray:
    """Return the indices of the XOR differences that meet every chain threshold from their start segment.

    The last chain covers the whole ring, so it is the full Hamming check.
    """
    candidates = np.arange(len(differences))
    for length, masks in enumerate(chains, 1):
        candidates = candidates[
            np.bitwise_count(
                differences[candidates] & masks[start_segments[candidates]]
            )
            <= _chain_threshold(length, distance)
        ]
    return candidates


def chain_masks(distance: int) -> np.ndarray:
    """Return the bitmask of each chain, indexed by [length - 1, start segment]."""
    segments = np.array(_segment_masks(distance + 1), np.uint64)
    return np.cumsum(
        [np.roll(segments, -offset) for offset in range(len(segments))], axis=0
    )


def _chain_threshold(length: int, distance: int) -> int:
    return length * distance // (distance + 1)


def _segment_masks(n_segments: int) -> list[int]:
    return [
        (1 << BITS * (i + 1) // n_segments) - (1 << BITS * i // n_segments)
        for i in range(n_segments)
    ]


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _refine_mask(mask: Column, n_parts: int) -> Column:
    """Split the unmasked bits into ``n_parts`` interleaved parts and return one extended mask per part."""
    all_bits = F.lit([_to_signed(1 << bit) for bit in range(BITS)]).cast(
        "array<bigint>"
    )
    unmasked_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(part: Column) -> Column:
        part_bits = F.filter(unmasked_bits, lambda _, i: i % n_parts == part)
        return F.aggregate(part_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.lit(list(range(n_parts))), extend_mask)


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (rows, bucket ids) from sorted batches, in chunks aligned to bucket boundaries."""
    pending = np.empty((0, len(_BUCKET_KEY) + 1), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        bucket_ids = np.r_[0, np.cumsum((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))]
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield rows[:last_bucket_start], bucket_ids[:last_bucket_start]
        pending = rows[last_bucket_start:]
    yield pending, np.zeros(len(pending), np.int64)


def _find_spanning_edges(
    fingerprints: np.ndarray,
    start_segments: np.ndarray,
    bucket_ids: np.ndarray,
    distance: int,
) -> list[np.ndarray]:
    """Compare all pairs within each bucket, merge matches with union-find, and return the (node, root) edges."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    chains = chain_masks(distance)
    left = np.arange(len(bucket_ids))
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    for offset in range(1, int((bucket_ends - left).max(initial=0))):
        left = left[left + offset < bucket_ends[left]]
        differences = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matches = left[
            filter_candidates(differences, start_segments[left], chains, distance)
        ]
        roots = _union_pairs(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (left, right) pair and return the root of every node."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
