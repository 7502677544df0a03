"""Duplicate detection on hashed keys across a very large number of small records.

Most keys are unique, so counting by key and joining the counts back costs two shuffles with no benefit from map-side
combining. Instead, records are shuffled once, packed into sorted *runs* of adjacent keys. Each batch produces one run
per few hundred records, plus at most one per partition. Duplicates within a batch are flagged map-side and only one
record goes to the key's partition, so hot keys do not cause skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from keelwatch.session import get_parallelism

_RUN_RECORDS = 256
_ALONE, _REPEATED, _SURPLUS = range(3)


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
) -> DataFrame:
    """Extract ``record_dtype`` records from each batch and return those whose integer ``key`` occurs more than once.

    Row order must be deterministic across task retries, which sorting within partitions ensures.
    """
    n_partitions = get_parallelism(df.sparkSession)
    packed_dtype = np.dtype([("record", record_dtype), ("state", "i1")])
    schema = pa.schema(
        {name: pa.from_numpy_dtype(record_dtype[name]) for name in record_dtype.names}
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(extract_records, batches):
            hashes = _ranks(records)
            order = np.argsort(hashes)
            packed = np.zeros(len(records), packed_dtype)
            hashes, _as_raw_bytes(packed["record"])[:] = hashes[order], _as_raw_bytes(
                records
            ).take(order)
            duplicate_indices = np.flatnonzero(np.diff(hashes) == 0)
            packed["state"][duplicate_indices] = _REPEATED
            packed["state"][duplicate_indices + 1] = _SURPLUS

            first_indices = np.flatnonzero(packed["state"] != _SURPLUS)
            key_partitions = (
                (hashes[first_indices] >> 32) + 2**31
            ) * n_partitions >> 32
            yield _split_into_runs(
                _take_records(packed, first_indices),
                hashes[first_indices],
                key_partitions,
            )
            round_robin_partitions = (
                hashes.sum() + np.arange(len(duplicate_indices)) // _RUN_RECORDS
            ) % n_partitions
            yield _split_into_runs(
                _take_records(packed, duplicate_indices + 1),
                hashes[duplicate_indices],
                round_robin_partitions,
            )

    def unpack_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in _iter_complete_key_groups(batches, packed_dtype):
            is_duplicate = (packed["state"] != _ALONE) | _duplicate_mask(
                packed["record"]["key"].copy()
            )
            duplicates = _take_records(packed, np.flatnonzero(is_duplicate))["record"]
            yield pa.record_batch(
                [duplicates[name].copy() for name in record_dtype.names], schema
            )

    shuffled_runs = df.mapInArrow(
        pack_runs, "task int, lowest bigint, records binary"
    ).repartitionById(n_partitions, "task")
    return shuffled_runs.sortWithinPartitions("lowest").mapInArrow(
        unpack_duplicates, from_arrow_schema(schema)
    )


def _ranks(records: np.ndarray) -> np.ndarray:
    """Hash the keys uniformly over the 64-bit range. The multiplier is odd, so distinct keys never collide."""
    return records["key"] * np.int64(0x61C8864680B583EB)


def _as_raw_bytes(records: np.ndarray) -> np.ndarray:
    """View records as raw bytes, which NumPy copies much faster than structured fields."""
    return records.view((np.void, records.itemsize))


def _take_records(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return _as_raw_bytes(records).take(indices).view(records.dtype)


def _split_into_runs(
    packed: np.ndarray, hashes: np.ndarray, partition_ids: np.ndarray
) -> pa.RecordBatch:
    """Split records sorted by hash into runs that each go to a single partition."""
    starts = np.union1d(
        np.arange(0, len(packed), _RUN_RECORDS),
        np.flatnonzero(np.diff(partition_ids)) + 1,
    )
    offsets = np.append(starts, len(packed)) * packed.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.view(np.uint8))]
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {
            "task": partition_ids[starts].astype(np.int32),
            "lowest": hashes[starts],
            "records": runs,
        }
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    is_duplicate = np.zeros(len(keys), bool)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate


def _iter_complete_key_groups(
    batches: Iterator[pa.RecordBatch], packed_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield records from runs sorted by minimum hash, buffering each until no later run can contain its key."""
    buffer, buffered_bytes, pending_bytes = [], 0, 0
    for batch in batches:
        if buffer and buffered_bytes >= 2 * pending_bytes:
            packed = np.frombuffer(b"".join(buffer), packed_dtype)
            is_pending = (_ranks(packed["record"]) >= batch["lowest"][0].as_py()) & (
                packed["state"] != _SURPLUS
            )
            buffer = [_take_records(packed, np.flatnonzero(is_pending)).tobytes()]
            buffered_bytes = pending_bytes = len(buffer[0])
            yield _take_records(packed, np.flatnonzero(~is_pending))
        buffer += batch["records"].to_pylist()
        buffered_bytes += batch["records"].nbytes
    yield np.frombuffer(b"".join(buffer), packed_dtype)
