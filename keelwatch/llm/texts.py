"""Helpers for passing text columns to Python kernels as UTF-8 bytes in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**20


def utf8(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    )


def apply_text_kernel(
    kernel: Callable[[list[bytes]], Sequence], result_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It takes a list of texts and returns one ``result_type`` (DDL) value each."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(kernel(texts[bounds].to_pylist()), arrow_type)
            for bounds in slice_bounds(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return apply_kernel(utf8(text))


def concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
