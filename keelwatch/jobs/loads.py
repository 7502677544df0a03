"""Helpers for jobs that load data incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import timestamp_literal
from keelwatch.operators.ordering import last_per_key
from keelwatch.sources.store import MOST_PIECES, Table


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches at the given time boundaries, which must be in ascending order."""
    is_before = [
        F.lit(False),
        *(F.col(time_col) < timestamp_literal(boundary) for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.where(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row per ``key`` according to ``order``, regardless of arrival time.

    Batches can be reordered or replayed without changing the result. Writes are appends, so their cost scales with
    batch size. Rows are deduplicated on read, and a partition is compacted once it accumulates enough appends.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str]

    def add(self, df: DataFrame) -> None:
        """Upsert a batch of rows, compacting partitions as needed."""
        self.table.append(self._resolved(df))
        self.table.compact(MOST_PIECES, self._resolved)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._resolved(self.table.read())

    def _resolved(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, self.order)
