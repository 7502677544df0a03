"""Model and date filters for monitoring jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.clock import in_date_range
from keelwatch.operators.columns import filter_by_values
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store


@dataclass(frozen=True)
class Scope:
    """An optional model ID and date range to filter on. Defaults to all models and dates."""

    model_id: int | None = None
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError(
                f"The first day {self.first_day} lies after the last day {self.last_day}"
            )

    @classmethod
    def day(cls, day: date, model_id: int | None = None) -> "Scope":
        """Create a scope for a single day."""
        return cls(model_id, day, day)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter a per-model table to this scope, using predicates that can be pushed down to the file scan."""
        if "prediction_time" in df.columns:
            df = df.where(
                in_date_range("prediction_time", self.first_day, self.last_day)
            )
        return filter_by_values(df, model_id=self.model_id)

    def read(
        self,
        spark: SparkSession,
        data_dir: str | Store,
        table_name: str,
        *,
        spread: bool = False,
    ) -> DataFrame:
        """Read a table from ``data_dir`` and filter it to this scope."""
        return self.narrow(read_table(spark, data_dir, table_name, spread=spread))
