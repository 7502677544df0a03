"""K-nearest neighbours (KNN) imputation of missing values."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column, double, finite_or_null
from keelwatch.operators.columns import COLUMN
from keelwatch.operators.preprocessing.steps import Imputer
from keelwatch.operators.similarity.metrics import GappyEuclidean
from keelwatch.operators.similarity.neighbours import nearest
from keelwatch.operators.staging import stage, union_all
from keelwatch.session import run_concurrently


@dataclass(frozen=True)
class NeighbourImputer:
    """Imputes a missing value with the mean of the nearest donor rows that have a value in that column.

    Falls back to the overall column mean if no neighbour is found. Distances use the unscaled values present in
    both rows. Imputed values are never used as inputs.
    """

    key: str
    means: dict[str, float | None]
    neighbours: int
    donors: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        columns: Sequence[str],
        num_neighbours: int = 5,
    ) -> "NeighbourImputer":
        """Fit the imputer using ``df`` as the donors. ``key_col`` must be an integer row identifier."""
        donors = df.select(
            key_col, *(finite_or_null(name).alias(name) for name in columns)
        )
        return cls(
            key_col, Imputer.fit(df, columns, "mean").values, num_neighbours, donors
        )

    def fill_gaps(self, df: DataFrame) -> DataFrame:
        """Return one row per missing cell, with its imputed ``value`` and the number of ``donors`` used."""
        actions = (partial(self._fill_column, df, name) for name in self.means)
        return union_all(run_concurrently(df.sparkSession, actions))

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_values = (
            self.fill_gaps(df)
            .groupBy(self.key)
            .agg(
                F.map_from_entries(F.collect_list(F.struct(COLUMN, "value"))).alias(
                    "_fills"
                )
            )
        )
        imputed_cols = {
            name: F.coalesce(finite_or_null(name), F.col("_fills")[name])
            for name in self.means
        }
        return (
            df.join(imputed_values, self.key, "left")
            .withColumns(imputed_cols)
            .select(*map(as_column, df.columns))
        )

    def _fill_column(self, df: DataFrame, name: str) -> DataFrame:
        """Impute one column. Each needs its own neighbour search, since distances depend on the remaining columns."""
        vector = self._vector_without(name)
        missing_df = df.where(finite_or_null(name).isNull()).select(
            F.col(self.key).alias("query_id"), vector
        )
        donors = self.donors.where(as_column(name).isNotNull()).select(
            F.col(self.key).alias("neighbour_id"), vector, as_column(name).alias("gift")
        )
        neighbour_means = (
            nearest(
                missing_df, donors, self.neighbours, GappyEuclidean(), carry=["gift"]
            )
            .groupBy("query_id")
            .agg(F.avg("gift").alias("value"), F.count("*").cast("int").alias("donors"))
        )
        return stage(
            missing_df.join(neighbour_means, "query_id", "left").select(
                F.col("query_id").alias(self.key),
                F.lit(name).alias(COLUMN),
                F.coalesce("value", double(self.means[name])).alias("value"),
                F.coalesce("donors", F.lit(0)).alias("donors"),
            )
        )

    def _vector_without(self, masked_col: str) -> Column:
        return F.array(
            *(
                double(None) if name == masked_col else finite_or_null(name)
                for name in self.means
            )
        ).alias("vector")
