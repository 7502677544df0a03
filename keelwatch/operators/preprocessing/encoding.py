"""Label encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import any_of, as_column
from keelwatch.operators.columns import COLUMN, stack
from keelwatch.operators.ordering import with_row_number
from keelwatch.operators.staging import stage_lookup


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes categories as 0-based integers in lexicographic order.

    The mapping is stored as a DataFrame regardless of cardinality.
    """

    columns: Sequence[str]
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LabelEncoder":
        """Fit the encoder on the distinct non-null values of each column."""
        categories = df.select(
            stack(columns, lambda name: {"category": as_column(name).cast("string")})
        )
        codes = with_row_number(
            categories.dropna().distinct(), [COLUMN], ["category"]
        ).select(COLUMN, "category", (F.col("position") - 1).cast("int").alias("code"))
        return cls(list(columns), stage_lookup(codes))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` columns (null for null or unseen values) and a ``has_unseen`` flag."""
        for name in self.columns:
            codes = self.codes.where(F.col(COLUMN) == name).select(
                F.col("category").alias("_category"),
                F.col("code").alias(f"{name}_code"),
            )
            df = df.join(
                codes, as_column(name).cast("string") == F.col("_category"), "left"
            ).drop("_category")
        unseen_flags = (
            as_column(name).isNotNull() & as_column(f"{name}_code").isNull()
            for name in self.columns
        )
        return df.withColumn("has_unseen", any_of(unseen_flags))

    def transform(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Replace categories with codes. With ``strict``, an unseen category fails the job with an error naming it."""
        encoded = {}
        for name in self.columns:
            value, encoded[name] = as_column(name), as_column(f"{name}_code")
            if strict:
                error = F.raise_error(
                    F.format_string(
                        "Unseen category '%s' in column %s", value, F.lit(name)
                    )
                )
                encoded[name] = F.coalesce(
                    encoded[name], F.when(value.isNotNull(), error)
                )
        return self.with_codes(df).select(
            *(encoded.get(name, as_column(name)).alias(name) for name in df.columns)
        )
