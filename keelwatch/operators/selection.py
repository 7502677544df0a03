"""Univariate feature selection: score and rank a dataset's features, then select the top k."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column, double
from keelwatch.operators.columns import (
    COLUMN,
    column_names_df,
    columns_of_type,
    unpivot_finite,
    stack,
    unpivot_typed,
    nullify_non_finite,
)
from keelwatch.operators.drift.bins import BaselineBins
from keelwatch.operators.drift.samples import VALUE_COLUMNS, Baseline, with_unit_weights
from keelwatch.operators.profiling import class_f_scores
from keelwatch.operators.staging import create_literal_df, stage, union_all
from keelwatch.sources import filesystem

BINS = 10

_RANK_DECIMALS = 9


def mutual_information(
    rows: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each column's ``num_rows``, non-empty ``bins`` and mutual information with the target (``score``).

    Strings, booleans and numeric columns with at most ten distinct values get one bin per value; other numeric
    columns are binned by exact deciles. Missing values get a separate bin. The score is in nats.
    """
    rows = rows.withColumn("_class", as_column(target))
    long_df = unpivot_typed(rows, columns, ["_class"])
    bin_counts = BaselineBins.fit(Baseline.of(long_df, [COLUMN]), BINS).count(
        with_unit_weights(long_df), ["_class"]
    )
    missing_df = rows.select(
        "_class",
        stack(
            columns, lambda name: {"is_gap": nullify_non_finite(rows, name).isNull()}
        ),
    ).where("is_gap")
    counts = stage(
        union_all(
            [
                bin_counts,
                missing_df.groupBy(COLUMN, "_class").agg(F.count("*").alias("n")),
            ]
        )
    )

    def compute_entropy(output_col: str, *outcome_cols: str) -> DataFrame:
        n = F.col("n")
        agg_exprs = F.sum(n).alias("rows"), F.count(n).alias("outcomes")
        entropy = (F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)).alias("entropy")
        outcome_counts = counts.groupBy(COLUMN, *outcome_cols).agg(F.sum(n).alias("n"))
        return outcome_counts.groupBy(COLUMN).agg(
            F.struct(*agg_exprs, entropy).alias(output_col)
        )

    marginal_entropies = compute_entropy("bin", *VALUE_COLUMNS).join(
        compute_entropy("class", "_class"), COLUMN
    )
    entropies = marginal_entropies.join(
        compute_entropy("both", *VALUE_COLUMNS, "_class"), COLUMN
    )
    mutual_info = F.expr("greatest(bin.entropy + class.entropy - both.entropy, 0)")
    score = F.when(F.least("bin.outcomes", "class.outcomes") > 1, mutual_info).alias(
        "score"
    )
    scores = entropies.select(
        COLUMN,
        F.col("bin.rows").alias("num_rows"),
        F.col("bin.outcomes").alias("bins"),
        score,
    )
    return column_names_df(rows, columns).join(scores, COLUMN, "left").fillna(0)


def _f_scores(rows: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    return class_f_scores(rows, columns, target).withColumns(
        {"score": F.col("f_score"), "bins": double(None)}
    )


def _variances(rows: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    agg_exprs = (
        F.count("*").alias("num_rows"),
        double(None).alias("bins"),
        F.var_pop("value").alias("score"),
    )
    variances = unpivot_finite(rows, columns).groupBy(COLUMN).agg(*agg_exprs)
    return (
        column_names_df(rows, columns)
        .join(variances, COLUMN, "left")
        .fillna({"num_rows": 0})
    )


METHODS: Mapping[str, Callable[..., DataFrame]] = {
    "mutual_info": mutual_information,
    "f_test": _f_scores,
    "variance": _variances,
}


@dataclass(frozen=True)
class FeatureSelection:
    """Selection settings and the fitted ``ranking``: each feature's name, row count, bins and score, best first."""

    target: str
    count: int
    method: str
    ranking: list[list]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        num_features: int,
        method: str = "mutual_info",
    ) -> "FeatureSelection":
        """Rank features using the rows that have a target class. Ties are broken by name, and null scores rank last.

        ``f_test`` and ``variance`` rank only numeric features; other features are never dropped.
        """
        if method not in METHODS or num_features < 1:
            raise ValueError(
                f"Select at least one feature, by one of {sorted(METHODS)}"
            )
        if method != "mutual_info":
            features = [
                name for name in columns_of_type(rows, "numeric") if name in features
            ]
        scores = METHODS[method](
            rows.where(nullify_non_finite(rows, target).isNotNull()), features, target
        )
        sort_order = F.round("score", _RANK_DECIMALS).desc(), COLUMN
        ranked = scores.select(COLUMN, "num_rows", "bins", "score").sort(*sort_order)
        return cls(
            target, num_features, method, [list(row) for row in ranked.collect()]
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Drop the ranked features that were not selected."""
        return rows.drop(*(name for name, *_ in self.ranking[self.count :]))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the ranking as a DataFrame."""
        rows = [
            (*entry, rank, rank <= self.count)
            for rank, entry in enumerate(self.ranking, 1)
        ]
        schema = f"{COLUMN} string, num_rows bigint, bins bigint, score double, rank int, is_selected boolean"
        return create_literal_df(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the selection to a new JSON file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSelection":
        """Load a selection written by :meth:`save`."""
        return cls(**json.loads(filesystem.read_text(spark, path)))
