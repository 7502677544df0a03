"""An end-to-end preprocessing pipeline that can be fitted, saved and applied to other datasets."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column, finite_or_null, concat_matching_names
from keelwatch.operators.columns import COLUMN, columns_of_type
from keelwatch.operators.preprocessing.encoding import LabelEncoder
from keelwatch.operators.preprocessing.isolation import IsolationForests
from keelwatch.operators.preprocessing.neighbour_imputer import NeighbourImputer
from keelwatch.operators.preprocessing.steps import (
    Imputer,
    OutlierBounds,
    Scaler,
    drop_incomplete_rows,
    find_sparse_columns,
)
from keelwatch.operators.profiling import quality_report
from keelwatch.operators.staging import create_literal_df, stage
from keelwatch.session import run_concurrently
from keelwatch.sources import filesystem

_ALLOWED_OPTIONS = {
    "missing_strategy": ("mean", "median", "mode", "knn", "drop"),
    "outlier_method": ("iqr", "zscore", "isolation_forest", None),
    "outlier_action": ("clip", "remove"),
    "scaling": ("standard", "minmax", "robust", None),
}
_STEP_TYPES = {
    step.__name__: step
    for step in (
        Imputer,
        NeighbourImputer,
        OutlierBounds,
        IsolationForests,
        LabelEncoder,
        Scaler,
    )
}


class NotFittedError(RuntimeError):
    """Raised when a preprocessor is used before it has been fitted."""


@dataclass(frozen=True)
class Settings:
    """Settings for each preprocessing step; ``None`` disables a step.

    Without a ``missing_threshold`` no columns are dropped, and entirely missing numeric columns are filled with 0.
    ``key`` is the row identifier column, required for KNN imputation and isolation forests.
    """

    missing_threshold: float | None = 0.5
    missing_strategy: str = "median"
    outlier_method: str | None = "iqr"
    outlier_action: str = "clip"
    scaling: str | None = "standard"
    encode_text: bool = False
    assess_quality: bool = True
    key: str | None = None

    def __post_init__(self) -> None:
        for name, choices in _ALLOWED_OPTIONS.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        uses_forests = self.outlier_method == "isolation_forest"
        if uses_forests and self.outlier_action == "clip":
            raise ValueError(
                "An isolation forest has no bounds to clip to; remove its outliers instead"
            )
        if self.key is None and (uses_forests or self.missing_strategy == "knn"):
            raise ValueError("These settings need a key column")


class Preprocessor:
    """Drops sparse columns, imputes missing values, handles outliers, encodes categories and scales features.

    Each step is fitted on the output of the previous one. Columns not included in the fit pass through unchanged.
    """

    def __init__(self, settings: Settings = Settings()):
        self.settings = settings
        self.kept: list[str] | None = None
        self.dropped: list[str] = []
        self.steps: dict[str, object] = {}
        self.quality: DataFrame | None = None

    def fit(self, df: DataFrame, columns: Sequence[str]) -> "Preprocessor":
        """Fit the pipeline on the given numeric and categorical columns."""
        actions = [lambda: self._fit_steps(df, columns)]
        if self.settings.assess_quality:
            actions.append(lambda: self._assess(df, columns))
        run_concurrently(df.sparkSession, actions)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted steps."""
        self._require_fitted()
        df = self._select(df)
        for name in self.steps:
            df = self._apply(name, df)
        return df

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per fitted column, with an ``is_kept`` flag, outlier bounds and scaling parameters."""
        self._require_fitted()
        bounds = getattr(self.steps.get("outliers"), "limits", {})
        scaling_params = getattr(self.steps.get("scale"), "terms", {})
        null_pair = (None, None)
        summary_rows = [
            (
                name,
                name in self.kept,
                *bounds.get(name, null_pair),
                *scaling_params.get(name, null_pair),
            )
            for name in [*self.kept, *self.dropped]
        ]
        schema = f"{COLUMN} string, is_kept boolean, low double, high double, center double, spread double"
        return create_literal_df(spark, summary_rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write settings and parameters as JSON, and tables such as the quality report as Parquet."""
        self._require_fitted()
        if self.quality is not None:
            self.quality.write.parquet(f"{path}/quality")
        metadata = {
            "settings": asdict(self.settings),
            "kept": self.kept,
            "dropped": self.dropped,
            "steps": {
                name: _save_step(step, f"{path}/{name}")
                for name, step in self.steps.items()
            },
        }
        filesystem.write_text(
            spark, f"{path}/preprocessor.json", json.dumps(metadata, default=float)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/preprocessor.json"))
        loaded = cls(Settings(**metadata["settings"]))
        loaded.kept, loaded.dropped = metadata["kept"], metadata["dropped"]
        loaded.steps = {
            name: _load_step(spark, step_metadata, f"{path}/{name}")
            for name, step_metadata in metadata["steps"].items()
        }
        if loaded.settings.assess_quality:
            loaded.quality = spark.read.parquet(f"{path}/quality")
        return loaded

    def _assess(self, df: DataFrame, columns: Sequence[str]) -> None:
        self.quality = stage(quality_report(df.select(*map(as_column, columns))))

    def _fit_steps(self, df: DataFrame, columns: Sequence[str]) -> None:
        settings = self.settings
        if settings.missing_threshold is not None:
            is_empty = df.isEmpty()
            self.dropped = (
                list(columns)
                if is_empty
                else find_sparse_columns(df, columns, settings.missing_threshold)
            )
        self.kept = [name for name in columns if name not in self.dropped]
        self.steps = {}
        numeric_cols, categorical_cols = (
            [name for name in columns_of_type(df, column_type) if name in self.kept]
            for column_type in ("numeric", "categorical")
        )
        df = self._select(df)

        def add_and_apply_step(name: str, step: object) -> DataFrame:
            self.steps[name] = step
            return self._apply(name, df)

        if settings.missing_strategy == "mode":
            df = add_and_apply_step(
                "fill", Imputer.fit(df, numeric_cols + categorical_cols, "mode")
            )
        elif settings.missing_strategy in ("mean", "median"):
            df = add_and_apply_step(
                "fill",
                Imputer.fit(df, numeric_cols, settings.missing_strategy, default=0.0),
            )
        elif settings.missing_strategy == "knn" and numeric_cols:
            df = add_and_apply_step(
                "fill", NeighbourImputer.fit(df, settings.key, numeric_cols)
            )
        if settings.outlier_method in ("iqr", "zscore"):
            df = add_and_apply_step(
                "outliers", OutlierBounds.fit(df, numeric_cols, settings.outlier_method)
            )
        elif settings.outlier_method == "isolation_forest" and numeric_cols:
            df = add_and_apply_step(
                "outliers", IsolationForests.fit(df, settings.key, numeric_cols)
            )
        if settings.encode_text and categorical_cols:
            df = add_and_apply_step("encode", LabelEncoder.fit(df, categorical_cols))
            numeric_cols += categorical_cols
        if settings.scaling:
            add_and_apply_step("scale", Scaler.fit(df, numeric_cols, settings.scaling))

    def _select(self, df: DataFrame) -> DataFrame:
        df = df.drop(*self.dropped)
        return (
            drop_incomplete_rows(df, self.kept)
            if self.settings.missing_strategy == "drop"
            else df
        )

    def _apply(self, name: str, df: DataFrame) -> DataFrame:
        step = self.steps[name]
        if name != "outliers":
            return step.transform(df)
        return (
            step.clip(df) if self.settings.outlier_action == "clip" else step.remove(df)
        )

    def _require_fitted(self) -> None:
        if self.kept is None:
            raise NotFittedError("Fit the preprocessor first")


@dataclass(frozen=True)
class RowScreen:
    """Cleans data without modifying values: drops sparse columns, then incomplete rows, then outliers."""

    dropped: list[str]
    bounds: OutlierBounds

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "RowScreen":
        """Find the sparse numeric columns, then fit outlier bounds for the remaining ones on complete rows."""
        sparse_cols = find_sparse_columns(df, columns)
        retained_cols = [name for name in columns if name not in sparse_cols]
        return cls(
            sparse_cols,
            OutlierBounds.fit(drop_incomplete_rows(df, retained_cols), retained_cols),
        )

    def with_outcome(self, df: DataFrame) -> DataFrame:
        """Add ``outcome`` (incomplete, outlier or kept) and ``at_fault``, which lists the failing columns."""
        missing_cols = concat_matching_names(
            (name, finite_or_null(name).isNull()) for name in self.bounds.limits
        )
        outlier_cols = concat_matching_names(
            (name, self.bounds.is_outlier(name)) for name in self.bounds.limits
        )
        return df.withColumns(
            {
                "outcome": F.when(missing_cols != "", "incomplete")
                .when(outlier_cols != "", "outlier")
                .otherwise("kept"),
                "at_fault": F.when(missing_cols != "", missing_cols).otherwise(
                    outlier_cols
                ),
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop incomplete rows, outlier rows and sparse columns."""
        return self.bounds.remove(
            drop_incomplete_rows(df, list(self.bounds.limits))
        ).drop(*self.dropped)


def _save_step(step: object, path: str) -> dict:
    field_values = {field.name: getattr(step, field.name) for field in fields(step)}
    table_names = [
        name for name, value in field_values.items() if isinstance(value, DataFrame)
    ]
    for name in table_names:
        field_values.pop(name).write.parquet(f"{path}/{name}")
    return {"type": type(step).__name__, "values": field_values, "tables": table_names}


def _load_step(spark: SparkSession, step_metadata: dict, path: str) -> object:
    tables = {
        name: spark.read.parquet(f"{path}/{name}") for name in step_metadata["tables"]
    }
    return _STEP_TYPES[step_metadata["type"]](**step_metadata["values"], **tables)
