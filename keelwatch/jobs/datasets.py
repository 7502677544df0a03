"""Dataset quality, cleaning, drift and feature selection jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from keelwatch.operators.drift.verdicts import compare_tables, summarise_results
from keelwatch.operators.preprocessing.isolation import IsolationForests
from keelwatch.operators.preprocessing.preprocessor import RowScreen
from keelwatch.operators.profiling import quality_report
from keelwatch.operators.selection import FeatureSelection
from keelwatch.sources.files import read_dataset
from keelwatch.sources.releases import VersionedOutput
from keelwatch.sources.store import Store


def run_dataset_quality(
    path: str, store: Store, ignore: Sequence[str] = ()
) -> DataFrame:
    """Write the quality report for a CSV, JSON or Parquet dataset to ``dataset_quality`` and return it.

    ``ignore`` lists columns to exclude, such as row IDs, which would mask duplicate rows.
    """
    table = store.table("dataset_quality")
    table.replace(quality_report(read_dataset(store.spark, path).drop(*ignore)))
    return table.read()


def clean_strictly(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], store: Store
) -> DataFrame:
    """Drop sparse columns, incomplete rows and outliers, write ``clean_rows``, and return each input row's outcome."""
    preprocessor = RowScreen.fit(train_df, columns)
    store.table("clean_rows").replace(preprocessor.transform(df))
    return preprocessor.with_outcome(df)


def remove_outliers(
    df: DataFrame, key_col: str, columns: Sequence[str], store: Store
) -> DataFrame:
    """Drop rows flagged by any column's isolation forest, write ``ordinary_rows``, and return per-value scores."""
    forests = IsolationForests.fit(df, key_col, columns)
    store.table("ordinary_rows").replace(forests.remove(df))
    return forests.score_cells(df, [key_col])


def run_dataset_drift(
    baseline: DataFrame,
    current: DataFrame,
    store: Store,
    feature_types: Mapping[str, str] | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Run drift tests on the columns common to both tables and return the results.

    Writes the results to ``dataset_drift`` and a single-row summary to ``dataset_drift_summary``, containing the
    drifted features, counts by severity and test, and the overall status.
    """
    results_table = store.table("dataset_drift")
    results_table.replace(
        compare_tables(
            baseline, current, feature_types=feature_types, thresholds=thresholds
        )
    )
    store.table("dataset_drift_summary").replace(
        summarise_results(results_table.read(), [])
    )
    return results_table.read()


def run_feature_selection(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    num_features: int,
    store: Store,
    method: str = "mutual_info",
    train_df: DataFrame | None = None,
) -> DataFrame:
    """Select the top features using ``train_df`` (``df`` by default) and return the feature ranking.

    Publishes a ``feature_selection`` release with the fitted ``selection.json`` and all rows of ``df``, with the
    unselected features dropped.
    """
    selector = FeatureSelection.fit(
        df if train_df is None else train_df,
        feature_cols,
        target_col,
        num_features,
        method,
    )
    with VersionedOutput(
        store.spark, store.path("feature_selection")
    ).publishing() as release_dir:
        selector.save(store.spark, f"{release_dir}/selection.json")
        selector.transform(df).write.parquet(f"{release_dir}/rows")
    return selector.describe(store.spark)
