"""Retrain saved models with input drift and register the new versions for approval."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, timestamp_literal
from keelwatch.jobs.monitoring import run_drift_check
from keelwatch.jobs.scope import Scope
from keelwatch.jobs.serving import next_id, get_or_create_registry
from keelwatch.operators.ordering import with_row_number
from keelwatch.operators.scoring import saved_models
from keelwatch.operators.staging import create_literal_df, stage
from keelwatch.sources.catalog import read_table
from keelwatch.sources.store import Store, Table
from keelwatch.training.refitting import refit, assign_time_blocks

ALPHAS = (0.1, 1.0, 10.0, 100.0)
WINDOW = timedelta(days=30)
MIN_ROWS = 10
AWAITING_APPROVAL = "training"

_RESULTS_SCHEMA = """
    model_id bigint, alpha double, num_rows bigint, cv_mse double, current_mse double, intercept double,
    weights array<double>, is_best boolean
"""


def run_retraining(
    data_dir: str | Store,
    store: Store,
    day: date,
    model_id: int | None = None,
    window: timedelta = WINDOW,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Retrain each model that drifted on ``day``, using labelled predictions from the window ending on that day.

    Returns one row per model and alpha, with the validation MSE of the new and current coefficients. The best fit
    is added to the store's ``model_registry`` as an inactive version, once per model and day. Drifted models that
    cannot be retrained are recorded in ``retraining_skips`` with the reason.
    """
    if not alphas or min(alphas) <= 0:
        raise ValueError("Retraining needs positive penalties")
    spark = store.spark
    models = read_table(store.spark, data_dir, "model_registry")
    reports = run_drift_check(data_dir, store, Scope.day(day, model_id))
    drifted_models = models.join(
        reports.where("drift_detected"), "model_id", "left_semi"
    )
    blocks_df = assign_time_blocks(
        Scope(model_id, day + DAY - window, day).read(
            spark, data_dir, "prediction_log"
        ),
        drifted_models,
    )

    summary_df = stage(_summarize_models(blocks_df, drifted_models))
    skipped_df = summary_df.where(F.isnotnull("reason")).select(
        "model_id", F.lit(day).alias("day"), "num_rows", "reason"
    )
    store.table("retraining_skips").upsert(skipped_df, ["model_id", "day"])
    eligible_models = {
        row.model_id: row for row in summary_df.where(F.isnull("reason")).collect()
    }

    rows = []
    for base_id, fits in refit(
        blocks_df,
        {base_id: row.width for base_id, row in eligible_models.items()},
        alphas,
    ).items():
        stats, best_fit = eligible_models[base_id], min(
            fits, key=lambda fit: (fit.cv_mse, fit.alpha)
        )
        rows += [
            (
                base_id,
                fit.alpha,
                stats.num_rows,
                fit.cv_mse,
                stats.current_mse,
                fit.intercept,
                fit.weights,
                fit is best_fit,
            )
            for fit in fits
        ]
    results = create_literal_df(spark, rows, _RESULTS_SCHEMA)
    _register_versions(
        get_or_create_registry(store, models),
        models.join(results.where("is_best"), "model_id"),
        day,
    )
    return results


def approve(store: Store, model_id: int) -> None:
    """Activate a model version that is awaiting approval."""
    registry = store.table("model_registry")
    should_activate = (F.col("model_id") == model_id) & (
        F.col("status") == AWAITING_APPROVAL
    )
    if registry.read().where(should_activate).isEmpty():
        raise LookupError(f"Model {model_id} does not await approval")
    registry.replace(
        registry.read().withColumn(
            "status", F.when(should_activate, "active").otherwise(F.col("status"))
        )
    )


def _summarize_models(blocks_df: DataFrame, models: DataFrame) -> DataFrame:
    """Return each model's row count, current MSE on the validation blocks, and skip ``reason``, if any."""
    first_block_label = F.when(F.col("block") == 0, F.col("actual_value"))
    stats_df = blocks_df.groupBy("model_id").agg(
        F.count("*").alias("num_rows"),
        F.max(F.size("design")).alias("width"),
        F.avg(F.when(F.col("block") > 0, F.col("saved_error"))).alias("current_mse"),
        (F.min(first_block_label) == F.max(first_block_label)).alias("starts_constant"),
    )
    skip_reason = F.when(F.col("num_rows") < MIN_ROWS, "too_few_rows").when(
        F.col("is_classifier") & F.col("starts_constant"), "missing_class"
    )
    summary_df = (
        saved_models(models).join(stats_df, "model_id", "left").fillna({"num_rows": 0})
    )
    return summary_df.select(
        *stats_df.columns, F.coalesce("refusal", skip_reason).alias("reason")
    )


def _register_versions(registry: Table, best_fits: DataFrame, day: date) -> None:
    terms = F.zip_with(
        "artifact.terms",
        "weights",
        lambda term, weight: term.withField("weight", weight),
    )
    versions = best_fits.withColumns(
        {
            "version": F.concat("version", F.lit(f"+{day:%Y%m%d}")),
            "status": F.lit(AWAITING_APPROVAL),
            "artifact": F.struct("intercept", terms.alias("terms")),
            "hyperparameters": F.to_json(
                F.struct("alpha", F.col("model_id").alias("base_model_id"))
            ),
            "metrics": F.to_json(F.struct("num_rows", "cv_mse", "current_mse")),
            "created_at": timestamp_literal(datetime.combine(day + DAY, time.min)),
        }
    )
    new_versions = with_row_number(
        versions.join(registry.read(), ["name", "version"], "left_anti"),
        [],
        ["model_id"],
    )
    model_id = F.col("position") + (next_id(registry, "model_id") - 1)
    registry.append(
        new_versions.withColumn("model_id", model_id).select(registry.read().columns)
    )
