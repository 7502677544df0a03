"""Generate a full evaluation report for each saved classifier."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.randomness import DEFAULT_SEED
from keelwatch.operators import evaluation, explanations, scoring
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.staging import stage, stage_as_parquet, union_all
from keelwatch.session import run_concurrently
from keelwatch.sources.files import write_json_lines
from keelwatch.sources.releases import VersionedOutput

_MODEL_KEY = ["model_id"]


@dataclass(frozen=True)
class EvaluationSettings:
    """Settings for the fairness, robustness and explainability sections of a report."""

    protected_attributes: tuple[str, ...] = ()
    noise_levels: tuple[float, ...] = explanations.NOISE_LEVELS
    background_rows: int = explanations.BACKGROUND_ROWS
    seed: int = DEFAULT_SEED


def run_evaluation(
    models: DataFrame,
    baselines: DataFrame,
    log: DataFrame,
    folder: str,
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Rescore the labelled log with each saved classifier and return one row of summary metrics per model.

    The published release contains ``predictions`` and ``reports``. Reports are JSON Lines partitioned by model, with
    one line per ``finding``, tagged with its ``section``.
    """
    spark = log.sparkSession
    output_cols = [
        "prediction_id",
        "model_id",
        "actual_value",
        "prediction",
        "probability",
        "margin",
    ]
    scored_df = stage_as_parquet(
        scoring.classified_with_labels(log, models).select(
            *output_cols, "contributions", PAYLOAD
        )
    )
    enriched_df = scored_df.join(
        scoring.saved_classifiers(models).select("model_id", "inputs"), _MODEL_KEY
    )
    confusion_counts = evaluation.confusion_counts(scored_df, _MODEL_KEY)

    def compute_attributions() -> DataFrame:
        background_df = explanations.background(
            baselines, models, settings.background_rows
        )
        shapley_df = explanations.shapley_values(
            enriched_df, background_df, settings.seed
        )
        return shapley_df.groupBy("model_id", "feature").agg(
            F.avg(F.abs("attribution")).alias("mean_attribution")
        )

    sections = {
        "scores": lambda: _compute_summary_metrics(scored_df, models),
        "settings": lambda: _settings_per_model(scored_df, settings),
        "confusion_matrix": lambda: evaluation.confusion_matrix(
            confusion_counts, _MODEL_KEY
        ),
        "class_scores": lambda: evaluation.class_scores(confusion_counts, _MODEL_KEY),
        "robustness": lambda: explanations.noise_robustness(
            enriched_df, settings.noise_levels, settings.seed
        ),
        "weights": lambda: explanations.term_weights(models).join(
            confusion_counts, _MODEL_KEY, "left_semi"
        ),
        "permutation_importance": lambda: explanations.permutation_importance(
            enriched_df, settings.seed
        ),
        "explanations": compute_attributions,
    }
    if settings.protected_attributes:
        sections["fairness"] = lambda: evaluation.accuracy_by_attribute(
            scored_df, _MODEL_KEY, settings.protected_attributes
        )
    section_dfs = run_concurrently(
        spark, (partial(_compute_and_stage, compute) for compute in sections.values())
    )

    findings = union_all(
        section_df.select(
            "model_id",
            F.lit(section).alias("section"),
            F.to_variant_object(F.struct(*section_df.drop("model_id").columns)).alias(
                "finding"
            ),
        )
        for section, section_df in zip(sections, section_dfs)
    )
    with VersionedOutput(spark, folder).publishing() as release_dir:
        scored_df.select(*output_cols).write.parquet(f"{release_dir}/predictions")
        write_json_lines(
            findings.hint("rebalance", "model_id"), f"{release_dir}/reports", _MODEL_KEY
        )
    return section_dfs[0]


def _compute_and_stage(compute: Callable[[], DataFrame]) -> DataFrame:
    return stage(compute())


def _compute_summary_metrics(scored_df: DataFrame, models: DataFrame) -> DataFrame:
    score_counts = evaluation.score_counts(
        scored_df, _MODEL_KEY, F.round("margin", 9), F.col("actual_value") == 1
    )
    ranking_metrics = evaluation.ranking_scores(score_counts, _MODEL_KEY).select(
        "model_id",
        "roc_auc",
        F.when(F.col("roc_auc").isNotNull(), F.col("average_precision")).alias(
            "pr_auc"
        ),
    )
    top_features = explanations.term_weights(models).where("rank = 1")
    return (
        evaluation.classification_scores(scored_df, _MODEL_KEY)
        .join(ranking_metrics, _MODEL_KEY)
        .join(
            top_features.select("model_id", F.col("feature").alias("top_feature")),
            _MODEL_KEY,
            "left",
        )
    )


def _settings_per_model(df: DataFrame, settings: EvaluationSettings) -> DataFrame:
    values = {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(settings).items()
    }
    return (
        df.select("model_id")
        .distinct()
        .withColumns({name: F.lit(value) for name, value in values.items()})
    )
