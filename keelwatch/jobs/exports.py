"""Exports for downstream tools. Each run publishes a release; ``VersionedOutput.current_folder`` returns the latest."""

import json
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, HOUR, in_time_range
from keelwatch.functions.numeric import as_column, total
from keelwatch.operators import telemetry
from keelwatch.operators.columns import columns_of_type
from keelwatch.operators.staging import stage
from keelwatch.session import run_concurrently
from keelwatch.sources import filesystem
from keelwatch.sources.files import read_csv, write_csv, write_json_lines
from keelwatch.sources.releases import VersionedOutput


def export_datasets(
    df: DataFrame, folder: str, target_col: str, task: str
) -> DataFrame:
    """Write CSV files partitioned by ``dataset`` along with a JSON manifest, and return the manifest.

    The manifest, including the character count of each text column (``text_chars``), is computed by reading the
    files back, so it can be used to verify the round trip.
    """
    spark = df.sparkSession
    df = df.where(F.col("dataset").isNotNull())
    text_cols = columns_of_type(df, "categorical", exclude=["dataset"])
    char_counts = F.map_from_arrays(
        F.lit(text_cols).cast("array<string>"),
        F.array(*(total(F.length(as_column(name))) for name in text_cols)),
    )
    with VersionedOutput(spark, folder).publishing() as release_dir:
        write_csv(df, f"{release_dir}/datasets", ["dataset"])
        manifest = stage(
            read_csv(spark, f"{release_dir}/datasets", df.schema)
            .groupBy("dataset")
            .agg(
                F.count("*").alias("samples"),
                F.lit(len(df.drop("dataset", target_col).columns)).alias("features"),
                F.lit(target_col).alias("target"),
                F.lit(task).alias("task"),
                F.count_if(as_column(target_col).isNull()).alias("missing_targets"),
                char_counts.cast("map<string,bigint>").alias("text_chars"),
            )
        )
        write_json_lines(manifest, f"{release_dir}/manifest")
    return manifest


class TelemetryExport(NamedTuple):
    """Prediction and system metrics for the export window, per-model totals, and raw record counts by type."""

    prediction_metrics: dict[str, float]
    system_metrics: dict[str, float]
    model_stats: DataFrame
    raw_records: dict[str, int]


def export_telemetry(
    records: DataFrame,
    folder: str,
    as_of: datetime,
    window: timedelta = DAY,
    include_raw: bool = False,
) -> TelemetryExport:
    """Write ``summary.json`` for the window, lifetime ``model_stats`` and optionally the window's ``raw_data``."""
    spark = records.sparkSession
    should_export = in_time_range("recorded_at", as_of - window) & F.col(
        "metric_type"
    ).isin(*telemetry.STRUCT_BY_METRIC_TYPE)
    recent_df = stage(records.where(should_export).distinct())

    def compute_prediction_metrics() -> dict[str, float]:
        return (
            telemetry.flatten_records_of_type(recent_df, "prediction")
            .agg(*telemetry.serving_aggregates(window))
            .first()
            .asDict()
        )

    def compute_system_metrics() -> dict[str, float]:
        samples = telemetry.with_network_deltas(
            telemetry.flatten_records_of_type(recent_df, "system", "host")
        )
        return samples.agg(*telemetry.resource_aggregates()).fillna(0).first().asDict()

    def export_model_stats() -> DataFrame:
        usage_df = stage(
            telemetry.model_usage(
                telemetry.flatten_records_of_type(
                    records, "prediction", "model_name"
                ).distinct()
            )
        )
        write_json_lines(usage_df, f"{release_dir}/model_stats")
        return usage_df

    def export_raw_records() -> dict[str, int]:
        if not include_raw:
            return {}
        write_json_lines(recent_df, f"{release_dir}/raw_data", ["metric_type"])
        lines = spark.read.schema("value string, metric_type string").text(
            f"{release_dir}/raw_data"
        )
        return dict.fromkeys(telemetry.STRUCT_BY_METRIC_TYPE, 0) | dict(
            lines.groupBy("metric_type").count().collect()
        )

    with VersionedOutput(spark, folder).publishing() as release_dir:
        export = TelemetryExport(
            *run_concurrently(
                spark,
                [
                    compute_prediction_metrics,
                    compute_system_metrics,
                    export_model_stats,
                    export_raw_records,
                ],
            )
        )
        summary = {
            "exported_at": as_of.isoformat(),
            "window_hours": window / HOUR,
            "prediction_metrics": export.prediction_metrics,
            "system_metrics": export.system_metrics,
            "raw_records": export.raw_records,
        }
        filesystem.write_text(
            spark, f"{release_dir}/summary.json", json.dumps(summary, indent=2)
        )
    return export
