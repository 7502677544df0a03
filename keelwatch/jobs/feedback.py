"""Merge late-arriving labels into the stored prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import finite_or_null, is_finite
from keelwatch.operators.ordering import last_per_key
from keelwatch.operators.staging import stage_lookup, semi_join, stage
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store, day_partition


class LabelledLog:
    """A prediction log with its ``feedback`` history and any ``unmatched`` feedback.

    The latest label is always resolved from the full feedback history, so batches can arrive out of order
    and an interrupted merge can be safely rerun.
    """

    def __init__(self, store: Store):
        self.log = store.table("prediction_log", day_partition("prediction_time"))
        self.feedback = store.table("prediction_feedback")
        self.unmatched = store.table("unmatched_feedback")

    def merge(self, feedback: DataFrame) -> None:
        """Set ``actual_value`` to each prediction's latest finite label, rewriting only the affected partitions."""
        valid_df = feedback.where(is_finite("actual_value")).distinct()
        prediction_times = semi_join(
            self.log.read().select("prediction_id", "prediction_time"),
            feedback,
            ["prediction_id"],
        )
        enriched_df = stage(valid_df.join(prediction_times, "prediction_id", "left"))
        is_matched = F.col("prediction_time").isNotNull()
        run_concurrently(
            feedback.sparkSession,
            [
                lambda: self._relabel(enriched_df.where(is_matched), feedback.columns),
                lambda: self.unmatched.insert_new(
                    enriched_df.where(~is_matched).select(*feedback.columns),
                    ["feedback_id"],
                ),
            ],
        )

    def labels(self) -> DataFrame:
        """Return each prediction's label and its ``source``: ``feedback``, ``log`` or ``none``."""
        label = finite_or_null("actual_value")
        source = F.when(F.col("feedback_id").isNotNull(), "feedback").when(
            label.isNotNull(), "log"
        )
        return (
            self.log.read()
            .join(
                _deduplicate_feedback(self.feedback.read()).drop("actual_value"),
                "prediction_id",
                "left",
            )
            .select(
                "prediction_id",
                "model_id",
                label.alias("actual_value"),
                source.otherwise("none").alias("source"),
                "feedback_id",
                F.coalesce("reports", F.lit(0)).alias("feedback_count"),
            )
        )

    def _relabel(self, matched_df: DataFrame, feedback_cols: list[str]) -> None:
        self.feedback.insert_new(matched_df.select(*feedback_cols), ["feedback_id"])
        feedback_history = semi_join(
            self.feedback.read(), matched_df, ["prediction_id"]
        )
        latest_labels = stage_lookup(
            _deduplicate_feedback(feedback_history).select(
                "prediction_id", F.col("actual_value").alias("reported")
            )
        )

        def update_labels(df: DataFrame) -> DataFrame:
            joined_df = df.join(latest_labels, "prediction_id", "left")
            return joined_df.withColumn(
                "actual_value", F.coalesce("reported", "actual_value")
            ).select(*df.columns)

        self.log.rewrite(self.log.partitions_of(matched_df), update_labels)


def _deduplicate_feedback(feedback: DataFrame) -> DataFrame:
    order_cols = ["received_at", "feedback_id"]
    labels = feedback.select("prediction_id", *order_cols, "actual_value")
    return last_per_key(
        labels, ["prediction_id"], order_cols, F.count("*").alias("reports")
    )
