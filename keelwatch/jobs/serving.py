"""Register and serve trained models, logging their predictions for the monitoring jobs."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.functions.clock import timestamp_literal
from keelwatch.functions.numeric import as_column, finite_or_null
from keelwatch.jobs.batch_scoring import materialize_with_latency
from keelwatch.operators.columns import (
    columns_of_type,
    filter_by_values,
    nullify_non_finite,
)
from keelwatch.operators.drift.models import build_input_samples
from keelwatch.operators.drift.verdicts import run_applicable_tests, summarise_results
from keelwatch.operators.ordering import with_row_number
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.staging import join_group_summary, create_literal_df, union_all
from keelwatch.session import run_concurrently
from keelwatch.sources.releases import VersionedOutput
from keelwatch.sources.schemas import SCHEMAS
from keelwatch.sources.store import Store, Table, day_partition
from keelwatch.training.data import Problem, TrainingSet
from keelwatch.training.model import Model, train
from keelwatch.training.validation import headline_score

_REQUEST_KEY = ["model_id", "request_id"]


@dataclass(frozen=True)
class Contender:
    """A candidate model with its training data and its train and test scores (accuracy or R-squared)."""

    model: Model
    training: DataFrame
    train_score: float
    test_score: float | None

    @classmethod
    def best_of(
        cls,
        algorithms: Sequence[str],
        problem: Problem,
        train_df: DataFrame,
        test_df: DataFrame,
    ) -> "Contender":
        """Train one candidate per algorithm and return the best by test score, or the first if there is no test data."""
        training_set = TrainingSet.of(train_df, problem)
        has_test_data = not problem.labelled(test_df).isEmpty()

        def train_candidate(algorithm: str) -> Contender:
            model = train(training_set, algorithm)
            test_score = headline_score(model, test_df) if has_test_data else None
            return cls(
                model,
                problem.labelled(train_df),
                headline_score(model, train_df),
                test_score,
            )

        candidates = run_concurrently(
            train_df.sparkSession,
            (partial(train_candidate, algorithm) for algorithm in algorithms),
        )
        return max(candidates, key=lambda candidate: candidate.test_score or 0)


class ModelServer:
    """Serves saved models from a store with ``model_registry``, ``reference_rows`` and ``prediction_log`` tables.

    The registry is seeded from ``known_models``. Pass the store to the monitoring jobs as ``data_dir``.
    """

    def __init__(self, store: Store, known_models: DataFrame):
        self.store = store
        self.registry = get_or_create_registry(store, known_models)
        self.baselines = store.table("reference_rows", "model_id")
        self.log = store.table("prediction_log", day_partition("prediction_time"))

    def register(
        self,
        name: str,
        version: str,
        candidate: Contender,
        key_col: str,
        registered_at: datetime,
    ) -> int:
        """Register a model as active, with its training inputs as the baseline, and return its ``model_id``.

        This is a no-op if the name and version are already registered. The registry entry is written last, so an
        interrupted registration can be safely rerun.
        """
        if existing_entry := filter_by_values(
            self.registry.read(), name=name, version=version
        ).first():
            return existing_entry.model_id
        spark = self.store.spark
        model = candidate.model
        train_df = candidate.training
        model_id = next_id(self.registry, "model_id")
        with self._releases(model_id).publishing() as release_dir:
            model.save(spark, release_dir)

        inputs_df = with_row_number(
            train_df.select(
                as_column(key_col).alias("key"), _build_payload(train_df, model)
            ),
            [],
            ["key"],
        )
        baseline = inputs_df.select(
            (
                F.col("position") + (next_id(self.baselines, "reference_row_id") - 1)
            ).alias("reference_row_id"),
            F.lit(model_id).cast("bigint").alias("model_id"),
            F.lit("training").alias("baseline_name"),
            F.lit(True).alias("is_active"),
            timestamp_literal(registered_at).alias("added_at"),
            PAYLOAD,
        )
        self.baselines.replace(baseline, [model_id])

        numeric_cols = columns_of_type(train_df, "numeric")
        input_schema = [
            (feature, "number" if feature in numeric_cols else "string")
            for feature in model.inputs
        ]
        metrics_json = json.dumps(
            {"test_score": candidate.test_score, "train_score": candidate.train_score}
        )
        classes = [str(label) for label in model.encoding.classes] or None
        metadata = model_id, name, version, model.algorithm, "spark", "active"
        entry = (
            *metadata,
            classes,
            input_schema,
            None,
            json.dumps(model.params),
            metrics_json,
            registered_at,
        )
        self.registry.append(
            create_literal_df(spark, [entry], SCHEMAS["model_registry"])
        )
        return model_id

    def load(self, model_id: int) -> Model:
        """Load an active model. Raise ``LookupError`` if it is unregistered or inactive."""
        entry = filter_by_values(self.registry.read(), model_id=model_id).first()
        if entry is None or entry.status != "active":
            raise LookupError(
                f"Model {model_id} is {entry.status if entry else 'not registered'}"
            )
        return Model.load(self.store.spark, self._releases(model_id).current_folder())

    def serve(
        self,
        model_ids: Sequence[int],
        requests: DataFrame,
        key_col: str,
        batch: Column,
        prediction_time: Column,
    ) -> None:
        """Score all requests with each model and append any predictions that are not already logged.

        Classes are logged as indices into the model's ``target_names``. A request's target, if present, is logged as
        ``actual_value``. ``drift_score`` is the fraction of features that drifted from the baseline across the
        request's ``batch``, and ``response_time_ms`` is the scoring latency per request.
        """
        tasks = (
            partial(self._answer, model_id, requests, key_col, batch, prediction_time)
            for model_id in model_ids
        )
        predictions = union_all(run_concurrently(self.store.spark, tasks))
        group_cols = ["model_id", "batch"]
        drift_summary = summarise_results(
            run_applicable_tests(
                build_input_samples(
                    self.baselines.read(model_ids), predictions, ["batch"]
                )
            ),
            group_cols,
        )
        if self.log.exists():
            predictions = predictions.join(
                self.log.read(self.log.partitions_of(predictions)),
                _REQUEST_KEY,
                "left_anti",
            )
        drift_scores = drift_summary.select(
            *group_cols,
            (F.col("drift_count") / F.col("features_tested")).alias("drift_score"),
        )
        prediction_id = F.col("position") + (next_id(self.log, "prediction_id") - 1)
        log_entries = join_group_summary(
            with_row_number(predictions, [], _REQUEST_KEY),
            drift_scores,
            group_cols,
            "left",
        ).withColumn("prediction_id", prediction_id)
        self.log.append(
            log_entries.select(
                *StructType.fromDDL(SCHEMAS["prediction_log"]).names, "batch"
            )
        )

    def _answer(
        self,
        model_id: int,
        requests: DataFrame,
        key_col: str,
        batch: Column,
        prediction_time: Column,
    ) -> DataFrame:
        model = self.load(model_id)
        actual_value = finite_or_null(
            model.encoding.label()
            if model.encoding.problem.target in requests.columns
            else F.lit(None)
        )
        prediction = F.col("prediction")
        if model.is_classifier:
            actual_value = F.when(actual_value >= 0, actual_value)
            prediction = F.array_position(F.lit(model.encoding.classes), prediction) - 1
        predictions = model.predict(requests).select(
            F.lit(model_id).cast("bigint").alias("model_id"),
            prediction_time.alias("prediction_time"),
            _build_payload(requests, model),
            prediction.cast("double").alias("prediction"),
            F.col("probabilities").alias("prediction_probability"),
            as_column(key_col).cast("string").alias("request_id"),
            actual_value.alias("actual_value"),
            batch.alias("batch"),
        )
        return materialize_with_latency(predictions)

    def _releases(self, model_id: int) -> VersionedOutput:
        return VersionedOutput(
            self.store.spark, self.store.path(f"served_models/{model_id}")
        )


def get_or_create_registry(store: Store, known_models: DataFrame) -> Table:
    """Return the store's ``model_registry`` table, seeding it from ``known_models`` if it does not exist."""
    registry = store.table("model_registry")
    if not registry.exists():
        registry.append(known_models)
    return registry


def next_id(table: Table, id_col: str) -> int:
    """Return the maximum of ``id_col`` plus one, or 1 if the table is missing or empty."""
    return 1 + ((table.exists() and table.read().agg(F.max(id_col)).first()[0]) or 0)


def _build_payload(df: DataFrame, model: Model) -> Column:
    """Serialise each row's model inputs as a JSON object, omitting null and non-finite values."""
    inputs = F.struct(
        *(nullify_non_finite(df, name).alias(name) for name in model.inputs)
    )
    return F.to_json(inputs, {"ignoreNullFields": "true"}).alias(PAYLOAD)
