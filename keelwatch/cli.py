"""Command-line interface for running jobs from a scheduler and built-in queries ad hoc."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.clock import utc_now
from keelwatch.jobs import monitoring, retention
from keelwatch.jobs.datasets import run_dataset_drift, run_dataset_quality
from keelwatch.jobs.exports import export_telemetry
from keelwatch.jobs.retraining import WINDOW, run_retraining
from keelwatch.jobs.scope import Scope
from keelwatch.jobs.training import Experiment, train_and_register
from keelwatch.plans import available_queries
from keelwatch.session import build_session
from keelwatch.sources.catalog import read_table, stream_table
from keelwatch.sources.files import read_dataset
from keelwatch.sources.store import Store
from keelwatch.streaming import model_health, rule_alerts, scoring, telemetry

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_DAILY_JOBS = {
    "drift-check": monitoring.run_drift_check,
    "quality-check": monitoring.run_quality_check,
    "performance": monitoring.run_performance_metrics,
    "performance-alerts": monitoring.run_performance_alerts,
}

# Stream name -> (entry point, streaming source table, *static lookup tables).
_STREAMS = {
    "drift": (
        model_health.watch_drift,
        "prediction_log",
        "model_registry",
        "reference_rows",
    ),
    "performance": (model_health.watch_performance, "prediction_log", "model_registry"),
    "quality": (model_health.watch_quality, "prediction_log", "model_registry"),
    "scoring": (scoring.score_stream, "prediction_log", "model_registry"),
    "telemetry": (telemetry.ingest_telemetry, "telemetry_records"),
    "usage": (telemetry.track_model_usage, "telemetry_records"),
    "alerts": (
        partial(rule_alerts.watch_rules, until=utc_now),
        "metric_points",
        "alert_rules",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview its result, or write the full result as Parquet if ``--output`` is set."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=40)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return available_queries()[options.name](spark, options.data)


def _run_daily_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return job(
        options.data,
        Store(spark, options.store),
        Scope(options.model, options.first_day, options.last_day),
    )


def _run_host_check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return monitoring.run_host_check(
        options.data, Store(spark, options.store), options.as_of
    )


def _run_retention(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    policies = {name: retention.POLICIES[name] for name in options.tables}
    if options.days is not None:
        policies = {
            name: policy.keeping(timedelta(days=options.days))
            for name, policy in policies.items()
        }
    return retention.run_retention(
        Store(spark, options.store), options.as_of, policies, options.dry_run
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    records = read_table(spark, options.data, "telemetry_records")
    window = timedelta(hours=options.hours)
    return export_telemetry(
        records, options.folder, options.as_of, window, options.raw
    ).model_stats


def _run_dataset_quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_dataset_quality(
        options.path, Store(spark, options.store), options.ignore
    )


def _run_dataset_drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    baseline, current = (
        read_dataset(spark, path) for path in (options.baseline, options.current)
    )
    return run_dataset_drift(
        baseline.drop(*options.ignore), current, Store(spark, options.store)
    )


def _run_retraining(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    window = timedelta(days=options.window_days)
    return run_retraining(
        options.data, Store(spark, options.store), options.day, options.model, window
    )


def _run_training(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    experiment = Experiment(
        options.name,
        options.target,
        options.algorithms,
        options.key,
        trials=options.trials,
    )
    return train_and_register(
        options.path, experiment, Store(spark, options.store), options.replace
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_stream, source, *lookups = _STREAMS[options.name]
    tables = [
        stream_table(spark, options.data, source),
        *(read_table(spark, options.data, name) for name in lookups),
    ]
    trigger_interval = timedelta(seconds=options.every) if options.every else None
    start_stream(
        *tables, Store(spark, options.store), every=trigger_interval
    ).awaitTermination()


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelwatch", description="Monitor machine-learning models and their data."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "data": {"required": True, "help": "folder of the monitoring tables"},
        "store": {
            "required": True,
            "help": "folder in which the job keeps its results",
        },
        "as-of": {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "time in UTC (default: now)",
        },
    }

    def add_command(
        name: str, handler: Command, description: str, *option_names: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description, description=description)
        command.set_defaults(run=handler)
        command.add_argument(
            "--output", help="write the whole result as Parquet into this new folder"
        )
        for option_name in option_names:
            command.add_argument(f"--{option_name}", **shared_options[option_name])
        return command

    commands.add_parser("list", help="List the ready-made queries.")
    command = add_command("query", _run_query, "Run a ready-made query.", "data")
    command.add_argument("name", choices=available_queries(), metavar="name")

    for name, job in _DAILY_JOBS.items():
        command = add_command(
            name,
            partial(_run_daily_job, job),
            _get_docstring_summary(job),
            "data",
            "store",
        )
        command.add_argument("--model", type=int, help="only this model id")
        command.add_argument("--first-day", type=date.fromisoformat)
        command.add_argument("--last-day", type=date.fromisoformat)

    add_command(
        "host-check",
        _run_host_check,
        _get_docstring_summary(monitoring.run_host_check),
        "data",
        "store",
        "as-of",
    )

    command = add_command(
        "retention",
        _run_retention,
        _get_docstring_summary(retention.run_retention),
        "store",
        "as-of",
    )
    command.add_argument("tables", nargs="+", choices=list(retention.POLICIES))
    command.add_argument(
        "--days", type=float, help="keep this many days instead of each table's default"
    )
    command.add_argument("--dry-run", action="store_true")

    command = add_command(
        "export-telemetry",
        _run_export,
        _get_docstring_summary(export_telemetry),
        "data",
        "as-of",
    )
    command.add_argument("folder")
    command.add_argument("--hours", type=float, default=24)
    command.add_argument("--raw", action="store_true", help="include the raw records")

    command = add_command(
        "dataset-quality",
        _run_dataset_quality,
        _get_docstring_summary(run_dataset_quality),
        "store",
    )
    command.add_argument("path")
    command.add_argument("--ignore", nargs="+", default=[], metavar="COLUMN")

    command = add_command(
        "dataset-drift",
        _run_dataset_drift,
        _get_docstring_summary(run_dataset_drift),
        "store",
    )
    command.add_argument("baseline")
    command.add_argument("current")
    command.add_argument("--ignore", nargs="+", default=[], metavar="COLUMN")

    command = add_command(
        "retrain",
        _run_retraining,
        _get_docstring_summary(run_retraining),
        "data",
        "store",
    )
    command.add_argument("day", type=date.fromisoformat)
    command.add_argument("--model", type=int, help="only this model id")
    command.add_argument("--window-days", type=int, default=WINDOW.days)

    command = add_command(
        "train", _run_training, _get_docstring_summary(train_and_register), "store"
    )
    command.add_argument("path", help="CSV file or folder")
    command.add_argument("--name", required=True)
    command.add_argument("--target", required=True)
    command.add_argument("--key", help="column that identifies rows")
    command.add_argument("--algorithms", nargs="+", default=Experiment.algorithms)
    command.add_argument("--trials", type=int, default=Experiment.trials)
    command.add_argument(
        "--replace", action="store_true", help="replace a model of that name"
    )

    command = add_command(
        "stream", _run_stream, "Run a streaming job.", "data", "store"
    )
    command.add_argument("name", choices=list(_STREAMS))
    command.add_argument(
        "--every",
        type=float,
        help="seconds between batches (default: stop once caught up)",
    )
    return parser
