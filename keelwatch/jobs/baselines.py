"""Set and refresh the stored drift baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.randomness import DEFAULT_SEED, fingerprint
from keelwatch.operators import sampling
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.staging import anti_join, stage, union_all
from keelwatch.sources.store import Store


def set_baselines(
    prediction_log: DataFrame,
    store: Store,
    size: int = sampling.MAX_BASELINE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each model's logged inputs, save them as its baseline and return the samples."""
    samples = stage(sampling.sample_baselines(prediction_log, size, seed))
    _save_baselines(
        samples.withColumns(
            {"origin": F.lit("new"), "reference_row_id": F.lit(None).cast("long")}
        ),
        store,
    )
    return samples


def refresh_baselines(
    baselines: DataFrame,
    prediction_log: DataFrame,
    store: Store,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace the oldest ``fraction`` of each baseline with logged inputs, then save and return the result.

    This is an explicit step rather than a side effect of scoring; otherwise the baselines would absorb any drift.
    """
    refreshed = stage(
        sampling.refresh_baselines(baselines, prediction_log, fraction, seed)
    )
    _save_baselines(refreshed, store)
    return refreshed


def get_current_baselines(original: DataFrame, store: Store) -> DataFrame:
    """Return each model's latest stored baseline rows, falling back to ``original`` if it has none."""
    table = store.table("baselines")
    if not table.exists():
        return original
    stored = table.read().select(
        "model_id", F.col("position").alias("reference_row_id"), "is_active", PAYLOAD
    )
    return union_all([anti_join(original, stored, ["model_id"]), stored])


def _save_baselines(baselines: DataFrame, store: Store) -> None:
    """Overwrite these models' ``baselines`` partitions in one operation and upsert ``baseline_catalog`` metadata."""
    table = store.table("baselines", "model_id")
    columns = [
        "model_id",
        "position",
        "origin",
        "reference_row_id",
        "prediction_id",
        PAYLOAD,
    ]
    table.replace(
        baselines.select(*columns, F.lit(True).alias("is_active")),
        table.partitions_of(baselines),
    )
    row_hash = fingerprint("position", PAYLOAD)
    digest = F.format_string(
        "%016x%016x", F.bit_xor(row_hash["high"]), F.bit_xor(row_hash["low"])
    )
    catalog = baselines.groupBy("model_id").agg(
        F.count("*").alias("num_samples"), digest.alias("content_hash")
    )
    store.table("baseline_catalog").upsert(catalog, ["model_id"])
