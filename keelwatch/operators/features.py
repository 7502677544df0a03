"""Validate, transform and look up feature store writes.

Writes with the same ``write_id`` are duplicates. Definitions are joined as a DataFrame to support any catalog size.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.clock import interval_literal, timestamp_literal
from keelwatch.functions.feature_rules import (
    CHECKS,
    TRANSFORMATIONS,
    Rule,
    decode,
    unchanged,
)
from keelwatch.operators.columns import computed_once
from keelwatch.operators.ordering import (
    CumulativeAggregator,
    last_per_key,
    running,
    range_partition,
)
from keelwatch.operators.staging import join_group_summary, semi_join, union_all

LATEST_TTL = timedelta(days=1)
HISTORY_TTL = timedelta(days=30)

FEATURE_ENTITY_KEYS = ["feature_name", "entity_id"]
WRITE_ORDER = ["written_at", "write_id"]

_VALUE = "_value"


def build_uniform_definitions(
    writes: DataFrame,
    quality_checks: str | None = None,
    transformation: str | None = None,
) -> DataFrame:
    """Build definitions with the same JSON quality checks and transformation for every feature in ``writes``."""
    return (
        writes.select("feature_name")
        .distinct()
        .withColumns(
            {
                "value_type": F.lit(None).cast("string"),
                "max_age_seconds": F.lit(None).cast("long"),
                "quality_checks": F.lit(quality_checks).cast("string"),
                "transformation": F.lit(transformation).cast("string"),
            }
        )
    )


def with_failed_checks(
    writes: DataFrame,
    definitions: DataFrame,
    custom_rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """Add a ``failed_checks`` column listing the configured quality checks that each write fails.

    ``custom_rules`` adds checks by name. Unknown checks and checks with invalid settings never fail.
    """
    checks = _merge_rules(CHECKS, custom_rules)

    def parse_settings(name: str, rule: Rule) -> Column:
        raw_settings = F.try_variant_get(
            F.col("asked")[name], "$", "map<string,variant>"
        )
        return F.when(
            F.map_contains_key("asked", name), rule.settings(raw_settings)
        ).alias(name)

    def evaluate_check(name: str, rule: Rule) -> Column:
        rule_settings = F.col("_settings")[name]
        return F.when(
            rule_settings.isNotNull() & rule.apply(F.col(_VALUE), rule_settings), name
        )

    parsed_definitions = definitions.withColumn(
        "asked", js.members("quality_checks")
    ).select(
        "feature_name",
        F.struct(*(parse_settings(*check) for check in checks.items())).alias(
            "_settings"
        ),
    )
    failures = F.array_compact(
        F.array(*(evaluate_check(*check) for check in checks.items()))
    )
    return join_group_summary(
        _decode_values(writes), parsed_definitions, ["feature_name"], "left"
    ).select(*writes.columns, failures.alias("failed_checks"))


def violations(
    writes: DataFrame,
    definitions: DataFrame,
    custom_rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """Return one row per write and failed check."""
    return (
        with_failed_checks(writes, definitions, custom_rules)
        .select(
            "write_id",
            F.explode("failed_checks").alias("check_name"),
            *FEATURE_ENTITY_KEYS,
        )
        .distinct()
    )


def with_transformed_values(
    writes: DataFrame,
    definitions: DataFrame,
    custom_rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """Add the result of each write's ``transformation`` as ``number_value`` or ``text_value``.

    ``custom_rules`` adds transformations by name. An unknown or invalid transformation leaves the value unchanged
    and marks the write as ``failed``. The original ``value`` column is preserved.
    """
    rules = _merge_rules(TRANSFORMATIONS, custom_rules)
    raw_settings = F.col("given")
    value = F.col(_VALUE)
    settings_cols = (
        F.when(
            js.text(raw_settings["type"]) == name, rule.settings(raw_settings)
        ).alias(name)
        for name, rule in rules.items()
    )
    parsed_definitions = definitions.withColumn(
        "given", js.members("transformation")
    ).select(
        "feature_name", "transformation", F.struct(*settings_cols).alias("_settings")
    )

    def apply_transformation(name: str, rule: Rule) -> Column:
        rule_settings = F.col("_settings")[name]
        return F.when(rule_settings.isNotNull(), rule.apply(value, rule_settings))

    output_value = F.coalesce("_result", unchanged(value))
    return (
        join_group_summary(
            _decode_values(writes), parsed_definitions, ["feature_name"], "left"
        )
        .withColumn(
            "_result",
            F.coalesce(*(apply_transformation(*rule) for rule in rules.items())),
        )
        .select(
            *writes.columns,
            "transformation",
            output_value["number"].alias("number_value"),
            output_value["text"].alias("text_value"),
            (F.col("transformation").isNotNull() & F.col("_result").isNull()).alias(
                "failed"
            ),
        )
    )


def is_unexpired(as_of: datetime, ttl: timedelta) -> Column:
    """Return whether a write is still within its TTL at ``as_of``."""
    return F.col("written_at") > timestamp_literal(as_of - ttl)


def serve(
    requests: DataFrame, writes: DataFrame, definitions: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each request to the latest unexpired, transformed value of each feature for its ``entity_id``.

    A request with no available features produces one row with null feature columns.
    """
    unexpired_writes = writes.where(
        is_unexpired(as_of, LATEST_TTL)
        & (F.col("written_at") <= timestamp_literal(as_of))
    )
    requested_writes = semi_join(
        unexpired_writes.select(*FEATURE_ENTITY_KEYS, *WRITE_ORDER, "value"),
        requests,
        ["entity_id"],
    )
    latest_writes = last_per_key(requested_writes, FEATURE_ENTITY_KEYS, WRITE_ORDER)
    features = with_transformed_values(latest_writes, definitions).withColumnRenamed(
        "value", "original_value"
    )
    return join_group_summary(requests, features, ["entity_id"], "left")


def as_of_join(
    examples: DataFrame,
    writes: DataFrame,
    key: str,
    time_col: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return the latest write as of each example's timestamp, for each feature of its ``entity_id``.

    Examples and writes are unioned into one timeline per entity and feature, and the latest write is
    forward-filled. The cost of a hot key therefore scales with the sum of its examples and writes, not their product.
    """
    write_struct = F.struct("event_time", *WRITE_ORDER, "value")
    lookup_events = (
        examples.where(F.col(time_col).isNotNull())
        .select(
            key, "entity_id", F.col(time_col).alias("_at"), F.lit(True).alias("_asks")
        )
        .join(writes.select(*FEATURE_ENTITY_KEYS).distinct(), "entity_id")
    )
    write_events = writes.select(
        *FEATURE_ENTITY_KEYS,
        F.col("event_time").alias("_at"),
        F.lit(False).alias("_asks"),
        write_struct.alias("_held"),
    )
    order_by = ["_at", "_asks", key, F.col("_held.write_id")]
    timeline = range_partition(
        union_all([lookup_events, write_events]), "entity_id", "feature_name", *order_by
    )
    forward_fill = CumulativeAggregator(
        ["entity_id", "feature_name"], ["_at", "_asks"], peaks={"_held": F.col("_held")}
    )
    matches = running(timeline, forward_fill).where(
        F.col("_asks") & F.col("_held").isNotNull()
    )
    if max_age is not None:
        matches = matches.where(
            F.col("_at") - F.col("_held.event_time") <= interval_literal(max_age)
        )
    return matches.select(
        key, "feature_name", "_held.write_id", "_held.event_time", "_held.value"
    )


def _merge_rules(
    builtin_rules: Mapping[str, Rule], custom_rules: Mapping[str, Rule] | None
) -> dict[str, Rule]:
    conflicts = builtin_rules.keys() & (custom_rules or {}).keys()
    if conflicts:
        raise ValueError(f"Built-in rules cannot be replaced: {sorted(conflicts)}")
    return {**builtin_rules, **(custom_rules or {})}


def _decode_values(writes: DataFrame) -> DataFrame:
    parsed = writes.withColumn(_VALUE, computed_once(js.parse("value")))
    return parsed.withColumn(
        _VALUE, computed_once(decode(F.col(_VALUE), F.col("value")))
    )
