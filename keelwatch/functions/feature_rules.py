"""Validation checks and transformations that feature definitions reference by name.

Each rule has two functions. ``settings`` runs once per definition and parses its JSON settings into a struct, or
null if they are invalid. ``apply`` then takes the feature value being written and that struct. A value is a struct
of its JSON type (``kind``), its ``number`` or ``text`` where applicable, and the ``raw`` JSON string.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.numeric import all_of, clamp, double, safe_divide


def _no_settings(_: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Rule:
    """A feature rule. ``apply`` returns true for a failed check, or a :func:`result` for a transformation."""

    apply: Callable[[Column, Column], Column]
    settings: Callable[[Column], Column] = _no_settings


def decode(variant: Column, raw: Column | None = None) -> Column:
    """Convert a parsed JSON variant to the value struct that rules expect."""
    return F.struct(
        js.kind(variant).alias("kind"),
        js.number(variant).alias("number"),
        js.text(variant).alias("text"),
        (F.to_json(variant) if raw is None else raw).alias("raw"),
    )


def result(number: Column | None = None, text: Column | None = None) -> Column:
    """Build a transformation result struct holding a number, a string or neither."""
    return F.struct(
        F.lit(number).cast("double").alias("number"),
        F.lit(text).cast("string").alias("text"),
    )


def unchanged(value: Column) -> Column:
    """Return the unmodified value as a result struct."""
    return result(value["number"], value["text"])


def numeric_transform(
    func: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    """Build a transformation from ``func(number, settings)``. Non-numeric values pass through."""
    return lambda value, settings: result(
        F.when(value["number"].isNotNull(), func(value["number"], settings)),
        value["text"],
    )


def _is_unset(setting: Column) -> Column:
    return js.kind(setting) == "null"


def _numeric_settings_parser(**defaults: float | None) -> Callable[[Column], Column]:
    """Build a parser for optional numeric settings with the given defaults."""

    def parse_settings(given: Column) -> Column:
        all_numeric = all_of(
            js.kind(given[name]).isin("number", "null") for name in defaults
        )
        values = (
            F.coalesce(js.number(given[name]), double(value)).alias(name)
            for name, value in defaults.items()
        )
        return F.when(all_numeric, F.struct(*values))

    return parse_settings


def _parse_array_setting(setting: Column) -> Column:
    return F.transform(
        F.try_variant_get(setting, "$", "array<variant>"),
        lambda element: decode(element),
    )


def _has_wrong_type(value: Column, declared: Column) -> Column:
    json_type = value["kind"]
    return ~(
        F.when(
            declared == "integer",
            (json_type == "number") & ~value["raw"].rlike("[.eE]"),
        )
        .when(declared == "float", json_type == "number")
        .when(declared == "json", json_type.isin("object", "array"))
        .otherwise(
            declared.isin("string", "boolean", "array") & (json_type == declared)
        )
    )


def _parse_pattern(given: Column) -> Column:
    """Return the regex anchored at the start, or null if it does not compile."""
    pattern = js.text(given["pattern"])
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return F.concat(F.lit(r"(?d)\A(?:"), compiled, F.lit(")"))


def _is_stale(_: Column, max_age: Column) -> Column:
    return (max_age != 0) & (
        (F.col("written_at") - F.col("event_time")).cast("decimal(24,6)") > max_age
    )


CHECKS = MappingProxyType(
    {
        "null_check": Rule(
            lambda value, allow_null: (value["kind"] == "null") & ~allow_null,
            lambda given: F.to_json(given["allow_null"]).eqNullSafe("true"),
        ),
        "range_check": Rule(
            lambda value, bounds: (value["number"] < bounds["min"])
            | (value["number"] > bounds["max"]),
            _numeric_settings_parser(min=None, max=None),
        ),
        "type_check": Rule(_has_wrong_type, lambda _: F.col("value_type")),
        "pattern_check": Rule(
            lambda value, pattern: F.regexp_instr(value["text"], pattern) == 0,
            _parse_pattern,
        ),
        "freshness_check": Rule(_is_stale, lambda _: F.col("max_age_seconds")),
    }
)


def _parse_log_base(given: Column) -> Column:
    base = _numeric_settings_parser(base=math.e)(given)["base"]
    return F.when((base > 0) & (base != 1), base)


def _parse_bins(given: Column) -> Column:
    """Return the upper edge and label of each bin, or null if the settings are invalid."""
    edges = _parse_array_setting(given["bins"])["number"]
    num_bins = F.array_size(edges) - 1
    labels = F.when(
        _is_unset(given["labels"]),
        F.transform(edges, lambda _, index: result(number=index)),
    ).otherwise(F.transform(_parse_array_setting(given["labels"]), unchanged))
    is_valid = (
        (num_bins >= 1)
        & F.forall(edges, F.isnotnull)
        & (F.array_size(labels) >= num_bins)
    )
    return F.when(
        is_valid,
        F.struct(F.slice(edges, 2, num_bins).alias("uppers"), labels.alias("labels")),
    )


def _bin(value: Column, intervals: Column) -> Column:
    within_upper = F.transform(
        intervals["uppers"], lambda upper: value["number"] <= upper
    )
    bin_index = F.coalesce(
        F.nullifzero(F.array_position(within_upper, True)),
        F.array_size(intervals["uppers"]),
    )
    label = F.element_at(intervals["labels"], bin_index.cast("int"))
    return F.when(value["number"].isNotNull(), label).otherwise(unchanged(value))


def _parse_categories(given: Column) -> Column:
    return _parse_array_setting(
        F.when(_is_unset(given["categories"]), F.parse_json(F.lit("[]"))).otherwise(
            given["categories"]
        )
    )


def _one_hot_encode(value: Column, categories: Column) -> Column:
    def to_indicator(category: Column) -> Column:
        is_directly_comparable = category["kind"].isin("number", "string", "null")
        is_equal = F.when(
            is_directly_comparable, unchanged(category) == unchanged(value)
        ).otherwise(category["raw"] == F.to_json(js.parse(value["raw"])))
        return F.when((category["kind"] == value["kind"]) & is_equal, "1").otherwise(
            "0"
        )

    return result(text=F.array_join(F.transform(categories, to_indicator), ","))


def _parse_fill_value(given: Column) -> Column:
    strategy = js.text(given["strategy"])
    fill_value = F.try_element_at(
        given,
        F.when(strategy.isin("mean", "median", "mode"), strategy).otherwise(
            "fill_value"
        ),
    )
    return F.when(_is_unset(fill_value), result(number=F.lit(0))).otherwise(
        unchanged(decode(fill_value))
    )


TRANSFORMATIONS = MappingProxyType(
    {
        "normalize": Rule(
            numeric_transform(
                lambda x, s: safe_divide(x - s["min"], s["max"] - s["min"])
            ),
            _numeric_settings_parser(min=0, max=1),
        ),
        "standardize": Rule(
            numeric_transform(lambda x, s: safe_divide(x - s["mean"], s["std"])),
            _numeric_settings_parser(mean=0, std=1),
        ),
        "log_transform": Rule(
            numeric_transform(
                lambda x, base: F.when(x > 0, F.log(x) / F.log(base)).otherwise(x)
            ),
            _parse_log_base,
        ),
        "clip": Rule(
            numeric_transform(lambda x, s: clamp(x, s["min"], s["max"])),
            _numeric_settings_parser(min=None, max=None),
        ),
        "binning": Rule(_bin, _parse_bins),
        "one_hot_encode": Rule(_one_hot_encode, _parse_categories),
        "fill_na": Rule(
            lambda value, fill_value: F.when(
                value["kind"] == "null", fill_value
            ).otherwise(unchanged(value)),
            _parse_fill_value,
        ),
    }
)
