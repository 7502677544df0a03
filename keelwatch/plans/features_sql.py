"""DuckDB SQL for the feature store queries. Assumes feature definition settings are correctly typed."""

from keelwatch.plans.fragments_sql import (
    NOW,
    cells,
    json_kind,
    json_number,
    json_or_null,
    json_string,
)

_PARSED_WRITES = f"""(
    SELECT *, {json_kind("parsed")} AS value_kind, {json_number("parsed")} AS v, {json_string("parsed")} AS word
    FROM (SELECT *, {json_or_null("value")} AS parsed FROM (SELECT DISTINCT * FROM feature_values))
)"""


def _numeric_setting(name: str, default: str = "NULL") -> str:
    return (
        f"coalesce({json_number(f'''json_extract(settings, '$.{name}')''')}, {default})"
    )


FEATURE_VIOLATIONS = f"""
WITH checks AS (
    SELECT feature_name, value_type, max_age_seconds, feature AS check_name, json AS settings
    FROM {cells("feature_definitions", "quality_checks")}
)
SELECT write_id, check_name, feature_name, entity_id
FROM {_PARSED_WRITES} JOIN checks USING (feature_name)
WHERE CASE check_name
    WHEN 'null_check' THEN value_kind = 'null' AND (settings ->> 'allow_null') IS DISTINCT FROM 'true'
    WHEN 'range_check' THEN v < {_numeric_setting("min")} OR v > {_numeric_setting("max")}
    WHEN 'type_check' THEN NOT CASE value_type
        WHEN 'integer' THEN value_kind = 'number' AND regexp_full_match(value, '\\s*-?[0-9]+\\s*')
        WHEN 'float' THEN value_kind = 'number'
        WHEN 'json' THEN value_kind IN ('object', 'array')
        ELSE value_kind = value_type END
    WHEN 'pattern_check' THEN NOT regexp_matches(word, '^(?:' || (settings ->> 'pattern') || ')')
    WHEN 'freshness_check' THEN written_at > event_time + to_seconds(nullif(max_age_seconds, 0))
END
"""

TRANSFORM_FEATURES = f"""
WITH writes AS (
    SELECT *, {json_or_null("transformation")} AS settings, settings ->> 'type' AS kind,
           json_extract(settings, '$.bins[*]')::DOUBLE[] AS edges,
           least(len(list_filter(edges[2:], lambda e: e < v)), len(edges) - 2) AS bin,
           CASE WHEN (settings ->> 'strategy') IN ('mean', 'median', 'mode') THEN settings ->> 'strategy'
                ELSE 'fill_value' END AS filler
    FROM {_PARSED_WRITES} LEFT JOIN (SELECT feature_name, transformation FROM feature_definitions) USING (feature_name)
),
results AS (
    SELECT write_id, feature_name, transformation, kind,
        CASE WHEN kind = 'one_hot_encode' THEN to_json(array_to_string(
                 [(c IS NOT DISTINCT FROM word)::INT FOR c IN json_extract_string(settings, '$.categories[*]')], ','))
             WHEN kind = 'fill_na' AND value_kind = 'null' THEN coalesce(json_extract(settings, filler), '0'::JSON)
             WHEN v IS NULL THEN parsed
             WHEN kind = 'normalize' THEN to_json(coalesce(
                 (v - {_numeric_setting("min", "0")}) / nullif({_numeric_setting("max", "1")} - {_numeric_setting("min", "0")}, 0), 0))
             WHEN kind = 'standardize' THEN to_json(coalesce(
                 (v - {_numeric_setting("mean", "0")}) / nullif({_numeric_setting("std", "1")}, 0), 0))
             WHEN kind = 'log_transform' AND v > 0 THEN to_json(ln(v) / ln({_numeric_setting("base", "exp(1)")}))
             WHEN kind = 'clip' THEN to_json(least(greatest(v, {_numeric_setting("min")}), {_numeric_setting("max")}))
             WHEN kind = 'binning' THEN coalesce(json_extract(settings, '$.labels[*]')[bin + 1], to_json(bin))
             ELSE parsed END AS result
    FROM writes
)
SELECT write_id, feature_name, {json_number("result")} AS number_value, {json_string("result")} AS text_value,
       transformation IS NOT NULL AND coalesce(kind, '') NOT IN
           ('normalize', 'standardize', 'log_transform', 'clip', 'binning', 'one_hot_encode', 'fill_na') AS failed
FROM results
"""

CUSTOM_FEATURE_RULE = f"""
SELECT write_id, feature_name, coalesce(word = '' OR word LIKE ' %' OR word LIKE '% ', false) AS violated,
       sign(v) * sqrt(abs(v)) AS transformed
FROM {_PARSED_WRITES}
"""

FEATURE_INGEST_JOB = f"""
WITH writes AS (
    SELECT *, row_number() OVER (
        PARTITION BY feature_name, entity_id, date_trunc('second', event_time) ORDER BY written_at DESC, write_id DESC
    ) = 1 AND written_at > {NOW} - INTERVAL 30 DAY AS is_history
    FROM (SELECT DISTINCT * FROM feature_values)
)
SELECT feature_name, entity_id, count(*) OVER slot AS writes, write_id AS latest_write_id, value AS latest_value,
       event_time AS latest_event_time, written_at > {NOW} - INTERVAL 1 DAY AS is_live,
       count(*) FILTER (is_history) OVER slot AS history_values
FROM writes WINDOW slot AS (PARTITION BY feature_name, entity_id)
QUALIFY row_number() OVER (slot ORDER BY written_at DESC, write_id DESC) = 1
"""

FEATURE_SERVING_JOB = f"""
WITH latest AS (
    SELECT * FROM feature_values WHERE written_at <= {NOW}
    QUALIFY row_number() OVER (PARTITION BY feature_name, entity_id ORDER BY written_at DESC, write_id DESC) = 1
),
served AS (
    SELECT * FROM latest JOIN ({TRANSFORM_FEATURES}) USING (write_id, feature_name)
    WHERE written_at > {NOW} - INTERVAL 1 DAY
)
SELECT row_id, feature_name, entity_id, write_id, value AS original_value, number_value, text_value
FROM churn_examples LEFT JOIN served USING (entity_id)
"""

FEATURES_AS_OF = """
SELECT row_id, feature_name, write_id, event_time, value
FROM churn_examples JOIN feature_values USING (entity_id) WHERE event_time <= observed_at
QUALIFY row_number() OVER (PARTITION BY row_id, feature_name
       ORDER BY event_time DESC, written_at DESC, write_id DESC) = 1
"""
