"""DuckDB SQL equivalents of the data quality queries."""

from keelwatch.plans.defaults import CATEGORY_COLUMNS, INPUT_COLUMNS, NUMERIC_COLUMNS
from keelwatch.plans.fragments_sql import (
    ACTIVE_MODELS,
    cells,
    json_or_null,
    unpivot_examples,
)

_TYPE_CLASSES = {
    **dict.fromkeys(["entity_id", *NUMERIC_COLUMNS, "churn", "next_spend"], "numeric"),
    **dict.fromkeys(["cohort", *CATEGORY_COLUMNS, "agent_note"], "categorical"),
    "observed_at": "datetime",
    "auto_pay": "other",
}

# Unpivot the subscriber dataset to text values, plus doubles for numeric columns. Both are null for missing values.
_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS column_name, '{type_class}' AS type_class,
               {f"CASE WHEN NOT isnan({name}) THEN {name}::DOUBLE END" if type_class == "numeric" else "NULL::DOUBLE"} AS x,
               {"(x + 0.0)" if type_class == "numeric" else name}::VARCHAR AS text
        FROM churn_examples""" for name, type_class in _TYPE_CLASSES.items()
)

DATA_QUALITY_JOB = f"""
WITH log AS (
    SELECT prediction_id, model_id, prediction_time::DATE AS day, input_data
    FROM prediction_log WHERE model_id IN {ACTIVE_MODELS}
),
cells AS (SELECT * FROM {cells("log")} WHERE kind IN ('number', 'string', 'boolean')),
contents AS (
    SELECT prediction_id, list((feature, kind, number, text, kind = 'boolean' AND json = 'true')
           ORDER BY feature) AS content
    FROM cells GROUP BY prediction_id
),
days AS (
    SELECT model_id, day, count(*) AS num_samples,
           (count(DISTINCT content) + bool_or(content IS NULL)::INT) / count(*) AS consistency
    FROM log LEFT JOIN contents USING (prediction_id) GROUP BY model_id, day HAVING count(*) >= 10
),
features AS (
    SELECT model_id, day, feature, count(*) AS filled, list(DISTINCT kind) AS kinds,
           quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3
    FROM cells GROUP BY ALL
),
ordinary AS (
    SELECT model_id, day,
           avg((number BETWEEN q1 - 1.5 * (q3 - q1) - 1e-8 AND q3 + 1.5 * (q3 - q1) + 1e-8)::INT) AS share
    FROM cells JOIN features USING (model_id, day, feature) GROUP BY ALL
),
expected AS (SELECT model_id, day, unnest(input_schema, recursive := true)
       FROM days JOIN model_registry USING (model_id)),
valid AS (
    SELECT model_id, day, avg(coalesce(len(kinds) = 1 AND kinds[1] = value_type, false)::INT) AS share
    FROM expected LEFT JOIN features USING (model_id, day, feature) GROUP BY ALL
)
SELECT model_id, day, num_samples, coalesce(mean_filled / num_samples, 0) AS completeness, consistency,
       coalesce(ordinary.share, 1) AS accuracy, coalesce(valid.share, 1) AS validity,
       (completeness + consistency + accuracy + validity) / 4 AS overall_score
FROM days
LEFT JOIN (SELECT model_id, day, avg(filled) AS mean_filled FROM features GROUP BY ALL) USING (model_id, day)
LEFT JOIN ordinary USING (model_id, day)
LEFT JOIN valid USING (model_id, day)
"""

EXPAND_PAYLOADS = f"""
WITH payloads AS (
    SELECT prediction_id, model_id, {json_or_null("input_data")} AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END AS records
    FROM prediction_log
),
records AS (
    SELECT prediction_id, model_id, (generate_subscripts(records, 1) - 1)::INT AS record_index,
           unnest(records) AS record
    FROM payloads
)
SELECT prediction_id, record_index, feature, model_id, kind AS value_type, number AS number_value,
       CASE WHEN kind = 'boolean' THEN json::VARCHAR ELSE text END AS text_value
FROM {cells("records", "record")}
"""

VALIDATE_INPUT_SCHEMA = f"""
WITH expected AS (
    SELECT model_id, feature, first(value_type ORDER BY place) AS expected_type
    FROM (SELECT model_id, generate_subscripts(input_schema, 1) AS place, unnest(input_schema, recursive := true)
          FROM model_registry)
    WHERE feature IS NOT NULL GROUP BY ALL
),
found AS (
    SELECT model_id, feature, expected_type, count(kind) AS present,
           count(kind) FILTER (kind IS DISTINCT FROM expected_type) AS mismatch_count
    FROM expected LEFT JOIN (FROM {cells("prediction_log")} WHERE kind <> 'null') USING (model_id, feature)
    GROUP BY ALL
)
SELECT model_id, feature, expected_type, coalesce(traffic, 0) AS num_rows, num_rows - present AS missing_count,
       mismatch_count,
       CASE WHEN num_rows = 0 THEN 'no_data' WHEN present = 0 THEN 'missing_column'
            WHEN mismatch_count > 0 THEN 'type_mismatch' ELSE 'ok' END AS verdict
FROM found LEFT JOIN (SELECT model_id, count(*) AS traffic FROM prediction_log GROUP BY ALL) USING (model_id)
"""

DATASET_QUALITY_JOB = f"""
WITH cells AS ({_UNPIVOTED_VALUES}),
quartiles AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells WHERE isfinite(x) GROUP BY ALL
),
contents AS (SELECT list(text ORDER BY column_name) AS content FROM cells GROUP BY row_id)
SELECT column_name, type_class, count(*) - count(text) AS missing_count,
       100 * missing_count / count(*) AS missing_percent,
       CASE WHEN q1 IS NOT NULL
            THEN count(*) FILTER (x NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-8 AND q3 + 1.5 * (q3 - q1) + 1e-8)
       END AS outlier_count,
       count(*) AS total_rows, {len(_TYPE_CLASSES)} AS total_columns,
       (SELECT count(*) - count(DISTINCT content) FROM contents) AS duplicate_rows
FROM cells LEFT JOIN quartiles USING (column_name) GROUP BY column_name, type_class, q1
"""

NUMERIC_SUMMARY = f"""
WITH cells AS (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM {unpivot_examples(NUMERIC_COLUMNS)}),
moments AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS low, max(x) AS high,
           quantile_cont(x, [0.25, 0.5, 0.75]) AS q,
           avg(d ** 3) / avg(d ** 2) ** 1.5 AS g1, avg(d ** 4) / avg(d ** 2) ** 2 - 3 AS g2
    FROM cells GROUP BY column_name
)
SELECT column_name, n AS num_values, mean, std, low AS min_value, q[1] AS q25, q[2] AS median, q[3] AS q75,
       high AS max_value,
       CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0 ELSE g1 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0
            ELSE ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM moments
"""

TRAINING_READINESS = f"""
SELECT *, bool_and(column_ok) OVER () AS dataset_ok
FROM (
    SELECT column_name, CASE WHEN column_name = 'churn' THEN 'target' ELSE 'feature' END AS role,
           count(*) - count(text) AS missing_count, count(*) FILTER (isinf(x)) AS infinite_count,
           type_class = 'numeric' AND count(DISTINCT x) < 2 AS is_constant,
           missing_count = 0 AND infinite_count = 0 AND NOT is_constant AS column_ok
    FROM ({_UNPIVOTED_VALUES}) WHERE column_name IN {(*INPUT_COLUMNS, "churn")} GROUP BY column_name, type_class
)
"""

_TASK_TYPE_TEMPLATE = "CASE WHEN num_values = 0 THEN NULL WHEN {} THEN 'classification' ELSE 'regression' END"

INFER_TASK = f"""
SELECT column_name, num_values, distinct_values,
       {_TASK_TYPE_TEMPLATE.format("type_class = 'categorical' OR distinct_values < 10")} AS by_selection,
       {_TASK_TYPE_TEMPLATE.format("distinct_values < num_values / 10")} AS by_training,
       {_TASK_TYPE_TEMPLATE.format("all_whole AND distinct_values <= 20")} AS by_evaluation,
       {_TASK_TYPE_TEMPLATE.format("all_whole")} AS by_monitoring
FROM (
    SELECT column_name, type_class, count(usable) AS num_values, count(DISTINCT usable) AS distinct_values,
           bool_and(x = floor(x)) AS all_whole
    FROM (SELECT *, CASE WHEN isinf(x) THEN NULL ELSE text END AS usable FROM ({_UNPIVOTED_VALUES}))
    WHERE column_name IN {(*NUMERIC_COLUMNS, *CATEGORY_COLUMNS, "churn", "next_spend")} GROUP BY ALL
)
"""

DATASET_EXPORT_JOB = f"""
SELECT 'churn_' || cohort AS dataset, count(*) AS samples, {len(INPUT_COLUMNS)} AS features, 'churn' AS target,
       'classification' AS task, count(*) - count(churn) AS missing_targets,
       coalesce(sum(length(agent_note)), 0)::BIGINT AS note_chars
FROM churn_examples WHERE cohort IS NOT NULL GROUP BY cohort
"""
