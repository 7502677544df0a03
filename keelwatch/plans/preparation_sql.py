"""DuckDB SQL for the preparation queries that use no randomness."""

from keelwatch.plans.defaults import CATEGORY_COLUMNS, MEASURES, NUMERIC_COLUMNS
from keelwatch.plans.fragments_sql import finite_or_null, unpivot_examples

_NUMERIC_VALUES = unpivot_examples(NUMERIC_COLUMNS)
_TRAINING_ROWS = "(SELECT * FROM churn_examples WHERE cohort = 'train')"


def _training_stats_sql(relation: str) -> str:
    """Return SQL for per-column statistics of ``x`` over the training rows."""
    return f"""(
        SELECT column_name, avg(x) AS mean, stddev_pop(x) AS std, stddev_samp(x) AS sample_std, min(x) AS smallest,
               max(x) AS largest, median(x) AS median, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
               quantile_cont(x, 0.25) - 1.5 * iqr AS low, quantile_cont(x, 0.75) + 1.5 * iqr AS high,
               2 * count(x) < count(*) AS is_sparse
        FROM {relation} WHERE cohort = 'train' GROUP BY column_name
    )"""


def _mode(name: str) -> str:
    return f"""coalesce({name}, (SELECT {name} FROM {_TRAINING_ROWS} WHERE {name} IS NOT NULL
                                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}_mode"""


def _impute_sql(name: str, statistic: str) -> str:
    return f"coalesce({finite_or_null(name)}, (SELECT {statistic}({finite_or_null(name)}) FROM {_TRAINING_ROWS})) AS {name}_{statistic}"


_DEFAULT_PREPROCESSING_CTES = f"""
filled AS (
    SELECT row_id, cohort, column_name, coalesce(x, median) AS x
    FROM {_NUMERIC_VALUES} JOIN {_training_stats_sql(_NUMERIC_VALUES)} USING (column_name) WHERE NOT is_sparse
),
clipped AS (
    SELECT row_id, cohort, column_name, least(greatest(x, low), high) AS x
    FROM filled JOIN {_training_stats_sql("filled")} USING (column_name)
)"""

PREPROCESS_FIT_APPLY_JOB = f"""
WITH {_DEFAULT_PREPROCESSING_CTES}
SELECT row_id, column_name, (x - mean) / CASE WHEN smallest = largest THEN 1 ELSE std END AS value
FROM clipped JOIN {_training_stats_sql("clipped")} USING (column_name)
"""

PREPROCESSING_PARAMETERS = f"""
WITH {_DEFAULT_PREPROCESSING_CTES}
SELECT column_name, s.mean IS NOT NULL AS is_kept, b.low, b.high, s.mean AS center,
       CASE WHEN s.smallest = s.largest THEN 1 ELSE s.std END AS spread
FROM unnest({list(NUMERIC_COLUMNS)}) names(column_name)
LEFT JOIN {_training_stats_sql("filled")} b USING (column_name) LEFT JOIN {_training_stats_sql("clipped")} s USING (column_name)
"""

IMPUTE_MISSING = f"""
SELECT row_id, {_impute_sql("age", "median")}, {_impute_sql("income", "mean")}, {_impute_sql("income", "median")},
       {_impute_sql("monthly_usage_gb", "mean")}, {_impute_sql("network_quality_score", "median")},
       {_mode("support_tickets")}, {_mode("region")}, {_mode("contract_type")}
FROM churn_examples
"""

IMPUTE_KNN = f"""
WITH cells AS {unpivot_examples(MEASURES)},
gaps AS (SELECT row_id, column_name FROM cells WHERE x IS NULL),
given AS (SELECT row_id AS donor, column_name, x AS gift FROM cells WHERE cohort = 'train' AND x IS NOT NULL),
distances AS (
    SELECT row_id, donor, round(sqrt({len(MEASURES)} / count(*) * sum((x - gift) ** 2)), 6) AS distance
    FROM cells JOIN given USING (column_name)
    WHERE x IS NOT NULL AND row_id IN (SELECT row_id FROM gaps) GROUP BY ALL
),
nearest AS (
    SELECT * FROM gaps JOIN distances USING (row_id) JOIN given USING (donor, column_name)
    QUALIFY row_number() OVER (PARTITION BY row_id, column_name ORDER BY distance, donor) <= 5
)
SELECT row_id, column_name, coalesce(avg(gift), any_value(mean)) AS value, count(gift)::INT AS donors
FROM gaps LEFT JOIN nearest USING (row_id, column_name) LEFT JOIN {_training_stats_sql("cells")} USING (column_name)
GROUP BY row_id, column_name
"""

DROP_UNUSABLE_ROWS = f"""
WITH cells AS (
    SELECT *, bool_and(x IS NOT NULL) OVER (PARTITION BY row_id) AS is_complete
    FROM {_NUMERIC_VALUES} WHERE column_name NOT IN (SELECT column_name FROM {_training_stats_sql(_NUMERIC_VALUES)} WHERE is_sparse)
),
faults AS (
    SELECT row_id, is_complete, string_agg(column_name, ',' ORDER BY place) AS names
    FROM cells LEFT JOIN {_training_stats_sql("(FROM cells WHERE is_complete)")} USING (column_name)
    WHERE x IS NULL OR (is_complete AND x NOT BETWEEN low - 1e-8 AND high + 1e-8) GROUP BY ALL
)
SELECT row_id, CASE is_complete WHEN false THEN 'incomplete' WHEN true THEN 'outlier' ELSE 'kept' END AS outcome,
       coalesce(names, '') AS at_fault
FROM churn_examples LEFT JOIN faults USING (row_id)
"""

FLAG_AND_CLIP_OUTLIERS = f"""
SELECT row_id, column_name, x AS value,
       coalesce(x NOT BETWEEN low - 1e-8 AND high + 1e-8, false) AS iqr_outlier,
       CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS iqr_clipped,
       coalesce(abs(x - mean) > 3 * sample_std + 1e-8, false) AS zscore_outlier,
       CASE WHEN abs(x - mean) > 3 * sample_std THEN mean + sign(x - mean) * 3 * sample_std ELSE x END AS zscore_clipped
FROM {_NUMERIC_VALUES} LEFT JOIN {_training_stats_sql(_NUMERIC_VALUES)} USING (column_name)
"""

SCALE_FEATURES = f"""
SELECT row_id, column_name, (x - mean) / CASE WHEN smallest = largest THEN 1 ELSE std END AS standard,
       (x - smallest) / coalesce(nullif(largest - smallest, 0), 1) AS minmax,
       (x - median) / coalesce(nullif(iqr, 0), 1) AS robust
FROM {_NUMERIC_VALUES} LEFT JOIN {_training_stats_sql(_NUMERIC_VALUES)} USING (column_name)
"""

_LABEL_CODE_COLUMNS = ", ".join(
    f"""(SELECT CASE WHEN bool_or(t.{name} = e.{name}) THEN count(DISTINCT t.{name}) FILTER (t.{name} < e.{name}) END
         FROM (SELECT DISTINCT {name} FROM {_TRAINING_ROWS}) t)::INT AS {name}_code"""
    for name in CATEGORY_COLUMNS
)

LABEL_ENCODE = f"""
SELECT row_id, COLUMNS('_code$'),
       {" OR ".join(f"({name} IS NOT NULL AND {name}_code IS NULL)" for name in CATEGORY_COLUMNS)} AS has_unseen
FROM (SELECT *, {_LABEL_CODE_COLUMNS} FROM churn_examples e)
"""

_RATIO_COLUMNS = ", ".join(
    f"{finite_or_null(numerator)} / nullif({finite_or_null(denominator)} + 1e-8, 0) AS {numerator}_ratio_{denominator}"
    for numerator in ("income", "monthly_usage_gb")
    for denominator in ("tenure_months", "support_tickets")
)

TEMPORAL_RATIO_FEATURES = f"""
SELECT row_id, year(observed_at)::INT AS observed_at_year, month(observed_at)::INT AS observed_at_month,
       day(observed_at)::INT AS observed_at_day, (isodow(observed_at) - 1)::INT AS observed_at_dayofweek,
       hour(observed_at)::INT AS observed_at_hour,
       coalesce(isodow(observed_at) >= 6, false)::INT AS observed_at_is_weekend, {_RATIO_COLUMNS}
FROM churn_examples
"""

_GROUP_AGGREGATES = ", ".join(
    f"CASE WHEN {key} IS NOT NULL THEN {function}(usage) OVER (PARTITION BY {key}) END"
    f" AS monthly_usage_gb_{name}_by_{key}"
    for key in ("region", "entity_id")
    for name, function in (
        ("mean", "avg"),
        ("std", "stddev_samp"),
        ("min", "min"),
        ("max", "max"),
    )
)

GROUP_FEATURES = f"""
SELECT row_id, {_GROUP_AGGREGATES} FROM (SELECT *, {finite_or_null("monthly_usage_gb")} AS usage FROM churn_examples)
"""
