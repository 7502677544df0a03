"""DuckDB reference SQL for the drift queries that need no tail probabilities computed outside SQL."""

from keelwatch.plans.defaults import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from keelwatch.plans.fragments_sql import NOW, cells, finite_or_null, unpivot_examples

_BASELINE_CELLS = cells(
    "(SELECT model_id, input_data FROM reference_rows WHERE is_active)"
)
_LOG_CELLS = cells(
    "(SELECT model_id, prediction_time::DATE AS day, input_data FROM prediction_log)"
)
_FLOAT_COLUMNS = (
    "income",
    "monthly_usage_gb",
    "roaming_charges",
    "network_quality_score",
    "survey_score",
)

PSI_SEVERITY = """
    CASE WHEN psi >= 0.25 THEN 'high' WHEN psi >= 0.2 THEN 'medium' WHEN psi >= 0.1 THEN 'low' ELSE 'none' END
"""


def psi_ctes(current_sql: str, baseline_sql: str = _BASELINE_CELLS) -> str:
    """Build CTEs ending in ``stability``, which holds the PSI per model, feature and ``period``."""
    binning_template = """
        SELECT v.*, coalesce(text, (CASE WHEN edges IS NULL THEN number + 0.0
                                         ELSE len(list_filter(edges, lambda e: e <= number + 1e-8))
                                                END)::VARCHAR) AS bin
        FROM {} v JOIN features USING (model_id, feature)
        WHERE CASE WHEN is_text THEN text IS NOT NULL ELSE number IS NOT NULL END
    """
    return f"""
    baseline AS (SELECT * FROM {baseline_sql} WHERE number IS NOT NULL OR text IS NOT NULL),
    observed AS (SELECT * FROM {current_sql}),
    features AS (
        SELECT model_id, feature, count(number) = 0 AS is_text,
               CASE WHEN is_text THEN count(*) ELSE count(number) END AS reference_size,
               CASE WHEN count(DISTINCT number) > 10
                    THEN quantile_cont(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) END AS edges
        FROM baseline GROUP BY model_id, feature
    ),
    reference_bins AS (SELECT model_id, feature, bin, count(*) AS r FROM ({binning_template.format("baseline")}) GROUP BY ALL),
    current_bins AS (
        SELECT model_id, feature, period, bin, count(*) AS c FROM ({binning_template.format("observed")}) GROUP BY ALL
    ),
    shares AS (
        SELECT model_id, feature, period, c,
               coalesce(r / sum(r) OVER sample, 1e-6) AS p, coalesce(c / sum(c) OVER sample, 1e-6) AS q
        FROM reference_bins
        JOIN (SELECT DISTINCT model_id, feature, period FROM current_bins) USING (model_id, feature)
        FULL JOIN current_bins USING (model_id, feature, period, bin)
        WINDOW sample AS (PARTITION BY model_id, feature, period)
    ),
    stability AS (
        SELECT model_id, feature, period, sum(c)::BIGINT AS current_size, sum((q - p) * ln(q / p)) AS psi
        FROM shares GROUP BY ALL
    )"""


DRIFT_PSI = f"""
WITH {psi_ctes(f"(SELECT *, 0 AS period FROM {_LOG_CELLS})")}
SELECT *, greatest(1 - psi, 0) AS p_value, psi > 0.2 AS is_drift, {PSI_SEVERITY} AS severity
FROM (
    SELECT model_id, feature, reference_size, coalesce(current_size, 0) AS current_size, coalesce(psi, 0) AS psi
    FROM features LEFT JOIN stability USING (model_id, feature)
)
"""

OUTPUT_DRIFT = f"""
WITH signals AS (
    SELECT model_id, prediction_time::DATE AS period, NULL::VARCHAR AS text,
           prediction_time >= {NOW} - INTERVAL 7 DAY AS is_recent, unnest(['prediction', 'error']) AS feature,
           unnest([{finite_or_null("prediction")}, round({finite_or_null("prediction")} - {finite_or_null("actual_value")}, 6)]) AS number
    FROM prediction_log
),
{psi_ctes("(FROM signals WHERE is_recent)", "(FROM signals WHERE NOT is_recent)")}
SELECT model_id, feature AS signal, period AS day, reference_size, current_size, psi, psi > 0.2 AS is_drift
FROM stability JOIN features USING (model_id, feature) WHERE current_size >= 10
"""

DRIFT_CATEGORY_COUNTS = f"""
WITH features AS (
    SELECT model_id, feature, count(number) = 0 AS is_text FROM {_BASELINE_CELLS} GROUP BY ALL
    HAVING is_text OR count(DISTINCT number) < least(1000, count(number) / 10)
),
counts AS (
    SELECT model_id, feature, number, text, count(*) AS pooled, count(day) AS current_count,
           pooled - current_count AS reference_count
    FROM (FROM {_BASELINE_CELLS} UNION ALL BY NAME FROM {_LOG_CELLS}) JOIN features USING (model_id, feature)
    WHERE kind = CASE WHEN is_text THEN 'string' ELSE 'number' END GROUP BY model_id, feature, number, text
)
SELECT model_id, feature, number, text, reference_count, current_count,
       pooled * sum(reference_count) OVER sample / sum(pooled) OVER sample AS reference_expected,
       pooled * sum(current_count) OVER sample / sum(pooled) OVER sample AS current_expected
FROM counts WINDOW sample AS (PARTITION BY model_id, feature) QUALIFY reference_expected * current_expected > 0
"""

_NUMBERS_CTE = f"""
    numbers AS (
        SELECT *, min(number) OVER series AS low, max(number) OVER series AS high,
               sum(r) OVER series::BIGINT AS reference_size, sum(c) OVER series::BIGINT AS current_size
        FROM (
            SELECT model_id, feature, number, 1 AS r, 0 AS c FROM {_BASELINE_CELLS}
            UNION ALL SELECT model_id, feature, number, 0, 1 FROM {_LOG_CELLS}
        )
        WHERE number IS NOT NULL
        WINDOW series AS (PARTITION BY model_id, feature)
        QUALIFY reference_size > 0
    )
"""

DRIFT_JENSEN_SHANNON = f"""
WITH {_NUMBERS_CTE},
bins AS (
    SELECT model_id, feature, reference_size, current_size,
           (sum(r) / reference_size + 1e-10) / (1 + 50e-10) AS p,
           (sum(c) / nullif(current_size, 0) + 1e-10) / (1 + 50e-10) AS q
    FROM numbers
    GROUP BY model_id, feature, reference_size, current_size,
             least(floor(50 * (number - low) / nullif(high - low, 0) + 1e-9), 49)
),
distances AS (
    SELECT model_id, feature, reference_size, current_size,
           sqrt(greatest(sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2, 0)) AS distance
    FROM bins GROUP BY ALL
)
SELECT *, 1 - distance AS p_value, distance > 0.1 AS is_drift,
       CASE WHEN distance >= 0.2 THEN 'high' WHEN distance >= 0.1 THEN 'medium'
            WHEN distance >= 0.05 THEN 'low' ELSE 'none' END AS severity
FROM distances
"""

DRIFT_CUSTOM_DETECTOR = f"""
WITH {_NUMBERS_CTE},
steps AS (
    SELECT *, lead(number) OVER line - number AS width,
           sum(r) OVER line / reference_size - sum(c) OVER line / nullif(current_size, 0) AS gap
    FROM numbers WINDOW line AS (PARTITION BY model_id, feature ORDER BY number)
)
SELECT model_id, feature, reference_size, current_size, coalesce(sum(abs(gap) * width), 0) AS distance,
       coalesce(distance / nullif(max(high - low), 0), 0) AS statistic, statistic > 0.05 + 1e-9 AS is_drift
FROM steps GROUP BY model_id, feature, reference_size, current_size
"""

DRIFT_ROLLING_BASELINE = f"""
WITH numbers AS (SELECT model_id, feature, day AS seen_on, number FROM {_LOG_CELLS} WHERE number IS NOT NULL),
pooled AS (
    SELECT model_id, feature, day, number, (seen_on < day)::INT AS r, (seen_on = day)::INT AS c
    FROM (SELECT DISTINCT model_id, feature, seen_on AS day FROM numbers) JOIN numbers USING (model_id, feature)
    WHERE seen_on BETWEEN day - 30 AND day
),
gaps AS (
    SELECT model_id, feature, day, sum(r) OVER sample::BIGINT AS n, sum(c) OVER sample::BIGINT AS m,
           abs(sum(r) OVER (sample ORDER BY number) / nullif(n, 0) - sum(c) OVER (sample ORDER BY number) / m) AS gap
    FROM pooled WINDOW sample AS (PARTITION BY model_id, feature, day)
),
distances AS (
    SELECT model_id, feature, day, n, m, max(gap) AS statistic, max(gap) * sqrt(n * m / (n + m)) AS z
    FROM gaps WHERE n > 0 GROUP BY model_id, feature, day, n, m
),
tested AS (
    SELECT model_id, feature, day, n AS reference_size, m AS current_size, statistic,
           CASE WHEN n < 1000 OR m < 10 THEN NULL WHEN z < 0.05 THEN 1
                ELSE list_sum([2 * (-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 200)]) END AS p_value
    FROM distances
)
SELECT *, p_value < 0.05 / count(p_value) OVER (PARTITION BY model_id, day) AS is_drift FROM tested
"""

_CATEGORICAL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}', cohort, {name}::VARCHAR FROM churn_examples"
    for name in (*NUMERIC_COLUMNS, *CATEGORY_COLUMNS)
    if name not in _FLOAT_COLUMNS
)

DRIFT_PSI_WIDTH = f"""
WITH numbers AS (SELECT * FROM {unpivot_examples(_FLOAT_COLUMNS)} WHERE x IS NOT NULL),
ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INT / 2 AS low, max(x) + (min(x) = max(x))::INT / 2 AS high
    FROM numbers WHERE cohort = 'train' GROUP BY column_name
),
binned AS (
    SELECT column_name, cohort, least(floor(10 * (x - low) / (high - low) + 1e-9), 9)::INT::VARCHAR AS bin
    FROM numbers JOIN ranges USING (column_name) WHERE x BETWEEN low AND high
    UNION ALL SELECT column_name, 'unused', unnest(range(10))::VARCHAR FROM ranges
    UNION ALL {_CATEGORICAL_VALUES_SQL}
),
counts AS (
    SELECT column_name, count(*) FILTER (cohort = 'train') AS r, count(*) FILTER (cohort = 'recent') AS c
    FROM binned WHERE cohort IN ('train', 'recent', 'unused') GROUP BY column_name, bin
),
shares AS (
    SELECT column_name, greatest(r / sum(r) OVER sample, 1e-6) AS p, greatest(c / sum(c) OVER sample, 1e-6) AS q
    FROM counts WINDOW sample AS (PARTITION BY column_name) QUALIFY sum(r) OVER sample * sum(c) OVER sample > 0
),
measures AS (
    SELECT column_name, coalesce(sum((q - p) * ln(q / p)), 0) AS psi,
           -sum(p * ln(p)) AS reference_entropy, -sum(q * ln(q)) AS current_entropy
    FROM unnest({[*NUMERIC_COLUMNS, *CATEGORY_COLUMNS]}) names(column_name) LEFT JOIN shares USING (column_name)
    GROUP BY column_name
)
SELECT column_name,
       (SELECT count(*) FROM numbers n JOIN ranges USING (column_name)
        WHERE n.column_name = m.column_name AND cohort = 'recent' AND x NOT BETWEEN low AND high) AS out_of_range,
       psi, reference_entropy, current_entropy, greatest(1 - psi / 0.2, 0) AS p_value, psi > 0.2 AS is_drift,
       CASE WHEN p_value < 0.001 THEN 'high' WHEN p_value < 0.01 THEN 'medium'
            WHEN psi > 0.1 THEN 'low' ELSE 'none' END AS severity
FROM measures m
"""
