"""DuckDB SQL equivalents of the scoring queries that do not use random numbers."""

from keelwatch.plans.fragments_sql import (
    cells,
    finite_or_null,
    json_or_null,
    ranking_scores,
    weighted_scores,
)

SCORING_CTES = f"""
    terms AS (SELECT model_id, unnest(artifact.terms, recursive := true) FROM model_registry),
    sums AS (
        SELECT prediction_id,
               sum(weight * (least(greatest(coalesce(number, fill), low), high) - center)
                   / coalesce(nullif(spread, 0), 1)) AS weighted
        FROM prediction_log JOIN terms USING (model_id)
        LEFT JOIN {cells("(SELECT prediction_id, input_data FROM prediction_log)")} USING (prediction_id, feature)
        GROUP BY prediction_id
    ),
    margins AS (
        SELECT prediction_id, model_id, prediction_time, actual_value, target_names IS NOT NULL AS is_classifier,
               CASE WHEN m.status IS NULL THEN 'not_found'
                    WHEN m.status <> 'active' THEN 'not_active'
                    WHEN isfinite(artifact.intercept) IS NOT TRUE OR artifact.terms IS NULL OR len(list_filter(
                        artifact.terms, lambda t: t.feature IS NULL
                            OR isfinite(t.fill + t.low + t.high + t.center + t.spread + t.weight) IS NOT TRUE
                    )) > 0 THEN 'no_artifact'
                    WHEN json_type({json_or_null("input_data")}) IS DISTINCT FROM 'OBJECT' THEN 'bad_input'
                    ELSE 'scored' END AS outcome,
               CASE WHEN outcome = 'scored' THEN artifact.intercept + coalesce(weighted, 0) END AS margin
        FROM prediction_log LEFT JOIN model_registry m USING (model_id) LEFT JOIN sums USING (prediction_id)
    ),
    scored AS (
        SELECT *, outcome AS status, CASE WHEN is_classifier THEN (margin > 0)::DOUBLE ELSE margin END AS prediction,
               CASE WHEN is_classifier THEN 1 / (1 + exp(-margin)) END AS probability,
               CASE WHEN outcome = 'scored' THEN coalesce(greatest(probability, 1 - probability), 1) END AS confidence
        FROM margins
    )
"""

BATCH_SCORING_JOB = f"""
WITH {SCORING_CTES} SELECT prediction_id, model_id, status, prediction, probability, confidence FROM scored
"""

MODEL_EVALUATION_JOB = f"""
WITH {SCORING_CTES},
labelled AS (
    SELECT *, round(margin, 9) AS score, actual_value = 1 AS positive
    FROM scored WHERE status = 'scored' AND is_classifier AND actual_value IN (0, 1)
),
heaviest AS (SELECT model_id, first(feature ORDER BY abs(weight) DESC, feature) AS top_feature FROM terms GROUP BY ALL)
SELECT model_id, num_rows, accuracy, precision, recall, f1_score, roc_auc,
       CASE WHEN support BETWEEN 1 AND num_rows - 1 THEN average_precision END AS pr_auc, top_feature
FROM {weighted_scores("labelled", "model_id")} JOIN {ranking_scores("labelled", "model_id")} USING (model_id)
LEFT JOIN heaviest USING (model_id)
"""

SCORE_CUSTOM_MODEL = f"""
SELECT row_id, (margin > 0)::BIGINT AS prediction, 1 / (1 + exp(-margin)) AS probability,
       greatest(probability, 1 - probability) AS confidence
FROM (
    SELECT row_id, coalesce(tenure_months, 0) AS t, coalesce(support_tickets, 0) AS s,
           coalesce({finite_or_null("network_quality_score")}, 0) AS q,
           7.03125 - t / 16 + s / 2 - q + (s >= 3 AND q < 7)::INT AS margin
    FROM churn_examples
)
"""
