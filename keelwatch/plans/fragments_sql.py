"""DuckDB SQL fragments shared across queries."""

from keelwatch.plans.defaults import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"
ACTIVE_MODELS = "(SELECT model_id FROM model_registry WHERE status = 'active')"
LABELLED = "(SELECT * FROM prediction_log WHERE isfinite(actual_value) AND isfinite(prediction))"


def finite_or_null(value: str) -> str:
    """Return SQL that casts the value to a double, replacing NaN and infinity with null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def json_or_null(json_text: str) -> str:
    """Return SQL that parses a JSON string, yielding null if it is malformed."""
    return f"(CASE WHEN json_valid({json_text}) THEN {json_text} END)::JSON"


def json_kind(value: str) -> str:
    """Return SQL for a value's JSON type: number, string, boolean, array, object or null."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN json_type({value}) = 'VARCHAR' THEN 'string'
                    ELSE coalesce(lower(json_type({value})), 'null') END"""


def json_number(value: str) -> str:
    """Return SQL that casts a JSON number to a double, yielding null for other types."""
    return (
        f"CASE WHEN {json_kind(value)} = 'number' THEN try_cast({value} AS DOUBLE) END"
    )


def json_string(value: str) -> str:
    """Return SQL that decodes a JSON string value, yielding null for other types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_field(json_text: str, key: str) -> str:
    """Return SQL that extracts the value of a top-level key from JSON text."""
    return f"json_extract({json_or_null(json_text)}, '$.{key}')"


def cells(relation: str, json_column: str = "input_data") -> str:
    """Return SQL exploding a JSON object by top-level key: ``feature``, ``kind``, ``number``, ``text``, ``json``."""
    parsed = json_or_null(f"r.{json_column}")
    return f"""(
        SELECT r.* EXCLUDE ({json_column}), j.key AS feature, {json_kind("j.value")} AS kind,
               {json_number("j.value")} AS number, {json_string("j.value")} AS text, j.value AS json
        FROM {relation} r, json_each(CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END) j
    )"""


def unpivot_examples(
    columns: tuple[str, ...], id_columns: str = "row_id, cohort"
) -> str:
    """Return SQL unpivoting numeric example columns to ``column_name``, index ``place`` and finite-or-null ``x``."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS column_name, {index} AS place, {finite_or_null(name)} AS x FROM churn_examples"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def band(value: str, alert_threshold: float, error_threshold: float) -> str:
    """Return SQL that maps a metric to its status band: success, alert or error."""
    return f"""CASE WHEN {value} > {error_threshold} THEN 'error' WHEN {value} > {alert_threshold} THEN 'alert'
                    WHEN {value} IS NOT NULL THEN 'success' END"""


def class_scores(relation: str, group_by: str) -> str:
    """Return SQL for per-class support, true positives, precision, recall and F1 in each group of labelled rows."""
    return f"""(
        SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score
        FROM (
            SELECT {group_by}, class_label, sum(is_actual)::BIGINT AS support, sum(1 - is_actual)::BIGINT AS predicted,
                   sum(is_hit) AS hits, coalesce(hits / nullif(predicted, 0), 0) AS precision,
                   coalesce(hits / nullif(support, 0), 0) AS recall
            FROM (
                SELECT {group_by}, actual_value AS class_label, 1 AS is_actual, (actual_value = prediction)::INT AS is_hit
                FROM {relation}
                UNION ALL SELECT {group_by}, prediction, 0, 0 FROM {relation}
            )
            GROUP BY {group_by}, class_label
        )
    )"""


def weighted_scores(relation: str, group_by: str) -> str:
    """Return SQL for accuracy and support-weighted precision, recall and F1 per group of labelled rows."""
    return f"""(
        SELECT {group_by}, sum(support)::BIGINT AS num_rows, sum(hits) / sum(support) AS accuracy,
               sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
               sum(f1_score * support) / sum(support) AS f1_score
        FROM {class_scores(relation, group_by)} GROUP BY {group_by}
    )"""


def ranking_scores(relation: str, group_by: str) -> str:
    """Return SQL for rank-sum ROC AUC and average precision over rows with ``score`` and boolean ``positive``."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (positive) AS support,
               (sum(mid_rank) FILTER (positive) - support * (support + 1) / 2)
                   / nullif(support * (count(*) - support), 0) AS roc_auc,
               avg(precision) FILTER (positive) AS average_precision
        FROM (
            SELECT {group_by}, positive,
                   rank() OVER (PARTITION BY {group_by} ORDER BY score)
                       + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank,
                   avg(positive::INT) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision
            FROM {relation}
        )
        GROUP BY {group_by}
    )"""
