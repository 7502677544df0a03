"""Declared schemas of the monitoring tables. Timestamps are UTC, and JSON is stored in string columns."""

SCHEMAS = {
    "model_registry": """
        model_id bigint, name string, version string, algorithm string, framework string, status string,
        target_names array<string>,
        input_schema array<struct<feature: string, value_type: string>>,
        artifact struct<
            intercept: double,
            terms: array<struct<
                feature: string, fill: double, low: double, high: double,
                center: double, spread: double, weight: double>>>,
        hyperparameters string, metrics string, created_at timestamp_ntz
    """,
    "prediction_log": """
        prediction_id bigint, model_id bigint, prediction_time timestamp_ntz, input_data string,
        prediction double, prediction_probability array<double>, response_time_ms double,
        request_id string, drift_score double, actual_value double
    """,
    "prediction_feedback": """
        feedback_id bigint, prediction_id bigint, actual_value double, received_at timestamp_ntz,
        remark string
    """,
    "reference_rows": """
        reference_row_id bigint, model_id bigint, baseline_name string, is_active boolean,
        added_at timestamp_ntz, input_data string
    """,
    "churn_examples": """
        row_id bigint, entity_id bigint, observed_at timestamp_ntz, cohort string,
        age bigint, income double, tenure_months bigint, monthly_usage_gb double, calls_per_month bigint,
        roaming_charges double, support_tickets bigint, network_quality_score double,
        survey_score double, tariff_version bigint,
        region string, contract_type string, plan_type string, auto_pay boolean, agent_note string,
        churn bigint, next_spend double
    """,
    "feature_definitions": """
        feature_name string, value_type string, description string, owner string, tags array<string>,
        transformation string, max_age_seconds bigint, quality_checks string, version string
    """,
    "feature_values": """
        write_id bigint, feature_name string, entity_id bigint, value string,
        event_time timestamp_ntz, written_at timestamp_ntz, version string
    """,
    "embedding_log": """
        vector_id bigint, model_name string, operation string, logged_at timestamp_ntz, batch_id bigint,
        features string, embedding array<float>
    """,
    "telemetry_records": """
        record_id bigint, metric_type string, recorded_at timestamp_ntz, host string, model_name string,
        serving struct<
            request_count: bigint, prediction_count: bigint, processing_time_ms: double,
            drift_detected: boolean, average_confidence: double, error_count: bigint>,
        resources struct<
            cpu_usage_percent: double, memory_usage_percent: double, memory_usage_mb: double,
            disk_usage_percent: double, network_bytes_sent: bigint, network_bytes_received: bigint,
            active_threads: bigint>,
        scores struct<
            accuracy: double, precision: double, recall: double, f1_score: double, auc_roc: double,
            mse: double, mae: double, r2_score: double>
    """,
    "metric_points": """
        point_id bigint, metric_name string, metric_type string, recorded_at timestamp_ntz, value double,
        labels string, service_name string, component string
    """,
    "alert_rules": """
        rule_name string, metric_name string, aggregation string, comparison string, threshold double,
        duration_seconds bigint, severity string
    """,
    "alert_events": """
        event_id bigint, alert_id bigint, action string, event_time timestamp_ntz, actor string,
        model_id bigint, alert_type string, severity string, message string
    """,
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}
