"""Default reporting time and columns for the built-in queries."""

from datetime import datetime, timedelta

AS_OF = datetime(2025, 4, 5)
# Incremental jobs backfill in three batches: older history, the last week, and everything from the last day on.
LOAD_CUTOFFS = (AS_OF - timedelta(weeks=1), AS_OF - timedelta(days=1))

# Columns of the subscriber dataset.
MEASURES = (
    "age",
    "income",
    "tenure_months",
    "monthly_usage_gb",
    "calls_per_month",
    "roaming_charges",
    "support_tickets",
    "network_quality_score",
)
NUMERIC_COLUMNS = (*MEASURES, "survey_score", "tariff_version")
CATEGORY_COLUMNS = ("region", "contract_type", "plan_type")
INPUT_COLUMNS = (*NUMERIC_COLUMNS, *CATEGORY_COLUMNS, "auto_pay", "agent_note")

# Logged inputs used for fairness checks: a classifier should be equally accurate across their values.
PROTECTED_ATTRIBUTES = ("region", "age_band")

EMBEDDING_DIMENSION = 32
