"""Built-in lookup tables: claim statuses, and the default plans used when an insurer supplies none."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims.vocabulary import FINAL_STATUSES, OPEN_STATUSES
from claimwright.operators.frames import create_small_df

# The standard plans: id, name, deductible rate, copay rate and tier.
_PLANS = [
    ("PLAN_BASIC", "Basic Plan", Decimal("0.08"), Decimal("0.15"), "Entry"),
    ("PLAN_STANDARD", "Standard Plan", Decimal("0.04"), Decimal("0.10"), "Mid"),
    ("PLAN_PREMIUM", "Premium Plan", Decimal("0.01"), Decimal("0.05"), "High"),
]


def build_standard_plans(spark: SparkSession) -> DataFrame:
    schema = """plan_id string, plan_name string, deductible_rate decimal(8,4), copay_rate decimal(8,4),
        coverage_tier string"""
    return create_small_df(spark, _PLANS, schema)


def build_status_lookup(spark: SparkSession) -> DataFrame:
    """Build the status lookup with the extract's grouping and sort order, which differ from the warehouse's."""
    rows = [
        (
            status,
            "OPEN" if status in OPEN_STATUSES else "FINAL",
            sort_order,
            status in OPEN_STATUSES,
        )
        for sort_order, status in enumerate(FINAL_STATUSES + OPEN_STATUSES, 1)
    ]
    schema = "claim_status string, status_group string, status_sort_order int, is_open boolean"
    return create_small_df(spark, rows, schema)
