"""Queries that train models on historical claims for comparison with later outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.models.anomalies import anomaly_scores
from claimwright.models.forecast import forecast_volume
from claimwright.models.reserves import chain_ladder, payment_triangle
from claimwright.models.review_risk import LABEL, Scorecard
from claimwright.queries.common import (
    claim_facts,
    read_operations,
    scratch_store,
    stored,
)

HOLDOUT_START_DATE = date(2023, 1, 1)
RESERVING_DATE = date(2023, 12, 31)


def review_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a scorecard, then return each holdout claim's manual review probability and main factor."""
    claims_df = read_operations(spark, data_dir)
    is_training = F.col("submission_date") < HOLDOUT_START_DATE
    store = scratch_store(spark)
    Scorecard.train(claims_df.filter(is_training)).save(store)
    scored_df = Scorecard.load(store).score(claims_df.filter(~is_training))
    return scored_df.select("claim_key", LABEL, "risk_score", "main_factor")


def claim_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual claim volume and paid amount per claim type for a 12-month holdout period."""
    return forecast_volume(read_operations(spark, data_dir), HOLDOUT_START_DATE)


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all validated claims by deviation from their peer group in charges, procedures and lines."""
    return anomaly_scores(claim_facts(spark, data_dir))


def unpaid_claim_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payment triangle and estimate chain-ladder reserves by claim type and service month."""
    return chain_ladder(
        stored(
            "payment_triangle",
            payment_triangle(read_operations(spark, data_dir), RESERVING_DATE),
        )
    )
