"""Operational reports built directly from the claim operations table."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import backlog, reports
from claimwright.claims.reports import ClaimFilter
from claimwright.operators.frames import union_with_label
from claimwright.operators.quantiles import approx_percentiles
from claimwright.queries.common import read_operations
from claimwright.sources.tables import read_table


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval, rejection and settlement rates and total amounts across all claims."""
    return reports.executive_kpis(_load_reportable_claims(spark, data_dir))


def submission_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts, amounts, rejections and SLA breaches by submission month."""
    return reports.monthly_trend(_load_reportable_claims(spark, data_dir))


def sla_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA breaches and average turnaround time by claim type."""
    return reports.sla_performance(_load_reportable_claims(spark, data_dir))


def status_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts by claim status."""
    return reports.status_performance(_load_reportable_claims(spark, data_dir))


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts, amounts, rejections, SLA breaches, fraud alerts, leakage and risk by provider."""
    return reports.provider_performance(_load_reportable_claims(spark, data_dir))


def top_risk_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 providers by estimated leakage, among those with at least 10 claims."""
    return reports.riskiest_providers(_load_reportable_claims(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims that require manual review."""
    return reports.review_queue(_load_reportable_claims(spark, data_dir))


def top_review_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-priority claims in the review queue."""
    return reports.get_top_priority_claims(review_queue(spark, data_dir)).drop(
        "high_cost_flag"
    )


def high_risk_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top review claims from high-risk providers using default, relaxed and strict thresholds."""
    queue_df = review_queue(spark, data_dir)
    results_by_call = {
        1: reports.high_risk_claims(queue_df),
        2: reports.high_risk_claims(queue_df, top_n=200, minimum_risk=Decimal("0.40")),
        3: reports.high_risk_claims(queue_df, top_n=0, minimum_risk=Decimal("0.97")),
    }
    return union_with_label(results_by_call, "call_no")


def claims_summary_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals and rates for five combinations of date, type and status filters."""
    return reports.summarize_claims(
        _load_reportable_claims(spark, data_dir),
        ClaimFilter(),
        ClaimFilter(start=date(2022, 1, 1), end=date(2022, 12, 31)),
        ClaimFilter(start=date(2021, 7, 1), claim_type="INPATIENT"),
        ClaimFilter(
            end=date(2023, 6, 30), claim_type="CARRIER", claim_status="REJECTED"
        ),
        ClaimFilter(start=date(2023, 1, 1), end=date(2022, 1, 1)),
    )


def denial_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rejected claims by plan and denial reason, including each reason's business owner."""
    plans_df, reasons_df = (
        read_table(spark, data_dir, name)
        for name in ("benefit_plans", "denial_reasons")
    )
    return reports.summarize_denials(
        _load_reportable_claims(spark, data_dir), plans_df, reasons_df
    )


def open_claim_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open claims by work queue, adjuster and age bucket."""
    return backlog.summarize_open_claim_ageing(read_operations(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of open claims by date and claim type."""
    return backlog.compute_daily_backlog(read_operations(spark, data_dir))


def approx_high_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate billed amount percentiles, including the high-cost threshold, by claim type and year."""
    claims_df = read_operations(spark, data_dir).withColumn(
        "submission_year", F.year("submission_date")
    )
    percentiles_df = approx_percentiles(
        claims_df, ["claim_type", "submission_year"], "billed_amount", [50, 90, 97, 99]
    )
    return percentiles_df.withColumnsRenamed(
        {"rows": "claim_count", "estimate": "threshold"}
    )


def _load_reportable_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.to_report_schema(read_operations(spark, data_dir))
