"""Operational reports on processed claims.

``claims`` has one row per claim with the provider in ``provider_id``: either the star schema's overview, or
operations records passed through ``to_report_schema``.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import APPROVED_STATUSES
from claimwright.functions.calendar import month_name, year_month
from claimwright.functions.expressions import decode
from claimwright.functions.money import percentage, ratio, total
from claimwright.operators.frames import alias_columns
from claimwright.operators.ordering import top_rows

DEFAULT_TOP_CLAIMS = 50
DEFAULT_MINIMUM_RISK = Decimal("0.70")

# Sort order of review priorities, most urgent first. All other values tie for last.
PRIORITY_ORDER = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3}

_AMOUNTS = ("billed_amount", "approved_amount", "paid_amount")
_QUEUE_COLUMNS = (
    "claim_key",
    "claim_id",
    "claim_type",
    "provider_id",
    "claim_status",
    "review_priority",
    "queue_name",
    "adjuster_id",
    "billed_amount",
    "approved_amount",
    "estimated_leakage_amount",
    "provider_risk_score",
    "fraud_alert_flag",
    "duplicate_indicator",
    "high_cost_flag",
    "sla_breach_flag",
    "turnaround_days",
    "submission_date",
)
_SHORTLIST_EXCLUDED_COLUMNS = (
    "claim_id",
    "adjuster_id",
    "approved_amount",
    "turnaround_days",
    "submission_date",
)


@dataclass(frozen=True)
class ClaimFilter:
    """Optional filters on submission date (inclusive range), claim type and status."""

    start: date | None = None
    end: date | None = None
    claim_type: str | None = None
    claim_status: str | None = None

    def condition(self) -> Column:
        """Combine only the filters that are set, so the predicate can be pushed down to the scan."""
        submission_date = F.col("submission_date")
        conditions = [
            (self.start, submission_date >= self.start),
            (self.end, submission_date <= self.end),
            (self.claim_type, F.col("claim_type") == self.claim_type),
            (self.claim_status, F.col("claim_status") == self.claim_status),
        ]
        return reduce(
            and_,
            (predicate for value, predicate in conditions if value is not None),
            F.lit(True),
        )


def to_report_schema(records: DataFrame) -> DataFrame:
    """Convert operations records to the report input schema, bypassing the star schema."""
    return records.withColumnRenamed("primary_provider_id", "provider_id")


def executive_kpis(claims: DataFrame) -> DataFrame:
    """Return one row with the approval, rejection and settlement rates and the total amounts."""
    claim_count = F.count("*")
    return claims.agg(
        *alias_columns(
            total_claims=claim_count,
            approved_claims=_approved_count(),
            approval_rate=percentage(_approved_count(), claim_count),
            rejection_rate=percentage(_rejected_count(), claim_count),
            **_amount_totals(),
            settlement_rate=percentage(F.sum("paid_amount"), F.sum("approved_amount")),
        )
    )


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts, amounts, rejections and SLA breaches by submission month."""
    aggregates = {
        "total_claims": F.count("*"),
        **_amount_totals(),
        "rejected_claims": _rejected_count(),
        "sla_breached_claims": F.count_if("sla_breach_flag"),
    }
    month = F.col("month")
    monthly_df = claims.groupBy(F.trunc("submission_date", "month").alias("month")).agg(
        *alias_columns(**aggregates)
    )
    calendar_columns = alias_columns(
        year_month=year_month(month),
        calendar_year=F.year(month),
        month_number=F.month(month),
        month_name=month_name(month),
    )
    return monthly_df.select(*calendar_columns, *aggregates)


def sla_performance(claims: DataFrame) -> DataFrame:
    """Aggregate SLA breaches and mean turnaround time by claim type."""
    claim_count = F.count("*")
    breach_count = F.count_if("sla_breach_flag")
    return claims.groupBy("claim_type").agg(
        *alias_columns(
            total_claims=claim_count,
            breached_claims=breach_count,
            within_sla_claims=F.count_if(~F.col("sla_breach_flag")),
            sla_breach_rate=percentage(breach_count, claim_count),
            average_turnaround_days=ratio(
                F.sum("turnaround_days"), F.count("turnaround_days")
            ),
        )
    )


def status_performance(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by status, ranked by descending claim count."""
    status_totals = claims.groupBy("claim_status").agg(
        F.count("*").alias("total_claims"),
        *(total(amount).alias(amount) for amount in _AMOUNTS),
    )
    # An unpartitioned window is safe here because there is only one row per status.
    position = F.row_number().over(
        Window.orderBy(F.desc("total_claims"), "claim_status")
    )
    return status_totals.select(
        "claim_status", position.alias("position"), "total_claims", *_AMOUNTS
    )


def provider_performance(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts, amounts, rejections, SLA breaches, fraud alerts, leakage and risk by provider."""
    risk_column = "provider_risk_score"
    return claims.groupBy("provider_id").agg(
        *alias_columns(
            total_claims=F.count("*"),
            **_amount_totals(),
            rejected_claims=_rejected_count(),
            sla_breached_claims=F.count_if("sla_breach_flag"),
            fraud_alert_claims=F.count_if("fraud_alert_flag"),
            estimated_leakage_amount=total("estimated_leakage_amount"),
            average_provider_risk_score=ratio(
                F.sum(risk_column), F.count(risk_column), scale=4
            ),
            rejection_rate=percentage(_rejected_count(), F.count("*")),
        )
    )


def riskiest_providers(
    claims: DataFrame, count: int = 20, minimum_claims: int = 10
) -> DataFrame:
    """Return the top providers by estimated leakage, among those with at least ``minimum_claims`` claims."""
    providers = provider_performance(claims).filter(
        F.col("total_claims") >= minimum_claims
    )
    risk_metrics = providers.select(
        "provider_id",
        "total_claims",
        "rejected_claims",
        "rejection_rate",
        "fraud_alert_claims",
        "estimated_leakage_amount",
        "average_provider_risk_score",
    )
    order_by = [
        F.desc("estimated_leakage_amount"),
        F.desc("average_provider_risk_score"),
        "provider_id",
    ]
    return top_rows(risk_metrics, order_by, count)


def review_queue(claims: DataFrame) -> DataFrame:
    """Return the claims flagged for manual review, suspected fraud or suspected duplication."""
    flagged = claims.filter(
        "manual_review_flag or fraud_alert_flag or duplicate_indicator"
    )
    return flagged.select(*_QUEUE_COLUMNS)


def get_top_priority_claims(
    queue: DataFrame, count: int = DEFAULT_TOP_CLAIMS
) -> DataFrame:
    """Return the top claims in the review queue, ordered by priority and then estimated leakage."""
    priority_order = decode("review_priority", PRIORITY_ORDER).asc_nulls_last()
    order_by = [priority_order, F.desc("estimated_leakage_amount"), "claim_key"]
    return top_rows(queue.drop(*_SHORTLIST_EXCLUDED_COLUMNS), order_by, count)


def high_risk_claims(
    queue: DataFrame,
    top_n: int = DEFAULT_TOP_CLAIMS,
    minimum_risk: Decimal = DEFAULT_MINIMUM_RISK,
) -> DataFrame:
    """Return the top-priority review claims of high-risk providers. A ``top_n`` below 1 uses the default."""
    high_risk_df = queue.filter(
        F.col("provider_risk_score") >= Decimal(str(minimum_risk))
    )
    return get_top_priority_claims(
        high_risk_df, top_n if top_n >= 1 else DEFAULT_TOP_CLAIMS
    )


def summarize_claims(claims: DataFrame, *filters: ClaimFilter) -> DataFrame:
    """Compute totals and rates of the matching claims in one scan, with one row per filter numbered by ``call_no``."""
    conditions = [
        claim_filter.condition() for claim_filter in filters or [ClaimFilter()]
    ]
    summaries = []
    for filter_number, condition in enumerate(conditions, 1):
        match_count = F.count_if(condition)
        aggregates = alias_columns(
            call_no=F.lit(filter_number),
            total_claims=match_count,
            **{
                f"total_{amount}": total(F.when(condition, F.col(amount)))
                for amount in _AMOUNTS
            },
            approval_rate=percentage(
                F.count_if(condition & _is_approved()), match_count
            ),
            sla_breach_rate=percentage(
                F.count_if(condition & F.col("sla_breach_flag")), match_count
            ),
        )
        summaries.append(F.struct(*aggregates))
    filtered_claims = claims.filter(reduce(or_, conditions))
    return filtered_claims.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def summarize_denials(
    claims: DataFrame, plans: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Aggregate rejections by plan and reason, with the owning team and shares of the plan's claims and rejections.

    Non-rejected claims are grouped under a null reason, so both shares are computed in one scan.
    """
    is_rejected = F.col("claim_status") == "REJECTED"
    claim_count = F.col("rejected_claims")
    reason = F.when(is_rejected, F.coalesce("denial_reason", F.lit("OTHER"))).alias(
        "denial_reason"
    )
    aggregates = {
        "rejected_claims": F.count("*"),
        "billed_amount": total("billed_amount"),
        "providers": F.countDistinct(F.when(is_rejected, F.col("provider_id"))),
    }
    plan_window = Window.partitionBy("plan_id")
    rejection_count = F.sum(F.when(F.isnotnull("denial_reason"), claim_count))
    shares = {
        "share_of_plan_claims": percentage(
            claim_count, F.sum(claim_count).over(plan_window)
        ),
        "share_of_plan_rejections": percentage(
            claim_count, rejection_count.over(plan_window)
        ),
    }
    return (
        claims.groupBy("plan_id", reason)
        .agg(*alias_columns(**aggregates))
        .withColumns(shares)
        .filter("denial_reason is not null")
        .join(plans, "plan_id", "left")
        .join(reasons, "denial_reason", "left")
        .select(
            "plan_id",
            "denial_reason",
            "plan_name",
            "business_owner",
            *aggregates,
            *shares,
        )
    )


def _is_approved() -> Column:
    return F.col("claim_status").isin(APPROVED_STATUSES)


def _approved_count() -> Column:
    return F.count_if(_is_approved())


def _rejected_count() -> Column:
    return F.count_if(F.col("claim_status") == "REJECTED")


def _amount_totals() -> dict[str, Column]:
    return {f"total_{amount}": total(amount) for amount in _AMOUNTS}
