"""Report tests on a small synthetic claims dataset. Expected results were calculated by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from claimwright.claims import backlog, book, lookups, reports
from claimwright.claims.reports import ClaimFilter
from claimwright.models.reserves import chain_ladder, payment_triangle
from claimwright.operators.frames import create_small_df
from tests.support import (
    make_operation,
    make_operations_df,
    make_revisions_df,
    collect_as_strings,
    values,
)

MAY, JUNE = date(2022, 5, 31), date(2022, 6, 1)


def make_claim(key, amounts_str="100 0 0", **overrides):
    amounts = dict(
        zip(
            ("billed_amount", "approved_amount", "paid_amount"),
            map(Decimal, amounts_str.split()),
            strict=True,
        )
    )
    return make_operation(key, **amounts, **overrides)


def make_reportable_df(spark, *claims):
    return reports.to_report_schema(make_operations_df(spark, *claims))


@pytest.fixture
def claims(spark):
    within_sla = {"turnaround_days": 1, "provider_risk_score": Decimal("0.0002")}
    sla_breach = {
        "turnaround_days": 8,
        "provider_risk_score": Decimal("0.0003"),
        "sla_breach_flag": True,
    }
    fraud_alert = {
        "claim_type": "INPATIENT",
        "primary_provider_id": "Y",
        "fraud_alert_flag": True,
    }
    return make_reportable_df(
        spark,
        make_claim("a", "900 700 0.5", submission_date=MAY, **within_sla),
        make_claim(
            "b",
            "200 100 0.5",
            submission_date=JUNE,
            claim_status="PARTIALLY_APPROVED",
            **sla_breach,
        ),
        make_claim(
            "c", "50 0 0", submission_date=JUNE, claim_status="REJECTED", **fraud_alert
        ),
    )


def test_totals_and_rates(claims):
    # 1 of 800 is 0.125 percent, and the mean of 0.0002 and 0.0003 is 0.00025. Both round up.
    assert collect_as_strings(reports.executive_kpis(claims)) == [
        "3 2 66.67 33.33 1150.00 800.00 1.00 0.13"
    ]
    assert sorted(collect_as_strings(reports.monthly_trend(claims))) == [
        "2022-05 2022 5 May 1 900.00 700.00 0.50 0 0",
        "2022-06 2022 6 June 2 250.00 100.00 0.50 1 1",
    ]
    assert sorted(collect_as_strings(reports.sla_performance(claims))) == [
        "CARRIER 2 1 1 50.00 4.50",
        "INPATIENT 1 0 1 0.00 7.00",
    ]
    assert sorted(collect_as_strings(reports.provider_performance(claims))) == [
        "X 2 1100.00 800.00 1.00 0 1 0 1.00 0.0003 0.00",
        "Y 1 50.00 0.00 0.00 1 0 1 0.50 0.5000 100.00",
    ]
    status_df = reports.status_performance(
        claims.union(claims.filter("claim_key = 'c'"))
    )
    assert values(status_df, "position", "claim_status", "billed_amount") == [
        (1, "REJECTED", 100),
        (2, "APPROVED", 900),
        (3, "PARTIALLY_APPROVED", 200),
    ]


def test_filter_date_bounds_are_inclusive(claims):
    filters = [
        ClaimFilter(end=MAY),
        ClaimFilter(start=JUNE),
        ClaimFilter(JUNE, JUNE, "CARRIER"),
    ]
    filters.append(ClaimFilter(claim_status="approved"))
    assert collect_as_strings(reports.summarize_claims(claims, *filters)) == [
        "1 1 900.00 700.00 0.50 100.00 0.00",
        "2 2 250.00 100.00 0.50 50.00 50.00",
        "3 1 200.00 100.00 0.50 100.00 100.00",
        "4 0 None None None None None",
    ]


def test_provider_ranking_requires_at_least_ten_claims(spark):
    providers = {
        "few": (9, 99, 1),
        "b": (10, 2, 0),
        "a": (10, 2, 0),
        "riskier": (20, 1, 1),
        "leakiest": (10, 3, 0),
    }
    claims = [
        make_operation(
            "k",
            primary_provider_id=provider_id,
            estimated_leakage_amount=leakage,
            provider_risk_score=risk,
        )
        for provider_id, (count, leakage, risk) in providers.items()
        for _ in range(count)
    ]
    ranked_df = reports.riskiest_providers(make_reportable_df(spark, *claims))
    assert values(ranked_df, "position", "provider_id") == list(
        enumerate(["leakiest", "riskier", "a", "b"], 1)
    )


def test_review_queue_is_ordered_by_priority_leakage_and_key(spark):
    def make_flagged_claim(
        key, priority, leakage, flag="manual_review_flag", risk="0.7"
    ):
        metrics = {
            "estimated_leakage_amount": Decimal(leakage),
            "provider_risk_score": Decimal(risk),
        }
        return make_operation(key, review_priority=priority, **metrics, **{flag: True})

    queue_df = reports.review_queue(
        make_reportable_df(
            spark,
            make_flagged_claim("low", "LOW", 9, "duplicate_indicator"),
            make_flagged_claim("medium", "MEDIUM", 8, "fraud_alert_flag"),
            *(
                make_flagged_claim(key, "HIGH", leakage)
                for key, leakage in (("b", 2), ("a", 2), ("c", 3))
            ),
            make_flagged_claim("critical", "CRITICAL", 0, risk="0.6999"),
            make_flagged_claim("unflagged", "CRITICAL", 9, "high_cost_flag"),
        )
    )
    assert collect_as_strings(
        reports.get_top_priority_claims(queue_df), "claim_key"
    ) == ["critical", "c", "a", "b", "medium", "low"]
    assert collect_as_strings(reports.high_risk_claims(queue_df, 2), "claim_key") == [
        "c",
        "a",
    ]
    assert reports.high_risk_claims(queue_df, 0).count() == 5


def test_top_n_reports_apply_default_limits(spark):
    flagged_claims = (
        make_operation(str(n), primary_provider_id=str(n % 21), fraud_alert_flag=True)
        for n in range(210)
    )
    claims_df = make_reportable_df(spark, *flagged_claims)
    assert reports.riskiest_providers(claims_df).count() == 20
    assert (
        reports.get_top_priority_claims(reports.review_queue(claims_df)).count() == 50
    )


def test_denials_by_plan_and_reason(spark):
    rejected = {"plan_id": "PLAN_BASIC", "claim_status": "REJECTED"}
    claims_df = make_reportable_df(
        spark,
        make_operation("a", **rejected),
        make_operation("b", **rejected, denial_reason="OTHER", primary_provider_id="Y"),
        make_operation("c", **rejected, denial_reason="NEW"),
        make_operation("d", plan_id="PLAN_BASIC"),
    )
    reasons_df = create_small_df(
        spark, [("OTHER", "Desk")], "denial_reason string, business_owner string"
    )
    assert sorted(
        collect_as_strings(
            reports.summarize_denials(
                claims_df, lookups.build_standard_plans(spark), reasons_df
            )
        )
    ) == [
        "PLAN_BASIC NEW Basic Plan None 1 100.00 1 25.00 33.33",
        "PLAN_BASIC OTHER Basic Plan Desk 2 200.00 2 50.00 66.67",
    ]


def test_age_bucket_upper_bounds_are_inclusive(spark):
    claims = [
        make_operation(
            f"{age}d",
            claim_status="PENDING",
            analysis_date=JUNE,
            submission_date=JUNE - timedelta(age),
        )
        for age in (-1, 7, 8, 15, 16, 30, 31, 60, 61)
    ]
    operations_df = make_operations_df(
        spark, *claims, claims[-1] | {"claim_key": "0"}, make_operation("closed")
    )
    ageing_df = backlog.summarize_open_claim_ageing(operations_df)
    assert collect_as_strings(
        ageing_df.orderBy("oldest_age_days"),
        "age_bucket",
        "open_claims",
        "oldest_claim_key",
    ) == [
        "0-7 Days 2 7d",
        "8-15 Days 2 15d",
        "16-30 Days 2 30d",
        "31-60 Days 2 60d",
        "61+ Days 2 0",
    ]


def test_daily_backlog(spark):
    def make_dated_claim(billed, submission_day, decision_day):
        dates = {
            "submission_date": date(2022, 6, submission_day),
            "decision_date": decision_day and date(2022, 6, decision_day),
        }
        return make_claim("k", f"{billed} 0 0", analysis_date=date(2022, 6, 4), **dates)

    operations_df = make_operations_df(
        spark,
        make_dated_claim(1, 1, 3),
        make_dated_claim(10, 1, None),
        make_dated_claim(100, 3, 2),
        make_dated_claim(1000, 4, 9),
    )
    assert collect_as_strings(
        backlog.compute_daily_backlog(operations_df)
        .drop("claim_type")
        .orderBy("backlog_date")
    ) == [
        "2022-06-01 2 0 2 11.00",
        "2022-06-02 0 0 2 11.00",
        "2022-06-03 1 2 1 10.00",
        "2022-06-04 1 0 2 1010.00",
    ]


def test_status_transitions_apply_valid_revisions_in_order(spark):
    operations_df = make_operations_df(
        spark, make_claim("a", claim_status="PENDING"), make_claim("untouched")
    )
    approval = (7, 1, make_claim("a", "100 0.5 0.2"))
    later_revisions = [
        (9, 2, make_claim("a", "100 0 0", claim_status="REJECTED")),
        (8, 2, make_claim("a", "100 0.5 0.5")),
    ]
    other_revisions = [
        (1, 3, make_claim("a", "100 0 0.5")),
        (2, 1, make_claim("new", "100 0.3 0")),
    ]
    revisions_df = make_revisions_df(
        spark, approval, approval, *later_revisions, *other_revisions
    )
    assert sorted(
        collect_as_strings(
            book.summarize_status_transitions(operations_df, revisions_df)
        )
    ) == [
        "APPROVED APPROVED 1 1 0.00 0.30",
        "APPROVED REJECTED 1 1 -0.50 -0.50",
        "None APPROVED 1 1 0.30 0.00",
        "PENDING APPROVED 1 1 0.50 0.20",
    ]


def test_chain_ladder(spark):
    payments = [
        (10, 9, 100),
        (10, 11, 50),
        (10, 12, 30),
        (11, 11, 200),
        (11, 12, 250),
        (12, 12, 10),
        (12, None, 99),
    ]
    claims = [
        make_claim(
            "k",
            f"0 0 {paid}",
            claim_from_date=date(2023, service_month, 28),
            payment_date=payment_month and date(2023, payment_month, 1),
        )
        for service_month, payment_month, paid in payments
    ]
    paid_after_cutoff = make_claim(
        "k",
        "0 0 5",
        claim_type="NEW",
        claim_from_date=date(2023, 11, 1),
        payment_date=date(2024, 1, 1),
    )
    operations_df = make_operations_df(
        spark,
        *claims,
        paid_after_cutoff,
        make_claim("k", claim_from_date=date(2024, 1, 1)),
    )
    triangle_df = payment_triangle(operations_df, date(2023, 12, 31))
    assert collect_as_strings(
        triangle_df.orderBy("claim_type", "service_month", "lag"), "cumulative_paid"
    ) == [
        "100.00",
        "150.00",
        "180.00",
        "200.00",
        "450.00",
        "10.00",
        "0.00",
        "0.00",
    ]
    # Cumulative payments grow from 300 to 600 between lags 0 and 1, and from 150 to 180 between lags 1 and 2.
    reserves = (
        chain_ladder(triangle_df).orderBy("claim_type", "service_month").collect()
    )
    assert [row.development_factor for row in reserves] == pytest.approx(
        [1, 1.2, 2.4, 1]
    )
    assert [row.reserve_amount for row in reserves] == pytest.approx([0, 90, 14, 0])
