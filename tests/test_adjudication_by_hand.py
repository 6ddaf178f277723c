"""Boundary tests for the five adjudication steps on synthetic claims. Expected results were calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

from claimwright.claims import adjudication, lookups
from claimwright.operators.frames import create_small_df
from tests.support import collect_as_strings, values

AMOUNTS = (
    "claim_payment_amount",
    "claim_total_charge_amount",
    "line_submitted_charge_amount",
    "billed_amount",
)
FACTORS = (
    "provider_risk_score",
    "preauth_score",
    "payment_markup",
    "default_factor",
    "eligibility_ratio",
    "adjustment_ratio",
    "settlement_ratio",
    "leakage_factor",
)
TRUE_FLAGS = (
    "policy_active_flag",
    "treatment_covered_flag",
    "documents_complete_flag",
    "payment_released_flag",
)
FALSE_FLAGS = (
    "waiting_period_flag",
    "preauth_required_flag",
    "duplicate_indicator",
    "hold_flag",
    "preauth_chased_flag",
    "partial_flag",
    "high_cost_flag",
)
# Maps each column to its data type and default value.
COLUMNS = {
    "claim_type": ("string", "CARRIER"),
    "plan_id": ("string", "PLAN_BASIC"),
    "claim_from_date": ("date", date(2024, 2, 20)),
    "claim_thru_date": ("date", date(2024, 2, 27)),
    **dict.fromkeys(AMOUNTS, ("decimal(18,2)", None)),
    **dict.fromkeys(FACTORS, ("decimal(8,4)", "0.5")),
    **dict.fromkeys(TRUE_FLAGS, ("boolean", True)),
    **dict.fromkeys(FALSE_FLAGS, ("boolean", False)),
    **dict.fromkeys(
        ("submission_delay_days", "decision_delay_days", "payment_delay_days"),
        ("int", 3),
    ),
}


def intake(spark, claims):
    """Build an intake DataFrame with one claim per dict of overrides and a sequential ``claim_key``."""

    def generate_row_values(overrides):
        for name, (data_type, default) in COLUMNS.items():
            value = overrides.get(name, default)
            yield (
                Decimal(value)
                if data_type.startswith("decimal") and value is not None
                else value
            )

    schema = ", ".join(
        [
            "claim_key int",
            *(f"{name} {data_type}" for name, (data_type, _) in COLUMNS.items()),
        ]
    )
    return create_small_df(
        spark,
        [(i, *generate_row_values(overrides)) for i, overrides in enumerate(claims)],
        schema,
    )


def run_cases(spark, cases, transform, columns):
    result_df = transform(intake(spark, [overrides for overrides, _ in cases])).orderBy(
        "claim_key"
    )
    return collect_as_strings(result_df, *columns.split()), [
        expected for _, expected in cases
    ]


def make_preauth_claim(score, **overrides):
    return {"preauth_required_flag": True, "preauth_score": score, **overrides}


def test_billed_amount_uses_first_valid_source(spark):
    cases = [
        (
            {
                "claim_total_charge_amount": 70,
                "line_submitted_charge_amount": 60,
                "claim_payment_amount": 50,
            },
            "70.00",
        ),
        (
            {
                "claim_total_charge_amount": 0,
                "line_submitted_charge_amount": 60,
                "claim_payment_amount": 50,
            },
            "60.00",
        ),
        (
            {
                "line_submitted_charge_amount": -1,
                "claim_payment_amount": "10.01",
                "payment_markup": "1.5",
            },
            "15.02",
        ),
        ({"claim_payment_amount": 0}, "150.00"),
        ({"claim_type": "OUTPATIENT"}, "1000.00"),
        ({"claim_type": "INPATIENT"}, "9000.00"),
        ({"claim_type": "carrier", "default_factor": 3}, "1000.00"),
        ({"claim_total_charge_amount": "0.99"}, "1.00"),
    ]
    actual, expected = run_cases(
        spark, cases, adjudication.with_billed_amount, "billed_amount"
    )
    assert actual == expected


def test_high_cost_threshold_is_interpolated_and_includes_ties(spark):
    claims = [{"claim_total_charge_amount": 10 * i} for i in range(1, 12)]
    claims += [
        {"claim_type": "INPATIENT", "claim_total_charge_amount": charge}
        for charge in (5, 9, 9)
    ]
    high_cost_df = adjudication.with_billed_amount(intake(spark, claims)).filter(
        "high_cost_flag"
    )
    assert values(high_cost_df, "billed_amount", "high_cost_threshold") == [
        (9, 9),
        (9, 9),
        (110, 107),
    ]


def test_decisions_at_threshold_boundaries(spark):
    cases = [
        ({"preauth_score": 1}, "NOT_REQUIRED APPROVED None"),
        (make_preauth_claim("0.8599"), "APPROVED APPROVED None"),
        (make_preauth_claim("0.86"), "MISSING MANUAL_REVIEW None"),
        (
            make_preauth_claim("0.9399", preauth_chased_flag=True),
            "MISSING PENDING None",
        ),
        (make_preauth_claim("0.94", hold_flag=True), "DENIED REJECTED PREAUTH_DENIED"),
        (
            make_preauth_claim(1, waiting_period_flag=True),
            "DENIED REJECTED WAITING_PERIOD",
        ),
        (
            {"waiting_period_flag": True, "treatment_covered_flag": False},
            "NOT_REQUIRED REJECTED TREATMENT_NOT_COVERED",
        ),
        (
            {"treatment_covered_flag": False, "policy_active_flag": False},
            "NOT_REQUIRED REJECTED POLICY_INACTIVE",
        ),
        (
            {"documents_complete_flag": False, "duplicate_indicator": True},
            "NOT_REQUIRED PENDING None",
        ),
        ({"hold_flag": True}, "NOT_REQUIRED PENDING None"),
        (
            {"provider_risk_score": "0.9699", "partial_flag": True},
            "NOT_REQUIRED PARTIALLY_APPROVED None",
        ),
        (
            {"provider_risk_score": "0.97", "partial_flag": True},
            "NOT_REQUIRED MANUAL_REVIEW None",
        ),
        ({"high_cost_flag": True}, "NOT_REQUIRED MANUAL_REVIEW None"),
    ]
    actual, expected = run_cases(
        spark,
        cases,
        adjudication.with_decision,
        "preauth_status claim_status denial_reason",
    )
    assert actual == expected


def test_payment_waterfall_rounds_half_up_at_every_step(spark):
    # Half of 100.01 is 50.005; 8% of 50.01 is 4.0008; 15% of 46.01 is 6.9015;
    # half of 39.11 is 19.555; half of 19.55 is 9.775.
    claim = {"billed_amount": "100.01"}
    cases = [
        (claim, "50.01 50.00 4.00 6.90 19.56 19.55 9.78 PAID"),
        (
            claim | {"settlement_ratio": 2},
            "50.01 50.00 4.00 6.90 19.56 19.55 19.55 PAID",
        ),
        (
            claim | {"payment_released_flag": False},
            "50.01 50.00 4.00 6.90 19.56 19.55 0.00 PAYMENT_PENDING",
        ),
        (
            claim | {"plan_id": "UNLISTED"},
            "50.01 50.00 0.00 0.00 25.01 25.00 12.50 PAID",
        ),
        (claim | {"hold_flag": True}, "50.01 50.00 4.00 6.90 0.00 0.00 0.00 NOT_READY"),
        (
            claim | make_preauth_claim(1),
            "50.01 50.00 4.00 6.90 39.11 0.00 0.00 NOT_PAYABLE",
        ),
        (
            claim | {"waiting_period_flag": True},
            "0.00 100.01 0.00 0.00 0.00 0.00 0.00 NOT_PAYABLE",
        ),
    ]

    def price_claims(df):
        return adjudication.with_payment_waterfall(
            adjudication.with_decision(df), lookups.build_standard_plans(spark)
        )

    steps = "eligible non_payable deductible copay adjustment approved paid".split()
    actual, expected = run_cases(
        spark, cases, price_claims, "_amount ".join([*steps, "payment_status"])
    )
    assert actual == expected


def test_workflow_dates_and_breach_flag_at_sla_boundaries(spark):
    cases = [
        ({"decision_delay_days": 7}, "2024-03-01 2024-03-08 2024-03-11 7 False"),
        (
            {"decision_delay_days": 8, "payment_released_flag": False},
            "2024-03-01 2024-03-09 None 8 True",
        ),
        (
            {"decision_delay_days": 10, "claim_type": "OUTPATIENT"},
            "2024-03-01 2024-03-11 2024-03-14 10 False",
        ),
        (
            {"decision_delay_days": 11, "claim_type": "HOSPICE"},
            "2024-03-01 2024-03-12 2024-03-15 11 True",
        ),
        (
            {"decision_delay_days": 15, "claim_type": "INPATIENT"},
            "2024-03-01 2024-03-16 2024-03-19 15 False",
        ),
        (
            {"decision_delay_days": 16, "claim_type": "INPATIENT"},
            "2024-03-01 2024-03-17 2024-03-20 16 True",
        ),
        ({"decision_delay_days": -2}, "2024-03-01 2024-02-28 2024-03-02 0 False"),
        ({"claim_thru_date": None, "hold_flag": True}, "2024-02-23 None None 52 True"),
        (
            {"claim_thru_date": None, "claim_from_date": None},
            "None None None None None",
        ),
    ]

    def add_workflow_dates(df):
        return adjudication.with_workflow_dates(adjudication.with_decision(df))

    columns = (
        "submission_date decision_date payment_date turnaround_days sla_breach_flag"
    )
    actual, expected = run_cases(spark, cases, add_workflow_dates, columns)
    assert actual == expected


def test_review_routing_sets_leakage_priority_and_queue(spark):
    claim = {"billed_amount": "0.05"}
    duplicate_claim = claim | {"duplicate_indicator": True}
    cases = [
        (claim, "0.00 LOW CLOSED"),
        (claim | {"partial_flag": True}, "0.00 MEDIUM CLOSED"),
        (
            claim | {"hold_flag": True, "high_cost_flag": True},
            "0.03 MEDIUM DOCUMENTATION_QUEUE",
        ),
        (claim | make_preauth_claim("0.9"), "0.00 HIGH MANUAL_REVIEW_QUEUE"),
        (duplicate_claim, "0.03 HIGH SIU_QUEUE"),
        (
            duplicate_claim | {"high_cost_flag": True, "policy_active_flag": False},
            "0.03 CRITICAL SIU_QUEUE",
        ),
    ]

    def route_claims(df):
        return adjudication.with_review_routing(adjudication.with_decision(df))

    actual, expected = run_cases(
        spark,
        cases,
        route_claims,
        "estimated_leakage_amount review_priority queue_name",
    )
    assert actual == expected


def test_match_findings_uses_latest_finding_and_keeps_unmatched_keys(spark):
    headers_df = create_small_df(
        spark, [("A-1", "0007"), ("A-2", "0008")], "claim_key string, bene_id string"
    )
    finding_specs = [(9, 1, "A-1"), (3, 2, "A-1"), (4, 2, "A-1"), (5, 2, "a-2")]
    rows = [
        (finding_id, datetime(2024, 1, day), key)
        for finding_id, day, key in finding_specs
    ]
    findings_df = create_small_df(
        spark, rows, "finding_id long, examined_at timestamp, claim_key string"
    )
    matches_df = adjudication.match_findings(headers_df, findings_df)
    assert sorted(collect_as_strings(matches_df, "claim_key", "outcome")) == [
        "A-1 ADJUDICATED",
        "A-2 NO_FINDING",
        "a-2 NO_HEADER",
    ]
    assert values(
        adjudication.get_intake_claims(matches_df), "bene_id", "finding_id"
    ) == [("0007", 4)]
