"""Tests for investigations, member metrics and reconciliations on synthetic claims with hand-calculated results."""

from datetime import date
from decimal import Decimal

from claimwright.claims import gold, investigations, reconciliation
from claimwright.operators.frames import create_small_df
from tests.support import make_operation, make_operations_df, collect_as_strings, values


def facts(spark, *claims: str):
    """Build a claim fact DataFrame from "key member from_date thru_date payment" strings.

    The first letter of the key determines the claim type.
    """
    claim_types = {"C": "CARRIER", "I": "INPATIENT", "O": "OUTPATIENT"}
    rows = []
    for key, bene_id, from_date, thru_date, payment in map(str.split, claims):
        dates = map(date.fromisoformat, (from_date, thru_date))
        rows.append(
            (
                key,
                claim_types[key[0]],
                bene_id,
                *dates,
                int(from_date[:4]),
                Decimal(payment),
                2,
                "NPI:X",
                "X",
            )
        )
    schema = """claim_key string, claim_type string, bene_id string, claim_from_date date, claim_thru_date date,
        claim_year int, claim_payment_amount decimal(18,2), line_count long, primary_provider_key string,
        primary_provider_id string"""
    return create_small_df(spark, rows, schema)


def test_flags_suspected_duplicates_within_three_days(spark):
    def make_operation_on_day(key, day, **overrides):
        return make_operation(key, claim_from_date=date(2022, 5, day), **overrides)

    candidates = [
        make_operation_on_day("a", 1),
        make_operation_on_day("b", 4),
        make_operation_on_day("d", 8),
        make_operation_on_day("c", 8, paid_amount=Decimal(0)),
    ]
    non_duplicates = [
        make_operation_on_day("e", 1, billed_amount=Decimal("100.01")),
        make_operation_on_day("f", 1, bene_id="B2"),
    ]
    non_duplicates += [
        make_operation_on_day(key, 1, primary_provider_id="UNKNOWN_PROVIDER")
        for key in "gh"
    ]
    duplicates = investigations.find_suspected_duplicates(
        make_operations_df(spark, *candidates, *non_duplicates)
    )
    assert values(
        duplicates, "claim_key", "earlier_claim_key", "days_apart", "both_paid"
    ) == [
        ("b", "a", 3, True),
        ("d", "c", 0, False),
    ]


def test_hospital_stays_merge_contiguous_claims_and_flag_30_day_readmissions(spark):
    claims = facts(
        spark,
        "I1 m 2021-01-01 2021-01-10 1",
        "I2 m 2021-01-02 2021-01-03 2",
        "I3 m 2021-01-11 2021-01-12 4",
        "I4 m 2021-01-14 2021-01-14 8",
        "I5 m 2021-02-13 2021-02-28 16",
        "I6 m 2021-03-31 2021-03-31 32",
    )
    assert sorted(collect_as_strings(investigations.build_hospital_stays(claims))) == [
        "m 2021-01-01 2021-01-12 12 3 7.00 2 True",
        "m 2021-01-14 2021-01-14 1 1 8.00 30 True",
        "m 2021-02-13 2021-02-28 16 1 16.00 31 False",
        "m 2021-03-31 2021-03-31 1 1 32.00 None False",
    ]


def test_flags_overpayments_strictly_after_death_or_within_stay(spark):
    stay_claims = ["I1 m 2021-01-30 2021-03-02 0", "I2 m 2021-02-01 2021-02-05 5"]
    visit_dates = {
        "O1": "01-30",
        "O2": "01-31",
        "O3": "02-15",
        "O4": "03-01",
        "O5": "03-02",
        "C1": "02-10",
    }
    visits = [f"{key} m 2021-{day} 2021-{day} 5" for key, day in visit_dates.items()]
    claims = facts(
        spark,
        *stay_claims,
        *visits,
        "O6 m 2021-03-01 2021-03-01 0",
        "O7 n 2021-03-01 2021-03-01 5",
    )
    deaths = [
        ("m", "01-Jan-2021"),
        ("m", "2021-02-15"),
        ("m", "2021-02-15"),
        ("m", "31-Feb-2021"),
        ("n", None),
    ]
    overpayments = investigations.find_overpayments(
        claims, create_small_df(spark, deaths, "bene_id string, bene_death_dt string")
    )
    assert sorted(
        collect_as_strings(overpayments, "claim_key", "reason", "evidence_date")
    ) == [
        "O2 DURING_STAY 2021-01-30",
        "O3 DURING_STAY 2021-01-30",
        "O4 AFTER_DEATH 2021-02-15",
        "O4 DURING_STAY 2021-01-30",
        "O5 AFTER_DEATH 2021-02-15",
    ]


def test_benchmarks_provider_charges_against_procedure_median(spark):
    # The median charge for procedure p is 10.005, so 20.01 is exactly twice the median.
    charges = [
        "a p 5",
        "a p 5",
        "a p 10",
        "a q 7",
        "a q 0",
        "b p 10.01",
        "b p 20.01",
        "b p 20.02",
    ]
    rows = [
        (provider, code, Decimal(charge))
        for provider, code, charge in map(str.split, charges)
    ]
    schema = "provider_key string, procedure_code string, line_submitted_charge_amount decimal(18,2)"
    benchmark = investigations.benchmark_provider_charges(
        create_small_df(spark, [*rows, ("c", None, Decimal(9))], schema)
    )
    assert sorted(collect_as_strings(benchmark.drop("charge_ratio"))) == [
        "a 4 27.00 37.015 0",
        "b 3 50.04 30.015 1",
    ]


def test_organisations_are_grouped_transitively_by_shared_physicians(spark):
    edges = [
        ("3", "x"),
        (" 2", "x "),
        ("2", "y"),
        ("10", "y"),
        ("7", "NA"),
        ("8", None),
        (None, "x"),
    ]
    groups = investigations.find_affiliation_groups(
        create_small_df(spark, edges, "org_npi_num string, prf_physn_npi string")
    )
    assert sorted(collect_as_strings(groups)) == [
        "10 10 3 2",
        "2 10 3 2",
        "3 10 3 2",
        "7 7 1 0",
        "8 8 1 0",
    ]


def test_measures_cube_aggregates_all_dimension_combinations(spark):
    claims = facts(
        spark,
        "C1 m 2020-01-01 2020-01-01 0.01",
        "C2 m 2021-01-01 2021-01-01 0.02",
        "I1 m 2021-01-01 2021-01-01 9",
    )
    assert sorted(
        collect_as_strings(
            gold.build_measures_cube(claims, ["claim_year", "claim_type"])
        )
    ) == [
        "2020 ALL 1 2 0.01 0.01",
        "2020 CARRIER 1 2 0.01 0.01",
        "2021 ALL 2 4 9.02 4.51",
        "2021 CARRIER 1 2 0.02 0.02",
        "2021 INPATIENT 1 2 9.00 9.00",
        "ALL ALL 3 6 9.03 3.01",
        "ALL CARRIER 2 4 0.03 0.02",
        "ALL INPATIENT 1 2 9.00 9.00",
    ]


def test_reconciles_headers_against_fact_table(spark):
    claims = facts(
        spark, *(f"C{number} m 2022-05-02 2022-05-02 5" for number in range(1, 6))
    )
    rows = [
        ("C1", 2, 5),
        ("C2", 3, 5),
        ("C3", 2, 6),
        ("C4", 2, None),
        ("C6", 2, 5),
        (None, 2, 5),
    ]
    headers = create_small_df(
        spark, rows, "claim_key string, line_count long, claim_payment_amount int"
    )
    assert collect_as_strings(
        reconciliation.reconcile_headers(claims, headers).orderBy("claim_key"),
        "outcome",
    ) == [
        "MATCH",
        "DIFFERENT",
        "DIFFERENT",
        "DIFFERENT",
        "ONLY_GOLD",
        "ONLY_HEADER",
    ]


def test_reconcile_book_reports_highest_priority_issue(spark):
    claims = facts(
        spark, *(f"C{number} m 2022-05-02 2022-05-02 0.5" for number in range(1, 6))
    )
    provider_mismatch = {"primary_provider_id": "Y"}
    date_mismatch = provider_mismatch | {"claim_thru_date": date(2022, 5, 3)}
    payment_mismatch = date_mismatch | {"source_cms_payment_amount": Decimal("0.49")}
    overrides_by_key = {
        "C1": {},
        "C2": provider_mismatch,
        "C3": date_mismatch,
        "C4": payment_mismatch,
        "C6": {},
    }
    operations = make_operations_df(
        spark,
        *(
            make_operation(key, **overrides)
            for key, overrides in overrides_by_key.items()
        ),
    )
    assert sorted(
        collect_as_strings(
            reconciliation.reconcile_book(operations, claims),
            "claim_key",
            "issue",
            "difference",
        )
    ) == [
        "C2 PROVIDER 0.00",
        "C3 DATES 0.00",
        "C4 PAYMENT -0.01",
        "C5 NOT_IN_OPERATIONS -0.50",
        "C6 NOT_IN_SOURCE 0.50",
    ]
