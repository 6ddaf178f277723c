"""Tests for claim line validation and the claim fact table, using hand-written records."""

from datetime import date
from decimal import Decimal

import pytest

from claimwright.claims import gold, lines
from claimwright.errors import SchemaError, SourceError
from tests.support import (
    make_carrier_record,
    get_final_plan,
    get_shuffled_columns,
    make_string_df,
    collect_as_strings,
    values,
)


def by_claim(spark, *records):
    return lines.group_lines_by_claim({"CARRIER": make_string_df(spark, *records)})


def test_claim_fact_counts_payment_once_and_uses_lowest_line_number_as_primary(spark):
    records = [
        make_carrier_record(line_num="10", hcpcs_cd="Y2"),
        make_carrier_record(line_num="10", hcpcs_cd=" Y2 "),
        make_carrier_record(
            line_num="9", org_npi_num="n/a", hcpcs_cd=None, clm_pmt_amt="80"
        ),
    ]
    (fact,) = gold.build_claim_facts(by_claim(spark, *records)).collect()
    assert (fact.claim_key, fact.bene_id, fact.line_count) == ("CARRIER-41", "0007", 2)
    assert (
        fact.claim_payment_amount,
        fact.line_payment_amount,
        fact.line_allowed_amount,
    ) == (80, 80, None)
    assert (fact.primary_provider_key, fact.primary_procedure_code) == ("UNKNOWN", None)
    assert (fact.unique_provider_count, fact.unique_procedure_count) == (2, 1)
    assert (fact.claim_from_date, fact.service_days, fact.date_key) == (
        date(2021, 3, 3),
        3,
        20210303,
    )


def test_each_rule_violation_has_an_error_code(spark):
    overrides_by_error = {
        "missing_beneficiary": {"bene_id": " NULL "},
        "missing_claim_id": {"clm_id": ""},
        "invalid_line_number": {"line_num": "0"},
        "invalid_from_date,invalid_thru_date": {
            "clm_from_dt": "31-Feb-2021",
            "clm_thru_dt": None,
        },
        "reversed_dates": {"clm_thru_dt": "2021-03-02"},
        "invalid_claim_payment_amount,missing_claim_payment": {"clm_pmt_amt": "1.234"},
        "invalid_line_payment_amount": {"line_nch_pmt_amt": "$4"},
        "": {"clm_pmt_amt": "-12.50", "line_nch_pmt_amt": None},
    }
    clean_df = by_claim(
        spark,
        *(
            make_carrier_record(**overrides)
            for overrides in overrides_by_error.values()
        ),
    ).rows
    assert values(clean_df, "errors") == sorted(overrides_by_error)
    assert values(clean_df.filter("negative_payment_flag"), "claim_payment_amount") == [
        Decimal("-12.50")
    ]


def test_invalid_or_conflicting_lines_put_entire_claim_on_hold(spark):
    grouped_lines = by_claim(
        spark,
        *(
            make_carrier_record(clm_id=claim_id)
            for claim_id in ("sound", "invalid", "resent", "disagrees")
        ),
        make_carrier_record(clm_id="sound", line_num="2", clm_from_dt="2021-03-03"),
        make_carrier_record(clm_id="invalid", line_num="x"),
        make_carrier_record(clm_id="resent", line_num="001"),
        make_carrier_record(clm_id="disagrees", line_num="2", clm_pmt_amt="81"),
    )
    assert values(
        lines.filter_accepted_lines(grouped_lines), "claim_id", "line_number"
    ) == [("sound", 1), ("sound", 2)]
    assert values(lines.held_claims(grouped_lines), "claim_key") == [
        "CARRIER-disagrees",
        "CARRIER-invalid",
        "CARRIER-resent",
    ]
    assert values(
        lines.find_line_key_conflicts(grouped_lines), "claim_key", "line_count"
    ) == [("CARRIER-resent", 2)]
    assert values(
        lines.header_conflicts(grouped_lines), "claim_key", "payments", "bene_ids"
    ) == [("CARRIER-disagrees", 2, 1)]
    assert sorted(
        collect_as_strings(lines.get_hold_reasons(grouped_lines).drop("claim_type"))
    ) == [
        "CARRIER-disagrees 2 0 0 claim_payment_amount 81.00",
        "CARRIER-invalid 2 1 0 None 80.00",
        "CARRIER-resent 2 0 1 None 80.00",
    ]


def test_lines_with_same_value_in_different_columns_are_not_duplicates(spark):
    grouped_lines = by_claim(
        spark,
        make_carrier_record(first="x", second=None),
        make_carrier_record(first=None, second="x"),
    )
    assert values(lines.held_claims(grouped_lines), "claim_key") == ["CARRIER-41"]


def test_row_hash_is_sha256_of_json_with_sorted_keys(spark):
    # SHA-256 of {"BENE_ID":"é\"\t","CLM_FROM_DT":"d","CLM_ID":"1","CLM_PMT_AMT":null,"CLM_THRU_DT":"e","LINE_NUM":"2"}
    record = {"line_num": "2", "clm_id": " 1", "bene_id": 'é"\t'}
    record |= {"clm_from_dt": "d", "clm_thru_dt": "e", "clm_pmt_amt": "n/a"}
    sources = {"CARRIER": make_string_df(spark, record)}
    hashed_df = lines.clean_lines(lines.union_claim_sources(sources)).select(
        lines.row_hash(sources)
    )
    assert collect_as_strings(hashed_df) == [
        "03cc2570d1fe53baaf66fefc40dbc42eb1e55bc79b6efcd435c36ff41d128cd3"
    ]


def test_source_column_can_share_name_with_derived_column(spark):
    clean_df = by_claim(
        spark,
        *(make_carrier_record(claim_type=code, errors="none seen") for code in "AB"),
    ).rows
    assert values(clean_df, "claim_type", "original_claim_type", "errors") == [
        ("CARRIER", "A", ""),
        ("CARRIER", "B", ""),
    ]


def test_rejects_unknown_claim_types_and_missing_columns(spark):
    carrier_df = make_string_df(spark, make_carrier_record())
    with pytest.raises(SourceError, match="HOSPICE"):
        lines.union_claim_sources({"HOSPICE": carrier_df})
    with pytest.raises(SchemaError, match="clm_line_num"):
        lines.union_claim_sources({"INPATIENT": carrier_df})


def test_held_claims_are_detected_without_collect_set(spark):
    charge_col = "clm_tot_chrg_amt"
    claims = {
        "long": [{"line_num": str(line_number)} for line_number in range(1, 131)],
        "long-resent": [{"line_num": "1"}, {"line_num": "65"}, {"line_num": "065"}],
        "charged-once": [{charge_col: "9"}, {"line_num": "2"}],
        "charged-resent": [{charge_col: "9"}, {}],
        "charges": [{charge_col: "9"}, {"line_num": "70", charge_col: "8"}],
        "members": [{}, {"line_num": "2", "bene_id": "7"}],
        "nameless": [{}, {"line_num": "2", "bene_id": None}],
        "spellings": [
            {},
            {"line_num": "2", "clm_from_dt": "2021-03-03", "clm_pmt_amt": "80"},
        ],
    }
    records = (
        make_carrier_record(clm_id=claim_id, **{charge_col: None} | line)
        for claim_id in claims
        for line in claims[claim_id]
    )
    grouped_lines = by_claim(spark, *records)
    held_df = lines.held_claims(grouped_lines)
    expected = [
        f"CARRIER-{claim_id}"
        for claim_id in (
            "charged-resent",
            "charges",
            "long-resent",
            "members",
            "nameless",
        )
    ]
    assert (
        values(held_df, "claim_key")
        == values(lines.aggregate_by_claim(grouped_lines).filter("held"), "claim_key")
        == expected
    )
    assert "collect_set" not in get_final_plan(held_df)


def test_hold_checks_shuffle_once_regardless_of_line_numbers(spark):
    claims = {
        "late": [{"line_num": "64"}, {"line_num": "128"}, {"line_num": "2147483647"}],
        "late-members": [{"line_num": "64"}, {"line_num": "128", "bene_id": "7"}],
        "late-payments": [{"line_num": "64"}, {"line_num": "128", "clm_pmt_amt": "81"}],
        "negative": [{"line_num": "-1"}],
        "unnumbered": [{"line_num": None}],
    }
    records = (
        make_carrier_record(clm_id=claim_id, **line)
        for claim_id in claims
        for line in claims[claim_id]
    )
    sources = {"CARRIER": make_string_df(spark, *records)}
    held_df = lines.held_claims(
        lines.materialize_clean_lines(
            lines.union_claim_sources(sources), lines.repeating_claims(sources)
        )
    )
    assert values(held_df, "claim_key") == [
        f"CARRIER-{claim_id}" for claim_id in claims if claim_id != "late"
    ]
    assert get_shuffled_columns(held_df)[1:] == [{"claim_key", "sum"}]


def test_ids_can_contain_key_separators(spark):
    records = [
        make_carrier_record(clm_id="-4-1", org_npi_num=":09:"),
        make_carrier_record(clm_id=None, org_npi_num=None),
    ]
    facts_df = gold.build_facts_with_hold_flag(by_claim(spark, *records))
    assert values(facts_df, "claim_id", "primary_provider_id") == [
        (None, None),
        ("-4-1", ":09:"),
    ]
