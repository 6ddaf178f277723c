"""Tests for profiling and the data preparation pipeline, using hand-written inputs."""

import pytest
from claimwright.claims.headers import build_claim_headers, group_cleaned_by_claim
from claimwright.errors import SchemaError
from claimwright.sources.store import TableStore
from tests.support import (
    make_carrier_record,
    get_shuffled_columns,
    make_string_df,
    values,
    write_raw_files,
    write_text,
)


@pytest.fixture
def raw(tmp_path):
    return write_raw_files(tmp_path / "raw")


@pytest.fixture
def work(spark, tmp_path):
    return TableStore(spark, tmp_path / "work")


def test_headers_require_only_member_claim_and_date_columns(spark):
    lines_df = make_string_df(spark, make_carrier_record(nth="1")).select(
        "nth", "bene_id", "clm_id", "clm_from_dt", "clm_thru_dt"
    )
    (header,) = build_claim_headers(
        group_cleaned_by_claim({"CARRIER": lines_df}), "nth"
    ).collect()
    assert (header.claim_key, header.claim_year, header.claim_payment_amount) == (
        "CARRIER-41",
        2021,
        None,
    )
    with pytest.raises(SchemaError, match="bene_id"):
        group_cleaned_by_claim({"CARRIER": lines_df.drop("bene_id")})


def test_headers_are_partially_aggregated_before_shuffle(spark):
    lines_df = make_string_df(
        spark, make_carrier_record(nth="2"), make_carrier_record(nth="1", hcpcs_cd="Y0")
    )
    headers_df = build_claim_headers(
        group_cleaned_by_claim({"CARRIER": lines_df}), "nth"
    )
    (shuffled_cols,) = get_shuffled_columns(headers_df)
    assert not {"clm_from_dt", "hcpcs_cd", "nth"} & shuffled_cols
    assert values(
        headers_df, "line_count", "primary_procedure_code", "unique_procedure_count"
    ) == [(2, "Y0", 2)]
