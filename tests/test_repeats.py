"""Tests for limiting deduplication to claims that may contain duplicate lines. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from claimwright.claims import gold, lines
from claimwright.operators import joins
from claimwright.operators.copies import split_duplicate_candidates
from tests.support import (
    to_multiset,
    make_carrier_record,
    get_shuffled_columns,
    make_string_df,
    values,
)

LINE_NUMBERS = {
    "plain": ["1", "2", "63", "64"],
    "copied": ["1", " 1 ", "1", "2"],
    " copied": ["2"],
    "resent": ["1", "01", "\t1"],
    "unnumbered": [None, "NA", "x", "x"],
    "long": [*map(str, range(1, 70)), "69"],
    None: ["-1"],
    "NULL": ["-1"],
}


@pytest.fixture
def sources(spark):
    records = (
        make_carrier_record(clm_id=claim_id, line_num=line_num)
        for claim_id, line_nums in LINE_NUMBERS.items()
        for line_num in line_nums
    )
    return {"CARRIER": make_string_df(spark, *records)}


def test_only_claims_with_repeated_line_numbers_are_checked_for_duplicates(sources):
    lines_df = lines.union_claim_sources(sources)
    candidate_claims = lines.repeating_claims(sources)
    unique_df, _ = split_duplicate_candidates(
        lines_df, F.col("claim_key"), candidate_claims
    )
    assert values(unique_df, "clm_id") == ["plain"] * 4
    assert to_multiset(
        lines.clean_lines(lines_df, candidate_claims).collect()
    ) == to_multiset(lines.clean_lines(lines_df).collect())


@pytest.mark.usefixtures("small_groups_are_hot")
def test_facts_and_hold_flags_are_unchanged_by_map_side_aggregation(sources):
    claim_groups = lines.group_lines_by_claim(sources, lines.repeating_claims(sources))
    assert claim_groups.oversized is not None
    assert to_multiset(
        gold.build_facts_with_hold_flag(claim_groups).collect()
    ) == to_multiset(
        gold.build_facts_with_hold_flag(lines.group_lines_by_claim(sources)).collect()
    )


def test_duplicate_candidates_are_not_broadcast_above_size_limit(sources, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8)
    assert lines.repeating_claims(sources) is None


def test_deduplication_is_materialized_once_for_all_consumers(sources):
    claim_groups = lines.materialize_clean_lines(
        lines.union_claim_sources(sources), lines.repeating_claims(sources)
    )
    facts_df = gold.build_facts_with_hold_flag(claim_groups)
    assert (
        len(get_shuffled_columns(claim_groups.rows)),
        len(get_shuffled_columns(facts_df)),
    ) == (0, 1)
    assert to_multiset(facts_df.collect()) == to_multiset(
        gold.build_facts_with_hold_flag(lines.group_lines_by_claim(sources)).collect()
    )


def test_deduplication_keeps_claim_lines_in_one_file(sources, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    claim_groups = lines.materialize_clean_lines(
        lines.union_claim_sources(sources), lines.repeating_claims(sources)
    )
    files = (
        claim_groups.rows.filter("clm_id = 'long'")
        .select(F.input_file_name())
        .collect()
    )
    assert (len(files), len(set(files))) == (69, 1)
