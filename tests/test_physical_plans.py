"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimwright.claims.headers import build_claim_headers, clean_and_group_by_claim
from claimwright.claims.lines import union_claim_sources, invalid_lines
from claimwright.claims.reports import ClaimFilter, summarize_claims
from claimwright.claims.star import ALL_DIMENSIONS, build_fact_table
from claimwright.operators import groups
from claimwright.operators.groups import SizedGroups
from claimwright.operators.joins import join_lookup
from claimwright.plans.warehouse import Warehouse
from claimwright.queries import adjudication, deliveries, gold, lines, reports
from claimwright.queries.common import read_operations
from claimwright.sources.tables import RECORD_ID, read_line_tables
from tests.support import get_final_plan, get_shuffled_columns


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (lines.clean_claim_lines, 1),
        (lines.silver_claim_lines, 1),
        (lines.snapshot_change_set, 1),
        (gold.gold_fact_claim, 1),
        (gold.gold_monthly_claims, 2),
        (gold.top_providers_by_payment, 2),
        (adjudication.claim_payment_waterfall, 0),
        (deliveries.delivery_parse, 0),
        (reports.provider_performance, 1),
        (reports.top_review_claims, 0),
    ],
)
def test_shuffle_count(spark, data_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_final_plan(query(spark, data_dir))))
        == shuffles
    )


def test_unused_columns_are_pruned_before_shuffle_by_claim(spark, data_dir):
    shuffled_cols, _ = get_shuffled_columns(gold.gold_monthly_claims(spark, data_dir))
    assert "clm_pmt_amt" in shuffled_cols and len(shuffled_cols) <= 18
    assert (
        not {"rmrk_txt", "hcpcs_cd", "org_npi_num", "prncpal_dgns_cd"} & shuffled_cols
    )
    claim_groups = clean_and_group_by_claim(
        read_line_tables(spark, data_dir), RECORD_ID
    )
    (shuffled_cols,) = get_shuffled_columns(
        build_claim_headers(claim_groups, RECORD_ID)
    )
    assert (
        not {"rmrk_txt", "nch_wkly_proc_dt", "line_num", "icd_dgns_cd2"} & shuffled_cols
    )


def test_quarantine_shuffles_only_invalid_lines(spark, data_dir):
    post_shuffle_plan, pre_shuffle_plan = get_final_plan(
        invalid_lines(union_claim_sources(read_line_tables(spark, data_dir)))
    ).split("Exchange ")
    assert "Generate" in pre_shuffle_plan and "Generate" not in post_shuffle_plan


def test_wide_fact_rows_are_shuffled_once_when_dimensions_are_too_large_to_broadcast(
    spark, data_dir, tmp_path, set_conf
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_dimensions(read_operations(spark, data_dir))
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    large_dimensions = ("dim_provider", "dim_beneficiary", "dim_policy")
    hints = {
        name: "merge" if name in large_dimensions else "broadcast"
        for name in ALL_DIMENSIONS
    }
    dimensions = {
        name: warehouse.store.read(name).hint(hint) for name, hint in hints.items()
    }
    shuffles = get_shuffled_columns(
        build_fact_table(read_operations(spark, data_dir), dimensions)
    )
    assert sum(len(columns) > 6 for columns in shuffles) == 1


def test_optional_filters_and_projection_are_pushed_down_to_scan(
    spark, data_dir, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    claim_filter = ClaimFilter(start=date(2022, 1, 1), claim_type="CARRIER")
    scan = get_final_plan(
        summarize_claims(read_operations(spark, data_dir), claim_filter)
    ).split("FileScan")[1]
    assert (
        "GreaterThanOrEqual(submission_date,2022-01-01)" in scan
        and "EqualTo(claim_type,CARRIER)" in scan
    )
    assert "claim_key" not in scan


def test_member_matching_prunes_unused_enrolment_columns(spark, data_dir):
    assert "bene_birth_dt" not in get_final_plan(
        gold.unmatched_member_years(spark, data_dir)
    )


def test_delivery_parse_evaluates_split_once(spark, data_dir):
    assert (
        get_final_plan(deliveries.delivery_parse(spark, data_dir)).count(
            "array_remove(split("
        )
        == 1
    )


def test_lookup_join_triggers_aqe_skew_handling(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 4 = 0, id, 0)")
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" in get_final_plan(join_lookup(df, counts_df, ["key"]))
    assert "skew=true" not in get_final_plan(df.join(counts_df, "key"))


@pytest.mark.usefixtures("small_groups_are_hot")
def test_oversized_group_is_not_shuffled_to_single_partition(spark):
    df = spark.range(0, 9000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    sized_groups = (
        SizedGroups.split(df, "key")
        .gathered()
        .transform(lambda subset_df: subset_df.distinct())
    )
    max_partition_rows = (
        sized_groups.rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 1500


@pytest.mark.parametrize(("size", "tasks"), [(700, 8), (2050, 21)])
def test_group_partition_count_scales_beyond_session_default(
    spark, set_conf, monkeypatch, size, tasks
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    sized_groups = SizedGroups.split(spark.range(size), "id").gathered()
    assert sized_groups.rows.rdd.getNumPartitions() == tasks
