"""Claim-line queries: cleaning, quarantine, Silver tables and snapshot change detection."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import lines
from claimwright.claims.lines import AMOUNT_SOURCES, LINE_KEY
from claimwright.operators.changes import merge_snapshot
from claimwright.operators.frames import compact_partitions, union_with_label
from claimwright.queries.common import claim_lines, scratch_store, stored
from claimwright.sources.tables import read_line_tables, read_table


def clean_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated lines from all three sources, including invalid lines."""
    date_columns = ["claim_from_date", "claim_thru_date"]
    return lines.clean_lines(_records(spark, data_dir)).select(
        "claim_type",
        "claim_key",
        "bene_id",
        "line_number",
        *date_columns,
        *AMOUNT_SOURCES,
    )


def line_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hash of all source fields for each cleaned line, ignoring whitespace padding."""
    sources = read_line_tables(spark, data_dir)
    cleaned_df = lines.clean_lines(lines.union_claim_sources(sources))
    return cleaned_df.select(
        "claim_type", lines.row_hash(sources).alias("row_hash"), *LINE_KEY
    )


def invalid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail row validation, storing all fields and error codes partitioned by claim type."""
    invalid_df = _write_quarantine(
        "invalid_rows", lines.invalid_lines(_records(spark, data_dir))
    )
    return invalid_df.select(
        "claim_type", *LINE_KEY, "clm_from_dt", "clm_thru_dt", "clm_pmt_amt", "errors"
    )


def conflicting_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicate line keys with conflicting values, partitioned by claim type."""
    return _write_quarantine(
        "conflicting_line_keys",
        lines.find_line_key_conflicts(claim_lines(spark, data_dir)),
    )


def conflicting_claim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine claims whose lines conflict on member, dates, payment or charge, partitioned by claim type."""
    return _write_quarantine(
        "conflicting_claim_headers",
        lines.header_conflicts(claim_lines(spark, data_dir)),
    )


def held_claim_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List held claims for submitters to correct, with the hold reasons and affected payment amount."""
    return lines.get_hold_reasons(claim_lines(spark, data_dir))


def silver_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of claims that pass validation, with provider ID and type, procedure and diagnosis."""
    return lines.filter_accepted_lines(claim_lines(spark, data_dir)).select(
        *LINE_KEY,
        "claim_type",
        "claim_payment_amount",
        "provider_id",
        "provider_id_type",
        "provider_key",
        "procedure_code",
        "diagnosis_code",
        "negative_payment_flag",
    )


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two outpatient snapshots, returning each accepted line's change type and changed source columns."""
    old_df, new_df = (
        read_table(spark, data_dir, name)
        for name in ("outpatient_lines", "outpatient_next")
    )
    changes_df = lines.diff_accepted_lines(
        {"OUTPATIENT": old_df}, {"OUTPATIENT": new_df}, ["claim_payment_amount"]
    )
    return changes_df.toDF(
        *LINE_KEY, "change", "changed_columns", "old_payment", "new_payment"
    )


def silver_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both outpatient snapshots into a Silver table in order and return both table versions."""
    store = scratch_store(spark)
    table = "silver/outpatient"
    versions = {
        label: merge_snapshot(
            store,
            table,
            _accepted_outpatient_lines(read_table(spark, data_dir, source)),
            LINE_KEY,
        )
        for label, source in {
            "PREVIOUS": "outpatient_lines",
            "CURRENT": "outpatient_next",
        }.items()
    }
    union_df = union_with_label(
        {label: store.read(table, version) for label, version in versions.items()},
        "snapshot",
    )
    amount_columns = ["claim_payment_amount", "line_payment_amount"]
    return union_df.select(
        "snapshot",
        *LINE_KEY,
        "claim_from_date",
        *amount_columns,
        "hcpcs_cd",
        "clm_adjust_rsn_cd",
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.union_claim_sources(read_line_tables(spark, data_dir))


def _write_quarantine(table_name: str, rejected_df: DataFrame) -> DataFrame:
    return stored(
        table_name, compact_partitions(rejected_df), partition_by=["claim_type"]
    )


def _accepted_outpatient_lines(outpatient_df: DataFrame) -> DataFrame:
    return lines.filter_accepted_lines(
        lines.group_lines_by_claim({"OUTPATIENT": outpatient_df})
    )
