"""Data quality checks on cleaned claims and member history that gate adjudication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.members import MEMBER_YEAR, enrolment_audit
from claimwright.claims.vocabulary import LINE_COLUMN, REQUIRED_COLUMNS
from claimwright.functions.money import percentage_of_rows
from claimwright.functions.parsing import is_negative_number, parse_date
from claimwright.operators.frames import (
    alias_columns,
    create_small_df,
    union_by_name,
    union_with_label,
)

CRITICAL, WARNING = "Critical", "Warning"

CLAIM_CHECKS = {
    "MISSING_BENE_ID": (CRITICAL, "Every row names a member."),
    "MISSING_CLM_ID": (CRITICAL, "Every row names a claim."),
    "INVALID_FROM_DATE": (CRITICAL, "A from date that is given is readable."),
    "INVALID_THROUGH_DATE": (CRITICAL, "A thru date that is given is readable."),
    "CLAIM_DATE_ORDER": (CRITICAL, "Service does not end before it starts."),
    "DUPLICATE_CLAIM_LINE_KEY": (
        CRITICAL,
        "No two rows share a claim and line number.",
    ),
    "NEGATIVE_PAYMENT_AMOUNT": (
        WARNING,
        "Payments below zero are adjustments and worth a look.",
    ),
    "UNMATCHED_BENEFICIARY_YEAR": (
        WARNING,
        "The member was enrolled in the year of service.",
    ),
}
CHECKED_FIELDS = (*REQUIRED_COLUMNS, *LINE_COLUMN.values())
HISTORY_DATASET = "beneficiary_history"
HISTORY_CHECKS = {
    "DUPLICATE_BENEFICIARY_YEAR_KEY": (CRITICAL, "A member is enrolled once per year.")
}

_CHECK_KEY = ["dataset_name", "check_name"]


def validate_cleaned(
    cleaned_by_type: Mapping[str, DataFrame], history_df: DataFrame
) -> DataFrame:
    """Validate the cleaned claims of each type and the member history, returning one row per dataset and check.

    Every check is reported, even if a dataset is empty or another check fails.
    """
    columns = ["bene_id", "clm_id", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt"]
    datasets = {
        claim_type.lower(): df.select(
            *columns, F.col(LINE_COLUMN[claim_type]).alias("line")
        )
        for claim_type, df in cleaned_by_type.items()
    }
    lines_df = union_with_label(datasets, "dataset_name")
    history_counts_df = _aggregate_check_counts(
        enrolment_audit(history_df).withColumn("dataset_name", F.lit(HISTORY_DATASET)),
        DUPLICATE_BENEFICIARY_YEAR_KEY=(F.col("duplicate_key_rows"), F.col("members")),
    )
    counts_df = union_by_name(
        [
            _run_row_checks(lines_df, history_df),
            _check_duplicate_line_keys(lines_df),
            history_counts_df,
        ]
    )

    checks_by_dataset = {
        **dict.fromkeys(datasets, CLAIM_CHECKS),
        HISTORY_DATASET: HISTORY_CHECKS,
    }
    checks_df = create_small_df(
        history_df.sparkSession,
        [
            (dataset, name, *metadata)
            for dataset, checks in checks_by_dataset.items()
            for name, metadata in checks.items()
        ],
        "dataset_name string, check_name string, severity string, description string",
    )
    return with_check_status(checks_df.join(counts_df, _CHECK_KEY, "left").fillna(0))


def find_claims_with_critical_failures(cleaned_df: DataFrame) -> DataFrame:
    """Return the distinct ``clm_id`` values, including null, of the cleaned rows that fail a critical check."""
    line_col = next(name for name in LINE_COLUMN.values() if name in cleaned_df.columns)
    critical_conditions = (
        condition
        for name, condition in _row_failure_conditions().items()
        if CLAIM_CHECKS[name][0] == CRITICAL
    )
    has_failure = (F.count("*") > 1) | F.bool_or(F.greatest(*critical_conditions))
    line_keys_df = (
        _with_parsed_dates(cleaned_df)
        .groupBy("clm_id", line_col)
        .agg(has_failure.alias("flawed"))
    )
    return line_keys_df.filter("flawed").select("clm_id").distinct()


def with_check_status(checks: DataFrame) -> DataFrame:
    """Add ``status`` and ``failure_percentage`` based on ``severity``, ``failed_rows`` and ``total_rows``."""
    failed_rows = F.col("failed_rows")
    status = (
        F.when(failed_rows == 0, "PASS")
        .when(F.col("severity") == CRITICAL, "FAIL")
        .otherwise("WARNING")
    )
    percentage = percentage_of_rows(
        failed_rows, F.col("total_rows"), precision=18, scale=4
    )
    return checks.withColumns({"status": status, "failure_percentage": percentage})


def _run_row_checks(lines_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count row-level failures, pre-aggregating by member and year to shrink the join with the enrolment history."""
    conditions = _row_failure_conditions()
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    member_years_df = (
        _with_parsed_dates(lines_df)
        .groupBy(
            "dataset_name", "bene_id", F.year("from_date").alias("beneficiary_year")
        )
        .agg(F.count("*").alias("rows"), *failure_counts)
    )
    enrolled_df = history_df.select(
        *MEMBER_YEAR, F.lit(True).alias("enrolled")
    ).distinct()
    checkable_rows = F.expr(
        "if(bene_id is not null and beneficiary_year is not null, rows, 0)"
    )
    return _aggregate_check_counts(
        member_years_df.join(enrolled_df, MEMBER_YEAR, "left"),
        **{name: (F.col(name), F.col("rows")) for name in conditions},
        UNMATCHED_BENEFICIARY_YEAR=(
            F.when(F.isnull("enrolled"), checkable_rows),
            checkable_rows,
        ),
    )


def _row_failure_conditions() -> dict[str, Column]:
    return {
        "MISSING_BENE_ID": F.isnull("bene_id"),
        "MISSING_CLM_ID": F.isnull("clm_id"),
        "INVALID_FROM_DATE": F.expr("clm_from_dt is not null and from_date is null"),
        "INVALID_THROUGH_DATE": F.expr("clm_thru_dt is not null and thru_date is null"),
        "CLAIM_DATE_ORDER": F.expr("from_date > thru_date"),
        "NEGATIVE_PAYMENT_AMOUNT": is_negative_number(F.col("clm_pmt_amt")),
    }


def _with_parsed_dates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"{bound}_date": parse_date(F.col(f"clm_{bound}_dt"))
            for bound in ("from", "thru")
        }
    )


def _check_duplicate_line_keys(lines_df: DataFrame) -> DataFrame:
    row_count = F.col("count")
    key_counts_df = lines_df.groupBy("dataset_name", "clm_id", "line").count()
    return _aggregate_check_counts(
        key_counts_df,
        DUPLICATE_CLAIM_LINE_KEY=(F.when(row_count > 1, row_count), row_count),
    )


def _aggregate_check_counts(
    counts_df: DataFrame, **checks: tuple[Column, Column]
) -> DataFrame:
    """Sum the failed and total row counts, returning one row per dataset and check."""
    result_structs = (
        F.struct(
            *alias_columns(
                check_name=F.lit(name),
                failed_rows=F.sum(failed),
                total_rows=F.sum(total),
            )
        )
        for name, (failed, total) in checks.items()
    )
    totals_df = counts_df.groupBy("dataset_name").agg(
        F.array(*result_structs).alias("results")
    )
    return totals_df.select("dataset_name", F.inline("results"))
