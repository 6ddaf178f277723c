"""Queries that run the warehouse stages on a new scratch warehouse and report on the stored results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.claims.book import apply_revisions, init_revision_columns
from claimwright.claims.star import (
    ALL_DIMENSIONS,
    DATE_DIMENSION,
    DIMENSIONS,
    FACT,
    RECONCILED_AMOUNTS,
    list_dimension_members,
)
from claimwright.claims.vocabulary import OPERATIONS_DATES
from claimwright.errors import QualityError
from claimwright.functions.money import total, sum_or_zero
from claimwright.operators.frames import alias_columns, union_by_name, union_with_label
from claimwright.plans.reporting import ReportParameters, audit_report, export_reports
from claimwright.plans.warehouse import QUARANTINE, STAGING, Warehouse
from claimwright.queries.adjudication import claim_adjudication_run
from claimwright.queries.common import read_operations, revisions
from claimwright.sources.scratch import create_scratch_dir
from claimwright.sources.store import Release

EXPORTED_REPORTS = (
    "claim_overview",
    "submission_month_trend",
    "sla_performance",
    "provider_performance",
    "review_queue",
    "claims_summary_filtered",
    "high_risk_claims",
)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and totals per table after each of two refreshes. The second must add no rows."""
    warehouse = _create_scratch_warehouse(spark)
    source = read_operations(spark, data_dir)
    runs = {}
    for run in (1, 2):
        warehouse.refresh(source).require_loaded()
        runs[run] = _count_table_rows(warehouse.store.release())
    warehouse.register_views()
    previous_count = F.lag("row_count", default=0).over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    rows_added = (F.col("row_count") - previous_count).alias("rows_added")
    return union_with_label(runs, "run_no").select(
        "run_no",
        "table_name",
        "row_count",
        rows_added,
        "billed_total",
        "approved_total",
        "paid_total",
    )


def intake_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate and load the intake claims, returning each as LOADED or as QUARANTINED with its rule violations."""
    warehouse = _create_scratch_warehouse(spark)
    report = warehouse.load_book(claim_adjudication_run(spark, data_dir))
    rules = F.transform(
        "broken_rules",
        lambda violation: F.concat_ws(":", violation.rule, violation.column_name),
    )
    rules_text = F.array_join(F.sort_array(rules), ",")
    outcomes = {
        "QUARANTINED": warehouse.store.read(QUARANTINE).withColumn(
            "broken_rules", rules_text
        )
    }
    if report.refresh:
        report.refresh.require_loaded()
        outcomes["LOADED"] = warehouse.overview().withColumnRenamed(
            "provider_id", "primary_provider_id"
        )
    if not report.reconciliation.passed:
        raise QualityError(
            f"Fact and quarantine don't add up to the book: {report.reconciliation.failures}"
        )
    id_cols = [
        "claim_type",
        "bene_id",
        "policy_id",
        "plan_id",
        "primary_provider_id",
        "claim_status",
        "denial_reason",
    ]
    date_cols = ["submission_date", "decision_date", "payment_date"]
    return union_with_label(outcomes, "outcome").select(
        "claim_key",
        "outcome",
        "broken_rules",
        *id_cols,
        *date_cols,
        *RECONCILED_AMOUNTS,
    )


def warehouse_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five views, the summary and the top 500 high-risk claims, then audit the exported files."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh(read_operations(spark, data_dir)).require_loaded()
    exports = export_reports(
        warehouse,
        EXPORTED_REPORTS,
        create_scratch_dir(spark, "reports"),
        ReportParameters(top_n=500),
    )
    return union_with_label(
        {name: audit_report(report) for name, report in exports.items()}, "report_name"
    )


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to stage the claims, then the unvalidated revisions. Return source and staged metrics per attempt."""
    warehouse = _create_scratch_warehouse(spark)
    attempts = {}
    for attempt, source in enumerate(
        [read_operations(spark, data_dir), revisions(spark, data_dir)], 1
    ):
        report = warehouse.reload_staging(source)
        source_stats = report.source
        attempts[attempt] = warehouse.staging().agg(
            *alias_columns(
                source_rows=F.lit(source_stats.rows).cast("long"),
                source_keys=F.lit(source_stats.keys).cast("long"),
                incomplete_rows=F.lit(source_stats.incomplete_rows).cast("long"),
                committed=F.lit(report.passed),
                staged_rows=F.count("*"),
                staged_billed=sum_or_zero("billed_amount"),
                staged_approved=sum_or_zero("approved_amount"),
                staged_paid=sum_or_zero("paid_amount"),
            )
        )
    return union_with_label(attempts, "attempt")


def star_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members of the six keyed dimensions after loading the original and then the revised claims."""
    release = _load_original_and_revised(spark, data_dir, list(DIMENSIONS))
    return list_dimension_members({name: release.read(name) for name in DIMENSIONS})


def star_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date in the original or revised claims, with the load that inserted it."""
    return _load_original_and_revised(spark, data_dir, [DATE_DIMENSION]).read(
        DATE_DIMENSION
    )


def star_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact table with its twelve dimension keys, or the rejected one if any amounts are invalid."""
    dimensions = [
        "beneficiary",
        "policy",
        "plan",
        "provider",
        "claim_status",
        "denial_reason",
    ]
    keys = [f"{name}_key" for name in dimensions + OPERATIONS_DATES]
    warehouse = _load_staging(
        _create_scratch_warehouse(spark), read_operations(spark, data_dir)
    )
    fact = (
        warehouse.store.read(FACT)
        if warehouse.load_fact().passed
        else warehouse.staged_fact()
    )
    return fact.select(
        "claim_key",
        "claim_fact_key",
        "claim_type",
        *keys,
        *RECONCILED_AMOUNTS,
        "amounts_ok",
    )


def claim_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored star schema, denormalized to one row per claim."""
    return _load_star(
        _create_scratch_warehouse(spark), read_operations(spark, data_dir)
    ).overview()


def star_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema when first LOADED, when STALE after staging is revised, and when RELOADED."""
    warehouse = _load_star(
        _create_scratch_warehouse(spark), read_operations(spark, data_dir)
    )
    reports = {"LOADED": warehouse.validate()}
    warehouse.reload_staging(_load_revised_claims(spark, data_dir)).require_passed()
    reports["STALE"] = warehouse.validate()
    warehouse.load_dimensions()
    warehouse.load_fact(accept_bad_amounts=True)
    reports["RELOADED"] = warehouse.validate()
    return union_with_label(
        {state: report.results for state, report in reports.items()}, "state"
    )


def star_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the stored star schema's sixteen unique keys and fourteen foreign keys."""
    return (
        _load_star(_create_scratch_warehouse(spark), read_operations(spark, data_dir))
        .check_keys()
        .results
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def _load_revised_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_revisions(
        init_revision_columns(read_operations(spark, data_dir)),
        revisions(spark, data_dir),
    )


def _load_staging(warehouse: Warehouse, source: DataFrame) -> Warehouse:
    warehouse.reload_staging(source).require_passed()
    warehouse.load_dimensions()
    return warehouse


def _load_star(warehouse: Warehouse, source: DataFrame) -> Warehouse:
    """Load the star schema for inspection. Invalid amounts are logged but still loaded, so they can be examined."""
    _load_staging(warehouse, source).load_fact(accept_bad_amounts=True)
    return warehouse


def _load_original_and_revised(
    spark: SparkSession, data_dir: str, dimensions: list[str]
) -> Release:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_dimensions(read_operations(spark, data_dir), dimensions)
    warehouse.load_dimensions(_load_revised_claims(spark, data_dir), dimensions)
    return warehouse.store.release()


def _count_table_rows(release: Release) -> DataFrame:
    def summarize_table(name: str) -> DataFrame:
        amounts = () if name in ALL_DIMENSIONS else RECONCILED_AMOUNTS
        totals = (
            total(amount).alias(amount.replace("amount", "total")) for amount in amounts
        )
        return release.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), *totals
        )

    return union_by_name(map(summarize_table, (STAGING, FACT, *ALL_DIMENSIONS)))
