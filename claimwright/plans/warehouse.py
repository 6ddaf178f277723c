"""The operations warehouse: staging, star schema, views and validation.

Each stage is a single commit and is safe to repeat, so an interrupted refresh can simply be rerun.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import reports, star
from claimwright.claims.book import COMPLETENESS_RULES, RECORD_RULES
from claimwright.claims.star import (
    ALL_DIMENSIONS,
    DATE_DIMENSION,
    FACT,
    POLICY_DIMENSION,
    RECONCILED_AMOUNTS,
)
from claimwright.claims.vocabulary import OPERATIONS_DDL
from claimwright.concurrency import map_concurrently
from claimwright.errors import QualityError
from claimwright.functions.money import sum_or_zero
from claimwright.operators.constraints import (
    violates_any,
    conform_to_schema,
    pass_or_fail,
    find_invalid_rows,
)
from claimwright.operators.frames import (
    compact_partitions,
    collect_aggregates,
    alias_columns,
    row_count,
    create_small_df,
    union_by_name,
    union_with_label,
)
from claimwright.plans.outcome import Checked
from claimwright.sources.lease import writer_lease
from claimwright.sources.store import Release, TableStore

log = logging.getLogger(__name__)

STAGING = "staging"
QUARANTINE = "quarantine"

_STATUS = "dim_claim_status"
_PROVIDER = "dim_provider"

# Maps each report name to its builder function and required dimensions.
REPORTS = {
    "monthly_claims": (reports.monthly_trend, (DATE_DIMENSION, _STATUS)),
    "sla_performance": (reports.sla_performance, ()),
    "provider_performance": (reports.provider_performance, (_STATUS, _PROVIDER)),
    "review_queue": (reports.review_queue, (DATE_DIMENSION, _STATUS, _PROVIDER)),
    "executive_kpis": (reports.executive_kpis, (_STATUS,)),
    "status_performance": (reports.status_performance, (_STATUS,)),
    "riskiest_providers": (reports.riskiest_providers, (_STATUS, _PROVIDER)),
}
_VIEWS = ("monthly_claims", "sla_performance", "provider_performance", "review_queue")


class ControlTotals(NamedTuple):
    """Counts and sums that must match between a source and its staged copy."""

    rows: int
    keys: int
    incomplete_rows: int
    billed: Decimal
    approved: Decimal
    paid: Decimal

    @property
    def loadable(self) -> bool:
        return self.rows == self.keys > 0 and self.incomplete_rows == 0


@dataclass(frozen=True)
class StagingReport:
    """The control totals of a source, and whether staging now matches them."""

    source: ControlTotals
    passed: bool

    def require_passed(self) -> None:
        if not self.passed:
            raise QualityError(f"Staging turned the source down: {self.source}")


@dataclass(frozen=True)
class FactReport:
    """The number of claims in a fact load, and how many have negative or inconsistently ordered amounts."""

    claims: int
    bad_amounts: int

    @property
    def passed(self) -> bool:
        return self.bad_amounts == 0


@dataclass(frozen=True)
class RefreshReport:
    """Per-stage results of a refresh. Stages after the first failure are skipped and left as ``None``."""

    staging: StagingReport
    fact: FactReport | None = None
    validation: Checked | None = None

    @property
    def passed(self) -> bool:
        return all(
            stage and stage.passed
            for stage in (self.staging, self.fact, self.validation)
        )

    def require_loaded(self) -> None:
        """Raise unless the fact table was loaded. Post-load validation failures are reported but do not raise."""
        self.staging.require_passed()
        if not self.fact.passed:
            raise QualityError(
                f"The fact was refused: {self.fact.bad_amounts} claims have unsound amounts"
            )


@dataclass(frozen=True)
class BookLoadReport:
    """The refresh result for the valid operations records, if any, and the source-to-target reconciliation."""

    refresh: RefreshReport | None
    reconciliation: Checked

    @property
    def passed(self) -> bool:
        return (
            self.refresh is None or self.refresh.passed
        ) and self.reconciliation.passed


def control_totals(records: DataFrame) -> ControlTotals:
    """Compute control totals for operations records. Only the claim keys are shuffled."""
    sums = records.agg(
        *alias_columns(
            rows=F.count("*"),
            incomplete_rows=F.count_if(violates_any(COMPLETENESS_RULES)),
        ),
        *(
            sum_or_zero(amount).alias(amount.removesuffix("_amount"))
            for amount in RECONCILED_AMOUNTS
        ),
    )
    totals = collect_aggregates(
        {"sums": sums, "keys": records.agg(F.countDistinct("claim_key").alias("keys"))}
    )
    return ControlTotals(**totals["sums"].asDict(), **totals["keys"].asDict())


class Warehouse:
    """A table store with ``staging``, seven ``dim_*`` tables and ``fact_claim``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.store = TableStore(spark, warehouse_dir)

    def refresh(self, source: DataFrame) -> RefreshReport:
        """Reload staging, append new dimension rows, overwrite the fact table and validate the star schema."""
        with writer_lease(self.spark, self.store.root):
            staging_report = self.reload_staging(source)
            if not staging_report.passed:
                return RefreshReport(staging_report)
            self.load_dimensions()
            fact_report = self.load_fact()
            return RefreshReport(
                staging_report,
                fact_report,
                self.validate() if fact_report.passed else None,
            )

    def load_book(self, operations: DataFrame) -> BookLoadReport:
        """Write records that violate a constraint to ``quarantine`` and refresh from the valid records.

        The combined claim count and amounts of the fact and quarantine tables must reconcile with the input.
        """
        records = conform_to_schema(operations, OPERATIONS_DDL, "The book")
        targets = [
            self.store.write(
                QUARANTINE, compact_partitions(find_invalid_rows(records, RECORD_RULES))
            )
        ]
        valid_records = records.filter(~violates_any(RECORD_RULES))
        refresh_report = (
            None if valid_records.isEmpty() else self.refresh(valid_records)
        )
        if refresh_report and refresh_report.validation:
            targets.append(self.store.read(FACT))
        return BookLoadReport(
            refresh_report,
            Checked.evaluate("The load of the book", _reconcile_book(records, targets)),
        )

    def reload_staging(self, source: DataFrame) -> StagingReport:
        """Overwrite staging only if the source is non-empty, with unique keys and no nulls in required columns."""
        records = conform_to_schema(source, OPERATIONS_DDL, "The operations source")
        expected = control_totals(records)
        if not expected.loadable:
            log.warning("Staging turned the source down: %s", expected)
            return StagingReport(expected, passed=False)
        with self.store.draft() as draft:
            staged = draft.write(
                STAGING, records.withColumn("loaded_at", F.current_timestamp())
            )
            reconciled = control_totals(staged) == expected
            if reconciled:
                draft.commit()
            return StagingReport(expected, reconciled)

    def check_staging(self, source: DataFrame) -> StagingReport:
        """Compare the control totals of the current staging table and a source without writing anything."""
        expected = control_totals(
            conform_to_schema(source, OPERATIONS_DDL, "The operations source")
        )
        return StagingReport(
            expected, expected.loadable and control_totals(self.staging()) == expected
        )

    def staging(self) -> DataFrame:
        """Return the current staging table, or an empty DataFrame before the first load."""
        return _read_staging(self.store.release())

    def load_dimensions(
        self, records: DataFrame | None = None, names: Collection[str] = ALL_DIMENSIONS
    ) -> None:
        """Append new dimension members from ``records`` (default: staging). Existing rows and keys never change."""
        with self.store.draft() as draft:
            source = _read_staging(draft) if records is None else records
            load_number = draft.state.get("dimension_loads", 0) + 1

            def append_new_members(name: str) -> None:
                required_tables = (
                    (name, *star.POLICY_PARENTS)
                    if name == POLICY_DIMENSION
                    else (name,)
                )
                existing_dims = _read_dimensions(
                    draft, [table for table in required_tables if table in draft.tables]
                )
                new_rows = star.build_new_dimension_rows(name, source, existing_dims)
                draft.append(
                    name, new_rows.withColumn("first_load", F.lit(load_number))
                )

            map_concurrently(
                self.spark,
                (name for name in names if name != POLICY_DIMENSION),
                append_new_members,
            )
            if POLICY_DIMENSION in names:
                append_new_members(POLICY_DIMENSION)
            draft.commit(dimension_loads=load_number)

    def load_fact(self, accept_bad_amounts: bool = False) -> FactReport:
        """Rebuild the fact table from staging, keeping the previous version if the load is rejected.

        Raises if the fact and staging row counts differ. Negative or inconsistently ordered amounts fail the
        report, in which case the table is committed only if ``accept_bad_amounts`` is set.
        """
        with self.store.draft() as draft:
            fact = draft.write(FACT, _build_fact_from_staging(draft))
            fact_metrics = fact.agg(
                *alias_columns(
                    claims=F.count("*"), bad_amounts=F.count_if(~F.col("amounts_ok"))
                )
            )
            totals = collect_aggregates(
                {STAGING: row_count(_read_staging(draft)), FACT: fact_metrics}
            )
            report = FactReport(*totals[FACT])
            if report.claims != totals[STAGING].rows:
                raise QualityError(
                    f"{totals[STAGING].rows} staged claims became {report.claims} fact rows"
                )
            if not report.passed:
                log.warning(
                    "The fact load failed: %d claims have unsound amounts",
                    report.bad_amounts,
                )
            if report.passed or accept_bad_amounts:
                draft.commit()
            return report

    def staged_fact(self) -> DataFrame:
        """Build the fact table from the current staging table without validating or writing it."""
        return _build_fact_from_staging(self.store.release())

    def validate(self) -> Checked:
        """Validate the stored star schema against the staging table."""
        release = self.store.release()
        checks = star.validate_star(
            _read_staging(release), release.read(FACT), _read_dimensions(release)
        )
        return Checked.evaluate("Star validation", checks)

    def check_keys(self) -> Checked:
        """Check the star schema's unique and foreign key constraints, which Parquet does not enforce."""
        release = self.store.release()
        return Checked.evaluate(
            "The star's keys",
            star.check_keys(release.read(FACT), _read_dimensions(release)),
        )

    def claims(self, *dimensions: str) -> DataFrame:
        """Join the current fact table to only the given dimensions, for ad hoc reporting."""
        release = self.store.release()
        return star.join_dimensions(
            release.read(FACT), _read_dimensions(release, dimensions)
        )

    def overview(self) -> DataFrame:
        """Denormalize the current star schema into one row per claim."""
        release = self.store.release()
        return star.claim_overview(release.read(FACT), _read_dimensions(release))

    def report(self, name: str) -> DataFrame:
        """Build one of ``REPORTS`` from the current star schema, joining only the dimensions it needs."""
        build_report, dimensions = REPORTS[name]
        return build_report(self.claims(*dimensions))

    def register_views(self, prefix: str = "vw_") -> None:
        """Register the overview and the monthly, SLA, provider and review queue reports as temporary views."""
        self.overview().createOrReplaceTempView(f"{prefix}claim_overview")
        for name in _VIEWS:
            self.report(name).createOrReplaceTempView(prefix + name)


def _read_staging(release: Release) -> DataFrame:
    return (
        release.read(STAGING)
        if STAGING in release.tables
        else create_small_df(release.spark, [], OPERATIONS_DDL)
    )


def _read_dimensions(
    release: Release, names: Collection[str] = ALL_DIMENSIONS
) -> dict[str, DataFrame]:
    return {name: release.read(name) for name in names}


def _build_fact_from_staging(release: Release) -> DataFrame:
    return star.build_fact_table(_read_staging(release), _read_dimensions(release))


def _reconcile_book(operations: DataFrame, targets: list[DataFrame]) -> DataFrame:
    """Compare the row count and three amount totals of the operations table with those of its target tables."""
    amounts = [df.select(*RECONCILED_AMOUNTS) for df in (operations, *targets)]
    combined = union_with_label(
        {True: amounts[0], False: union_by_name(amounts[1:])}, "in_book"
    ).withColumn("claims", F.lit(1))
    metrics = combined.unpivot(
        "in_book", ["claims", *RECONCILED_AMOUNTS], "check_name", "figure"
    )
    conditions = {"expected": F.col("in_book"), "actual": ~F.col("in_book")}
    totals = (
        sum_or_zero(F.when(condition, F.col("figure"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        metrics.groupBy("check_name")
        .agg(*totals)
        .withColumn("status", pass_or_fail(F.expr("expected = actual")))
    )
