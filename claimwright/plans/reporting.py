"""Build warehouse reports by name and export their full results."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.claims import reports
from claimwright.concurrency import map_concurrently
from claimwright.errors import SourceError
from claimwright.functions.money import MONEY_TOTAL_TYPE, sum_or_zero
from claimwright.operators.frames import alias_columns
from claimwright.plans.warehouse import REPORTS, Warehouse
from claimwright.sources.outputs import replace_output

REPORT_NAMES = (
    "claim_overview",
    "submission_month_trend",
    *REPORTS,
    "claims_summary_filtered",
    "high_risk_claims",
)


@dataclass(frozen=True)
class ReportParameters:
    """The filter for ``claims_summary_filtered``, and the row limit and minimum risk score for ``high_risk_claims``."""

    claim_filter: reports.ClaimFilter = reports.ClaimFilter()
    top_n: int = reports.DEFAULT_TOP_CLAIMS
    minimum_risk: Decimal = reports.DEFAULT_MINIMUM_RISK


def build_report(
    warehouse: Warehouse, name: str, parameters: ReportParameters = ReportParameters()
) -> DataFrame:
    """Build a full report from the stored star schema. Raise if the name is unknown or the fact table is missing."""
    match name:
        case "claim_overview":
            return warehouse.overview()
        case "submission_month_trend":
            return warehouse.report("monthly_claims")
        case "claims_summary_filtered":
            return reports.summarize_claims(
                warehouse.claims("dim_date", "dim_claim_status"),
                parameters.claim_filter,
            )
        case "high_risk_claims":
            return reports.high_risk_claims(
                warehouse.report("review_queue"),
                parameters.top_n,
                parameters.minimum_risk,
            )
        case _ if name in REPORTS:
            return warehouse.report(name)
    raise SourceError(
        f"Unknown report {name!r}; expected one of {', '.join(REPORT_NAMES)}"
    )


def export_reports(
    warehouse: Warehouse,
    names: Sequence[str],
    output_dir: str,
    parameters: ReportParameters = ReportParameters(),
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<name>`` with each report as Parquet, and return the reports read back from there."""
    spark = warehouse.spark
    report_dfs = map_concurrently(
        spark, names, lambda name: build_report(warehouse, name, parameters)
    )

    def export_report(name: str) -> DataFrame:
        replace_output(report_dfs[name], f"{output_dir}/{name}", "parquet")
        return spark.read.parquet(f"{output_dir}/{name}")

    return map_concurrently(spark, names, export_report)


def audit_report(report: DataFrame) -> DataFrame:
    """Return one row with a report's row, claim, billed and SLA breach totals. Metrics it lacks are null."""
    columns = set(report.columns)
    billed_cols = columns & {"total_billed_amount", "billed_amount"}
    breach_cols = columns & {
        "sla_breached_claims",
        "breached_claims",
        "sla_breach_flag",
    }
    return report.agg(
        *alias_columns(
            row_count=F.count("*"),
            claims=(
                F.zeroifnull(F.sum("total_claims"))
                if "total_claims" in columns
                else F.countDistinct("claim_key")
            ),
            billed_total=(
                sum_or_zero(*billed_cols)
                if billed_cols
                else F.lit(None).cast(MONEY_TOTAL_TYPE)
            ),
            breached_claims=(
                F.zeroifnull(F.sum(F.col(*breach_cols).cast("long")))
                if breach_cols
                else F.expr("bigint(null)")
            ),
        )
    )
