"""Run a claims job. The exit status is 0 on success, and 1 if the job rejected its input or a check failed."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import gold, lookups, reports
from claimwright.claims.vocabulary import CLAIM_TYPES
from claimwright.errors import ClaimwrightError
from claimwright.operators.frames import create_small_df
from claimwright.plans import (
    extracts,
    lakehouse,
    operations,
    preparation,
    profiling,
    serving,
)
from claimwright.plans.outcome import Checked
from claimwright.plans.reporting import REPORT_NAMES, ReportParameters, build_report
from claimwright.plans.warehouse import Warehouse
from claimwright.session import build_session
from claimwright.sources.outputs import CSV_OPTIONS, replace_output
from claimwright.sources.store import TableStore
from claimwright.sources.tables import (
    line_table_name,
    read_parquet,
    read_table,
    stream_parquet,
)
from claimwright.streaming.deliveries import compact_snapshots, track_snapshots
from claimwright.streaming.lines import quarantine_lines, track_monthly_claims
from claimwright.streaming.queues import track_queues
from claimwright.streaming.sink import AVAILABLE_NOW_TRIGGER

log = logging.getLogger(__name__)

PREVIEW_ROWS = 200

type Job = Callable[[SparkSession, Namespace], object]
_JOBS: list[tuple[Job, tuple[str, ...], dict[str, dict]]] = []
_BOOLEAN_FLAG = {"action": "store_true"}
_MULTI_LINE_FLAG = _BOOLEAN_FLAG | {
    "help": "quoted fields may hold line breaks; each file is then read by one task"
}
_OUTPUT_OPTIONS = {
    "output": {
        "help": "folder to which the executors write all rows, in place of a preview on the screen"
    },
    "format": {"choices": ["parquet", "csv"], "default": "parquet"},
}
_FILTER_OPTIONS = {
    "start": {"type": date.fromisoformat},
    "end": {"type": date.fromisoformat},
    "type": {},
    "status": {},
}
_RISK_OPTIONS = {
    "top": {"type": int, "default": reports.DEFAULT_TOP_CLAIMS},
    "minimum_risk": {"type": Decimal, "default": reports.DEFAULT_MINIMUM_RISK},
}


def job(*arguments: str, **options: dict) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, with the given positional arguments and ``--options``."""

    def register(job_fn: Job) -> Job:
        _JOBS.append((job_fn, arguments, options))
        return job_fn

    return register


@job("raw_dir", "lake_dir", force=_BOOLEAN_FLAG, multi_line=_MULTI_LINE_FLAG)
def load(spark: SparkSession, args: Namespace) -> object:
    """Load the changed claim snapshots through Bronze and Silver to Gold."""
    return lakehouse.load_lakehouse(
        spark, args.raw_dir, args.lake_dir, args.force, args.multi_line
    )


@job("lake_dir")
def reconcile(spark: SparkSession, args: Namespace) -> object:
    """Reconcile the Gold tables against Silver and each other."""
    return lakehouse.reconcile_lake(spark, args.lake_dir)


@job("lake_dir", "output_dir")
def export(spark: SparkSession, args: Namespace) -> object:
    """Write the current Gold tables as plain Parquet directories."""
    return serving.export_gold(spark, args.lake_dir, args.output_dir)


@job("export_dir", "serving_dir")
def publish(spark: SparkSession, args: Namespace) -> object:
    """Validate a Gold export and publish its tables atomically."""
    return serving.publish_gold(spark, args.export_dir, args.serving_dir)


@job(
    "lake_dir",
    by={
        "nargs": "*",
        "default": ["claim_month", "claim_type"],
        "help": "columns of the fact",
    },
    **_OUTPUT_OPTIONS,
)
def measures(spark: SparkSession, args: Namespace) -> object:
    """Show claim count, line count, and total and average payment from Gold."""
    fact_df = TableStore(spark, args.lake_dir).read(lakehouse.gold_table("fact_claim"))
    return gold.measures(fact_df, *args.by).orderBy(*args.by, "claim_count")


@job("lake_dir", top={"type": int, "default": 20}, **_OUTPUT_OPTIONS)
def providers(spark: SparkSession, args: Namespace) -> object:
    """Show the providers with the highest payment in Gold."""
    return gold.get_top_providers(
        TableStore(spark, args.lake_dir).read(lakehouse.gold_table("provider_claims")),
        args.top,
    )


@job("raw_dir", **_OUTPUT_OPTIONS)
def inventory(spark: SparkSession, args: Namespace) -> object:
    """List the raw files with their sizes."""
    return profiling.file_inventory(spark, args.raw_dir)


@job("raw_dir", "work_dir", multi_line=_MULTI_LINE_FLAG, **_OUTPUT_OPTIONS)
def profile(spark: SparkSession, args: Namespace) -> object:
    """Profile the raw claim and enrolment files, and recommend a cleaning action for each column."""
    files = preparation.claim_files(args.raw_dir) | preparation.enrolment_files(
        spark, args.raw_dir
    )
    profiling.profile_sources(spark, files, args.work_dir, args.multi_line)
    return profiling.plan_cleaning(spark, args.work_dir)


@job(
    "raw_dir",
    "work_dir",
    stage={"choices": ["clean", "history", "validate", "headers"]},
    multi_line=_MULTI_LINE_FLAG,
)
def prepare(spark: SparkSession, args: Namespace) -> object:
    """Clean and validate the raw files and build claim headers, or run just one of these stages."""
    claim_files = preparation.claim_files(args.raw_dir)
    enrolment_files = preparation.enrolment_files(spark, args.raw_dir)
    match args.stage:
        case "clean":
            return preparation.clean_sources(
                spark, claim_files, args.work_dir, args.multi_line
            )
        case "history":
            return preparation.build_member_history(
                spark, enrolment_files, args.work_dir, args.multi_line
            )
        case "validate":
            return preparation.validate_sources(spark, args.work_dir)
        case "headers":
            return preparation.build_headers(spark, args.work_dir)
    preparation.prepare(
        spark, claim_files, enrolment_files, args.work_dir, args.multi_line
    ).show(truncate=False)
    return Checked.evaluate(
        "Preparation", TableStore(spark, args.work_dir).read(preparation.CHECK_RESULTS)
    )


@job(
    "intake",
    "book_dir",
    plans={"help": "Parquet table of benefit plans; by default the standard ones"},
    headers={
        "help": "work folder of prepare, if the intake holds only the examiners' findings"
    },
)
def adjudicate(spark: SparkSession, args: Namespace) -> object:
    """Adjudicate a Parquet table of intake claims, then store and audit the book of operations records."""
    intake_df = read_parquet(spark, args.intake)
    plans_df = _load_plans(spark, args)
    if args.headers:
        operations.adjudicate_headers(
            preparation.ready_headers(spark, args.headers),
            intake_df,
            plans_df,
            args.book_dir,
        )
    else:
        operations.run_adjudication(intake_df, plans_df, args.book_dir)
    return Checked.evaluate(
        "The book", TableStore(spark, args.book_dir).read(operations.BOOK_AUDIT)
    )


@job("revisions", "book_dir")
def revise(spark: SparkSession, args: Namespace) -> object:
    """Apply a Parquet table of revisions to the stored operations records."""
    return (
        operations.revise_book(read_parquet(spark, args.revisions), args.book_dir)
        .groupBy("action")
        .count()
    )


@job(
    "book",
    "output_dir",
    reasons={
        "required": True,
        "help": "Parquet table of denial reasons and the teams that own them",
    },
    plans={},
    sample_size={"type": int},
)
def extract(spark: SparkSession, args: Namespace) -> object:
    """Export operations records as a CSV business extract, with a sample, lookups and audits."""
    operations_df = _load_operations(spark, args.book)
    plans_df = _load_plans(spark, args)
    reasons_df = read_parquet(spark, args.reasons)
    return extracts.export_extracts(
        operations_df, plans_df, reasons_df, args.output_dir, args.sample_size
    )[extracts.AUDIT]


@job("extract_dir")
def audit(spark: SparkSession, args: Namespace) -> object:
    """Count the rows, columns and repeated keys in the files of an extract."""
    return extracts.audit_extracts(spark, args.extract_dir)


@job(
    "book",
    "warehouse_dir",
    validate_only=_BOOLEAN_FLAG,
    quarantine=_BOOLEAN_FLAG
    | {"help": "set records that break a constraint aside, and load the others"},
)
def refresh(spark: SparkSession, args: Namespace) -> object:
    """Refresh the warehouse from operations records, or only validate its staging table against them."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    operations_df = _load_operations(spark, args.book)
    if args.validate_only:
        return warehouse.check_staging(operations_df)
    return (
        warehouse.load_book(operations_df)
        if args.quarantine
        else warehouse.refresh(operations_df)
    )


@job("warehouse_dir", keys=_BOOLEAN_FLAG)
def check(spark: SparkSession, args: Namespace) -> object:
    """Validate the stored star schema against staging, or check all its unique and foreign keys."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    return warehouse.check_keys() if args.keys else warehouse.validate()


@job(
    "warehouse_dir",
    name={"choices": REPORT_NAMES, "default": "executive_kpis"},
    **_FILTER_OPTIONS,
    **_RISK_OPTIONS,
    **_OUTPUT_OPTIONS,
)
def report(spark: SparkSession, args: Namespace) -> object:
    """Show or export a warehouse report, sorted by position if present and otherwise by its first column."""
    parameters = ReportParameters(
        _build_claim_filter(args), args.top, args.minimum_risk
    )
    report_df = build_report(
        Warehouse(spark, args.warehouse_dir), args.name, parameters
    )
    return report_df.orderBy(
        "position" if "position" in report_df.columns else report_df.columns[0]
    )


@job("warehouse_dir", **_FILTER_OPTIONS, **_OUTPUT_OPTIONS)
def summary(spark: SparkSession, args: Namespace) -> object:
    """Summarise the warehouse's claims, optionally filtered by submission date, claim type and status."""
    parameters = ReportParameters(_build_claim_filter(args))
    return build_report(
        Warehouse(spark, args.warehouse_dir), "claims_summary_filtered", parameters
    )


@job("warehouse_dir", **_RISK_OPTIONS, **_OUTPUT_OPTIONS)
def risky(spark: SparkSession, args: Namespace) -> object:
    """Show or export the highest-priority review claims from high-risk providers."""
    parameters = ReportParameters(top_n=args.top, minimum_risk=args.minimum_risk)
    return build_report(
        Warehouse(spark, args.warehouse_dir), "high_risk_claims", parameters
    )


@job(
    "tables_dir",
    "store_dir",
    keep={
        "choices": ["quarantine", "monthly", "queues", "snapshots"],
        "required": True,
    },
    every={
        "help": 'interval such as "1 minute"; without it the job stops once it has caught up'
    },
    files_per_batch={"type": int, "default": 1000},
)
def watch(spark: SparkSession, args: Namespace) -> object:
    """Update tables incrementally by streaming new Parquet files from a line, revision or delivery table."""

    def read_stream(table: str) -> DataFrame:
        return stream_parquet(
            spark, f"{args.tables_dir}/{table}.parquet", args.files_per_batch
        )

    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    if args.keep == "snapshots":
        query = track_snapshots(read_stream("delivered_files"), args.store_dir, trigger)
    elif args.keep == "queues":
        operations_df = read_table(spark, args.tables_dir, "claim_operations")
        query = track_queues(
            operations_df, read_stream("operations_revisions"), args.store_dir, trigger
        )
    else:
        start_query = (
            quarantine_lines if args.keep == "quarantine" else track_monthly_claims
        )
        query = start_query(
            {
                claim_type: read_stream(line_table_name(claim_type))
                for claim_type in CLAIM_TYPES
            },
            args.store_dir,
            trigger,
        )
    return query.awaitTermination()


@job("store_dir")
def compact(spark: SparkSession, args: Namespace) -> object:
    """Compact a snapshot store by removing the lines of superseded files. Stop its streaming query first."""
    return compact_snapshots(spark, args.store_dir)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, show its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimwright").setLevel(logging.INFO)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        if isinstance(result, DataFrame):
            _write_or_preview(result, args)
            return 0
    except ClaimwrightError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, Checked):
        result.results.show(result.results.count(), truncate=False)
    elif result is not None:
        print(result)
    return 0 if result is None or result.passed else 1


def _write_or_preview(df: DataFrame, args: Namespace) -> None:
    """Write the full result to ``--output`` if given; otherwise show a preview and warn if it is truncated."""
    if getattr(args, "output", None):
        replace_output(
            df,
            args.output,
            args.format,
            **(CSV_OPTIONS if args.format == "csv" else {}),
        )
        return
    preview = df.take(PREVIEW_ROWS + 1)
    create_small_df(df.sparkSession, preview, df.schema).show(
        PREVIEW_ROWS, truncate=False
    )
    if len(preview) > PREVIEW_ROWS:
        log.warning(
            "This is a preview of %d rows. Pass --output to write them all.",
            PREVIEW_ROWS,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimwright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job_fn, arguments, options in _JOBS:
        command = commands.add_parser(
            job_fn.__name__, help=job_fn.__doc__, description=job_fn.__doc__
        )
        command.set_defaults(run=job_fn)
        for name in arguments:
            command.add_argument(name)
        for name, settings in options.items():
            command.add_argument(f"--{name.replace('_', '-')}", **settings)
    return parser


def _build_claim_filter(args: Namespace) -> reports.ClaimFilter:
    return reports.ClaimFilter(args.start, args.end, args.type, args.status)


def _load_plans(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_parquet(spark, args.plans)
        if args.plans
        else lookups.build_standard_plans(spark)
    )


def _load_operations(spark: SparkSession, path: str) -> DataFrame:
    """Read operations records from a store written by ``adjudicate``, or from a plain Parquet table."""
    store = TableStore(spark, path)
    return (
        store.read(operations.BOOK)
        if store.latest_version()
        else read_parquet(spark, path)
    )
