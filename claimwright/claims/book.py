"""Constraints, audit metrics and revision upserts for the book (the table of operations records)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import (
    FINAL_STATUSES,
    OPEN_STATUSES,
    OPERATIONS_COLUMNS,
    OPTIONAL_OPERATIONS_COLUMNS,
)
from claimwright.functions.money import total
from claimwright.operators import constraints
from claimwright.operators.constraints import violates_any, pass_or_fail
from claimwright.operators.frames import alias_columns, union_by_name
from claimwright.operators.ordering import latest_rows, with_previous_row
from claimwright.sources.scratch import materialize

AMOUNT_HIERARCHY = (
    "billed_amount",
    "eligible_amount",
    "approved_amount",
    "paid_amount",
)
MAX_ID_LENGTH = 50

COMPLETENESS_RULES = constraints.not_null(
    name for name in OPERATIONS_COLUMNS if name not in OPTIONAL_OPERATIONS_COLUMNS
)
LENGTH_RULES = constraints.max_length(
    ["bene_id", "policy_id", "primary_provider_id"], MAX_ID_LENGTH
)
HIERARCHY_RULES = constraints.non_increasing(AMOUNT_HIERARCHY)
# The source payment may be a negative adjustment; the insurer's amounts must be non-negative.
AMOUNT_RULES = HIERARCHY_RULES + constraints.non_negative(
    name
    for name in OPERATIONS_COLUMNS
    if name.endswith("_amount") and name != "source_cms_payment_amount"
)
RECORD_RULES = COMPLETENESS_RULES + LENGTH_RULES + AMOUNT_RULES

REVISION_ORDER = ["revised_at", "revision_id"]


def audit_operations(records: DataFrame) -> DataFrame:
    """Return one row per ``metric``, covering key, financial and workflow invariants and status counts."""
    status = F.col("claim_status")
    has_decision_date = F.isnotnull("decision_date")
    violations = {
        "financial_hierarchy_violations": violates_any(HIERARCHY_RULES),
        "negative_amount_rows": violates_any(
            constraints.non_negative(AMOUNT_HIERARCHY)
        ),
        "rejected_claims_with_positive_payment": (
            (status == "REJECTED") & (F.greatest("approved_amount", "paid_amount") > 0)
        ),
        "open_claims_with_decision_date": status.isin(OPEN_STATUSES)
        & has_decision_date,
        "final_claims_without_decision_date": status.isin(FINAL_STATUSES)
        & ~has_decision_date,
    }
    violation_counts = {
        name: F.count_if(condition) for name, condition in violations.items()
    }
    row_metrics = _evaluate_metrics(
        records,
        **{name: (count, count == 0) for name, count in violation_counts.items()}
    )

    row_count = F.zeroifnull(F.sum("count"))
    key_count = F.count("*")
    non_null_key_count = F.count("claim_key")
    key_metrics = _evaluate_metrics(
        records.groupBy("claim_key").count(),
        total_claims=(row_count, row_count > 0),
        unique_claim_keys=(non_null_key_count, non_null_key_count == row_count),
        duplicate_claim_keys=(row_count - key_count, row_count == key_count),
    )

    status_metrics = (
        records.filter(status.isNotNull())
        .groupBy(F.concat(F.lit("status_count_"), F.lower(status)).alias("metric"))
        .agg(*alias_columns(value=F.count("*"), status=F.lit("INFO")))
    )
    return union_by_name([key_metrics, row_metrics, status_metrics])


def find_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions that violate a constraint, with a ``broken_rules`` array."""
    invalid_revisions = revisions.filter(violates_any(RECORD_RULES)).distinct()
    return invalid_revisions.withColumn(
        "broken_rules", constraints.broken_rules(RECORD_RULES)
    )


def find_constraint_violations(revisions: DataFrame) -> DataFrame:
    """Return one row per revision, violated rule and column."""
    invalid_revisions = constraints.find_invalid_rows(revisions, RECORD_RULES)
    return invalid_revisions.select(
        "revision_id", F.inline_outer("broken_rules"), "claim_key"
    ).distinct()


def init_revision_columns(records: DataFrame) -> DataFrame:
    """Build the initial book by adding default revision metadata to operations records."""
    revision_columns = alias_columns(
        action=F.lit("KEPT"),
        revised_at=F.lit(None).cast("timestamp"),
        revision_id=F.lit(None).cast("long"),
    )
    return records.select(*OPERATIONS_COLUMNS, *revision_columns)


def apply_revisions(book: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each claim's latest valid revision if it is newer than the stored version.

    Each row tracks its revision, so the upsert is idempotent and ignores stale or duplicate revisions.
    ``action`` is relative to the initial book: KEPT, UPDATED or INSERTED. Only the book's keys and revision
    metadata are joined for the comparison, so its wide rows avoid a shuffle when there are few upserts.
    """
    valid_revisions = revisions.filter(~violates_any(RECORD_RULES)).select(
        *OPERATIONS_COLUMNS, *REVISION_ORDER
    )
    version = F.struct(*REVISION_ORDER)
    stored_versions = book.select(
        "claim_key", F.col("action").alias("_action"), version.alias("_stamp")
    )
    action = F.when(F.col("_action").isin("KEPT", "UPDATED"), "UPDATED").otherwise(
        "INSERTED"
    )
    upserts = (
        latest_rows(valid_revisions, ["claim_key"], REVISION_ORDER)
        .join(stored_versions, "claim_key", "left")
        .filter(F.isnull("_stamp") | (version > F.col("_stamp")))
        .withColumn("action", action)
        .drop("_action", "_stamp")
    )
    upserts = materialize(upserts, "winning-revisions")
    return union_by_name([book.join(upserts, "claim_key", "left_anti"), upserts])


def summarize_status_transitions(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count valid revisions by status transition and sum the changes in approved and paid amounts.

    A claim's first version is its record in the book; ``from_status`` is null for a new claim.
    """
    tracked_columns = ["claim_status", "approved_amount", "paid_amount"]
    columns = ["claim_key", *REVISION_ORDER, *tracked_columns]
    valid_revisions = materialize(
        revisions.filter(~violates_any(RECORD_RULES)).select(*columns).distinct(),
        "versions",
    )
    baseline = (
        init_revision_columns(records)
        .select(*columns)
        .join(valid_revisions.select("claim_key").distinct(), "claim_key", "left_semi")
    )
    transitions = with_previous_row(
        union_by_name([baseline, valid_revisions]),
        ["claim_key"],
        REVISION_ORDER,
        tracked_columns,
    )
    return (
        transitions.filter("revision_id is not null")
        .groupBy(
            *alias_columns(
                from_status=F.col("previous.claim_status"),
                to_status=F.col("claim_status"),
            )
        )
        .agg(
            *alias_columns(
                revisions=F.count("*"),
                claims=F.countDistinct("claim_key"),
                approved_change=total(
                    F.col("approved_amount") - F.zeroifnull("previous.approved_amount")
                ),
                paid_change=total(
                    F.col("paid_amount") - F.zeroifnull("previous.paid_amount")
                ),
            )
        )
    )


def _evaluate_metrics(rows: DataFrame, **metrics: tuple[Column, Column]) -> DataFrame:
    """Evaluate each metric's value and pass condition in a single aggregation, returning one row per metric."""
    results = (
        F.struct(
            *alias_columns(
                metric=F.lit(name), value=value, status=pass_or_fail(condition)
            )
        )
        for name, (value, condition) in metrics.items()
    )
    return rows.agg(F.array(*results).alias("results")).select(F.inline("results"))
