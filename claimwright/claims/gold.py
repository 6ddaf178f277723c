"""Gold layer: the claim fact table, date and provider dimensions, summary tables and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.lines import CLAIM_FIELDS, extract_claim_id, aggregate_by_claim
from claimwright.claims.vocabulary import GOLD_PROVENANCE
from claimwright.functions.calendar import (
    date_key,
    count_days_inclusive,
    explode_date_range,
    year_month,
)
from claimwright.functions.money import ratio, total
from claimwright.operators.frames import alias_columns
from claimwright.operators.groups import DistinctCount, SizedGroups
from claimwright.operators.ordering import top_rows

LINE_AMOUNTS = (
    "line_submitted_charge_amount",
    "line_allowed_amount",
    "line_payment_amount",
)
FIRST_LINE_FIELDS = ("provider_key", "provider_id", "procedure_code", "diagnosis_code")

ALL = "ALL"


def build_claim_facts(lines: SizedGroups) -> DataFrame:
    """Aggregate cleaned lines to one row per claim, excluding held claims.

    The payment and total charge repeat on every line and are counted once; line amounts are summed. The
    primary provider and codes come from the lowest-numbered line. Validation runs in the same
    aggregation, which avoids joining claim-level validation results back to the lines.
    """
    return build_facts_with_hold_flag(lines).filter("not held").drop("held")


def build_facts_with_hold_flag(lines: SizedGroups, **evidence: Column) -> DataFrame:
    """Build one fact row per claim, with a ``held`` flag and any extra line aggregates in ``evidence``.

    Claim and provider IDs are parsed from their keys to avoid shuffling both the ID and the key.
    """
    header_aggs = {field: F.max(field) for field in CLAIM_FIELDS}
    line_aggs = {
        "unique_provider_count": DistinctCount("provider_key"),
        "unique_procedure_count": DistinctCount("procedure_code"),
        **{amount: F.sum(amount) for amount in LINE_AMOUNTS},
        **{
            f"primary_{field}": F.min_by(field, "line_number")
            for field in FIRST_LINE_FIELDS
        },
    }
    line_aggs["primary_provider_id"] = parse_provider_key(
        line_aggs["primary_provider_key"]
    )["provider_id"]
    derived_columns = alias_columns(
        claim_year=F.year("claim_from_date"),
        claim_month=year_month("claim_from_date"),
        service_days=count_days_inclusive("claim_from_date", "claim_thru_date"),
        date_key=date_key("claim_from_date"),
        data_provenance=F.lit(GOLD_PROVENANCE),
    )
    claims = aggregate_by_claim(
        lines, "claim_type", **header_aggs, **line_aggs, **evidence
    )
    id_columns = [
        "claim_key",
        "claim_type",
        extract_claim_id(F.col("claim_key"), F.col("claim_type")).alias("claim_id"),
    ]
    return claims.select(
        *id_columns,
        *header_aggs,
        "line_count",
        *line_aggs,
        *derived_columns,
        "held",
        *evidence,
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest service date."""
    date_range = facts.agg(
        *alias_columns(first=F.min("claim_from_date"), last=F.max("claim_thru_date"))
    )
    day = F.col("full_date")
    return date_range.select(
        explode_date_range(F.col("first"), F.col("last")).alias("full_date")
    ).select(
        *alias_columns(
            date_key=date_key(day),
            full_date=day,
            calendar_year=F.year(day),
            calendar_month=F.month(day),
            year_month=year_month(day),
        )
    )


def build_provider_dimension(accepted_lines: DataFrame) -> DataFrame:
    """Return the distinct providers on accepted lines with their ID types, including UNKNOWN."""
    return accepted_lines.select(
        "provider_key", "provider_id", "provider_id_type"
    ).distinct()


def monthly_claims(facts: DataFrame) -> DataFrame:
    """Aggregate claim and line counts, payments and charges by service month and claim type."""
    return facts.groupBy("claim_month", "claim_type").agg(
        *alias_columns(
            claim_count=F.count("*"),
            line_count=F.sum("line_count"),
            claim_payment_amount=total("claim_payment_amount"),
            claim_total_charge_amount=total("claim_total_charge_amount"),
        )
    )


def provider_claims(facts: DataFrame) -> DataFrame:
    """Aggregate claim counts and payments by primary provider and claim type."""
    return facts.groupBy("primary_provider_key", "claim_type").agg(
        *alias_columns(
            claim_count=F.count("*"), claim_payment_amount=total("claim_payment_amount")
        )
    )


def with_average_payment(monthly: DataFrame) -> DataFrame:
    """Add the average payment per claim to the monthly summary."""
    return monthly.withColumn(
        "average_payment_per_claim",
        ratio(F.col("claim_payment_amount"), F.col("claim_count")),
    )


def parse_provider_key(provider_key: Column | str) -> dict[str, Column]:
    """Split a provider key into its ID type and ID, avoiding a join to the provider dimension."""
    parts = F.split(provider_key, ":", 2)
    return {"provider_id_type": F.get(parts, 0), "provider_id": F.get(parts, 1)}


def get_top_providers(provider_summary: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` provider and claim type pairs by payment."""
    sort_order = [F.desc("claim_payment_amount"), "primary_provider_key", "claim_type"]
    return top_rows(provider_summary, sort_order, count).select(
        "position",
        *alias_columns(**parse_provider_key("primary_provider_key")),
        "claim_type",
        "claim_count",
        "claim_payment_amount",
    )


def measures(facts: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Aggregate the dashboard measures (claims, lines, payment, average payment) by the given dimensions."""
    return facts.groupBy(*dimensions).agg(
        *_measure_columns(F.count("*"), "line_count", "claim_payment_amount")
    )


def build_measures_cube(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the measures for every subset of dimensions, labelling rolled-up dimensions ALL.

    A cube replicates each input row per grouping set, so claims are pre-aggregated to its finest grain.
    """
    labels = {
        f"_{name}": F.when(F.grouping(name) == 1, ALL).otherwise(
            F.col(name).cast("string")
        )
        for name in dimensions
    }
    pre_aggregated = measures(facts, *dimensions)
    cube = pre_aggregated.cube(*dimensions).agg(
        *alias_columns(**labels),
        *_measure_columns(F.sum("claim_count"), "claim_lines", "claim_payment"),
    )
    return cube.drop(*dimensions).withColumnsRenamed(dict(zip(labels, dimensions)))


def _measure_columns(claims: Column, lines: str, payment: str) -> list[Column]:
    return alias_columns(
        claim_count=claims,
        claim_lines=F.sum(lines),
        claim_payment=total(payment),
        average_payment=ratio(F.sum(payment), claims),
    )
