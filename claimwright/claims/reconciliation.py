"""Reconcile independently built tables and report their discrepancies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import CLAIM_TYPES, UNKNOWN_PROVIDER
from claimwright.functions.calendar import count_days_inclusive
from claimwright.functions.money import MONEY_TOTAL_TYPE, sum_or_zero
from claimwright.operators.constraints import linked_rows, pass_or_fail
from claimwright.operators.frames import alias_columns, union_by_name


def reconcile_gold(silver: DataFrame, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Run ten Gold-to-Silver and internal consistency checks, computing each side from its own table."""
    facts = gold["fact_claim"]
    claim_count = F.count("*")
    total_payment = F.sum("claim_payment_amount")

    def count_lines_by_type(line_count: Column) -> dict[str, Column]:
        return {
            f"LINES_{kind}": F.sum(F.when(F.col("claim_type") == kind, line_count))
            for kind in CLAIM_TYPES
        }

    expected = [
        _compute_metrics(silver, **count_lines_by_type(F.lit(1))),
        _compute_metrics(
            facts,
            PAYMENT_MONTHLY=total_payment,
            PAYMENT_PROVIDER=total_payment,
            FACT_KEYS=claim_count,
            PROVIDER_LINKS=claim_count,
            DATE_LINKS=claim_count,
            FACT_RULES=claim_count,
            DATE_COVERAGE=count_days_inclusive(
                F.min("claim_from_date"), F.max("claim_thru_date")
            ),
        ),
    ]
    provider_links = linked_rows(
        facts, "primary_provider_key", gold["dim_provider"], "provider_key"
    )
    actual = [
        _compute_metrics(
            facts,
            **count_lines_by_type(F.col("line_count")),
            FACT_RULES=F.expr(
                "count_if(line_count > 0 and claim_from_date <= claim_thru_date)"
            ),
        ),
        _compute_metrics(facts, FACT_KEYS=F.countDistinct("claim_key")),
        _compute_metrics(gold["monthly_claims"], PAYMENT_MONTHLY=total_payment),
        _compute_metrics(gold["provider_claims"], PAYMENT_PROVIDER=total_payment),
        _compute_metrics(provider_links, PROVIDER_LINKS=F.sum("rows")),
        _compute_metrics(
            linked_rows(facts, "date_key", gold["dim_date"], "date_key"),
            DATE_LINKS=F.sum("rows"),
        ),
        _compute_metrics(gold["dim_date"], DATE_COVERAGE=F.count("*")),
    ]
    metrics = [
        union_by_name(expected).toDF("check_name", "expected"),
        union_by_name(actual).toDF("check_name", "actual"),
    ]
    aggregates = alias_columns(
        expected=sum_or_zero("expected"), actual=sum_or_zero("actual")
    )
    checks = union_by_name(metrics).groupBy("check_name").agg(*aggregates)
    return checks.withColumn(
        "status", pass_or_fail(F.col("expected") == F.col("actual"))
    )


def reconcile_headers(facts: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare each claim's line count and payment between the Gold fact table and the preparation headers."""

    def select_with_prefix(claims: DataFrame, prefix: str) -> DataFrame:
        return claims.selectExpr(
            "claim_key",
            f"line_count as {prefix}_lines",
            f"claim_payment_amount as {prefix}_payment",
        )

    outcome = (
        F.when(F.isnull("header_lines"), "ONLY_GOLD")
        .when(F.isnull("gold_lines"), "ONLY_HEADER")
        .when(
            F.expr("gold_lines = header_lines and gold_payment = header_payment"),
            "MATCH",
        )
        .otherwise("DIFFERENT")
    )
    joined = select_with_prefix(facts, "gold").join(
        select_with_prefix(headers, "header"), "claim_key", "full"
    )
    return joined.filter("claim_key is not null").select(
        "claim_key",
        outcome.alias("outcome"),
        "gold_lines",
        "header_lines",
        "gold_payment",
        "header_payment",
    )


def reconcile_book(book: DataFrame, facts: DataFrame) -> DataFrame:
    """Return claims that differ between the operations book and the Gold fact table, each with its first issue."""

    def select_as_struct(
        claims: DataFrame, struct_name: str, payment_column: str
    ) -> DataFrame:
        fields = alias_columns(
            payment=F.col(payment_column),
            dates=F.struct("claim_from_date", "claim_thru_date"),
            provider=F.coalesce("primary_provider_id", F.lit(UNKNOWN_PROVIDER)),
        )
        return claims.select("claim_key", F.struct(*fields).alias(struct_name))

    source, booked = F.col("source"), F.col("booked")
    issue = (
        F.when(source.isNull(), "NOT_IN_SOURCE")
        .when(booked.isNull(), "NOT_IN_OPERATIONS")
        .when(~source.payment.eqNullSafe(booked.payment), "PAYMENT")
        .when(source.dates != booked.dates, "DATES")
        .when(source.provider != booked.provider, "PROVIDER")
    )
    joined = select_as_struct(facts, "source", "claim_payment_amount").join(
        select_as_struct(book, "booked", "source_cms_payment_amount"),
        "claim_key",
        "full",
    )
    output_columns = alias_columns(
        issue=issue,
        source_payment=source.payment,
        booked_payment=booked.payment,
        difference=F.zeroifnull(booked.payment) - F.zeroifnull(source.payment),
    )
    return joined.select("claim_key", *output_columns).filter("issue is not null")


def _compute_metrics(table: DataFrame, **aggregates: Column) -> DataFrame:
    """Evaluate named aggregates in one pass and unpivot them into one row per metric."""
    metrics = table.agg(
        *(
            aggregate.cast(MONEY_TOTAL_TYPE).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    return metrics.unpivot([], list(aggregates), "check_name", "figure")
