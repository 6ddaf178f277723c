"""Operations star schema: seven dimensions, the claim fact table, a denormalised view and data quality checks.

The joins here have no broadcast hints. Dimensions are stored tables with size statistics, so Spark broadcasts
the small ones and shuffles the rest, splitting skewed member or provider keys across several tasks.
"""

from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.book import AMOUNT_RULES, HIERARCHY_RULES
from claimwright.claims.vocabulary import (
    OPEN_STATUSES,
    OPERATIONS_COLUMNS,
    OPERATIONS_DATES,
    OPTIONAL_OPERATIONS_COLUMNS,
)
from claimwright.functions.calendar import date_key, month_name, year_month
from claimwright.functions.expressions import decode
from claimwright.operators.constraints import violates_any, key_violations, pass_or_fail
from claimwright.operators.frames import alias_columns, union_by_name
from claimwright.operators.keys import with_surrogate_key


class Dimension(NamedTuple):
    """A dimension's source column in the operations records, its natural key and its surrogate key."""

    source: str
    natural_key: str
    key: str


FACT = "fact_claim"
DATE_DIMENSION = "dim_date"
POLICY_DIMENSION = "dim_policy"
POLICY_PARENTS = ("dim_plan", "dim_beneficiary")
DIMENSIONS = {
    "dim_plan": Dimension("plan_id", "plan_id", "plan_key"),
    "dim_claim_status": Dimension("claim_status", "claim_status", "claim_status_key"),
    "dim_denial_reason": Dimension(
        "denial_reason", "denial_reason", "denial_reason_key"
    ),
    "dim_provider": Dimension("primary_provider_id", "provider_id", "provider_key"),
    "dim_beneficiary": Dimension("bene_id", "bene_id", "beneficiary_key"),
    POLICY_DIMENSION: Dimension("policy_id", "policy_id", "policy_key"),
}
ALL_DIMENSIONS = (DATE_DIMENSION, *DIMENSIONS)
_LARGE_DIMENSIONS = ("dim_provider", "dim_beneficiary", POLICY_DIMENSION)

# Sort order of claim statuses in the warehouse; unlisted statuses sort last.
STATUS_ORDER = {
    "APPROVED": 1,
    "PARTIALLY_APPROVED": 2,
    "PENDING": 3,
    "MANUAL_REVIEW": 4,
    "REJECTED": 5,
}
FALLBACK_STATUS_ORDER = 99

RECONCILED_AMOUNTS = ("billed_amount", "approved_amount", "paid_amount")

OVERVIEW_COLUMNS = (
    "claim_key",
    "claim_fact_key",
    "claim_id",
    "claim_type",
    "bene_id",
    "policy_id",
    "plan_id",
    "provider_id",
    "claim_status",
    "status_group",
    "is_open",
    "denial_reason",
    "submission_date",
    "decision_date",
    "payment_date",
    "submission_year",
    "submission_month",
    "payment_status",
    "preauth_status",
    "review_priority",
    "queue_name",
    "adjuster_id",
    "billed_amount",
    "eligible_amount",
    "approved_amount",
    "paid_amount",
    "estimated_leakage_amount",
    "turnaround_days",
    "sla_target_days",
    "sla_breach_flag",
    "manual_review_flag",
    "duplicate_indicator",
    "high_cost_flag",
    "fraud_alert_flag",
    "provider_risk_score",
)


def build_new_dimension_rows(
    name: str, operations_df: DataFrame, existing_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the dimension rows missing for ``operations_df``, with surrogate keys above the current maximum.

    New policies reference the beneficiary and plan dimensions, so those two must be loaded first.
    """
    if name == DATE_DIMENSION:
        return _build_new_date_rows(operations_df, existing_dims.get(name))
    source, natural_key, key = DIMENSIONS[name]
    if name == POLICY_DIMENSION:
        first_claim = F.min_by(F.struct("bene_id", "plan_id"), "claim_key").alias(
            "first_claim"
        )
        new_rows_df = (
            operations_df.groupBy(source)
            .agg(first_claim)
            .select(natural_key, "first_claim.*")
        )
    else:
        new_rows_df = operations_df.select(F.col(source).alias(natural_key)).distinct()
    new_rows_df = new_rows_df.filter(F.isnotnull(natural_key))
    max_key = F.lit(0)
    if name in existing_dims:
        new_rows_df = new_rows_df.join(existing_dims[name], natural_key, "left_anti")
        max_key = existing_dims[name].agg(F.zeroifnull(F.max(key))).scalar()

    if name == POLICY_DIMENSION:
        for parent in POLICY_PARENTS:
            new_rows_df = _lookup_surrogate_key(
                new_rows_df, existing_dims[parent], DIMENSIONS[parent]
            )
    elif name == "dim_claim_status":
        new_rows_df = new_rows_df.withColumns(_status_attributes())
    return with_surrogate_key(new_rows_df, natural_key, key, max_key)


def list_dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the members of all non-date dimensions, including each policy's beneficiary and plan IDs."""
    parent_dims = {name: dimensions[name] for name in POLICY_PARENTS}
    tables = {
        **dimensions,
        POLICY_DIMENSION: join_dimensions(dimensions[POLICY_DIMENSION], parent_dims),
    }
    extra_cols = {
        POLICY_DIMENSION: ["bene_id", "plan_id"],
        "dim_claim_status": ["status_group", "sort_order"],
    }
    members_df = union_by_name(
        tables[name].select(
            *alias_columns(
                dimension=F.lit(name.removeprefix("dim_")),
                natural_key=F.col(natural_key),
            ),
            F.col(key).alias("surrogate_key"),
            "first_load",
            *extra_cols.get(name, []),
        )
        for name, (_, natural_key, key) in DIMENSIONS.items()
    )
    return members_df.select(
        "dimension",
        "natural_key",
        "surrogate_key",
        "first_load",
        *chain(*extra_cols.values()),
    )


def build_fact_table(
    staging_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each claim's six dates and six natural keys with dimension keys, dropping claims that fail a lookup.

    Only four columns are joined to the dimensions too large to broadcast, so the wide rows are shuffled at most once.
    """
    large_dim_cols = [DIMENSIONS[name].source for name in _LARGE_DIMENSIONS]
    keys_df = staging_df.select("claim_key", *large_dim_cols)
    claims_df = staging_df.select(*OPERATIONS_COLUMNS).drop(*large_dim_cols)
    for date_col in OPERATIONS_DATES:
        dates_df = dimensions[DATE_DIMENSION].withColumnRenamed(
            "date_key", f"{date_col}_key"
        )
        claims_df = _lookup_surrogate_key(
            claims_df, dates_df, Dimension(date_col, "full_date", f"{date_col}_key")
        )
    for name, dimension in DIMENSIONS.items():
        if name in _LARGE_DIMENSIONS:
            keys_df = _lookup_surrogate_key(keys_df, dimensions[name], dimension)
        else:
            claims_df = _lookup_surrogate_key(claims_df, dimensions[name], dimension)
    fact_keys_df = with_surrogate_key(keys_df, "claim_key", "claim_fact_key")
    return fact_keys_df.join(claims_df, "claim_key").withColumn(
        "amounts_ok", ~violates_any(AMOUNT_RULES)
    )


def claim_overview(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one denormalised row per claim, with the IDs, statuses and dates from its dimensions."""
    claims_df = fact_df
    for date_col in ("decision_date", "payment_date"):
        dates_df = dimensions[DATE_DIMENSION].selectExpr(
            f"date_key as {date_col}_key", f"full_date as {date_col}"
        )
        claims_df = claims_df.join(dates_df, f"{date_col}_key", "left")
    return join_dimensions(claims_df, dimensions).select(*OVERVIEW_COLUMNS)


def join_dimensions(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join the given dimensions' attributes to the fact table. The date dimension joins on submission date."""
    joined_df = fact_df
    for name, dim_df in dimensions.items():
        if name == DATE_DIMENSION:
            join_key = "submission_date_key"
            attributes_df = dim_df.selectExpr(
                f"date_key as {join_key}",
                "full_date as submission_date",
                "calendar_year as submission_year",
                "year_month as submission_month",
            )
        else:
            _, natural_key, join_key = DIMENSIONS[name]
            extra_cols = (
                ["status_group", "is_open"] if name == "dim_claim_status" else []
            )
            attributes_df = dim_df.select(join_key, natural_key, *extra_cols)
        joined_df = joined_df.join(attributes_df, join_key, "left")
    return joined_df


def validate_star(
    staging_df: DataFrame, fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Run five checks of the star schema against staging and return the number of ``violations`` for each.

    The two tables are unioned and aggregated by claim key, so duplicate keys can't cause a join fan-out.
    """
    staged_df = staging_df.select(
        "claim_key", *RECONCILED_AMOUNTS, F.lit(False).alias("in_fact")
    )
    loaded_df = _with_referential_integrity_flag(fact_df, dimensions).select(
        "claim_key",
        *RECONCILED_AMOUNTS,
        *alias_columns(
            in_fact=F.lit(True),
            disordered=violates_any(HIERARCHY_RULES),
            unlinked=~F.col("sound_links"),
        ),
    )
    amounts_differ = " or ".join(
        f"min({amount}) != max({amount})" for amount in RECONCILED_AMOUNTS
    )
    per_claim_df = (
        union_by_name([staged_df, loaded_df])
        .groupBy("claim_key")
        .agg(
            *alias_columns(
                staged=F.count_if(~F.col("in_fact")),
                loaded=F.count_if("in_fact"),
                differs=F.expr(amounts_differ),
                disordered=F.count_if("disordered"),
                unlinked=F.count_if("unlinked"),
            )
        )
    )
    checks = {
        "ROW_COUNT": F.expr("abs(sum(staged - loaded))"),
        "DUPLICATE_KEYS": F.expr("count_if(staged > 1 or loaded > 1)"),
        "RECONCILIATION": F.expr("count_if(staged = 0 or loaded = 0 or differs)"),
        "HIERARCHY": F.sum("disordered"),
        "RELATIONSHIPS": F.sum("unlinked"),
    }
    totals_df = per_claim_df.agg(
        *alias_columns(staged_rows=F.sum("staged"), fact_rows=F.sum("loaded"), **checks)
    ).fillna(0)
    passed = F.expr("violations = 0 and (check_name != 'ROW_COUNT' or staged_rows > 0)")
    results_df = totals_df.unpivot(
        ["staged_rows", "fact_rows"], list(checks), "check_name", "violations"
    )
    return results_df.select(
        "check_name", "violations", "fact_rows", pass_or_fail(passed).alias("status")
    )


def check_keys(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Report the violations of each unique and foreign key constraint in the star schema."""
    unique_keys = [(FACT, "claim_fact_key"), (FACT, "claim_key")]
    unique_keys += [(DATE_DIMENSION, "date_key"), (DATE_DIMENSION, "full_date")]
    foreign_keys = {
        (FACT, f"{date_col}_key"): (DATE_DIMENSION, "date_key")
        for date_col in OPERATIONS_DATES
    }
    for name, (_, natural_key, key) in DIMENSIONS.items():
        unique_keys += [(name, key), (name, natural_key)]
        foreign_keys[FACT, key] = (name, key)
        if name in POLICY_PARENTS:
            foreign_keys[POLICY_DIMENSION, key] = (name, key)
    return key_violations({FACT: fact_df, **dimensions}, unique_keys, foreign_keys)


def _build_new_date_rows(
    operations_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    date_col = F.col("full_date")
    dates_df = (
        operations_df.select(F.explode(F.array(*OPERATIONS_DATES)).alias("full_date"))
        .dropna()
        .distinct()
    )
    if existing_df is not None:
        dates_df = dates_df.join(existing_df, "full_date", "left_anti")
    return dates_df.select(
        *alias_columns(
            date_key=date_key(date_col),
            full_date=date_col,
            calendar_year=F.year(date_col),
            calendar_quarter=F.quarter(date_col),
            month_number=F.month(date_col),
            month_name=month_name(date_col),
            year_month=year_month(date_col),
            day_of_week_name=F.date_format(date_col, "EEEE"),
            is_weekend=F.weekday(date_col) >= 5,
        )
    )


def _status_attributes() -> dict[str, Column]:
    is_open = F.col("claim_status").isin(OPEN_STATUSES)
    return {
        "status_group": F.when(is_open, "OPEN").otherwise("CLOSED"),
        "sort_order": decode("claim_status", STATUS_ORDER).otherwise(
            FALLBACK_STATUS_ORDER
        ),
        "is_open": is_open,
    }


def _lookup_surrogate_key(
    df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace a column with its surrogate key. Unmatched rows are dropped unless the column is optional and null."""
    source, natural_key, key = dimension
    lookup_df = dim_df.selectExpr(f"{natural_key} as {source}", key)
    if source not in OPTIONAL_OPERATIONS_COLUMNS:
        return df.join(lookup_df, source).drop(source)
    return (
        df.join(lookup_df, source, "left")
        .filter(f"{source} is null or {key} is not null")
        .drop(source)
    )


def _with_referential_integrity_flag(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag whether all required dimension rows exist and the claim's beneficiary and plan match its policy's."""
    conditions = ["policy_member = beneficiary_key", "policy_plan = plan_key"]
    for name in ("dim_plan", "dim_claim_status", "dim_provider", "dim_beneficiary"):
        key = DIMENSIONS[name].key
        fact_df = fact_df.join(
            dimensions[name].selectExpr(key, f"true as in_{name}"), key, "left"
        )
        conditions.append(f"in_{name}")
    policies_df = dimensions[POLICY_DIMENSION].selectExpr(
        "policy_key", "beneficiary_key as policy_member", "plan_key as policy_plan"
    )
    has_valid_references = F.expr(f"({' and '.join(conditions)}) is true")
    return fact_df.join(policies_df, "policy_key", "left").withColumn(
        "sound_links", has_valid_references
    )
