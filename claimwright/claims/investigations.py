"""Payment integrity checks: duplicate billing, hospital stays, overpayments, inflated charges and linked providers."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import UNKNOWN_PROVIDER
from claimwright.functions.calendar import count_days_inclusive
from claimwright.functions.money import total
from claimwright.functions.parsing import parse_date
from claimwright.functions.text import normalized
from claimwright.operators.components import component_roots
from claimwright.operators.frames import alias_columns, union_with_label
from claimwright.operators.joins import join_lookup
from claimwright.operators.ordering import with_previous_row
from claimwright.operators.quantiles import exact_quantile
from claimwright.sources.scratch import materialize


def find_suspected_duplicates(records: DataFrame, within_days: int = 3) -> DataFrame:
    """Find claims starting at most ``within_days`` after one with the same type, member, provider and billed amount.

    Each claim is compared only with the previous one, so a sequence of n duplicates yields n - 1 rows.
    """
    match_keys = ["claim_type", "bene_id", "primary_provider_id", "billed_amount"]
    order_by = ["claim_from_date", "claim_key"]
    claims = records.filter(F.col("primary_provider_id") != UNKNOWN_PROVIDER)
    claims = claims.select(*match_keys, *order_by, "paid_amount", "duplicate_indicator")
    return (
        with_previous_row(claims, match_keys, order_by, [*order_by, "paid_amount"])
        .selectExpr(
            "claim_key",
            "previous.claim_key as earlier_claim_key",
            "datediff(claim_from_date, previous.claim_from_date) as days_apart",
            "billed_amount",
            "paid_amount",
            "duplicate_indicator",
            "paid_amount > 0 and previous.paid_amount > 0 as both_paid",
        )
        .filter(F.col("days_apart") <= within_days)
    )


def build_hospital_stays(facts: DataFrame, readmission_days: int = 30) -> DataFrame:
    """Merge each member's overlapping or next-day claims into stays, and flag stays followed by a readmission.

    Claims are pre-aggregated by start date, so the window sorts at most one row per member and day.
    """
    daily_claims = facts.groupBy("bene_id", "claim_from_date").agg(
        *alias_columns(
            ends=F.max("claim_thru_date"),
            claims=F.count("*"),
            payment=F.sum("claim_payment_amount"),
        )
    )
    member_window = Window.partitionBy("bene_id").orderBy("claim_from_date")
    previous_max_end = F.max("ends").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stays = (
        daily_claims.withColumn(
            "after_gap", F.datediff("claim_from_date", previous_max_end) > 1
        )
        .withColumn("stay", F.count_if("after_gap").over(member_window))
        .groupBy("bene_id", "stay")
        .agg(
            *alias_columns(
                admission_date=F.min("claim_from_date"),
                discharge_date=F.max("ends"),
                stay_days=count_days_inclusive(F.min("claim_from_date"), F.max("ends")),
                claim_count=F.sum("claims"),
                claim_payment_amount=total("payment"),
            )
        )
    )
    next_admission = F.lead("admission_date").over(
        Window.partitionBy("bene_id").orderBy("stay")
    )
    return (
        stays.withColumn(
            "days_to_next_stay", F.datediff(next_admission, "discharge_date")
        )
        .withColumn(
            "readmitted",
            F.coalesce(F.col("days_to_next_stay") <= readmission_days, F.lit(False)),
        )
        .drop("stay")
    )


def find_overpayments(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Find paid claims for service after a member's death (AFTER_DEATH) or outpatient care in a stay (DURING_STAY).

    Hospital stays are exploded by month, so each claim joins only to its member's stays in that month.
    """
    output_columns = [
        "claim_type",
        "bene_id",
        "primary_provider_key",
        "claim_from_date",
    ]
    claims = materialize(
        facts.select(
            "claim_key", *output_columns, "claim_thru_date", "claim_payment_amount"
        ),
        "claims",
    )
    paid_claims = claims.filter("claim_payment_amount > 0")

    death_records = history.select(
        "bene_id", parse_date(F.col("bene_death_dt")).alias("day")
    ).dropna()
    death_dates = death_records.groupBy("bene_id").agg(
        F.max("day").alias("evidence_date")
    )
    stays = build_hospital_stays(claims.filter("claim_type = 'INPATIENT'")).selectExpr(
        "bene_id",
        "admission_date as evidence_date",
        "discharge_date",
        "explode(sequence(trunc(admission_date, 'month'), discharge_date, interval 1 month)) as month",
    )
    visits = paid_claims.filter("claim_type = 'OUTPATIENT'").withColumn(
        "month", F.trunc("claim_from_date", "month")
    )
    candidates_by_reason = {
        "AFTER_DEATH": join_lookup(paid_claims, death_dates, ["bene_id"], "inner"),
        "DURING_STAY": visits.join(stays, ["bene_id", "month"]).filter(
            "claim_from_date < discharge_date"
        ),
    }
    overpayments = union_with_label(candidates_by_reason, "reason").filter(
        "claim_from_date > evidence_date"
    )
    return overpayments.select(
        "claim_key", "reason", *output_columns, "evidence_date", "claim_payment_amount"
    )


def benchmark_provider_charges(accepted_lines: DataFrame) -> DataFrame:
    """Compare each provider's line charges with the exact median charges for the same procedures."""
    charge = F.col("charge")
    line_count = F.col("lines")
    median = F.col("median")
    charges = accepted_lines.selectExpr(
        "provider_key", "procedure_code", "line_submitted_charge_amount as charge"
    )
    charges = charges.filter("procedure_code is not null and charge > 0")
    charge_counts = materialize(
        charges.groupBy(*charges.columns).agg(F.count("*").alias("lines")), "prices"
    )

    medians = exact_quantile(
        charge_counts, ["procedure_code"], "charge", Decimal("0.5"), weight="lines"
    )
    medians = medians.select(
        "procedure_code", F.col("quantile").cast("decimal(19,3)").alias("median")
    )
    weight = line_count.cast("decimal(18,0)")
    charged_amount = F.sum(charge * weight)
    benchmark_amount = F.sum(median * weight)
    return (
        join_lookup(charge_counts, medians, ["procedure_code"])
        .groupBy("provider_key")
        .agg(
            *alias_columns(
                line_count=F.sum(line_count),
                charged_amount=charged_amount,
                benchmark_amount=benchmark_amount,
                charge_ratio=charged_amount.cast("double")
                / benchmark_amount.cast("double"),
                lines_over_double=F.sum(
                    F.when(charge > median * 2, line_count).otherwise(0)
                ),
            )
        )
    )


def find_affiliation_groups(records: DataFrame) -> DataFrame:
    """Group the billing organisations in carrier records that share physicians, directly or transitively.

    Each of a physician's organisations is linked only to the one with the lowest NPI (the anchor). This gives
    the same connected components as linking all pairs, with one edge per affiliation.
    """
    npis = records.select(
        *alias_columns(
            node=normalized("org_npi_num"), physician=normalized("prf_physn_npi")
        )
    )
    affiliations = materialize(
        npis.filter("node is not null").distinct(), "affiliations"
    )
    anchors = (
        affiliations.dropna().groupBy("physician").agg(F.min("node").alias("anchor"))
    )
    edges = join_lookup(affiliations, anchors, ["physician"])

    # Count each physician only at their anchor to avoid double counting within a group.
    physician_counts = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("anchor")).alias("physicians")
    )
    organisations = physician_counts.join(
        component_roots(edges, "node", "anchor"), "node", "left"
    ).select(
        *alias_columns(org_npi_num=F.col("node"), group_id=F.coalesce("root", "node")),
        "physicians"
    )
    group_sizes = organisations.groupBy("group_id").agg(
        *alias_columns(
            group_organisations=F.count("*"), group_physicians=F.sum("physicians")
        )
    )
    return join_lookup(organisations.drop("physicians"), group_sizes, ["group_id"])
