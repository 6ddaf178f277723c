"""Claim headers for the preparation pipeline, using first non-null values in file order. No claims are held."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.cleaning import standardise_records
from claimwright.claims.gold import LINE_AMOUNTS
from claimwright.claims.lines import claim_key
from claimwright.claims.vocabulary import HEADER_PROVENANCE
from claimwright.functions.calendar import count_days_inclusive
from claimwright.functions.expressions import coalesce_existing
from claimwright.functions.money import total
from claimwright.functions.parsing import coerce_money, parse_date
from claimwright.functions.text import standardise_column
from claimwright.operators.constraints import require_columns
from claimwright.operators.copies import deduplicate_by_digest, with_digest
from claimwright.operators.frames import alias_columns, union_with_label
from claimwright.operators.groups import DistinctCount, SizedGroups
from claimwright.sources.tables import source_columns

REQUIRED_COLUMNS = ("bene_id", "clm_id", "clm_from_dt", "clm_thru_dt")

# Source columns for each field, in priority order. These differ from the lakehouse mappings.
AMOUNT_SOURCES = {
    "claim_payment_amount": ("clm_pmt_amt",),
    "claim_total_charge_amount": ("clm_tot_chrg_amt", "clm_sbmtd_chrg_amt"),
    "line_submitted_charge_amount": ("line_sbmtd_chrg_amt", "rev_cntr_tot_chrg_amt"),
    "line_allowed_amount": ("line_alowd_chrg_amt",),
    "line_payment_amount": ("line_nch_pmt_amt", "rev_cntr_pmt_amt"),
}
CODE_SOURCES = {
    "provider_id": (
        "prvdr_num",
        "org_npi_num",
        "rndrng_physn_npi",
        "at_physn_npi",
        "op_physn_npi",
    ),
    "procedure_code": ("hcpcs_cd", "icd_prcdr_cd1", "prcdr_cd"),
    "diagnosis_code": ("prncpal_dgns_cd", "icd_dgns_cd1", "line_icd_dgns_cd"),
}


def group_cleaned_by_claim(datasets: Mapping[str, DataFrame]) -> SizedGroups:
    """Group each claim type's cleaned rows by claim without repartitioning, to allow map-side aggregation."""
    return _by_claim(datasets, "clm_id")


def clean_and_group_by_claim(
    sources: Mapping[str, DataFrame], order_by: str
) -> SizedGroups:
    """Like ``group_cleaned_by_claim``, but for raw records. Cleaning and header aggregation share one shuffle."""
    # A separate ID column lets group sizes be computed without reading the other columns.
    with_ids = {
        claim_type: df.withColumn("_id", standardise_column("clm_id"))
        for claim_type, df in sources.items()
    }
    claims = _by_claim(
        {
            claim_type: _standardise_with_digest(df, order_by)
            for claim_type, df in with_ids.items()
        },
        "_id",
    ).gathered()
    return claims.transform(
        lambda records: deduplicate_by_digest(
            records, [claims.key], **{order_by: F.min(order_by)}
        )
    )


def build_claim_headers(cleaned: SizedGroups, order_by: str) -> DataFrame:
    """Build one header row per claim type and ID.

    Member, claim amounts, provider and codes each take the first non-null value in ``order_by`` order.
    Rows without an ID are grouped into one claim per type with a null key.
    """

    def first_non_null(field: str) -> Column:
        return F.min_by(field, F.when(F.isnotnull(field), F.col(order_by)))

    from_date = F.min("_from_date")
    thru_date = F.max("_thru_date")
    claims = cleaned.transform(_with_header_fields).aggregate(
        "claim_type",
        "claim_id",
        claim_key=F.concat("claim_type", F.lit("-"), "claim_id"),
        bene_id=first_non_null("bene_id"),
        claim_from_date=from_date,
        claim_thru_date=thru_date,
        service_days=count_days_inclusive(from_date, thru_date),
        claim_payment_amount=first_non_null("claim_payment_amount"),
        claim_total_charge_amount=first_non_null("claim_total_charge_amount"),
        **{f"primary_{code}": first_non_null(code) for code in CODE_SOURCES},
        line_count=F.count("*"),
        unique_provider_count=DistinctCount("provider_id"),
        unique_procedure_count=DistinctCount("procedure_code"),
        **{amount: F.sum(amount) for amount in LINE_AMOUNTS},
        claim_year=F.year(from_date),
        data_provenance=F.lit(HEADER_PROVENANCE),
    )
    return claims.drop(cleaned.key)


def audit_headers(
    headers: DataFrame, cleaned: Mapping[str, DataFrame], checks: DataFrame
) -> DataFrame:
    """Return each claim dataset's failed check count, cleaned row count and header totals for reconciliation."""
    row_counts = {
        claim_type.lower(): df.agg(F.count("*").alias("source_line_rows"))
        for claim_type, df in cleaned.items()
    }
    failures = checks.groupBy("dataset_name").agg(
        F.expr("count_if(status = 'FAIL') as failed_checks")
    )
    totals = headers.groupBy("claim_type").agg(
        *alias_columns(
            dataset_name=F.lower("claim_type"),
            claim_header_rows=F.count("*"),
            unique_claim_keys=F.countDistinct("claim_key"),
            line_count_reconciliation=F.sum("line_count"),
            minimum_claim_date=F.min("claim_from_date"),
            maximum_claim_date=F.max("claim_thru_date"),
            claim_payment_total=total("claim_payment_amount"),
        )
    )
    return (
        failures.join(union_with_label(row_counts, "dataset_name"), "dataset_name")
        .join(totals.drop("claim_type"), "dataset_name", "left")
        .fillna(
            0, ["claim_header_rows", "unique_claim_keys", "line_count_reconciliation"]
        )
    )


def _standardise_with_digest(raw: DataFrame, order_by: str) -> DataFrame:
    standardised = standardise_records(raw, keep=[order_by])
    return with_digest(
        standardised,
        (name for name in source_columns(standardised) if name != order_by),
    )


def _by_claim(datasets: Mapping[str, DataFrame], id_column: str) -> SizedGroups:
    for claim_type, rows in datasets.items():
        require_columns(rows, REQUIRED_COLUMNS, f"The {claim_type.lower()} dataset")
    key = claim_key(F.col("claim_type"), F.col(id_column))
    return SizedGroups.split(
        union_with_label(datasets, "claim_type").withColumn("_claim", key), "_claim"
    )


def _with_header_fields(rows: DataFrame) -> DataFrame:
    sources = AMOUNT_SOURCES | CODE_SOURCES
    typed_columns = {
        "claim_id": F.col("clm_id"),
        "_from_date": parse_date(F.col("clm_from_dt")),
        "_thru_date": parse_date(F.col("clm_thru_dt")),
        **{name: coerce_money(F.col(name)) for name in AMOUNT_SOURCES},
    }
    string_columns = {
        name: coalesce_existing(rows.columns, sources[name]) for name in sources
    }
    return rows.withColumns(string_columns).withColumns(typed_columns)
