"""Parse raw records into typed claim lines, and validate them to decide which claims are held.

Records that are identical after normalisation are deduplicated into one *clean line*. A claim is *held* if
it has an invalid line, a duplicate line number, or conflicting values in a claim-level field. The lines of
all other claims are *accepted*.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import LINE_COLUMN, REQUIRED_COLUMNS, UNKNOWN
from claimwright.errors import SourceError
from claimwright.functions.expressions import coalesce_existing, sql_name, sql_text
from claimwright.functions.parsing import parse_date, parse_int, parse_money
from claimwright.functions.text import normalized, normalized_sql
from claimwright.operators.changes import IS_NEW, diff_tagged_rows
from claimwright.operators.constraints import require_columns
from claimwright.operators.copies import (
    deduplicate_by_digest,
    split_duplicate_candidates,
    repeating_groups,
    with_digest,
)
from claimwright.operators.frames import (
    lower_case_columns,
    union_by_name,
    union_with_label,
    filter_without_pushdown,
)
from claimwright.operators.groups import DistinctCount, Figure, SizedGroups
from claimwright.sources.scratch import materialize
from claimwright.sources.tables import source_columns

LINE_KEY = ["claim_key", "line_number"]
_CLAIM_KEY_COLUMNS = ("claim_key", "claim_type")

# Source columns for each field, in order of precedence. Each claim type has only some of them.
AMOUNT_SOURCES = {
    "claim_payment_amount": ("clm_pmt_amt",),
    "claim_total_charge_amount": (
        "clm_tot_chrg_amt",
        "nch_carr_clm_sbmtd_chrg_amt",
        "clm_sbmtd_chrg_amt",
    ),
    "line_submitted_charge_amount": ("line_sbmtd_chrg_amt", "rev_cntr_tot_chrg_amt"),
    "line_allowed_amount": ("line_alowd_chrg_amt",),
    "line_payment_amount": (
        "line_nch_pmt_amt",
        "rev_cntr_pmt_amt_amt",
        "rev_cntr_pmt_amt",
    ),
}
FACILITY_SOURCES = ("prvdr_num",)
NPI_SOURCES = ("org_npi_num", "prf_physn_npi", "rndrng_physn_npi", "at_physn_npi")
PROCEDURE_SOURCES = ("hcpcs_cd", "icd_prcdr_cd1")
DIAGNOSIS_SOURCES = ("prncpal_dgns_cd", "icd_dgns_cd1", "line_icd_dgns_cd")

# Claim-level fields repeated on every line, mapped to the names of their distinct-count columns.
CLAIM_FIELDS = {
    "bene_id": "bene_ids",
    "claim_from_date": "from_dates",
    "claim_thru_date": "thru_dates",
    "claim_payment_amount": "payments",
    "claim_total_charge_amount": "total_charges",
}

_DERIVED_COLUMNS = (
    "claim_type",
    "claim_key",
    "claim_id",
    "line_number",
    "claim_from_date",
    "claim_thru_date",
    *AMOUNT_SOURCES,
    "provider_id",
    "provider_id_type",
    "provider_key",
    "procedure_code",
    "diagnosis_code",
    "negative_payment_flag",
    "errors",
    "row_hash",
    "line_count",
    "held",
)


def require_claim_columns(records: DataFrame, claim_type: str) -> None:
    """Raise if the claim type is unknown or any of its required columns is missing."""
    if claim_type not in LINE_COLUMN:
        raise SourceError(
            f"Unknown claim type {claim_type!r}; expected one of {', '.join(LINE_COLUMN)}"
        )
    require_columns(
        records,
        [*REQUIRED_COLUMNS, LINE_COLUMN[claim_type]],
        f"The {claim_type.lower()} source",
    )


def claim_key(claim_type: Column, claim_id: Column) -> Column:
    """Build a key from the claim type and id. Lines without an id share the claim type as their key."""
    return F.concat_ws("-", claim_type, claim_id)


def extract_claim_id(key: Column, claim_type: Column) -> Column:
    """Extract the claim id from a ``claim_key``."""
    return F.nullif(F.substr(key, F.length(claim_type) + 2), F.lit(""))


def union_claim_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw sources keyed by claim type, adding ``claim_type`` and ``claim_key``."""
    for claim_type, raw_df in sources.items():
        require_claim_columns(raw_df, claim_type)
    records = union_with_label(
        {name: _select_source_fields(raw_df) for name, raw_df in sources.items()},
        "claim_type",
    )
    return records.withColumn(
        "claim_key", claim_key(F.col("claim_type"), normalized("clm_id"))
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Trim the source fields from ``union_claim_sources`` and replace null tokens with nulls."""
    return records.withColumns(
        {name: normalized(name) for name in _field_names(records)}
    )


def type_lines(records: DataFrame) -> DataFrame:
    """Add line number, typed dates and amounts, provider, codes and ``errors`` to normalised records.

    ``errors`` is a comma-separated list of failed validation rules, and is empty for a valid line.
    """
    columns = records.columns
    text_columns = {
        f"_{name}": coalesce_existing(columns, sources)
        for name, sources in AMOUNT_SOURCES.items()
    }
    text_columns["_line_number"] = _line_number_text(columns, F.col)
    provider_id = coalesce_existing(columns, FACILITY_SOURCES + NPI_SOURCES)
    provider_id_type = (
        F.when(coalesce_existing(columns, FACILITY_SOURCES).isNotNull(), "PRVDR_NUM")
        .when(provider_id.isNotNull(), "NPI")
        .otherwise(UNKNOWN)
    )
    typed_columns = {
        "claim_id": F.col("clm_id"),
        "line_number": parse_int(F.col("_line_number")),
        "claim_from_date": parse_date(F.col("clm_from_dt")),
        "claim_thru_date": parse_date(F.col("clm_thru_dt")),
        **{name: parse_money(F.col(f"_{name}")) for name in AMOUNT_SOURCES},
        "provider_id": provider_id,
        "provider_id_type": provider_id_type,
        "provider_key": F.concat_ws(":", provider_id_type, provider_id),
        "procedure_code": coalesce_existing(columns, PROCEDURE_SOURCES),
        "diagnosis_code": coalesce_existing(columns, DIAGNOSIS_SOURCES),
    }
    quality_columns = {
        "negative_payment_flag": F.col("claim_payment_amount") < 0,
        "errors": _error_codes(),
    }
    return (
        records.withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumns(quality_columns)
        .drop(*text_columns)
    )


def repeating_claims(sources: Mapping[str, DataFrame]) -> DataFrame | None:
    """Find the claims that may contain duplicate lines, using ``repeating_groups``. Reads only two columns."""
    records = union_claim_sources(sources)
    return repeating_groups(
        records,
        F.col("claim_key"),
        parse_int(_line_number_text(records.columns, normalized)),
    )


def clean_lines(
    records: DataFrame, duplicate_candidates: DataFrame | None = None
) -> DataFrame:
    """Return the clean lines, valid or not, of ``union_claim_sources`` output, deduplicating map-side first.

    Given ``duplicate_candidates`` from ``repeating_claims``, only the records of those claims are shuffled.
    """
    if duplicate_candidates is None:
        return type_lines(normalize_records(records).distinct())
    return materialize_clean_lines(records, duplicate_candidates).rows


def materialize_clean_lines(
    records: DataFrame, duplicate_candidates: DataFrame
) -> SizedGroups:
    """Return the clean lines of ``union_claim_sources`` output by claim, deduplicated once for multiple consumers.

    Only ``duplicate_candidates`` (from ``repeating_claims``) are deduplicated and materialized. Other claims
    have no duplicates and are never oversized, so they are read directly from the source. The lines of a
    normal-sized claim stay co-located, because their repeated claim-level fields then compress well.
    """
    unique, candidates = map(
        normalize_records,
        split_duplicate_candidates(records, F.col("claim_key"), duplicate_candidates),
    )
    deduped = (
        SizedGroups.split(candidates, "claim_key")
        .gathered()
        .transform(lambda df: df.distinct())
    )
    stored = materialize(deduped.rows, "repeating-claims")
    claims = (
        SizedGroups("claim_key", stored)
        if deduped.oversized is None
        else SizedGroups.split(stored, "claim_key")
    )
    return replace(
        claims, ordinary=union_by_name([unique, claims.ordinary]), size=records.count()
    ).transform(type_lines)


def group_lines_by_claim(
    sources: Mapping[str, DataFrame], duplicate_candidates: DataFrame | None = None
) -> SizedGroups:
    """Return the clean lines of raw sources keyed by claim type, shuffled once for all per-claim operations.

    Given ``duplicate_candidates`` from ``repeating_claims``, only those claims are shuffled here. This suits a
    single downstream aggregation, which can then pre-aggregate the other lines map-side.
    """
    records = union_claim_sources(sources)
    if duplicate_candidates is None:
        return clean_grouped_records(SizedGroups.split(records, "claim_key"))
    unique, candidates = split_duplicate_candidates(
        records, F.col("claim_key"), duplicate_candidates
    )
    claims = clean_grouped_records(SizedGroups.split(candidates, "claim_key"))
    return replace(
        claims,
        ordinary=union_by_name(
            [claims.ordinary, type_lines(normalize_records(unique))]
        ),
    )


def clean_grouped_records(records: SizedGroups, *extra_keys: str) -> SizedGroups:
    """Return the clean lines of grouped ``union_claim_sources`` output, deduplicated per claim and ``extra_keys``.

    Only the fields needed downstream are shuffled, along with a digest of all source fields.
    """
    hashed = records.transform(
        lambda df: with_digest(df, _field_names(df), normalized_sql)
    )
    deduped = hashed.gathered().transform(
        lambda df: deduplicate_by_digest(df, [*_CLAIM_KEY_COLUMNS, *extra_keys])
    )
    return deduped.transform(lambda df: type_lines(normalize_records(df)))


def row_hash(sources: Mapping[str, DataFrame]) -> Column:
    """Return the SHA-256 of a normalised record's source fields, serialised as JSON with sorted, upper-case keys."""

    def to_canonical_json(claim_type: str) -> Column:
        raw_df = sources[claim_type]
        name_pairs = sorted(
            zip(
                map(str.upper, source_columns(raw_df)),
                _select_source_fields(raw_df).columns,
            )
        )
        row_struct = F.expr(
            f"named_struct({', '.join(f'{sql_text(k)}, {sql_name(v)}' for k, v in name_pairs)})"
        )
        return F.when(
            F.col("claim_type") == claim_type,
            F.to_json(row_struct, {"ignoreNullFields": "false"}),
        )

    return F.sha2(F.coalesce(*map(to_canonical_json, sources)), 256)


def is_invalid() -> Column:
    """Return whether a typed line fails a row-level validation rule."""
    return F.col("errors") != ""


def invalid_lines(records: DataFrame) -> DataFrame:
    """Return the invalid clean lines of ``union_claim_sources`` output with all fields, shuffling only those lines."""
    return filter_without_pushdown(
        type_lines(normalize_records(records)), is_invalid()
    ).distinct()


def find_line_key_conflicts(lines: SizedGroups) -> DataFrame:
    """Find line numbers shared by multiple clean lines of the same claim."""
    return lines.aggregate("line_number", "claim_type", line_count=F.count("*")).filter(
        "line_count > 1"
    )


def header_conflicts(lines: SizedGroups) -> DataFrame:
    """Find claims whose lines conflict on a claim-level field, with the distinct count of each field."""
    distinct_counts = {
        count_column: DistinctCount(field)
        for field, count_column in CLAIM_FIELDS.items()
    }
    return lines.aggregate("claim_type", **distinct_counts).filter(
        F.greatest(*distinct_counts) > 1
    )


def aggregate_by_claim(lines: SizedGroups, *by: str, **aggregates: Figure) -> DataFrame:
    """Aggregate per claim, adding its ``line_count`` and ``held`` flag."""
    return _with_hold_status(partial(lines.aggregate, *by, **aggregates))


def held_claims(lines: SizedGroups) -> DataFrame:
    """Return the ``claim_key`` of every held claim, without sorting the lines.

    Grouping by claim, member and block of 64 line numbers keeps buffers fixed-size, so Spark uses hash aggregation.
    A bitmask per block detects duplicate line numbers, and every line is also sent to block 0 to compare fields.
    Only a score per claim is shuffled again: a valid claim has no failed block and, with one member, one block 0.
    """
    line_block = F.shiftright(F.zeroifnull("line_number"), 6)
    target_blocks = F.when(line_block == 0, F.array(line_block)).otherwise(
        F.array(line_block, F.lit(0))
    )
    line_bit = F.when(
        F.col("_block") == line_block, F.expr("shiftleft(1L, line_number & 63)")
    )
    has_duplicate_numbers = F.count(line_bit) > F.bit_count(F.bit_or(line_bit))
    field_conflicts = (
        F.min(field) != F.max(field) for field in CLAIM_FIELDS if field != "bene_id"
    )
    blocks = lines.rows.withColumn("_block", F.explode(target_blocks)).groupBy(
        "claim_key", "bene_id", "_block"
    )
    block_checks = blocks.agg(
        F.greatest(F.max(is_invalid()), has_duplicate_numbers, *field_conflicts).alias(
            "flawed"
        )
    )
    score = F.when(F.col("flawed"), 2).when(F.col("_block") == 0, 1)
    return (
        block_checks.groupBy("claim_key")
        .agg(F.sum(score).alias("marks"))
        .filter("marks > 1")
        .select("claim_key")
    )


def get_hold_reasons(lines: SizedGroups) -> DataFrame:
    """Return each held claim with the issues its submitter must correct and the maximum claim payment on its lines."""
    conflicting_fields = (
        F.when(F.min(field) != F.max(field), field) for field in CLAIM_FIELDS
    )
    claims = aggregate_by_claim(
        lines,
        "claim_type",
        invalid_lines=F.count_if(is_invalid()),
        numbered_lines=F.count("line_number"),
        line_numbers=DistinctCount("line_number"),
        conflicting_fields=F.concat_ws(",", *conflicting_fields),
        payment_at_stake=F.max("claim_payment_amount"),
    )
    return claims.filter("held").selectExpr(
        "claim_key",
        "claim_type",
        "line_count",
        "invalid_lines",
        "numbered_lines - line_numbers as resent_lines",
        "nullif(conflicting_fields, '') as conflicting_fields",
        "payment_at_stake",
    )


def filter_accepted_lines(lines: SizedGroups, *extra_keys: str) -> DataFrame:
    """Return the clean lines of claims that aren't held, validated separately for each value of ``extra_keys``."""
    return (
        _with_hold_status(partial(lines.annotate, *extra_keys))
        .filter("not held")
        .drop("held", "line_count")
    )


def diff_accepted_lines(
    old: Mapping[str, DataFrame],
    new: Mapping[str, DataFrame],
    extra_columns: Sequence[str],
) -> DataFrame:
    """Diff the accepted lines of two snapshots with ``diff_tagged_rows``, using a single shuffle by claim."""
    records = union_with_label(
        {False: union_claim_sources(old), True: union_claim_sources(new)}, IS_NEW
    )
    accepted = filter_accepted_lines(
        clean_grouped_records(SizedGroups.split(records, "claim_key"), IS_NEW), IS_NEW
    )
    return diff_tagged_rows(accepted, LINE_KEY, _field_names(records), extra_columns)


def _field_names(records: DataFrame) -> list[str]:
    return [name for name in source_columns(records) if name not in _CLAIM_KEY_COLUMNS]


def _line_number_text(
    columns: Sequence[str], to_column: Callable[[str], Column]
) -> Column:
    line_columns = {kind: name for kind, name in LINE_COLUMN.items() if name in columns}
    return F.coalesce(
        *(
            F.when(F.col("claim_type") == kind, to_column(name))
            for kind, name in line_columns.items()
        )
    )


def _select_source_fields(raw_df: DataFrame) -> DataFrame:
    return lower_case_columns(
        raw_df.selectExpr(*map(sql_name, source_columns(raw_df))), _DERIVED_COLUMNS
    )


def _with_hold_status(aggregate_fn: Callable[..., DataFrame]) -> DataFrame:
    """Compute per-claim validation aggregates with ``aggregate_fn``, and derive ``line_count`` and ``held``.

    Conflicts are detected by comparing each field's min and max, which is cheaper than a distinct count.
    """
    aggregates = {
        "_invalid": F.max(is_invalid()),
        "_line_numbers": DistinctCount("line_number"),
    }
    hold_conditions = ["_invalid", "line_count > _line_numbers"]
    for field in CLAIM_FIELDS:
        aggregates |= {
            f"_least_{field}": F.min(field),
            f"_greatest_{field}": F.max(field),
        }
        hold_conditions.append(f"_least_{field} is distinct from _greatest_{field}")
    claims = aggregate_fn(line_count=F.count("*"), **aggregates)
    return claims.withColumn("held", F.expr(" or ".join(hold_conditions))).drop(
        *aggregates
    )


def _error_codes() -> Column:
    rules = {
        "missing_beneficiary": "bene_id is null",
        "missing_claim_id": "claim_id is null",
        "invalid_line_number": "(line_number > 0) is not true",
        "invalid_from_date": "claim_from_date is null",
        "invalid_thru_date": "claim_thru_date is null",
        "reversed_dates": "claim_from_date > claim_thru_date",
        **{
            f"invalid_{name}": f"_{name} is not null and {name} is null"
            for name in AMOUNT_SOURCES
        },
        "missing_claim_payment": "claim_payment_amount is null",
    }
    return F.concat_ws(
        ",",
        *(
            F.expr(f"if({condition}, '{code}', null)")
            for code, condition in rules.items()
        ),
    )
