"""Profile the raw sources and derive cleaning recommendations from the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.money import percentage_of_rows
from claimwright.functions.text import PROFILE_NULL_TOKENS, replace_null_tokens
from claimwright.operators.frames import (
    lower_case_columns,
    alias_columns,
    union_with_label,
)
from claimwright.operators.profiling import (
    estimate_cardinality,
    profile_columns,
    profile_rows,
)
from claimwright.sources.tables import source_columns

# Column name substrings used to infer a business role. The first matching role takes precedence.
ROLE_HINTS = {
    "financial": ("AMT", "PMT", "CHRG", "PAY"),
    "date": ("DATE", "_DT", "YEAR", "MONTH"),
    "diagnosis": ("DGNS", "DIAG", "ICD"),
    "procedure": ("HCPCS", "PRCDR", "PROCEDURE"),
    "provider": ("PRVDR", "NPI", "PHYSN"),
    "geography": ("STATE", "ZIP", "CNTY", "GEO"),
    "indicator": ("IND", "SW", "FLAG"),
}
# Columns kept regardless of their profile, in addition to those ending in _ID.
CRITICAL_COLUMNS = [
    "CLM_FROM_DT",
    "CLM_THRU_DT",
    "CLM_PMT_AMT",
    "LINE_NUM",
    "HCPCS_CD",
    "PRVDR_NUM",
    "ORG_NPI_NUM",
]
MOSTLY_MISSING_PERCENT = 95
SPARSE_PERCENT = 70

# Maps each recommended action to its priority and reason.
RECOMMENDED_ACTIONS = {
    "KEEP_CRITICAL": (
        "High",
        "Joins, the claim grain or a headline figure depend on it.",
    ),
    "REVIEW_CONSTANT": ("Medium", "It never varies."),
    "REVIEW_HIGH_MISSING": ("Medium", "It is nearly empty."),
    "REVIEW_SPARSE": ("Low", "Only a minority of records fill it."),
    "KEEP_INITIAL": ("Low", "It is filled and varied enough to use as it is."),
}


def profile_datasets(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each raw source: row, column and duplicate counts, and whether it has the member and claim ids."""
    profiles = {}
    for name, records in sources.items():
        normalized_df = _normalise_nulls(records)
        key_flags = {
            f"{key}_present": F.lit(key in normalized_df.columns)
            for key in ("bene_id", "clm_id")
        }
        profiles[name] = profile_rows(normalized_df).withColumns(key_flags)
    return union_with_label(profiles, "dataset_name")


def column_profile(sources: Mapping[str, DataFrame], order_by: str) -> DataFrame:
    """Profile each raw column: missing and distinct counts, and the first three values by the ``order_by`` column."""
    datasets = {
        name: lower_case_columns(df.select(order_by, *source_columns(df)))
        for name, df in sources.items()
    }
    return profile_columns(datasets, order_by, PROFILE_NULL_TOKENS).select(
        "dataset_name",
        "column_name",
        "row_count",
        *alias_columns(
            missing_count=F.col("null_count"),
            missing_percentage=percentage_of_rows(
                F.col("null_count"), F.col("row_count")
            ),
            unique_count=F.col("unique_count"),
            example_values=F.array_join("examples", " | "),
        ),
    )


def estimate_column_cardinality(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each raw column."""
    estimates = {
        name: estimate_cardinality(_normalise_nulls(records))
        for name, records in sources.items()
    }
    return union_with_label(estimates, "dataset_name")


def profile_typed_columns(df: DataFrame) -> DataFrame:
    """Profile each typed column: data type, null and distinct counts, and a sample. Only nulls count as missing."""
    return profile_columns({"table": df}).selectExpr(
        "column_name",
        "data_type",
        "row_count",
        "row_count - null_count as non_null_count",
        "null_count",
        "unique_count",
        "get(examples, 0) as sample_value",
    )


def business_role(column_name: Column) -> Column:
    """Infer a column's business role from its upper-case name."""
    role = F.when(
        column_name.endswith("_ID") | (column_name == "LINE_NUM"), "identifier"
    )
    for name, hints in ROLE_HINTS.items():
        role = role.when(column_name.rlike("|".join(hints)), name)
    return role.otherwise("other")


def cleaning_catalogue(profile: DataFrame) -> DataFrame:
    """Add a business role and a recommended action, priority and reason to each row of the column profile."""

    def build_recommendation(action: str) -> Column:
        priority, reason = map(F.lit, RECOMMENDED_ACTIONS[action])
        return F.struct(
            *alias_columns(
                recommended_action=F.lit(action), priority=priority, reason=reason
            )
        )

    name = F.upper("column_name")
    missing_percentage = F.col("missing_percentage")
    recommendation = (
        F.when(
            name.endswith("_ID") | name.isin(CRITICAL_COLUMNS),
            build_recommendation("KEEP_CRITICAL"),
        )
        .when(F.col("unique_count") <= 1, build_recommendation("REVIEW_CONSTANT"))
        .when(
            missing_percentage >= MOSTLY_MISSING_PERCENT,
            build_recommendation("REVIEW_HIGH_MISSING"),
        )
        .when(
            missing_percentage >= SPARSE_PERCENT, build_recommendation("REVIEW_SPARSE")
        )
        .otherwise(build_recommendation("KEEP_INITIAL"))
    )
    action_window = Window.partitionBy("dataset_name", "recommended_action")
    return (
        profile.withColumns(
            {"business_role": business_role(name), "_advice": recommendation}
        )
        .select("*", "_advice.*")
        .drop("_advice")
        .withColumn("action_columns", F.count("*").over(action_window))
    )


def _normalise_nulls(raw_df: DataFrame) -> DataFrame:
    records = lower_case_columns(raw_df)
    return records.select(
        *(replace_null_tokens(name).alias(name) for name in source_columns(records))
    )
