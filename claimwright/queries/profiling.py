"""Data profiling queries for the raw sources and the operations table."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import profiles
from claimwright.plans import profiling
from claimwright.queries.common import read_operations, scratch_store, stored
from claimwright.sources.tables import RECORD_ID, read_raw_tables


def raw_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and duplicate counts and key column presence for each raw source."""
    return stored(
        profiling.DATASET_PROFILE,
        profiles.profile_datasets(read_raw_tables(spark, data_dir)),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count, exact distinct count and sample values for each raw column."""
    return stored(profiling.COLUMN_PROFILE, _column_profile(spark, data_dir))


def cleaning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a business role and a recommended cleaning action to each raw column."""
    store = scratch_store(spark)
    store.write(profiling.COLUMN_PROFILE, _column_profile(spark, data_dir))
    return profiling.plan_cleaning(spark, store.root).select(
        "dataset_name",
        "column_name",
        "business_role",
        "missing_percentage",
        "unique_count",
        "recommended_action",
        "priority",
        "action_columns",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column. Cheap enough to run on every incoming batch."""
    return profiles.estimate_column_cardinality(read_raw_tables(spark, data_dir))


def operations_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count, distinct count and a sample value for each operations column."""
    return stored(
        profiling.OPERATIONS_PROFILE,
        profiles.profile_typed_columns(read_operations(spark, data_dir)),
    )


def _column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_profile(read_raw_tables(spark, data_dir), RECORD_ID)
