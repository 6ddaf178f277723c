"""Input readers and scratch store helpers shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import gold, lines, members
from claimwright.claims.vocabulary import CLAIM_TYPES
from claimwright.operators.groups import SizedGroups
from claimwright.sources.scratch import create_scratch_dir
from claimwright.sources.store import TableStore
from claimwright.sources.tables import read_line_tables, read_table


def claim_lines(
    spark: SparkSession, data_dir: str, claim_types: Sequence[str] = CLAIM_TYPES
) -> SizedGroups:
    """Read the line tables and return the cleaned lines grouped by claim."""
    return lines.group_lines_by_claim(read_line_tables(spark, data_dir, claim_types))


def claim_facts(
    spark: SparkSession, data_dir: str, claim_types: Sequence[str] = CLAIM_TYPES
) -> DataFrame:
    """Return one fact row per claim, excluding quarantined claims."""
    return gold.build_claim_facts(claim_lines(spark, data_dir, claim_types))


def member_history(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the member and year of each enrolment record, plus ``extra_columns``."""
    enrolment_df = read_table(spark, data_dir, "beneficiary_years")
    return members.member_history(
        enrolment_df.select("source_file", "bene_id", *extra_columns)
    )


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_operations")


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operations_revisions")


def scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in a new scratch directory."""
    return TableStore(spark, create_scratch_dir(spark, "store"))


def stored(
    table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a table in a new scratch store and read it back."""
    return (
        scratch_store(df.sparkSession)
        .write(table_name, df, partition_by)
        .select(*df.columns)
    )
