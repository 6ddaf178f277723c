"""Readers for a data directory with one ``<name>.parquet`` file or directory per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims.vocabulary import CLAIM_TYPES
from claimwright.concurrency import map_concurrently
from claimwright.errors import SourceError
from claimwright.sources.files import Location

# Increases in file order in tables loaded from a text file. It is not a source field.
RECORD_ID = "record_id"

RAW_TABLES = (
    "carrier_lines",
    "inpatient_lines",
    "outpatient_lines",
    "beneficiary_years",
)


def line_table_name(claim_type: str) -> str:
    return f"{claim_type.lower()}_lines"


def source_columns(df: DataFrame) -> list[str]:
    """Return the source column names, excluding ``record_id`` and the ``_``-prefixed lineage columns."""
    return [
        name for name in df.columns if name != RECORD_ID and not name.startswith("_")
    ]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, raising ``SourceError`` if it does not exist."""
    if not Location(spark, path).exists():
        raise SourceError(f"Missing source table {path}")
    return spark.read.parquet(path)


def stream_parquet(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using the schema of the existing files."""
    schema = read_parquet(spark, source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the claim-line and enrolment tables, keyed by table name."""
    return map_concurrently(
        spark, RAW_TABLES, lambda name: read_table(spark, data_dir, name)
    )


def read_line_tables(
    spark: SparkSession, data_dir: str, claim_types: Sequence[str] = CLAIM_TYPES
) -> dict[str, DataFrame]:
    """Read the claim-line tables, keyed by claim type."""
    return map_concurrently(
        spark,
        claim_types,
        lambda claim_type: read_table(spark, data_dir, line_table_name(claim_type)),
    )
