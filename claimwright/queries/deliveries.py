"""Landing zone queries for file validation, parsing and change tracking per feed."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import deliveries
from claimwright.sources.tables import read_table


def delivery_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's type, header, required columns and field count per row."""
    validation_df = deliveries.inspect_files(_read_delivered_files(spark, data_dir))
    return validation_df.select(
        "file_id", "verdict", "column_count", "data_rows", "malformed_rows"
    )


def delivery_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse claim lines from all valid files, using each file's own header."""
    lines_df = deliveries.parse_lines(
        _accepted_files(spark, data_dir), ["file_id", "claim_type"]
    )
    return lines_df.select(
        "file_id", "source_row_number", "claim_type", *deliveries.LINE_FIELDS
    )


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a file inventory with checksums, flagging files unchanged from the previous delivery."""
    return deliveries.detect_replays(_read_delivered_files(spark, data_dir))


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each valid file adds or drops relative to its feed's stored schema."""
    return deliveries.detect_schema_drift(_accepted_files(spark, data_dir))


def delivery_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's payment history across feed snapshots, with each version's span and superseding file."""
    return deliveries.build_line_history(_accepted_files(spark, data_dir))


def _read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivered_files")


def _accepted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.filter_valid_files(
        deliveries.inspect_files(_read_delivered_files(spark, data_dir))
    )
