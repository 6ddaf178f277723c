"""Profile source data before cleaning: file inventory, stored profiles and the cleaning plan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims.profiles import (
    cleaning_catalogue,
    column_profile,
    profile_datasets,
)
from claimwright.concurrency import map_concurrently
from claimwright.functions.money import ratio
from claimwright.operators.frames import alias_columns
from claimwright.sources.scratch import scratch_scope
from claimwright.sources.snapshots import (
    ROW_NUMBER,
    open_snapshot,
    read_with_row_numbers,
)
from claimwright.sources.store import TableStore

DATASET_PROFILE = "profile/datasets"
COLUMN_PROFILE = "profile/columns"
OPERATIONS_PROFILE = "profile/operations"
CLEANING_CATALOGUE = "profile/cleaning_catalogue"

_MEBIBYTE = 1024 * 1024


def file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list each non-empty data file's name, extension, size and modification time without opening it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files.select(
        *alias_columns(
            file_name=F.substring_index("path", "/", -1),
            extension=F.regexp_extract("path", r"\.[^./]*$", 0),
            size_bytes=F.col("length"),
            size_mb=ratio(F.col("length"), F.lit(_MEBIBYTE)),
            modified_at=F.col("modificationTime"),
        ),
        "path",
    )


def profile_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    work_dir: str,
    multi_line: bool = False,
) -> DataFrame:
    """Write dataset and column profiles for snapshot files keyed by dataset name, and return the dataset profile."""

    def read_dataset(dataset: str) -> DataFrame:
        return read_with_row_numbers(
            spark, {dataset: open_snapshot(spark, paths[dataset], multi_line)}
        )

    with scratch_scope(spark), TableStore(spark, work_dir).draft() as draft:
        sources = map_concurrently(spark, paths, read_dataset)
        dataset_profile = draft.write(DATASET_PROFILE, profile_datasets(sources))
        draft.write(COLUMN_PROFILE, column_profile(sources, ROW_NUMBER))
        draft.commit()
        return dataset_profile


def plan_cleaning(spark: SparkSession, work_dir: str) -> DataFrame:
    """Build the catalogue of cleaning actions from the stored column profile, then write and return it."""
    store = TableStore(spark, work_dir)
    return store.write(
        CLEANING_CATALOGUE, cleaning_catalogue(store.read(COLUMN_PROFILE))
    )
