"""Process full snapshots from a multi-feed landing zone, read as one row per file with its ``content``.

Each file is validated and parsed against its own header in the task that reads it, so file content is never
shuffled. A *series* is all files with the same feed and file name, ordered by modification time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import (
    CLAIM_TYPES,
    LINE_COLUMN,
    REQUIRED_COLUMNS,
    snapshot_file_name,
)
from claimwright.functions.delimited import (
    COLUMN_NAME_PATTERN,
    count_fields,
    split_fields,
    split_lines,
)
from claimwright.functions.expressions import decode
from claimwright.functions.text import strip
from claimwright.operators.frames import (
    alias_columns,
    union_by_name,
    filter_without_pushdown,
)
from claimwright.operators.joins import join_lookup
from claimwright.operators.ordering import with_row_number, with_previous_row
from claimwright.sources.scratch import IterationCheckpoint, materialize
from claimwright.sources.snapshots import FIRST_DATA_ROW

SERIES_KEY = ["feed_id", "file_name"]
SERIES_ORDER = ["modified_at", "file_id"]

# Fields parsed from each line. ``line_text`` maps to the line-number column for the file's claim type.
LINE_FIELDS = (
    "bene_id",
    "clm_id",
    "line_text",
    "clm_from_dt",
    "clm_thru_dt",
    "clm_pmt_amt",
    "hcpcs_cd",
    "rmrk_txt",
)

_CLAIM_TYPE_BY_FILE = {
    snapshot_file_name(claim_type): claim_type for claim_type in CLAIM_TYPES
}
_LINE_COLUMN_BY_FILE = {
    name: LINE_COLUMN[claim_type].upper()
    for name, claim_type in _CLAIM_TYPE_BY_FILE.items()
}


def inspect_files(files: DataFrame) -> DataFrame:
    """Split each file into ``header`` names and ``body`` lines, adding counts and a validation ``verdict``."""
    header = F.col("header")
    body = F.col("body")
    lines = F.col("_lines")
    column_names = F.transform(
        split_fields(F.get(lines, 0)), lambda name: F.upper(strip(name))
    )
    parsed_files = files.withColumn(
        "_lines", split_lines(F.col("content"))
    ).withColumns(
        {
            "claim_type": decode("file_name", _CLAIM_TYPE_BY_FILE),
            "line_column": decode("file_name", _LINE_COLUMN_BY_FILE),
            "header": F.coalesce(column_names, F.array()),
            "body": F.slice(lines, 2, F.size(lines)),
        }
    )
    malformed_lines = F.filter(body, lambda line: count_fields(line) != F.size(header))
    with_counts = parsed_files.withColumns(
        {
            "column_count": F.size(header),
            "data_rows": F.size(body).cast("long"),
            "malformed_rows": F.size(malformed_lines).cast("long"),
        }
    )
    valid_names = F.array_distinct(
        F.filter(header, lambda name: name.rlike(rf"^{COLUMN_NAME_PATTERN}\z"))
    )
    required_names = F.array(
        *(F.lit(name.upper()) for name in REQUIRED_COLUMNS), "line_column"
    )
    validation_status = (
        F.when(F.isnull("claim_type"), "UNSUPPORTED_TYPE")
        .when(
            (F.size(header) == 0) | (F.size(valid_names) < F.size(header)), "BAD_HEADER"
        )
        .when(F.size(F.array_except(required_names, header)) > 0, "MISSING_COLUMNS")
        .when(F.col("malformed_rows") > 0, "MALFORMED")
        .when(F.col("data_rows") == 0, "EMPTY")
        .otherwise("OK")
    )
    return with_counts.withColumn("verdict", validation_status).drop(
        "content", "_lines"
    )


def filter_valid_files(inspected_files: DataFrame) -> DataFrame:
    """Return the inspected files whose ``verdict`` is OK."""
    return filter_without_pushdown(inspected_files, F.col("verdict") == "OK")


def parse_lines(
    valid_files: DataFrame,
    file_columns: Sequence[str],
    fields: Sequence[str] = LINE_FIELDS,
) -> DataFrame:
    """Parse valid files into one row per data line. Empty fields and missing columns become null."""

    def field_index(field: str) -> Column:
        name = F.col("line_column") if field == "line_text" else F.lit(field.upper())
        return (F.array_position("header", name) - 1).cast("int").alias(f"_{field}")

    with_indexes = valid_files.select(*file_columns, *map(field_index, fields), "body")
    lines = with_indexes.select(
        "*", F.posexplode_outer("body").alias("_index", "_line")
    ).drop("body")
    return lines.withColumn("_values", split_fields(F.col("_line"))).selectExpr(
        *file_columns,
        f"bigint(_index) + {FIRST_DATA_ROW} as source_row_number",
        *(f"nullif(get(_values, _{field}), '') as {field}" for field in fields),
    )


def detect_replays(files: DataFrame) -> DataFrame:
    """Return each file's size and SHA-256, and whether it duplicates the previous file in its series."""
    content_metadata = alias_columns(
        size_bytes=F.octet_length("content").cast("long"), sha256=F.sha2("content", 256)
    )
    inventory = files.select("file_id", *SERIES_KEY, "modified_at", *content_metadata)
    status = (
        F.when(F.isnull("previous"), "FIRST")
        .when(F.col("previous.sha256") == F.col("sha256"), "UNCHANGED")
        .otherwise("CHANGED")
    )
    replay_columns = alias_columns(
        previous_file_id=F.col("previous.file_id"), status=status
    )
    with_previous = with_previous_row(
        inventory, SERIES_KEY, SERIES_ORDER, ["file_id", "sha256"]
    )
    return with_previous.select(*inventory.columns, *replay_columns)


def detect_schema_drift(valid_files: DataFrame) -> DataFrame:
    """Classify each file in a series as CREATED, SAME, ADDITIVE or BREAKING under additive-only schema evolution."""
    schemas = valid_files.select(
        *SERIES_KEY, F.struct(*SERIES_ORDER).alias("stamp"), "header"
    )
    schemas = materialize(schemas, "layouts")
    # Each version adds a column, so the collected list is bounded by the series' maximum column count.
    versions = (
        _find_schema_versions(schemas)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list("version").alias("versions"))
    )

    header = F.col("header")
    stored_header = F.col("stored")
    active_version = F.array_max(
        F.filter("versions", lambda version: version.stamp < F.col("stamp"))
    )
    added = F.array_except(header, stored_header)
    dropped = F.array_except(stored_header, header)
    outcome = (
        F.when(stored_header.isNull(), "CREATED")
        .when(F.size(dropped) > 0, "BREAKING")
        .when(F.size(added) > 0, "ADDITIVE")
        .otherwise("SAME")
    )

    def format_column_list(names: Column) -> Column:
        return F.nullif(F.array_join(F.sort_array(names), ","), F.lit(""))

    return (
        join_lookup(schemas, versions, SERIES_KEY)
        .withColumn("stored", active_version.header)
        .select(
            "stamp.file_id",
            *alias_columns(
                outcome=outcome,
                added_columns=format_column_list(added),
                dropped_columns=format_column_list(dropped),
                stored_columns=F.size(
                    F.when(F.size(dropped) > 0, stored_header).otherwise(header)
                ),
            ),
        )
    )


def build_line_history(valid_files: DataFrame) -> DataFrame:
    """Return each run of consecutive files in a series containing a line and payment, and the file that ended it.

    This is a gaps-and-islands calculation. Each occurrence emits a start marker for its file and an end
    marker for the next. A file with only one marker type is a run boundary, so a run of any length reduces
    to two rows.
    """
    line_key = ["clm_id", "line_text", "clm_pmt_amt"]
    series_key = ["feed_id", "claim_type"]
    lines = materialize(
        parse_lines(valid_files, [*series_key, *SERIES_ORDER], line_key), "sightings"
    )
    files = lines.filter(F.col("source_row_number") == FIRST_DATA_ROW).select(
        *series_key, *SERIES_ORDER
    )
    files = materialize(
        with_row_number(files, series_key, SERIES_ORDER, "nth").drop("modified_at"),
        "series",
    )

    markers = (
        lines.filter("clm_id is not null and line_text is not null")
        .join(files.select("file_id", "nth"), "file_id")
        .selectExpr(
            *series_key,
            *line_key,
            "file_id",
            "stack(2, nth, true, nth + 1, false) as (nth, is_start)",
        )
    )
    boundaries = (
        markers.groupBy(*series_key, *line_key, "nth")
        .agg(
            *alias_columns(
                is_start=F.max("is_start"),
                only_start=F.min("is_start"),
                file_id=F.max("file_id"),
            )
        )
        .filter("is_start = only_start")
    )
    runs = with_previous_row(
        materialize(boundaries, "run-edges"),
        [*series_key, *line_key],
        ["nth"],
        ["nth", "file_id"],
    )
    return (
        runs.filter("not is_start")
        .join(
            files.withColumnRenamed("file_id", "ended_by_file_id"),
            [*series_key, "nth"],
            "left",
        )
        .selectExpr(
            *series_key,
            *line_key,
            "previous.file_id as first_file_id",
            "file_id as last_file_id",
            "nth - previous.nth as files",
            "ended_by_file_id",
        )
    )


def _find_schema_versions(schemas: DataFrame) -> DataFrame:
    """Return a ``version`` struct (stamp, header) for each file that created or extended its series' schema.

    Each iteration finds the next version for all series at once and keeps only the files that could
    extend it further. The candidate set shrinks quickly, and no series is scanned sequentially in one task.
    """
    versions = []
    candidates = schemas
    checkpoint = IterationCheckpoint(schemas.sparkSession, "wider-layouts")
    while True:
        earliest = candidates.groupBy(*SERIES_KEY).agg(
            F.min(F.struct("stamp", "header")).alias("version")
        )
        versions.append(materialize(earliest, "schema-versions"))
        is_additive = "size(header) > size(version.header) and size(array_except(version.header, header)) = 0"
        extended_schemas = (
            join_lookup(candidates, versions[-1], SERIES_KEY)
            .filter(is_additive)
            .drop("version")
        )
        candidates = checkpoint.replace(extended_schemas)
        if candidates.isEmpty():
            return union_by_name(versions)
