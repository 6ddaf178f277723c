"""Plain Parquet and CSV exports for tools that don't read table stores."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from claimwright.errors import SourceError
from claimwright.sources.files import Location

# Comma-separated with a header, for spreadsheet compatibility.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

SUPERSEDED = "_superseded"

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def replace_output(
    rows: DataFrame, path: str, file_format: str, **options: object
) -> None:
    """Write ``rows`` to the directory ``path``, which must be new or contain a previous output.

    Data is written to a temporary directory and moved into place once complete. The previous output is
    archived in a sibling ``_superseded`` directory, subject to the storage's retention policy.
    """
    target = Location(rows.sparkSession, path)
    if target.exists() and not (target / "_SUCCESS").exists():
        raise SourceError(f"{path} exists and is not an earlier output")
    version = f"{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
    temp_dir = target.parent / f"_pending-{version}"
    try:
        rows.write.format(file_format).options(**_MARK_SUCCESS, **options).save(
            str(temp_dir)
        )
        if target.exists():
            target.move_to(target.parent / SUPERSEDED / version)
        temp_dir.move_to(target)
    finally:
        temp_dir.remove()


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a CSV extract with upper-case column names and read it back with the original schema."""
    replace_output(
        rows.toDF(*(name.upper() for name in rows.columns)), path, "csv", **CSV_OPTIONS
    )
    # With a non-empty nullValue, an unquoted empty field is read as null and a quoted one as "".
    reader = rows.sparkSession.read.schema(rows.schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue="\0"
    )
    return reader.csv(path)
