"""Pipe-delimited UTF-8 snapshots with a header, read as raw strings.

A snapshot is a single file or a directory of part files that all start with the same header. A field may contain
pipes if it is fully enclosed in double quotes and all embedded quotes are doubled. Any other quote is a literal.

Each line is one record, so files of any size can be split across tasks. Quoted fields may contain line breaks
only if the caller sets ``multi_line``, in which case each file is read by a single task.
"""

import csv
import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimwright.errors import SourceError
from claimwright.functions.delimited import COLUMN_NAME_PATTERN
from claimwright.functions.expressions import sql_name
from claimwright.operators.frames import union_by_name
from claimwright.sources.files import Location
from claimwright.sources.outputs import replace_output
from claimwright.sources.scratch import materialize

SOURCE_FILE = "_source_file"
ROW_NUMBER = "_source_row_number"
FIRST_DATA_ROW = 2

CSV_DIALECT = {
    "header": True,
    "sep": "|",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
_MULTILINE_OPTIONS = {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD = rf'(?:{_QUOTED_TEXT}"|(?!")[^|]*+)\|'
_COMPLETE_RECORD = rf"^(?:{_COMPLETE_FIELD})*+\z"
_ENDS_INSIDE_QUOTES = rf"^(?:{_COMPLETE_FIELD})*+{_QUOTED_TEXT}\z"
_QUOTED_OR_PLAIN_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^|]*+))\|'
_CORRUPT_RECORD = "_misshapen_record"
_WRONG_FIELD_COUNT = "A row does not have the header's number of fields"
_READ_ERROR_PATTERN = re.compile(
    rf"MALFORMED_RECORD_IN_PARSING|CSV header|Unescaped quote|{_WRONG_FIELD_COUNT}"
)


@dataclass(frozen=True)
class Snapshot:
    """Metadata collected from a single scan of a snapshot's lines."""

    path: str
    name: str
    header_line: str
    header: tuple[str, ...]
    fingerprint: str
    records_span_lines: bool
    has_stray_quotes: bool
    opened_at: datetime

    @property
    def columns(self) -> list[str]:
        """The column names from the header, trimmed and upper-cased."""
        return [name.strip().upper() for name in self.header]


def open_snapshot(spark: SparkSession, path: str, multi_line: bool = False) -> Snapshot:
    """Validate the header and compute a content fingerprint on the executors.

    The fingerprint is based on sums of record hashes. It depends on record content and duplicate
    counts, but not on row order, the split into part files or the modification time.
    """
    location = Location(spark, path)
    if not location.exists():
        raise SourceError(f"Missing source file {path}")
    lines = spark.read.text(path).filter("trim(value) != ''")
    first = lines.first()
    header = _parse_header(first.value if first else "", path)

    line = F.col("value")
    *digest, header_count, irregular_count = lines.agg(
        *_digest(F.nullif(line, F.lit(first.value))),
        F.count_if(line == first.value),
        F.count_if(
            line.contains('"') & ~F.concat(line, F.lit("|")).rlike(_COMPLETE_RECORD)
        ),
    ).first()
    spans_lines = irregular_count > 0 and multi_line
    has_stray_quotes = irregular_count > 0 and not multi_line
    if spans_lines:
        digest = _digest_multiline_records(spark, path, header)
    repeated_headers = header_count - len(lines.inputFiles())
    fingerprint = hashlib.sha256(
        repr((header, *digest, repeated_headers)).encode()
    ).hexdigest()
    return Snapshot(
        path,
        location.name,
        first.value,
        header,
        fingerprint,
        spans_lines,
        has_stray_quotes,
        datetime.now(UTC),
    )


def read_snapshot(
    spark: SparkSession, snapshot: Snapshot, pad_short_rows: bool = False
) -> DataFrame:
    """Read the snapshot as string columns, with empty fields as null.

    A row with too many fields fails the job that reads it, and so does one with too few unless
    ``pad_short_rows`` is set.
    """
    if snapshot.has_stray_quotes:
        return _read_with_regex_parser(spark, snapshot, pad_short_rows)
    options = _MULTILINE_OPTIONS if snapshot.records_span_lines else {}
    if pad_short_rows:
        columns = (*snapshot.header, _CORRUPT_RECORD)
        records = _read_csv(
            spark,
            snapshot.path,
            columns,
            columnNameOfCorruptRecord=_CORRUPT_RECORD,
            **options,
        )
        has_extra_fields = F.col(_CORRUPT_RECORD).rlike(
            f"^(?:{_COMPLETE_FIELD}){{{len(snapshot.header)}}}+"
        )
        records = records.filter(
            F.when(has_extra_fields, F.raise_error(_WRONG_FIELD_COUNT)).otherwise(True)
        )
    else:
        records = _read_csv(
            spark, snapshot.path, snapshot.header, mode="FAILFAST", **options
        )
    aliases = (
        f"{sql_name(raw)} as {name}"
        for raw, name in zip(snapshot.header, map(sql_name, snapshot.columns))
    )
    return records.selectExpr(*aliases)


def read_with_row_numbers(
    spark: SparkSession, snapshots: Mapping[str, Snapshot]
) -> DataFrame:
    """Union the snapshots, tagging each record with its key in ``snapshots`` and its source row number.

    The header is row 1, and short rows are padded. The text is parsed once and materialized with each row's
    position in its file split. The row number is that position plus the row count of all preceding splits.
    """
    split_key = F.struct(
        F.length("_metadata.file_path"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    tagged_df = union_by_name(
        read_snapshot(spark, snapshot, pad_short_rows=True).withColumns(
            {
                SOURCE_FILE: F.lit(name),
                "_split": split_key,
                "_serial": F.monotonically_increasing_id(),
            }
        )
        for name, snapshot in snapshots.items()
    )
    with explaining_bad_rows(", ".join(snapshots)):
        staged_df = materialize(tagged_df, "landed")

    splits = staged_df.groupBy(SOURCE_FILE, "_split").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(SOURCE_FILE).orderBy("_split")
    ) - F.col("rows")
    offsets = splits.select(
        SOURCE_FILE, "_split", (preceding_rows - F.col("first")).alias("_shift")
    )
    joined_df = staged_df.join(
        materialize(offsets, "split-shifts"), [SOURCE_FILE, "_split"]
    )
    row_number = F.col("_serial") + F.col("_shift") + FIRST_DATA_ROW
    return joined_df.withColumn(ROW_NUMBER, row_number).drop(
        "_split", "_serial", "_shift"
    )


def write_snapshot(records: DataFrame, path: str, compressed: bool = False) -> bool:
    """Write string records to a snapshot directory. All non-empty values round-trip unchanged.

    Return whether any value contains a line break, in which case readers must set ``multi_line``.
    If ``compressed`` is set, part files are gzipped and their row count is capped, as gzip is not splittable.
    """
    observation = Observation()
    observed_df = records.observe(
        observation, F.bool_or(contains_line_break(records)).alias("multi_line")
    )
    replace_output(
        observed_df,
        path,
        "csv",
        **CSV_DIALECT,
        **(_GZIP_WRITE_OPTIONS if compressed else {}),
    )
    return bool(observation.get.get("multi_line"))


def contains_line_break(records: DataFrame) -> Column:
    text = F.concat_ws("", *map(sql_name, records.columns))
    return text.contains("\n") | text.contains("\r")


@contextmanager
def explaining_bad_rows(source: str) -> Iterator[None]:
    """Re-raise Spark failures caused by malformed snapshot rows as ``SourceError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        if not _READ_ERROR_PATTERN.search(str(exc)):
            raise
        raise SourceError(
            f"{source} has rows or part files that don't match the header"
        ) from exc


def _parse_header(line: str, path: str) -> tuple[str, ...]:
    header = tuple(next(csv.reader([line], delimiter="|")))
    names = [name.strip().upper() for name in header]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(re.fullmatch(COLUMN_NAME_PATTERN, name) for name in names)
    ):
        raise SourceError(
            f"{path} must start with a header of unique column names, not {line!r}"
        )
    return header


def _read_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...], **options: object
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **options, enforceSchema=False)
        .csv(path)
    )


def _read_with_regex_parser(
    spark: SparkSession, snapshot: Snapshot, pad_short_rows: bool
) -> DataFrame:
    """Parse lines with a regex, because Spark's CSV parser merges the fields after an unmatched opening quote."""
    columns = snapshot.header_line.split("|")
    raw_df = _read_csv(
        spark,
        snapshot.path,
        (*columns, _CORRUPT_RECORD),
        quote="",
        columnNameOfCorruptRecord=_CORRUPT_RECORD,
    )
    line = F.concat(
        F.coalesce(
            _CORRUPT_RECORD, F.array_join(F.array(*map(sql_name, columns)), "|", "")
        ),
        F.lit("|"),
    )
    fields = F.zip_with(
        *(
            F.regexp_extract_all(line, F.lit(_QUOTED_OR_PLAIN_FIELD), group)
            for group in (1, 2)
        ),
        lambda quoted, unquoted: F.nullif(
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted), F.lit("")
        ),
    )
    has_valid_field_count = F.size("_fields").between(
        1 if pad_short_rows else len(columns), len(columns)
    )
    validated_fields = F.when(has_valid_field_count, F.col("_fields")).otherwise(
        F.raise_error(_WRONG_FIELD_COUNT)
    )
    parsed_df = raw_df.select(fields.alias("_fields")).select(
        validated_fields.alias("_fields")
    )
    return parsed_df.selectExpr(
        *(
            f"get(_fields, {i}) as {sql_name(name)}"
            for i, name in enumerate(snapshot.columns)
        )
    )


def _digest_multiline_records(
    spark: SparkSession, path: str, header: tuple[str, ...]
) -> Row:
    """Hash the parsed records, first checking for an unclosed quote that would consume the rest of a file."""
    if _ends_inside_quotes(spark, path):
        raise SourceError(f"{path} has a quoted field that is never closed")
    records = _read_csv(spark, path, header, **_MULTILINE_OPTIONS).select(
        F.to_json(F.struct("*")).alias("value")
    )
    with explaining_bad_rows(path):
        return records.agg(*_digest(F.col("value"))).first()


def _ends_inside_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any file ends inside a quoted field.

    A line that affects the quote state either resets it to a fixed value (inside or outside) or toggles it.
    The final state therefore depends only on the last reset and the number of toggles after it.
    """
    line = F.col("value")
    transitions = (
        spark.read.text(path)
        .filter(line.contains('"'))
        .select(
            "_metadata.file_path",
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            line.rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
            F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE_QUOTES).alias("stays_open"),
        )
    )
    later_lines = (
        Window.partitionBy("file_path")
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_later_reset = (
        F.count_if(F.col("opens") == F.col("stays_open")).over(later_lines) > 0
    )
    tail_df = (
        transitions.filter("opens or not stays_open")
        .withColumn("overruled", has_later_reset)
        .filter("not overruled")
    )
    return (
        not tail_df.filter("opens")
        .groupBy("file_path")
        .count()
        .filter("count % 2 = 1")
        .isEmpty()
    )


def _digest(record: Column) -> list[Column]:
    """Return aggregate expressions for the non-null record count and the sums of two independent record hashes."""
    hashes = (
        F.when(record.isNotNull(), F.xxhash64(F.lit(seed), record)) for seed in (1, 2)
    )
    return [F.count(record), *(F.sum(value.cast("decimal(28,0)")) for value in hashes)]
