"""Column expressions for splitting pipe-delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern that a header name must match after trimming and upper-casing.
COLUMN_NAME_PATTERN = "[A-Z][A-Z0-9_]*"

_BYTE_ORDER_MARK = "\ufeff"

# Matches one field and its trailing pipe. An opening quote is consumed only if the next quote ends the field;
# the lookbehind then matches it and allows the capture group to contain pipes.
_FIELD_PATTERN = r'(?:"(?=[^"]*"\|))?+((?<=")[^"]*|[^|]*)"?\|'


def split_lines(content: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields. A double-quoted field with no embedded quotes is unquoted and may contain pipes."""
    return F.when(line.contains('"'), _split_quoted(line)).otherwise(
        F.split(line, r"\|")
    )


def count_fields(line: Column) -> Column:
    """Count the fields that ``split_fields`` would return. Lines without quotes only need a delimiter count."""
    delimiter_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("|")))
    return F.when(line.contains('"'), F.size(_split_quoted(line))).otherwise(
        delimiter_count + 1
    )


def _split_quoted(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit("|")), F.lit(_FIELD_PATTERN))
