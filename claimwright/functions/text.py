"""Trimming and null token handling for raw text, with separate rules for the lakehouse, preparation and profiling.

These apply to every column of files with up to two hundred columns, so each is built as one SQL
expression; a tree of Column calls per column would take seconds to assemble.
"""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.expressions import sql_name, sql_text

# Tokens that represent a missing value. Lakehouse tokens are matched case-insensitively after trimming;
# the others are matched exactly, before trimming.
LAKEHOUSE_NULL_TOKENS = ("", "NULL", "NA", "N/A", "NONE")
PROFILE_NULL_TOKENS = ("", "NULL", "null", "NA", "N/A")
ENROLMENT_NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "None")
CLEANING_NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "None", "NONE")

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalized(name: str, null_words: Iterable[str] = LAKEHOUSE_NULL_TOKENS) -> Column:
    """Trim spaces from the column, then replace null tokens with null, ignoring case."""
    return F.expr(normalized_sql(sql_name(name), null_words))


def normalized_sql(
    value: str, null_words: Iterable[str] = LAKEHOUSE_NULL_TOKENS
) -> str:
    """Build the SQL for ``normalized``. Listing every case variant is three times faster than upper-casing."""
    variants = (variant for token in null_words for variant in _case_variants(token))
    trimmed = f"trim({value})"
    return f"if({_sql_in_predicate(trimmed, variants)}, null, {trimmed})"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def standardise_column(
    name: str, null_words: Sequence[str] = CLEANING_NULL_TOKENS
) -> Column:
    """Replace exact null tokens with null, then strip surrounding whitespace and convert empty strings to null."""
    return F.nullif(strip(replace_null_tokens(name, null_words)), F.lit(""))


def standardise_columns(
    df: DataFrame, names: Sequence[str], null_words: Sequence[str]
) -> DataFrame:
    """Apply the rules of ``standardise_column`` to multiple columns.

    Stripping a set of characters is slow, so one regex check per row skips it for printable ASCII without whitespace.
    That check reads all the given columns, so prune unneeded columns first.
    """
    quoted_names = list(map(sql_name, names))
    is_clean = F.concat_ws("", *quoted_names).rlike(r"^[!-~]*+\z")
    stripped = F.when(
        ~is_clean,
        F.transform(
            F.array(*quoted_names), lambda text: F.nullif(strip(text), F.lit(""))
        ),
    )
    # Whitespace-only values become null anyway; adding some makes the IN list long enough for Spark to use a hash set.
    null_tokens = [*null_words, *WHITE_SPACE[:8]]
    standardised_cols = {
        name: F.expr(
            f"if({_sql_in_predicate(quoted, null_tokens)}, null, if(_stripped is null, {quoted}, _stripped[{i}]))"
        )
        for i, (name, quoted) in enumerate(zip(names, quoted_names))
    }
    return (
        df.withColumn("_stripped", stripped)
        .withColumns(standardised_cols)
        .drop("_stripped")
    )


def replace_null_tokens(
    name: str, null_words: Iterable[str] = PROFILE_NULL_TOKENS
) -> Column:
    """Replace values that exactly match a null token with null, leaving other values unchanged."""
    quoted_name = sql_name(name)
    return F.expr(
        f"if({_sql_in_predicate(quoted_name, null_words)}, null, {quoted_name})"
    )


def _sql_in_predicate(value: str, tokens: Iterable[str]) -> str:
    return f"{value} in ({', '.join(map(sql_text, tokens))})"


def _case_variants(token: str) -> list[str]:
    char_variants = (sorted({char.upper(), char.lower()}) for char in token)
    return ["".join(chars) for chars in product(*char_variants)]
