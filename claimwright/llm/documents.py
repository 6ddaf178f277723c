"""Key columns that identify and order documents.

A document table has an integer ``doc_id`` and a ``text``. Other columns are passed through or ignored,
regardless of their names. Ids may be null or duplicated. Rows with the same id and text are treated as one
document, and documents are ordered by id (nulls last), then by text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite key that identifies a document and defines the sort order.
DOCUMENT_KEY = ["id_rank", "text_hash"]

_NULL_ID_RANK = 2**63 - 1


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)).alias("id_rank"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and nest the original row in a ``document`` struct to avoid column name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("document"))
