"""Locate and read pretrained tokenizer files."""

import os

from pyspark.sql import SparkSession

from claimwright.errors import SourceError
from claimwright.sources.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SourceError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return f"{directory.rstrip('/')}/{filename}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any filesystem Spark can access.

    Executors receive the contents, so they do not need access to the path.
    """
    file = Location(spark, path)
    if not file.exists():
        raise SourceError(f"Missing tokenizer file {path}")
    return file.read_bytes()
