"""Surrogate key generation without a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_KEY_BUCKETS = 65_536


def with_surrogate_key(
    df: DataFrame, natural_key: str, output_col: str, above: Column | int = 0
) -> DataFrame:
    """Add a unique bigint key greater than ``above`` as the first column.

    Rows are hashed into buckets, and each bucket assigns keys with a stride of ``_NUM_KEY_BUCKETS``. This
    needs one balanced shuffle and no cumulative offsets, and the same input gets the same keys on a retry
    or rerun. Keys are not consecutive.
    """
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(natural_key), F.lit(_NUM_KEY_BUCKETS))
    )
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(natural_key))
        .cast("long")
        - 1
    )
    return bucketed.select(
        (row_index * _NUM_KEY_BUCKETS + F.col("_lane") + 1 + above).alias(output_col),
        *df.columns,
    )
