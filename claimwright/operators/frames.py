"""Helpers for building and combining DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union like ``union_by_name``, adding each DataFrame's key as a leading column named ``label_col``."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def lower_case_columns(df: DataFrame, reserved: Collection[str] = ()) -> DataFrame:
    """Lower-case all column names, prefixing those ``reserved`` for derived columns with ``original_``."""
    names = [
        f"original_{name}" if name in reserved else name
        for name in map(str.lower, df.columns)
    ]
    return df if names == df.columns else df.toDF(*names)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a regular filter below projections by inlining their expressions once per
    reference. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a large table after a selective filter to avoid writing one small file per task."""
    return df.hint("rebalance")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job counters, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_aggregates[K](aggregates: Mapping[K, DataFrame]) -> dict[K, Row]:
    """Evaluate several one-row aggregates in a single query and return their rows by key."""
    if not aggregates:
        return {}
    struct_dfs = (
        df.select(F.struct("*").alias(f"slot_{index}"))
        for index, df in enumerate(aggregates.values())
    )
    rows = union_by_name(struct_dfs).collect()
    return {
        key: row[index]
        for index, key in enumerate(aggregates)
        for row in rows
        if row[index] is not None
    }


def row_count(df: DataFrame) -> DataFrame:
    """Return a one-row DataFrame with the row count in ``rows``."""
    return df.agg(F.count("*").alias("rows"))
