"""Table profiling: duplicate rows, null counts, distinct counts and example values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.expressions import sql_name, sql_text
from claimwright.functions.money import percentage_of_rows
from claimwright.functions.text import replace_null_tokens
from claimwright.operators.frames import alias_columns, create_small_df, union_by_name
from claimwright.sources.scratch import materialize

EXAMPLES_PER_COLUMN = 3

# An HLL sketch with 2^15 registers has a standard error of 0.6% and counts small sets exactly.
_SKETCH_BITS = 15


def profile_rows(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, column count, and duplicate row count and percentage."""
    occurrences = df.groupBy(*map(sql_name, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    total = F.coalesce(F.sum("_copies"), F.lit(0))
    counts = occurrences.agg(
        *alias_columns(
            total_rows=total,
            column_count=F.lit(len(df.columns)),
            duplicate_rows=total - F.count("*"),
        )
    )
    return counts.withColumn(
        "duplicate_percentage",
        percentage_of_rows(F.col("duplicate_rows"), F.col("total_rows")),
    )


def profile_columns(
    tables: Mapping[str, DataFrame],
    order_by: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Return exact row, null and distinct counts per table and column, with an array of ``examples``.

    Examples are the first values according to the ``order_by`` column, which is not profiled, or the
    lexicographically smallest if it is omitted. ``null_tokens`` are treated as null. Values are partially
    aggregated before the shuffle, so no column ends up in a single task and each table is scanned once.
    """
    fields = [
        (name, field)
        for name, df in tables.items()
        for field in df.schema
        if field.name != order_by
    ]
    unpivoted = union_by_name(
        _unpivot_columns(
            df,
            {i: field.name for i, (table, field) in enumerate(fields) if table == name},
            order_by,
        )
        for name, df in tables.items()
    )
    value = (
        replace_null_tokens("value", null_tokens).alias("value")
        if null_tokens
        else "value"
    )
    value_counts = unpivoted.groupBy("slot", value).agg(
        *alias_columns(cells=F.count("*"), first_seen=F.min("seen"))
    )
    value_counts = materialize(value_counts, "column-values")

    counts = value_counts.groupBy("slot").agg(
        *alias_columns(
            row_count=F.sum("cells"),
            null_count=F.sum(F.when(F.isnull("value"), F.col("cells"))),
            unique_count=F.count("value"),
        )
    )
    # Filtering on the row number lets each task shuffle only its own first few values per column.
    rank = F.row_number().over(
        Window.partitionBy("slot").orderBy("first_seen", "value")
    )
    examples = (
        value_counts.filter("value is not null")
        .withColumn("place", rank)
        .filter(F.col("place") <= EXAMPLES_PER_COLUMN)
        .groupBy("slot")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "examples"
            )
        )
    )
    column_metadata = create_small_df(
        unpivoted.sparkSession,
        [
            (i, name, field.name, field.dataType.simpleString())
            for i, (name, field) in enumerate(fields)
        ],
        "slot int, dataset_name string, column_name string, data_type string",
    )
    profile = (
        column_metadata.join(counts, "slot", "left")
        .join(examples, "slot", "left")
        .drop("slot")
        .fillna(0)
    )
    return profile.withColumn("examples", F.coalesce("examples", F.array()))


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null ``present_count`` and ``distinct_estimate``. Only sketches are shuffled."""
    labels = {sql_name(name): sql_text(name) for name in df.columns}
    # Hash first: the sketch is much faster on numbers than on strings, and any column type can be hashed.
    hashed = df.selectExpr(
        *(f"if({name} is null, null, xxhash64({name})) as {name}" for name in labels)
    )
    sketch_exprs = (
        f"struct({label} as column_name, count({name}) as present_count, "
        f"least(count({name}), hll_sketch_estimate(hll_sketch_agg({name}, {_SKETCH_BITS}))) as distinct_estimate)"
        for name, label in labels.items()
    )
    return hashed.agg(
        F.expr(f"array({', '.join(sketch_exprs)})").alias("columns")
    ).select(F.inline("columns"))


def _unpivot_columns(
    df: DataFrame, columns_by_id: Mapping[int, str], order_by: str | None
) -> DataFrame:
    """Unpivot to one row per cell, with its string value and column ID. The IDs must be consecutive."""
    casts = ", ".join(f"string({sql_name(name)})" for name in columns_by_id.values())
    cells = df.selectExpr(
        f"{sql_name(order_by) if order_by else 0} as seen",
        f"posexplode(array({casts})) as (at, value)",
    )
    return cells.withColumn("slot", F.col("at") + min(columns_by_id))
