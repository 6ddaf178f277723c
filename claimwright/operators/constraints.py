"""Relational constraint checks (not null, length, check, unique, foreign key) implemented as queries."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.errors import QualityError, SchemaError
from claimwright.operators.frames import alias_columns, union_by_name

type TableColumn = tuple[str, str]


class Rule(NamedTuple):
    """A row-level constraint on one column. ``broken`` is a SQL predicate for violations; a null result passes."""

    name: str
    column: str
    broken: str


def not_null(columns: Iterable[str]) -> list[Rule]:
    return [Rule("NOT_NULL", name, f"{name} is null") for name in columns]


def max_length(columns: Iterable[str], max_chars: int) -> list[Rule]:
    return [Rule("TOO_LONG", name, f"length({name}) > {max_chars}") for name in columns]


def non_negative(columns: Iterable[str]) -> list[Rule]:
    return [Rule("NON_NEGATIVE", name, f"{name} < 0") for name in columns]


def non_increasing(columns: Iterable[str]) -> list[Rule]:
    """Build rules requiring that no column exceeds the previous one."""
    return [
        Rule("HIERARCHY", current, f"{current} > {previous}")
        for previous, current in pairwise(columns)
    ]


def violates_any(rules: Iterable[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row violates at least one rule."""
    return F.expr(f"({' or '.join(f'({rule.broken})' for rule in rules)}) is true")


def broken_rules(rules: Iterable[Rule]) -> Column:
    """Return an array with a (``rule``, ``column_name``) struct for each rule the row violates."""
    violation_exprs = (
        f"if({rule.broken}, named_struct('rule', '{rule.name}', 'column_name', '{rule.column}'), null)"
        for rule in rules
    )
    return F.expr(f"array_compact(array({', '.join(violation_exprs)}))")


def find_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, with their violations in a ``broken_rules`` array."""
    return df.filter(violates_any(rules)).withColumn(
        "broken_rules", broken_rules(rules)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Null is treated as a regular key value."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def linked_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row count of child ``rows`` whose foreign key matches exactly one parent row.

    Both sides are counted per key in a single aggregation, so a hot key does not cause skew.
    """
    child_keys = child_df.select(
        F.col(foreign_key).alias("key"), F.lit(True).alias("is_use")
    )
    parent_keys = parent_df.select(
        F.col(parent_key).alias("key"), F.lit(False).alias("is_use")
    )
    per_key = (
        union_by_name([child_keys, parent_keys])
        .filter("key is not null")
        .groupBy("key")
    )
    counts = per_key.agg(
        *alias_columns(uses=F.count_if("is_use"), members=F.count_if(~F.col("is_use")))
    )
    return counts.filter("members = 1").agg(F.zeroifnull(F.sum("uses")).alias("rows"))


def key_violations(
    tables: Mapping[str, DataFrame],
    unique: Sequence[TableColumn],
    foreign: Mapping[TableColumn, TableColumn],
) -> DataFrame:
    """Check single-column key constraints in one shuffle and return the violation count for each.

    A ``unique`` column must contain no nulls or duplicates. Each ``foreign`` column maps to the unique
    column it references, and may contain only that column's values or null.
    """
    col_ids = {column: col_id for col_id, column in enumerate([*unique, *foreign])}

    def unpivot_keys(table: str) -> DataFrame:
        """Return one row per key cell, with the IDs of its own column and the unique column it is checked against."""
        struct_exprs = (
            f"struct({col_id} as slot, {col_ids[foreign.get(column, column)]} as domain, string({column[1]}) as value)"
            for column, col_id in col_ids.items()
            if column[0] == table
        )
        return tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    def build_check_result(column: TableColumn) -> Column:
        rule = "FOREIGN_KEY" if column in foreign else "UNIQUE"
        is_violation = (
            "members = 0 and value is not null"
            if column in foreign
            else "members > 1 or value is null"
        )
        violations = F.expr(
            f"zeroifnull(sum(rows_{col_ids[column]}) filter (where {is_violation}))"
        )
        table, name = map(F.lit, column)
        return F.struct(
            *alias_columns(
                table_name=table,
                column_name=name,
                rule=F.lit(rule),
                violations=violations,
            )
        )

    count_exprs = (
        F.expr(f"count_if(slot = {col_id}) as rows_{col_id}")
        for col_id in col_ids.values()
    )
    return (
        union_by_name(map(unpivot_keys, tables))
        .groupBy("domain", "value")
        .agg(F.expr("count_if(slot = domain) as members"), *count_exprs)
        .agg(F.array(*map(build_check_result, col_ids)).alias("verdicts"))
        .select(F.inline("verdicts"))
        .withColumn("status", pass_or_fail(F.col("violations") == 0))
    )


def pass_or_fail(condition: Column) -> Column:
    return F.when(condition, "PASS").otherwise("FAIL")


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-insensitive."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise SchemaError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, ddl: str, dataset_name: str) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    schema = StructType.fromDDL(ddl)
    require_columns(df, schema.names, dataset_name)
    casts = (
        f"cast({field.name} as {field.dataType.simpleString()}) as {field.name}"
        for field in schema
    )
    return df.selectExpr(*casts)


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``QualityError`` with an example if any key is duplicated."""
    example = find_duplicate_keys(df, keys).first()
    if example:
        raise QualityError(
            f"{dataset_name} has repeated keys, such as {example.asDict()}"
        )
