"""Diff and merge full snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.errors import SchemaError
from claimwright.functions.expressions import sql_name, sql_text
from claimwright.operators.constraints import require_unique
from claimwright.operators.frames import union_with_label
from claimwright.sources.store import Draft, TableStore

IS_NEW = "_is_new"


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    output_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key in either snapshot, with its ``change``: INSERT, DELETE, UPDATE or UNCHANGED.

    For an update, ``changed_columns`` lists the ``compare_cols`` that differ, sorted by name. A column missing
    from one side is treated as null there. Each of ``output_cols`` is returned as ``old_<name>`` and ``new_<name>``.
    """
    return diff_tagged_rows(
        union_with_label({False: old, True: new}, IS_NEW),
        keys,
        compare_cols,
        output_cols,
    )


def diff_tagged_rows(
    tagged: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    output_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``diff_snapshots``, for rows tagged with ``IS_NEW``. Input already partitioned by a key is not shuffled."""
    struct_sql = f"struct({', '.join(map(sql_name, dict.fromkeys([*compare_cols, *output_cols])))})"
    side_filters = {"old": f"not {IS_NEW}", "new": IS_NEW}
    agg_exprs = (
        F.expr(f"first({struct_sql}) filter (where {condition}) as _{side}")
        for side, condition in side_filters.items()
    )
    diff_exprs = (
        f"if(_old.{sql_name(name)} <=> _new.{sql_name(name)}, null, {sql_text(name)})"
        for name in sorted(compare_cols)
    )
    changed_cols = F.expr(
        f"if(_old is null or _new is null, '', concat_ws(',', {', '.join(diff_exprs)}))"
    )
    change_type = (
        F.when(F.isnull("_old"), "INSERT")
        .when(F.isnull("_new"), "DELETE")
        .when(F.col("_changed") != "", "UPDATE")
        .otherwise("UNCHANGED")
    )
    paired = tagged.groupBy(*keys).agg(*agg_exprs).withColumn("_changed", changed_cols)
    return paired.select(
        *keys,
        change_type.alias("change"),
        F.nullif("_changed", F.lit("")).alias("changed_columns"),
        *(
            F.col(f"_{side}")[name].alias(f"{side}_{name}")
            for name in output_cols
            for side in side_filters
        ),
    )


def check_schema_evolution(stored: StructType, incoming: StructType) -> None:
    """Raise ``SchemaError`` if a stored column would be dropped or change type. New columns are allowed."""
    incoming_types = {field.name: field.dataType.simpleString() for field in incoming}
    incompatible_cols = [
        field.name
        for field in stored
        if incoming_types.get(field.name) != field.dataType.simpleString()
    ]
    if incompatible_cols:
        raise SchemaError(
            f"The snapshot drops or retypes stored columns: {', '.join(incompatible_cols)}"
        )


def stage_snapshot(draft: Draft, table_name: str, snapshot: DataFrame) -> DataFrame:
    """Stage the merge of a full snapshot in a draft and return the result for validation.

    Upserting every row and deleting those missing from the snapshot is equivalent to an overwrite, so the
    merge needs no join and never reads the stored rows.
    """
    if draft.has(table_name):
        check_schema_evolution(draft.schema(table_name), snapshot.schema)
    return draft.write(table_name, snapshot)


def merge_snapshot(
    store: TableStore, table_name: str, snapshot: DataFrame, keys: Sequence[str]
) -> int:
    """Merge a full snapshot into a table, creating the table if needed, and return the new version.

    A snapshot with duplicate keys or a breaking schema change is rejected, leaving the table unchanged.
    """
    with store.draft() as draft:
        require_unique(
            stage_snapshot(draft, table_name, snapshot),
            keys,
            f"The snapshot for {table_name}",
        )
        draft.commit()
        return draft.tables[table_name].version
