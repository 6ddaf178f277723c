"""Serving layer: export Gold as plain Parquet and publish that export atomically."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.concurrency import map_concurrently
from claimwright.errors import QualityError, SourceError
from claimwright.operators.constraints import (
    Rule,
    violates_any,
    conform_to_schema,
    linked_rows,
    not_null,
)
from claimwright.operators.frames import collect_aggregates, alias_columns, row_count
from claimwright.plans.lakehouse import GOLD_TABLES, read_gold
from claimwright.session import bulk_settings, job_settings
from claimwright.sources.files import Location
from claimwright.sources.lease import writer_lease
from claimwright.sources.outputs import replace_output
from claimwright.sources.store import TableStore
from claimwright.sources.tables import read_parquet


class ServingTable(NamedTuple):
    """A serving table's fixed schema, primary key and row-level constraints."""

    ddl: str
    key: tuple[str, ...]
    checks: tuple[Rule, ...] = ()


SERVING_TABLES = {
    "dim_date": ServingTable(
        """date_key int not null, full_date date not null, calendar_year int not null,
        calendar_month int not null, year_month string not null""",
        key=("date_key",),
    ),
    "dim_provider": ServingTable(
        "provider_key string not null, provider_id string, provider_id_type string not null",
        key=("provider_key",),
    ),
    "fact_claim": ServingTable(
        """claim_key string not null, claim_type string not null, claim_id string not null,
        bene_id string not null, claim_from_date date not null, claim_thru_date date not null,
        claim_payment_amount decimal(18,2) not null, claim_total_charge_amount decimal(18,2),
        line_count bigint not null, unique_provider_count bigint not null,
        unique_procedure_count bigint not null, line_submitted_charge_amount decimal(28,2),
        line_allowed_amount decimal(28,2), line_payment_amount decimal(28,2),
        primary_provider_key string not null, primary_provider_id string, primary_procedure_code string,
        primary_diagnosis_code string, claim_year int not null, claim_month string not null,
        service_days int not null, date_key int not null, data_provenance string not null""",
        key=("claim_key",),
        checks=(
            Rule("DATE_ORDER", "claim_from_date", "claim_from_date > claim_thru_date"),
            Rule("POSITIVE", "line_count", "line_count <= 0"),
        ),
    ),
    "monthly_claims": ServingTable(
        """claim_month string not null, claim_type string not null, claim_count bigint not null,
        line_count bigint not null, claim_payment_amount decimal(38,2),
        claim_total_charge_amount decimal(38,2)""",
        key=("claim_month", "claim_type"),
    ),
    "provider_claims": ServingTable(
        """primary_provider_key string not null, claim_type string not null, claim_count bigint not null,
        claim_payment_amount decimal(38,2)""",
        key=("primary_provider_key", "claim_type"),
    ),
}
# Maps each foreign key in the fact table to the dimension it references.
FACT_FOREIGN_KEYS = {"date_key": "dim_date", "primary_provider_key": "dim_provider"}


@dataclass(frozen=True)
class PublishResult:
    """An export's row counts per table, and any validation failures that blocked publishing."""

    offered_rows: Mapping[str, int]
    problems: list[str]

    @property
    def passed(self) -> bool:
        return not self.problems


def can_export(spark: SparkSession, lake_dir: str) -> bool:
    """Return whether the lake's last load succeeded."""
    return _is_complete(TableStore(spark, lake_dir).release().state)


def export_gold(spark: SparkSession, lake_dir: str, output_dir: str) -> None:
    """Write each current Gold table to its own plain Parquet directory, overwriting the previous export."""
    lake = TableStore(spark, lake_dir).release()
    if not _is_complete(lake.state):
        raise QualityError(
            f"The last load of {lake_dir} did not succeed; load it again before exporting"
        )
    if Location(spark, lake_dir).contains(Location(spark, output_dir)):
        raise SourceError(f"The export {output_dir} must lie outside the lake")
    tables = read_gold(lake)
    with bulk_settings(spark):
        map_concurrently(
            spark,
            tables,
            lambda name: replace_output(
                tables[name], f"{output_dir}/{name}", "parquet"
            ),
        )


def publish_gold(
    spark: SparkSession, export_dir: str, serving_dir: str
) -> PublishResult:
    """Atomically replace all five tables in a serving store with an export.

    Uses write-audit-publish: the tables are staged in an uncommitted draft, then validated against the
    export's row counts, their own constraints, foreign keys, and the monthly payment total.
    """
    with writer_lease(spark, serving_dir), job_settings(spark), TableStore(
        spark, serving_dir
    ).draft() as draft:
        exported = map_concurrently(
            spark, GOLD_TABLES, lambda name: read_parquet(spark, f"{export_dir}/{name}")
        )

        def stage_table(name: str) -> DataFrame:
            return draft.write(
                name,
                conform_to_schema(
                    exported[name], SERVING_TABLES[name].ddl, f"Exported {name}"
                ),
            )

        result = _validate_tables(
            exported, map_concurrently(spark, exported, stage_table)
        )
        if result.passed:
            draft.commit(export=export_dir)
        return result


def _is_complete(state: Mapping) -> bool:
    return state.get("incomplete") is False


def _compute_table_metrics(name: str, df: DataFrame) -> DataFrame:
    ddl, key_cols, checks = SERVING_TABLES[name]
    rules = [
        *not_null(
            field.name for field in StructType.fromDDL(ddl) if not field.nullable
        ),
        *checks,
    ]
    agg_exprs = alias_columns(
        rows=F.count("*"),
        keys=F.countDistinct(*key_cols),
        broken=F.count_if(violates_any(rules)),
    )
    if "claim_payment_amount" in df.columns:
        agg_exprs += alias_columns(payment=F.sum("claim_payment_amount"))
    return df.agg(*agg_exprs)


def _validate_tables(
    exported: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> PublishResult:
    fk_match_counts = {
        column: linked_rows(
            staged["fact_claim"], column, staged[name], *SERVING_TABLES[name].key
        )
        for column, name in FACT_FOREIGN_KEYS.items()
    }
    metrics = collect_aggregates(
        {
            **{("offered", name): row_count(df) for name, df in exported.items()},
            **{name: _compute_table_metrics(name, df) for name, df in staged.items()},
            **fk_match_counts,
        }
    )
    exported_counts = {name: metrics["offered", name].rows for name in exported}
    fact_metrics = metrics["fact_claim"]
    checks = {
        "fact and monthly payments differ": fact_metrics.payment
        != metrics["monthly_claims"].payment
    }
    for column, name in FACT_FOREIGN_KEYS.items():
        checks[f"a fact's {column} is not in {name}"] = (
            metrics[column].rows != fact_metrics.rows
        )
    for name in staged:
        checks[f"{name} is empty"] = metrics[name].rows == 0
        checks[f"{name} was not stored in full"] = (
            metrics[name].rows != exported_counts[name]
        )
        checks[f"{name} has repeated keys"] = (
            metrics[name].rows != metrics[name]["keys"]
        )
        checks[f"{name} has rows that break its constraints"] = metrics[name].broken > 0
    return PublishResult(
        exported_counts, [message for message, failed in checks.items() if failed]
    )
