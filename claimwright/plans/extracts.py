"""Export of the business extracts to CSV directories."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims.extracts import (
    STRATA_COLUMNS,
    extract_sample,
    with_reporting_fields,
)
from claimwright.claims.lookups import build_status_lookup
from claimwright.claims.vocabulary import OPERATIONS_COLUMNS
from claimwright.concurrency import map_concurrently
from claimwright.errors import SourceError
from claimwright.functions.expressions import sql_name
from claimwright.operators.constraints import require_columns, require_unique
from claimwright.operators.frames import create_small_df
from claimwright.operators.sampling import distribution_audit
from claimwright.sources.files import Location
from claimwright.sources.outputs import CSV_OPTIONS, write_csv
from claimwright.sources.scratch import scratch_scope
from claimwright.sources.snapshots import explaining_bad_rows

FULL = "claim_operations_full"
SAMPLE = "claim_operations_sample"
AUDIT = "export_audit"


def export_extracts(
    operations: DataFrame,
    plans: DataFrame,
    denial_reasons: DataFrame,
    output_dir: str,
    sample_size: int | None = None,
) -> dict[str, DataFrame]:
    """Write the full extract, its sample, three lookups and two audits, and return each as read back, keyed by name.

    The audits read the written files, so they validate what downstream consumers will see.
    """
    spark = operations.sparkSession
    require_columns(operations, OPERATIONS_COLUMNS, "The operations table")
    require_unique(operations, ["claim_key"], "The operations table")

    def write_all(
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        with scratch_scope(spark):
            return map_concurrently(
                spark,
                builders,
                lambda name: write_csv(builders[name](), f"{output_dir}/{name}"),
            )

    written = write_all(
        {
            FULL: lambda: with_reporting_fields(operations),
            SAMPLE: lambda: with_reporting_fields(
                extract_sample(operations, sample_size)
            ),
            "plan_lookup": lambda: plans,
            "denial_reason_lookup": lambda: denial_reasons,
            "claim_status_lookup": lambda: build_status_lookup(spark),
        }
    )
    audits = {
        "sample_distribution": lambda: distribution_audit(
            operations, written[SAMPLE], STRATA_COLUMNS
        ),
        AUDIT: lambda: audit_extracts(spark, output_dir),
    }
    return written | write_all(audits)


def audit_extracts(
    spark: SparkSession, extract_dir: str, names: Sequence[str] = (FULL, SAMPLE)
) -> DataFrame:
    """Count rows, columns and duplicate claim keys in each CSV extract, taking the schema from its header.

    Raises an error if an extract has no ``claim_key`` column, or if its rows or part files do not match its header.
    """

    def audit_extract(name: str) -> tuple:
        path = f"{extract_dir}/{name}"
        if not Location(spark, path).exists():
            raise SourceError(f"Missing extract {path}")
        extract = spark.read.options(
            **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        ).csv(path)
        require_columns(extract, ["claim_key"], path)
        # Spark validates only the columns it reads, so reference them all to prevent column pruning.
        count_expr = F.count_if(
            F.octet_length(F.concat_ws("", *map(sql_name, extract.columns))) >= 0
        )
        key_counts = extract.groupBy("claim_key").agg(count_expr.alias("rows"))
        with explaining_bad_rows(path):
            row_count, distinct_key_count = key_counts.agg(
                F.zeroifnull(F.sum("rows")), F.count("*")
            ).first()
        return name, row_count, len(extract.columns), row_count - distinct_key_count

    schema = "export_name string, row_count bigint, column_count int, duplicate_claim_keys bigint"
    return create_small_df(
        spark, map_concurrently(spark, names, audit_extract).values(), schema
    )
