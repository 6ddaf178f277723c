"""Lakehouse pipeline: load three full snapshot files through Bronze and Silver into five Gold tables.

A lake is a single table store with these tables:

* ``bronze/<type>``: raw records with file lineage columns.
* ``silver/<type>``: typed, cleaned claim lines from the last snapshot that passed validation.
* ``quarantine/<type>/<kind>``: records rejected from the latest snapshot.
* ``gold/<table>``: the claim fact table, its dimensions and its aggregates.

Each batch is aggregated by claim once, producing both the validation metrics and the Gold facts. Only
flagged claims are reprocessed to build the quarantine tables, and Silver is written only after every
source has passed. Full records are shuffled only for claims with a repeated line number, since no other
claim can contain duplicates. The aggregation shuffles its few input columns before aggregating: a partial
aggregate is several times wider than a line, and computing it would sort entire file splits of any size.

Silver, Gold and the run state are committed atomically, so a failed or killed run leaves the last
successful versions in place. It also leaves the lake marked incomplete, which blocks exports and forces
the next run to re-ingest every file.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import gold, lines
from claimwright.claims.reconciliation import reconcile_gold
from claimwright.claims.vocabulary import CLAIM_TYPES, UNKNOWN, snapshot_file_name
from claimwright.concurrency import map_concurrently, run_concurrently
from claimwright.errors import QualityError, SchemaError, SourceError
from claimwright.operators.changes import check_schema_evolution, stage_snapshot
from claimwright.operators.frames import (
    compact_partitions,
    collect_aggregates,
    alias_columns,
    row_count,
    union_by_name,
)
from claimwright.operators.groups import SizedGroups
from claimwright.plans.outcome import Checked
from claimwright.session import bulk_settings
from claimwright.sources.files import Location
from claimwright.sources.lease import writer_lease
from claimwright.sources.scratch import materialize, scratch_scope
from claimwright.sources.snapshots import (
    Snapshot,
    explaining_bad_rows,
    open_snapshot,
    read_snapshot,
)
from claimwright.sources.store import Draft, Release, TableStore

log = logging.getLogger(__name__)

GOLD_TABLES = (
    "dim_date",
    "dim_provider",
    "fact_claim",
    "monthly_claims",
    "provider_claims",
)

_REJECTS = ("invalid_rows", "conflicting_line_keys", "conflicting_claim_headers")
_WARNINGS = {
    "negative_payment_lines": "negative_payment_flag",
    "missing_provider_lines": f"provider_key = '{UNKNOWN}'",
}


@dataclass(frozen=True)
class SourceAudit:
    """Data quality metrics for one source. ``refusal`` is the error message if its file or schema was rejected."""

    raw_lines: int = 0
    clean_lines: int = 0
    exact_duplicates_removed: int = 0
    invalid_rows: int = 0
    conflicting_line_keys: int = 0
    conflicting_claim_headers: int = 0
    negative_payment_lines: int = 0
    missing_provider_lines: int = 0
    refusal: str | None = None

    @property
    def passed(self) -> bool:
        """Whether the source passed, ignoring warnings. Empty snapshots fail: merging one would delete every claim."""
        return (
            self.raw_lines > 0
            and not self.refusal
            and not any(getattr(self, kind) for kind in _REJECTS)
        )


@dataclass(frozen=True)
class LoadReport:
    """Audits of the ingested sources, keyed by claim type, and whether Gold was rebuilt."""

    audits: Mapping[str, SourceAudit]
    gold_rebuilt: bool = False

    @property
    def passed(self) -> bool:
        return all(audit.passed for audit in self.audits.values())


class LoadFailed(QualityError):
    """Raised when a source fails validation. ``report`` holds the audits of all ingested sources."""

    def __init__(self, report: LoadReport):
        failed = {
            kind: audit.refusal or audit
            for kind, audit in report.audits.items()
            if not audit.passed
        }
        super().__init__(
            "; ".join(f"{kind} failed: {reason}" for kind, reason in failed.items())
        )
        self.report = report


def load_lakehouse(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str,
    force: bool = False,
    multi_line: bool = False,
) -> LoadReport:
    """Load the snapshots in ``raw_dir`` into the lake, raising ``LoadFailed`` if any fails validation.

    Unless ``force`` is set, a source is ingested only if its content changed or its Silver table is missing.
    Gold is rebuilt if any source was ingested or a Gold table is missing. Set ``multi_line`` if quoted
    fields may contain line breaks.
    """
    if Location(spark, lake_dir).contains(Location(spark, raw_dir)):
        raise SourceError(
            f"The lake {lake_dir} must not contain the raw folder {raw_dir}"
        )

    store = TableStore(spark, lake_dir)
    with writer_lease(spark, lake_dir), bulk_settings(spark), scratch_scope(
        spark
    ), store.draft() as lake:
        recovering = lake.state.get("incomplete", False)
        fingerprints = (
            {} if force or recovering else dict(lake.state.get("fingerprints", {}))
        )
        lake.commit(incomplete=True)

        snapshots, audits = {}, {}

        def ingest_if_changed(claim_type: str) -> None:
            try:
                snapshot = open_snapshot(
                    spark, f"{raw_dir}/{snapshot_file_name(claim_type)}", multi_line
                )
                if snapshot.fingerprint != fingerprints.get(claim_type) or not lake.has(
                    silver_table(claim_type)
                ):
                    ingest_bronze(lake, claim_type, snapshot)
                    snapshots[claim_type], fingerprints[claim_type] = (
                        snapshot,
                        snapshot.fingerprint,
                    )
            except (SourceError, SchemaError) as error:
                audits[claim_type] = SourceAudit(refusal=str(error))

        map_concurrently(spark, CLAIM_TYPES, ingest_if_changed)
        batch = _SourceBatch(lake, dict(sorted(snapshots.items())))
        audits = dict(sorted((audits | batch.validate()).items()))
        audit_metrics = {kind: asdict(audit) for kind, audit in audits.items()}
        if not LoadReport(audits).passed:
            lake.commit(failed_quality=audit_metrics)
            raise LoadFailed(LoadReport(audits))

        batch.merge_into_silver()
        needs_rebuild = bool(audits) or not all(
            lake.has(gold_table(name)) for name in GOLD_TABLES
        )
        quality = lake.state.get("quality", {}) | audit_metrics
        summary = (
            _rebuild_gold(lake, batch.all_facts(), quality)
            if needs_rebuild
            else lake.state["summary"]
        )
        lake.commit(
            incomplete=False,
            fingerprints=fingerprints,
            quality=quality,
            summary=summary,
            failed_quality=None,
        )
        log.info(
            "Took in %s; Gold %s",
            list(audits) or "nothing",
            "rebuilt" if needs_rebuild else "unchanged",
        )
        return LoadReport(audits, needs_rebuild)


def ingest_bronze(lake: Draft, claim_type: str, snapshot: Snapshot) -> DataFrame:
    """Overwrite a claim type's Bronze table with the snapshot's raw strings and return the stored table."""
    records = read_snapshot(lake.spark, snapshot)
    lines.require_claim_columns(records, claim_type)
    with explaining_bad_rows(snapshot.path):
        return lake.write(
            bronze_table(claim_type), records.withColumns(_lineage_columns(snapshot))
        )


def reconcile_lake(spark: SparkSession, lake_dir: str) -> Checked:
    """Reconcile the stored Gold tables against Silver and each other."""
    lake = TableStore(spark, lake_dir).release()
    return Checked.evaluate(
        "Gold reconciliation", reconcile_gold(read_silver(lake), read_gold(lake))
    )


def read_silver(lake: Release) -> DataFrame:
    """Return the union of the Silver tables for all claim types."""
    return union_by_name(
        lake.read(silver_table(claim_type)) for claim_type in CLAIM_TYPES
    )


def read_gold(lake: Release) -> dict[str, DataFrame]:
    """Return the five Gold tables, keyed by name."""
    return {name: lake.read(gold_table(name)) for name in GOLD_TABLES}


def bronze_table(claim_type: str) -> str:
    return f"bronze/{claim_type.lower()}"


def silver_table(claim_type: str) -> str:
    return f"silver/{claim_type.lower()}"


def quarantine_table(claim_type: str, kind: str) -> str:
    return f"quarantine/{claim_type.lower()}/{kind}"


def gold_table(name: str) -> str:
    return f"gold/{name}"


def _lineage_columns(snapshot: Snapshot) -> dict[str, Column]:
    return {
        "_source_file": F.lit(snapshot.name),
        "_source_fingerprint": F.lit(snapshot.fingerprint),
        "_ingested_at": F.lit(snapshot.opened_at),
    }


class _SourceBatch:
    """Validates a run's changed sources and promotes them from Bronze to Silver."""

    def __init__(self, lake: Draft, snapshots: Mapping[str, Snapshot]):
        self._lake, self._snapshots = lake, snapshots
        self._bronze = {kind: lake.read(bronze_table(kind)) for kind in snapshots}
        self._ordinary_only: dict[str, bool] = dict(
            lake.state.get("ordinary_claims_only", {})
        )
        self._silver: dict[str, DataFrame] = {}
        self._facts: list[DataFrame] = []

    def validate(self) -> dict[str, SourceAudit]:
        """Audit every source and overwrite its quarantine tables, even if it fails other checks."""
        if not self._bronze:
            return {}
        spark = self._lake.spark
        claims, raw_counts = run_concurrently(
            spark,
            lambda: union_by_name(
                map_concurrently(spark, self._bronze, self._roll_up).values()
            ),
            lambda: collect_aggregates(
                {kind: row_count(bronze) for kind, bronze in self._bronze.items()}
            ),
        )
        self._lake.state["ordinary_claims_only"] = self._ordinary_only
        self._facts = [claims.drop("held", *_WARNINGS)]
        agg_exprs = alias_columns(
            clean_lines=F.sum("line_count"), **{name: F.sum(name) for name in _WARNINGS}
        )
        totals = (
            claims.groupBy("claim_type")
            .agg(F.struct(*agg_exprs), F.bool_or("held"))
            .collect()
        )
        metrics_by_type = {
            kind: (metrics.asDict(), any_held) for kind, metrics, any_held in totals
        }

        def audit_source(claim_type: str) -> SourceAudit:
            metrics, any_held = metrics_by_type.get(claim_type, ({}, False))
            held = (
                claims.filter(F.col("held") & (F.col("claim_type") == claim_type))
                if any_held
                else None
            )
            return SourceAudit(
                raw_lines=raw_counts[claim_type].rows,
                exact_duplicates_removed=raw_counts[claim_type].rows
                - metrics.get("clean_lines", 0),
                **metrics,
                **self._quarantine(claim_type, held),
                refusal=self._schema_refusal(claim_type),
            )

        return map_concurrently(spark, self._bronze, audit_source)

    def merge_into_silver(self) -> None:
        """Write the lines to Silver after all sources pass. Every line is valid by then, so rules are not rerun."""
        lake = self._lake
        valid = {
            kind: clean.withColumn("errors", F.lit(""))
            for kind, clean in self._silver.items()
        }
        map_concurrently(
            lake.spark,
            self._bronze,
            lambda kind: stage_snapshot(lake, silver_table(kind), valid[kind]),
        )

    def all_facts(self) -> DataFrame:
        """Union the facts computed during validation with facts built from the unchanged Silver tables."""
        unchanged_types = [kind for kind in CLAIM_TYPES if kind not in self._bronze]
        if not unchanged_types:
            return union_by_name(self._facts)
        silver = union_by_name(
            self._lake.read(silver_table(kind)) for kind in unchanged_types
        )
        claims = self._by_claim(silver, unchanged_types).gathered()
        return union_by_name(
            [*self._facts, materialize(gold.build_claim_facts(claims), "facts")]
        )

    def _roll_up(self, claim_type: str) -> DataFrame:
        """Aggregate a source into claim facts with a ``held`` flag, retaining its cleaned lines for Silver."""
        source = {claim_type: self._bronze[claim_type]}
        records = self._records(claim_type)
        duplicate_candidates = lines.repeating_claims(source)
        if duplicate_candidates is None:
            claims = lines.group_lines_by_claim(source)
            clean = lines.clean_lines(records)
        else:
            materialized = lines.materialize_clean_lines(records, duplicate_candidates)
            claims = materialized.gathered()
            clean = materialized.rows
        self._ordinary_only[claim_type] = claims.oversized is None
        self._silver[claim_type] = self._traced(claim_type, clean)
        warning_counts = {
            name: F.count_if(F.expr(condition)) for name, condition in _WARNINGS.items()
        }
        return materialize(
            gold.build_facts_with_hold_flag(claims, **warning_counts), "claims"
        )

    def _quarantine(self, claim_type: str, held: DataFrame | None) -> dict[str, int]:
        """Write the quarantine tables for the ``held`` claims and return row counts by rejection type."""
        lake = self._lake
        tables = {kind: quarantine_table(claim_type, kind) for kind in _REJECTS}
        if held is None:
            for kind, rejected in _build_quarantine_tables(
                SizedGroups("claim_key", self._silver[claim_type])
            ).items():
                lake.write_empty(tables[kind], rejected.schema)
            return {}
        held_keys = materialize(held.select("claim_key"), "held-claims")
        records = self._records(claim_type).join(held_keys, "claim_key", "left_semi")
        held_lines = materialize(
            self._traced(claim_type, lines.clean_lines(records)), "held-lines"
        )
        rejects = _build_quarantine_tables(self._by_claim(held_lines, [claim_type]))
        return map_concurrently(
            lake.spark,
            tables,
            lambda kind: lake.write(
                tables[kind], compact_partitions(rejects[kind])
            ).count(),
        )

    def _by_claim(self, clean: DataFrame, claim_types: list[str]) -> SizedGroups:
        """Group lines by claim, skipping skew detection if their sources are known to have no oversized claims."""
        if all(map(self._ordinary_only.get, claim_types)):
            return SizedGroups("claim_key", clean, size=clean.count())
        return SizedGroups.split(clean, "claim_key")

    def _schema_refusal(self, claim_type: str) -> str | None:
        try:
            if self._lake.has(silver_table(claim_type)):
                check_schema_evolution(
                    self._lake.schema(silver_table(claim_type)),
                    self._silver[claim_type].schema,
                )
        except SchemaError as error:
            return str(error)
        return None

    def _records(self, claim_type: str) -> DataFrame:
        return lines.union_claim_sources({claim_type: self._bronze[claim_type]})

    def _traced(self, claim_type: str, clean: DataFrame) -> DataFrame:
        row_hash = lines.row_hash({claim_type: self._bronze[claim_type]})
        return clean.withColumns(
            {"row_hash": row_hash, **_lineage_columns(self._snapshots[claim_type])}
        )


def _build_quarantine_tables(claims: SizedGroups) -> dict[str, DataFrame]:
    tables = (
        claims.rows.filter(lines.is_invalid()),
        lines.find_line_key_conflicts(claims),
        lines.header_conflicts(claims),
    )
    return dict(zip(_REJECTS, tables, strict=True))


def _rebuild_gold(
    lake: Draft, facts: DataFrame, quality: Mapping[str, Mapping]
) -> dict[str, dict]:
    """Write the five Gold tables to the draft and return the measures per claim type."""
    silver = read_silver(lake)
    measures, silver_counts = run_concurrently(
        lake.spark,
        gold.measures(facts, "claim_type").collect,
        silver.groupBy("claim_type").count().collect,
    )
    gold_counts = {row.claim_type: row.claim_lines for row in measures}
    validated_counts = {
        kind: metrics["clean_lines"] for kind, metrics in quality.items()
    }
    if not gold_counts == validated_counts == dict(silver_counts):
        raise QualityError(
            f"Gold would cover {gold_counts} lines of {validated_counts} validated and {dict(silver_counts)} in Silver"
        )

    tables = {
        "fact_claim": facts,
        "dim_date": gold.build_date_dimension(facts),
        "dim_provider": gold.build_provider_dimension(silver),
        "monthly_claims": gold.monthly_claims(facts),
        "provider_claims": gold.provider_claims(facts),
    }
    map_concurrently(
        lake.spark, tables, lambda name: lake.write(gold_table(name), tables[name])
    )
    return {row.claim_type: row.asDict() for row in measures}
