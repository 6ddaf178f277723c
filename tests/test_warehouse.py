"""Tests for the warehouse pipeline stages, using a few hand-written claims."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwright.claims import reports
from claimwright.claims.star import DIMENSIONS, FACT
from claimwright.errors import QualityError, SchemaError, SourceError
from claimwright.plans.reporting import audit_report, export_reports
from claimwright.plans.warehouse import QUARANTINE, REPORTS, Warehouse
from claimwright.queries import warehouse as queries
from tests.support import to_multiset, make_operation, make_operations_df, values

CLAIMS = (
    make_operation("a"),
    make_operation(
        "b",
        bene_id="b1",
        claim_status="PENDING",
        decision_date=None,
        fraud_alert_flag=True,
    ),
    make_operation(
        "c", claim_status="REJECTED", denial_reason="OTHER", primary_provider_id="X "
    ),
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_refresh_preserves_surrogate_keys_and_assigns_higher_keys_to_new_members(
    spark, warehouse
):
    def get_surrogate_keys():
        release = warehouse.store.release()
        return {
            name: dict(values(release.read(name), natural_key_col, key_col))
            for name, (_, natural_key_col, key_col) in DIMENSIONS.items()
        }

    assert warehouse.refresh(make_operations_df(spark, *CLAIMS)).passed
    initial_keys = get_surrogate_keys()
    updated_claims = [*CLAIMS[1:], make_operation("d", bene_id="A0", plan_id="NEW")]
    assert warehouse.refresh(make_operations_df(spark, *updated_claims)).passed

    for name, members in get_surrogate_keys().items():
        assert initial_keys[name].items() <= members.items()
        assert all(
            key > max(initial_keys[name].values())
            for member, key in members.items()
            if member not in initial_keys[name]
        )
        source_col, _, key_col = DIMENSIONS[name]
        expected = [
            (claim["claim_key"], members.get(claim[source_col]))
            for claim in updated_claims
        ]
        assert values(warehouse.store.read(FACT), "claim_key", key_col) == expected


def test_star_schema_reports_match_source_reports(spark, warehouse):
    source_df = make_operations_df(spark, *CLAIMS)
    warehouse.refresh(source_df)
    warehouse.register_views()
    for name, (build_report, _) in REPORTS.items():
        assert to_multiset(warehouse.report(name).collect()) == to_multiset(
            build_report(reports.to_report_schema(source_df)).collect()
        )
    assert values(spark.table("vw_review_queue"), "claim_key") == ["b"]
    assert values(
        spark.sql("SELECT * FROM vw_claim_overview WHERE is_open"), "claim_key"
    ) == ["b"]


def test_staging_is_unchanged_when_source_is_rejected(spark, warehouse):
    source_df = make_operations_df(spark, *CLAIMS)
    assert warehouse.reload_staging(source_df).passed
    for records in (
        [],
        [CLAIMS[0], CLAIMS[0]],
        [make_operation("z", adjuster_id=None)],
    ):
        assert not warehouse.refresh(make_operations_df(spark, *records)).passed
    with pytest.raises(SchemaError, match="queue_name"):
        warehouse.reload_staging(source_df.drop("queue_name"))

    assert warehouse.store.latest_version() == 1
    assert warehouse.staging().filter("loaded_at is not null").count() == 3
    assert warehouse.check_staging(source_df).passed
    repriced_df = make_operations_df(
        spark, make_operation("a", paid_amount=Decimal("0.49")), *CLAIMS[1:]
    )
    assert not warehouse.check_staging(repriced_df).passed


@pytest.mark.parametrize(
    "unknown",
    [{"bene_id": "new"}, {"denial_reason": "new"}, {"payment_date": date(2030, 1, 1)}],
)
def test_fact_load_rolls_back_on_missing_dimension_key(spark, warehouse, unknown):
    warehouse.load_dimensions(make_operations_df(spark, *CLAIMS))
    warehouse.reload_staging(
        make_operations_df(spark, CLAIMS[0], make_operation("z", **unknown))
    )
    with pytest.raises(QualityError, match="2 staged claims became 1"):
        warehouse.load_fact()
    assert FACT not in warehouse.store.release().tables


def test_invalid_amounts_leave_fact_table_unchanged(spark, warehouse, caplog):
    warehouse.refresh(make_operations_df(spark, *CLAIMS))
    report = warehouse.refresh(
        make_operations_df(spark, make_operation("z", copay_amount=Decimal("-0.01")))
    )
    assert not report.passed and "1 claims have unsound amounts" in caplog.text
    assert values(warehouse.store.read(FACT), "claim_key") == ["a", "b", "c"]
    assert values(warehouse.staged_fact(), "claim_key", "amounts_ok") == [("z", False)]


@pytest.mark.parametrize(
    "query", [queries.warehouse_full_refresh, queries.warehouse_report_export]
)
def test_refresh_queries_raise_on_invalid_amounts(spark, awkward_dir, query):
    with pytest.raises(QualityError, match="fact was refused"):
        query(spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.star_fact_load,
        queries.claim_overview,
        queries.star_schema_validation,
        queries.star_key_constraints,
    ],
)
def test_star_queries_raise_when_staging_rejects_source(spark, tmp_path, query):
    make_operations_df(spark, make_operation("z", adjuster_id=None)).write.parquet(
        str(tmp_path / "claim_operations.parquet")
    )
    with pytest.raises(QualityError, match="Staging turned the source down"):
        query(spark, str(tmp_path))


@pytest.mark.parametrize("sound", [CLAIMS, ()])
def test_load_book_splits_claims_between_fact_and_quarantine(spark, warehouse, sound):
    invalid_claim = make_operation("z", bene_id=None, paid_amount=Decimal(9))
    report = warehouse.load_book(make_operations_df(spark, *sound, invalid_claim))
    assert report.passed and (FACT in warehouse.store.release().tables) == bool(sound)
    assert values(report.reconciliation.results, "check_name", "actual") == [
        ("approved_amount", Decimal("0.5") * (len(sound) + 1)),
        ("billed_amount", 100 * (len(sound) + 1)),
        ("claims", len(sound) + 1),
        ("paid_amount", Decimal("0.5") * len(sound) + 9),
    ]
    (quarantined_row,) = warehouse.store.read(QUARANTINE).collect()
    assert quarantined_row == (
        *invalid_claim.values(),
        [("NOT_NULL", "bene_id"), ("HIERARCHY", "paid_amount")],
    )


def test_export_overwrites_previous_output_even_when_empty(spark, warehouse, tmp_path):
    with pytest.raises(SourceError, match="no table fact_claim"):
        export_reports(warehouse, ["review_queue"], str(tmp_path))
    for claims, expected_metrics in (
        (CLAIMS, (1, 1, 100, 0)),
        (CLAIMS[:1], (0, 0, 0, 0)),
    ):
        warehouse.refresh(make_operations_df(spark, *claims))
        exported = export_reports(warehouse, ["review_queue"], str(tmp_path))
        assert audit_report(exported["review_queue"]).first() == expected_metrics
    with pytest.raises(SourceError, match="Unknown report"):
        export_reports(warehouse, ["profits"], str(tmp_path))


def test_validation_reports_violations_per_check(spark, warehouse):
    overpaid_claim = make_operation("d", paid_amount=Decimal(9))
    other_plan_claim = make_operation("e", plan_id="OTHER")
    report = warehouse.refresh(
        make_operations_df(spark, *CLAIMS, overpaid_claim, other_plan_claim)
    )
    assert (report.passed, report.fact.bad_amounts) == (False, 1)
    assert not warehouse.load_fact(accept_bad_amounts=True).passed

    fact_df = warehouse.store.read(FACT)
    warehouse.store.write(
        FACT, fact_df.filter("claim_key > 'b'").union(fact_df.filter("claim_key = 'c'"))
    )
    violations = {
        row.check_name: row.violations for row in warehouse.validate().failures
    }
    assert violations == {
        "ROW_COUNT": 1,
        "DUPLICATE_KEYS": 1,
        "RECONCILIATION": 2,
        "HIERARCHY": 1,
        "RELATIONSHIPS": 1,
    }


def test_empty_star_schema_fails_only_row_count_check(warehouse):
    warehouse.load_dimensions()
    warehouse.load_fact()
    assert [row.check_name for row in warehouse.validate().failures] == ["ROW_COUNT"]


def test_loaded_star_schema_satisfies_all_key_constraints(spark, awkward_dir):
    assert (
        values(queries.star_key_constraints(spark, awkward_dir), "violations", "status")
        == [(0, "PASS")] * 30
    )


def test_key_constraint_violations_are_counted_per_row(spark, warehouse):
    store = warehouse.store
    warehouse.refresh(make_operations_df(spark, *CLAIMS))
    store.write(
        "dim_provider",
        store.read("dim_provider").withColumn("provider_id", F.lit("same")),
    )
    store.write(
        "dim_plan",
        store.read("dim_plan").withColumn("plan_key", F.lit(None).cast("long")),
    )
    store.write(
        FACT,
        store.read(FACT).withColumn(
            "decision_date_key", F.col("decision_date_key") + 1
        ),
    )
    assert to_multiset(
        row[:4] for row in warehouse.check_keys().failures
    ) == to_multiset(
        [
            ("dim_provider", "provider_id", "UNIQUE", 2),
            ("dim_plan", "plan_key", "UNIQUE", 1),
            ("dim_policy", "plan_key", "FOREIGN_KEY", 2),
            (FACT, "plan_key", "FOREIGN_KEY", 3),
            (FACT, "decision_date_key", "FOREIGN_KEY", 2),
        ]
    )
