"""Tests for writing, revising and exporting the book (the table of operations records)."""

import csv
from decimal import Decimal

import pytest

from claimwright.claims import lookups
from claimwright.errors import QualityError, SchemaError, SourceError
from claimwright.plans import extracts
from claimwright.plans.operations import (
    BOOK_AUDIT,
    REVISION_QUARANTINE,
    revise_book,
    run_adjudication,
)
from claimwright.sources.store import TableStore
from claimwright.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_operation,
    make_operations_df,
    make_revisions_df,
    values,
    write_text,
)


def test_adjudication_writes_deterministic_book_and_audit(spark, data_root, tmp_path):
    intake_df = read_table(spark, str(data_root / "sf0.001"), "claim_intake")
    plans_df = lookups.build_standard_plans(spark)
    with pytest.raises(QualityError, match="repeated keys"):
        run_adjudication(intake_df.union(intake_df), plans_df, str(tmp_path))
    first_run = run_adjudication(intake_df, plans_df, str(tmp_path)).collect()
    assert to_multiset(
        run_adjudication(intake_df.repartition(3), plans_df, str(tmp_path)).collect()
    ) == to_multiset(first_run)

    # Some intake claims have no service date, so their decision date is null. No other check should fail.
    undated_count = sum(
        row.submission_date is None and row.payment_status != "NOT_READY"
        for row in first_run
    )
    failures_df = TableStore(spark, tmp_path).read(BOOK_AUDIT).filter("status = 'FAIL'")
    assert values(failures_df, "metric", "value") == [
        ("final_claims_without_decision_date", undated_count)
    ]


def test_revision_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    initial_df = make_operations_df(
        spark, make_operation("kept"), make_operation("revised")
    )
    latest = (
        2,
        9,
        make_operation("revised", claim_status="PENDING", decision_date=None),
    )
    invalid = (4, 20, make_operation("revised", copay_amount=Decimal(-1)))
    older = [
        (1, 9, make_operation("revised")),
        (3, 1, make_operation("revised")),
        (5, 1, make_operation("new")),
    ]

    revise_book(
        make_revisions_df(spark, latest, latest, invalid), str(tmp_path), initial_df
    )
    book_df = revise_book(make_revisions_df(spark, *older), str(tmp_path))
    assert values(book_df, "claim_key", "action", "revision_id", "claim_status") == [
        ("kept", "KEPT", None, "APPROVED"),
        ("new", "INSERTED", 5, "APPROVED"),
        ("revised", "UPDATED", 2, "PENDING"),
    ]
    replayed_df = revise_book(
        make_revisions_df(spark, latest, invalid, *older), str(tmp_path)
    )
    assert to_multiset(replayed_df.collect()) == to_multiset(book_df.collect())
    (rejected,) = TableStore(spark, tmp_path).read(REVISION_QUARANTINE).collect()
    assert (rejected.revision_id, rejected.broken_rules) == (
        4,
        [("NON_NEGATIVE", "copay_amount")],
    )


def test_extracts_are_readable_by_standard_csv_reader(spark, data_root, tmp_path):
    def export(df):
        plans_df = lookups.build_standard_plans(spark)
        reasons_df = read_table(spark, str(data_root / "sf0.001"), "denial_reasons")
        extracts.export_extracts(df, plans_df, reasons_df, str(tmp_path))

    def read_extract(name):
        part_files = sorted((tmp_path / name).glob("part-*"))
        return [
            row
            for part_file in part_files
            for row in csv.DictReader(part_file.read_text().splitlines())
        ]

    operations_df = make_operations_df(
        spark, *(make_operation(f' "{i}", ') for i in range(25))
    )
    with pytest.raises(SchemaError):
        export(operations_df.drop("queue_name"))
    with pytest.raises(QualityError):
        export(operations_df.union(operations_df))
    export(operations_df)

    full_rows = read_extract(extracts.FULL)
    sample_rows = read_extract(extracts.SAMPLE)
    assert sorted(row["CLAIM_KEY"] for row in full_rows) == values(
        operations_df, "claim_key"
    )
    assert (
        len(full_rows[0]),
        full_rows[0]["SUBMISSION_DATE"],
        full_rows[0]["CLAIM_AGE_BUCKET"],
    ) == (54, "2022-05-02", "CLOSED")
    assert len(sample_rows) == 3 and all(row in full_rows for row in sample_rows)
    assert [row["CLAIM_STATUS"] for row in read_extract("claim_status_lookup")] == [
        "APPROVED",
        "PARTIALLY_APPROVED",
        "REJECTED",
        "PENDING",
        "MANUAL_REVIEW",
    ]
    assert to_multiset(
        row.values() for row in read_extract(extracts.AUDIT)
    ) == to_multiset(
        [(extracts.FULL, "25", "54", "0"), (extracts.SAMPLE, "3", "54", "0")]
    )
    assert [
        len(read_extract(name))
        for name in ("plan_lookup", "denial_reason_lookup", "sample_distribution")
    ] == [3, 5, 1]


def test_extract_audit_counts_file_contents_and_rejects_header_mismatches(
    spark, tmp_path
):
    # Synthetic extracts with deliberate defects.
    write_text(
        tmp_path / "narrow/part-0.csv", "CLAIM_KEY,PAID", "a,1", '"b', 'c",2', "a,3"
    )
    write_text(tmp_path / "narrow/part-1.csv", "CLAIM_KEY,PAID", "a,4")
    write_text(tmp_path / "empty/part-0.csv", "CLAIM_KEY,PAID,NOTE")
    audit_df = extracts.audit_extracts(spark, str(tmp_path), ["narrow", "empty"])
    assert audit_df.collect() == [("narrow", 4, 2, 2), ("empty", 0, 3, 0)]
    for malformed_lines in (["CLAIM_KEY,OTHER", "d,5"], ["CLAIM_KEY,PAID", "d"]):
        write_text(tmp_path / "narrow/part-2.csv", *malformed_lines)
        with pytest.raises(SourceError, match="don't match the header"):
            extracts.audit_extracts(spark, str(tmp_path), ["narrow"])
