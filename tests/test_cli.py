"""End-to-end tests for the CLI jobs."""

from pyspark.sql import functions as F

from claimwright.claims.vocabulary import OPERATIONS_COLUMNS
from claimwright.cli import main
from claimwright.plans.operations import (
    BOOK,
    FINDINGS_WITHOUT_HEADER,
    HEADERS_WITHOUT_FINDING,
)
from claimwright.sources.store import TableStore
from claimwright.streaming.queues import QUEUE_BOARD
from tests.support import (
    make_operation,
    make_operations_df,
    make_revisions_df,
    values,
    write_raw_files,
)


def run(*args) -> int:
    return main(list(map(str, args)))


def test_pipeline_from_raw_files_to_published_gold_tables(spark, tmp_path, capsys):
    raw_dir = write_raw_files(tmp_path / "raw")
    lake_dir = tmp_path / "lake"
    export_dir = tmp_path / "export"
    assert run("export", lake_dir, export_dir) == 1
    assert (
        run("load", raw_dir, lake_dir)
        == run("reconcile", lake_dir)
        == run("export", lake_dir, export_dir)
        == 0
    )
    assert run("publish", export_dir, tmp_path / "serving") == 0
    assert "PAYMENT_MONTHLY" in capsys.readouterr().out
    assert (
        run("measures", lake_dir, "--by") == run("providers", lake_dir, "--top", 1) == 0
    )
    stdout = capsys.readouterr().out
    assert "1067.50" in stdout and "PRVDR_NUM" in stdout and "NPI" not in stdout


def test_embedded_newlines_require_multi_line_flag(spark, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw")
    lake_dir = tmp_path / "lake"
    inpatient_path = tmp_path / "raw/inpatient.csv"
    inpatient_path.write_text(inpatient_path.read_text().replace("|55", '|"5\n5"'))
    assert (
        run("load", raw_dir, lake_dir),
        run("load", raw_dir, lake_dir, "--multi-line"),
    ) == (1, 0)
    assert values(
        TableStore(spark, lake_dir).read("silver/inpatient"), "prvdr_num"
    ) == ["5\n5"]


def test_pipeline_from_raw_files_and_findings_to_reports(
    spark, data_root, tmp_path, capsys
):
    raw_dir = write_raw_files(tmp_path / "raw")
    tables_dir = data_root / "sf0.001"
    work_dir, findings_dir, book_dir, warehouse_dir = (
        tmp_path / name for name in ("work", "findings", "book", "warehouse")
    )
    finding_df = spark.read.parquet(
        str(tables_dir / "examiner_findings.parquet")
    ).limit(1)
    claim_keys = F.lit(["CARRIER-41", "INPATIENT-41", "carrier-41"])
    finding_df.withColumn("claim_key", F.explode(claim_keys)).write.parquet(
        str(findings_dir)
    )

    assert run("prepare", raw_dir, work_dir, "--stage", "headers") == 1
    assert run("adjudicate", findings_dir, book_dir, "--headers", work_dir) == 1
    assert (
        run("inventory", raw_dir)
        == run("profile", raw_dir, work_dir)
        == run("prepare", raw_dir, work_dir)
        == 0
    )
    assert "KEEP_CRITICAL" in capsys.readouterr().out
    assert run("adjudicate", findings_dir, book_dir, "--headers", work_dir) == 0
    assert values(
        TableStore(spark, book_dir).read(BOOK), "policy_id", "source_cms_payment_amount"
    ) == [
        ("POL-0007", 80),
        ("POL-0008", 1000),
    ]
    assert TableStore(spark, book_dir).read(BOOK).dtypes == list(
        OPERATIONS_COLUMNS.items()
    )
    assert values(
        TableStore(spark, book_dir).read(HEADERS_WITHOUT_FINDING), "claim_key"
    ) == ["OUTPATIENT-42"]
    assert values(
        TableStore(spark, book_dir).read(FINDINGS_WITHOUT_HEADER), "claim_key"
    ) == ["carrier-41"]

    assert run("refresh", book_dir, warehouse_dir, "--validate-only") == 1
    assert (
        run("refresh", book_dir, warehouse_dir)
        == run("refresh", book_dir, warehouse_dir, "--validate-only")
        == 0
    )
    assert (
        run("report", warehouse_dir, "--name", "sla_performance")
        == run("risky", warehouse_dir, "--top", 3)
        == 0
    )
    assert run("check", warehouse_dir) == run("check", warehouse_dir, "--keys") == 0
    assert (
        run("summary", warehouse_dir, "--start", "2021-01-01", "--type", "CARRIER") == 0
    )
    assert "approval_rate" in capsys.readouterr().out

    assert run("revise", tables_dir / "operations_revisions.parquet", book_dir) == 0
    extracts_dir = tmp_path / "extracts"
    reasons_path = tables_dir / "denial_reasons.parquet"
    assert (
        run(
            "extract",
            book_dir,
            extracts_dir,
            "--reasons",
            reasons_path,
            "--sample-size",
            5,
        )
        == run("audit", extracts_dir)
        == 0
    )


def test_long_reports_are_written_without_truncation(spark, tmp_path, caplog):
    book_dir = tmp_path / "book"
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "report"
    flagged_claims = [
        make_operation(f"{i:03}", fraud_alert_flag=True) for i in range(260)
    ]
    make_operations_df(
        spark, *flagged_claims, make_operation("incomplete", adjuster_id=None)
    ).write.parquet(str(book_dir))
    assert (run("refresh", book_dir, warehouse_dir), run("report", warehouse_dir)) == (
        1,
        1,
    )
    assert (
        run("refresh", book_dir, warehouse_dir, "--quarantine")
        == run("report", warehouse_dir, "--name", "review_queue")
        == 0
    )
    assert "preview of 200 rows" in caplog.text

    assert (
        run("report", warehouse_dir, "--name", "review_queue", "--output", output_dir)
        == 0
    )
    assert values(spark.read.parquet(str(output_dir)), "claim_key") == [
        claim["claim_key"] for claim in flagged_claims
    ]
    assert (
        run(
            "risky",
            warehouse_dir,
            "--top",
            250,
            "--minimum-risk",
            0.5,
            "--output",
            output_dir,
            "--format",
            "csv",
        )
        == 0
    )
    assert values(spark.read.csv(str(output_dir), header=True), "claim_key") == [
        f"{i:03}" for i in range(250)
    ]


def test_watch_processes_available_landing_files_and_exits(spark, tmp_path):
    make_operations_df(spark, make_operation("a")).write.parquet(
        str(tmp_path / "claim_operations.parquet")
    )
    make_revisions_df(spark, (1, 1, make_operation("b"))).write.parquet(
        str(tmp_path / "operations_revisions.parquet")
    )
    assert run("watch", tmp_path, tmp_path / "board", "--keep", "queues") == 0
    assert values(
        TableStore(spark, tmp_path / "board").read(QUEUE_BOARD), "claims"
    ) == [2]
