"""Tests for the lakehouse load, export and publish steps, using three hand-written source files."""

import re
import shutil
from dataclasses import astuple
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimwright.claims import gold
from claimwright.claims.vocabulary import CLAIM_TYPES
from claimwright.errors import ConcurrentWriteError, QualityError, SourceError
from claimwright.operators import groups
from claimwright.plans import lakehouse, serving
from claimwright.plans.lakehouse import (
    GOLD_TABLES,
    LoadFailed,
    load_lakehouse,
    reconcile_lake,
)
from claimwright.sources.lease import writer_lease
from claimwright.sources.outputs import replace_output
from claimwright.sources.store import TableStore
from tests.support import (
    get_final_plan,
    get_shuffled_columns,
    values,
    write_raw_files,
    write_text,
)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("loaded")
    load_lakehouse(spark, write_raw_files(base_dir / "raw"), str(base_dir / "lake"))
    serving.export_gold(spark, str(base_dir / "lake"), str(base_dir / "export"))
    assert serving.publish_gold(
        spark, str(base_dir / "export"), str(base_dir / "serving")
    ).passed
    return base_dir


@pytest.fixture
def site(spark, first_load, tmp_path):
    """Return a per-test copy of the loaded, exported and published lakehouse."""
    base_dir = shutil.copytree(first_load, tmp_path / "site")
    lake = TableStore(spark, base_dir / "lake")
    return SimpleNamespace(
        raw=base_dir / "raw",
        lake=lake,
        export=str(base_dir / "export"),
        serving=TableStore(spark, base_dir / "serving"),
        load=lambda **options: load_lakehouse(
            spark, str(base_dir / "raw"), lake.root, **options
        ),
        payment=lambda: sum(
            values(lake.read("gold/fact_claim"), "claim_payment_amount")
        ),
    )


def get_rewritten_tables(site, action) -> set[str]:
    tables_before = site.lake.release().tables
    action()
    return {
        name
        for name, table in site.lake.release().tables.items()
        if table != tables_before[name]
    }


def test_initial_load_builds_expected_tables(spark, site):
    release = site.lake.release()
    assert values(
        release.read("gold/fact_claim"),
        "claim_key",
        "line_count",
        "primary_provider_key",
    ) == [
        ("CARRIER-41", 2, "NPI:0900"),
        ("INPATIENT-41", 1, "PRVDR_NUM:55"),
        ("OUTPATIENT-42", 1, "UNKNOWN"),
    ]
    assert site.payment() == Decimal("1067.50")
    assert [release.read(f"gold/{name}").count() for name in GOLD_TABLES] == [
        31,
        4,
        3,
        3,
        3,
    ]
    assert values(release.read("bronze/carrier"), "BENE_ID", "_source_file")[0] == (
        " 0007 ",
        "carrier.csv",
    )
    assert release.read("quarantine/carrier/invalid_rows").isEmpty()
    assert release.state["quality"]["CARRIER"]["exact_duplicates_removed"] == 1
    assert release.state["quality"]["OUTPATIENT"]["negative_payment_lines"] == 1
    assert reconcile_lake(spark, site.lake.root).passed


def test_rerun_with_unchanged_sources_rewrites_nothing_unless_forced(site):
    write_raw_files(site.raw)
    assert get_rewritten_tables(site, site.load) == set()
    assert get_rewritten_tables(site, lambda: site.load(force=True)) == set(
        site.lake.release().tables
    )


def test_missing_tables_are_rebuilt(site):
    all_gold_tables = {f"gold/{name}" for name in GOLD_TABLES}
    shutil.rmtree(f"{site.lake.root}/gold/monthly_claims")
    assert get_rewritten_tables(site, site.load) == all_gold_tables
    shutil.rmtree(f"{site.lake.root}/silver/inpatient")
    assert list(site.load().audits) == ["INPATIENT"]


def test_only_changed_source_is_ingested(spark, site):
    write_raw_files(site.raw, carrier_payment="95.00")
    assert not any("patient" in name for name in get_rewritten_tables(site, site.load))
    assert site.payment() == Decimal("1082.50")
    assert set(site.lake.release().state["quality"]) == set(CLAIM_TYPES)
    serving.export_gold(spark, site.lake.root, site.export)
    assert (
        sum(
            values(
                spark.read.parquet(f"{site.export}/fact_claim"), "claim_payment_amount"
            )
        )
        == site.payment()
    )


def test_failed_load_keeps_last_good_tables_until_rerun_succeeds(spark, site):
    good_release = site.lake.release()
    write_raw_files(site.raw, carrier_payment="eighty")
    with pytest.raises(LoadFailed, match="CARRIER"):
        site.load()
    failed_release = site.lake.release()
    assert all(
        failed_release.tables[name] == good_release.tables[name]
        for name in good_release.tables
        if name.startswith(("silver", "gold"))
    )
    assert failed_release.state["fingerprints"] == good_release.state["fingerprints"]
    assert failed_release.read("quarantine/carrier/invalid_rows").count() == 2
    with pytest.raises(QualityError):
        serving.export_gold(spark, site.lake.root, site.export)

    write_raw_files(site.raw)
    assert list(site.load().audits) == list(CLAIM_TYPES)
    assert site.lake.read("quarantine/carrier/invalid_rows").isEmpty()
    assert serving.can_export(spark, site.lake.root)


def test_every_source_is_audited_even_when_others_fail(site):
    header = (site.raw / "inpatient.csv").read_text().splitlines()[0]
    write_text(
        site.raw / "carrier.csv", (site.raw / "carrier.csv").read_text() + "too|short"
    )
    write_text(site.raw / "inpatient.csv", header)
    write_text(
        site.raw / "outpatient.csv",
        header.removesuffix("|PRVDR_NUM"),
        "1|1|2021-01-01|2021-01-01|5|1",
    )
    with pytest.raises(LoadFailed) as exc_info:
        site.load()
    carrier, inpatient, outpatient = exc_info.value.report.audits.values()
    assert "don't match the header" in carrier.refusal
    assert (inpatient.passed, inpatient.raw_lines, inpatient.refusal) == (
        False,
        0,
        None,
    )
    assert "prvdr_num" in outpatient.refusal
    assert site.payment() == Decimal("1067.50")


def test_snapshot_with_invalid_schema_is_still_audited_and_quarantined(site):
    header = "BENE_ID|CLM_ID|CLM_FROM_DT|CLM_THRU_DT|CLM_PMT_AMT|CLM_LINE_NUM"
    dates = "2021-01-01|2021-01-01"
    records = [
        f"1|a|{dates}|x|1",
        f"|b|{dates}|5|1",
        f"1|c|{dates}|5|1",
        f"1|c|{dates}|-6|1",
        *[f"1|d|{dates}|5|1"] * 2,
    ]
    write_text(site.raw / "outpatient.csv", header, *records)
    silver_dirs = list(Path(site.lake.root).glob("silver/*/*"))
    with pytest.raises(LoadFailed, match="prvdr_num") as exc_info:
        site.load()
    assert astuple(exc_info.value.report.audits["OUTPATIENT"])[:-1] == (
        6,
        5,
        1,
        2,
        1,
        1,
        1,
        5,
    )
    assert values(
        site.lake.read("quarantine/outpatient/invalid_rows"), "clm_id", "_source_file"
    ) == [
        ("a", "outpatient.csv"),
        ("b", "outpatient.csv"),
    ]
    assert values(
        site.lake.read("quarantine/outpatient/conflicting_claim_headers"), "claim_key"
    ) == ["OUTPATIENT-c"]
    assert list(Path(site.lake.root).glob("silver/*/*")) == silver_dirs


def test_unbalanced_quotes_in_remarks_do_not_drop_claims(site):
    header = (site.raw / "carrier.csv").read_text().splitlines()[0]
    remarks = ['"see note', "", "ok", 'cut 5"', ""]
    records = [
        f"1|{claim_id}|2021-01-01|2021-01-01|5|1|0900|5|{remark}"
        for claim_id, remark in enumerate(remarks)
    ]
    write_text(site.raw / "carrier.csv", f"{header}|RMRK_TXT", *records)
    site.load()
    assert [
        remark or ""
        for _, remark in values(site.lake.read("silver/carrier"), "clm_id", "rmrk_txt")
    ] == remarks


def test_failure_during_gold_write_leaves_tables_unchanged(spark, site, monkeypatch):
    write_raw_files(site.raw, carrier_payment="95.00")
    tables_before = site.lake.release().tables
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(gold, "provider_claims", lambda facts_df: 1 / 0)
        site.load()
    assert site.lake.release().tables == tables_before and not serving.can_export(
        spark, site.lake.root
    )
    site.load()
    assert site.payment() == Decimal("1082.50")


def test_load_and_export_enforce_preconditions(spark, site, tmp_path):
    with pytest.raises(SourceError, match="must not contain"):
        load_lakehouse(spark, str(site.raw), f"{site.raw}/..")
    with writer_lease(spark, site.lake.root), pytest.raises(ConcurrentWriteError):
        site.load()
    with pytest.raises(SourceError, match="outside the lake"):
        serving.export_gold(spark, site.lake.root, f"{site.lake.root}/gold")
    with pytest.raises(QualityError):
        serving.export_gold(spark, str(tmp_path / "never-loaded"), site.export)


def test_reconciliation_reports_failed_checks(spark, site):
    with site.lake.draft() as draft:
        providers_df = draft.read("gold/dim_provider")
        draft.write("gold/dim_provider", providers_df.union(providers_df))
        draft.write(
            "gold/monthly_claims",
            draft.read("gold/monthly_claims").filter("claim_type != 'CARRIER'"),
        )
        draft.write(
            "gold/dim_date", draft.read("gold/dim_date").filter("date_key != 20210310")
        )
        draft.write(
            "silver/carrier", draft.read("silver/carrier").filter("line_number = 1")
        )
        draft.commit()
    failed_checks = {
        row.check_name for row in reconcile_lake(spark, site.lake.root).failures
    }
    assert failed_checks == {
        "PROVIDER_LINKS",
        "PAYMENT_MONTHLY",
        "DATE_COVERAGE",
        "LINES_CARRIER",
    }


@pytest.mark.parametrize(
    ("table", "tear", "problem"),
    [
        (
            "monthly_claims",
            lambda df: df.filter("claim_type != 'CARRIER'"),
            "fact and monthly payments differ",
        ),
        ("provider_claims", lambda df: df.filter("false"), "provider_claims is empty"),
        (
            "provider_claims",
            lambda df: df.union(df),
            "provider_claims has repeated keys",
        ),
        (
            "dim_date",
            lambda df: df.filter("calendar_month = 3"),
            "a fact's date_key is not in dim_date",
        ),
        (
            "fact_claim",
            lambda df: df.withColumn("line_count", F.lit(0)),
            "fact_claim has rows that break its constraints",
        ),
    ],
)
def test_inconsistent_export_is_not_published(spark, site, table, tear, problem):
    published_tables = site.serving.release().tables
    replace_output(
        tear(site.lake.read(f"gold/{table}")), f"{site.export}/{table}", "parquet"
    )
    assert serving.publish_gold(spark, site.export, site.serving.root).problems == [
        problem
    ]
    assert site.serving.release().tables == published_tables
    assert site.serving.read("fact_claim").count() == 3


def get_compression_codecs(store: TableStore, table: str) -> set[str]:
    return {
        part_file.suffixes[-2]
        for table_dir in store.release().paths(table)
        for part_file in Path(table_dir).glob("part-*")
    }


def test_refresh_writes_zstd_and_restores_session_conf(spark, site):
    codec_key = "spark.sql.parquet.compression.codec"
    session = spark.newSession()
    session.conf.unset(codec_key)
    write_raw_files(site.raw, carrier_payment="95.00")
    load_lakehouse(session, str(site.raw), site.lake.root)
    assert (
        get_compression_codecs(site.lake, "silver/carrier")
        == get_compression_codecs(site.lake, "gold/fact_claim")
        == {".zstd"}
    )
    assert session.conf.get(codec_key, None) is None


def test_lines_without_duplicates_are_written_to_silver_without_shuffle(site, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    header = (site.raw / "carrier.csv").read_text().splitlines()[0]
    claim_ids = list(map(str, range(50)))
    write_text(
        site.raw / "carrier.csv",
        header,
        *(f"1|{claim_id}|2021-01-01|2021-01-01|5|1|0900|5" for claim_id in claim_ids),
    )
    site.load()
    assert [
        line.clm_id for line in site.lake.read("silver/carrier").collect()
    ] == claim_ids


def test_publish_uses_zstd_unless_session_sets_codec(spark, site):
    codec_key = "spark.sql.parquet.compression.codec"
    session = spark.newSession()
    session.conf.unset(codec_key)
    assert serving.publish_gold(session, site.export, site.serving.root).passed
    assert get_compression_codecs(site.serving, "fact_claim") == {".zstd"}
    session.conf.set(codec_key, "snappy")
    assert serving.publish_gold(session, site.export, site.serving.root).passed
    assert get_compression_codecs(site.serving, "fact_claim") == {".snappy"}


def test_load_and_export_disable_dictionary_encoding_and_restore_session_conf(
    spark, first_load
):
    for subdir in ("lake/bronze", "lake/silver", "lake/gold", "export"):
        footers = [
            pq.read_metadata(part_file)
            for part_file in (first_load / subdir).rglob("part-*")
        ]
        chunks = [
            footer.row_group(0).column(i)
            for footer in footers
            if footer.num_rows
            for i in range(footer.num_columns)
        ]
        assert {(chunk.compression, chunk.has_dictionary_page) for chunk in chunks} == {
            ("ZSTD", False)
        }
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def capture_materialized_rollups(action) -> list:
    with patch.object(
        lakehouse, "materialize", wraps=lakehouse.materialize
    ) as materialize_spy:
        action()
    return [call.args[0] for call in materialize_spy.call_args_list]


def test_refresh_shuffles_pruned_columns_once_without_sorting_file_splits(site):
    write_raw_files(site.raw, carrier_payment="95.00")
    changed_df, unchanged_df = capture_materialized_rollups(site.load)
    for facts_df in (changed_df, unchanged_df):
        (shuffled_cols,) = get_shuffled_columns(facts_df)
        assert "line_number" in shuffled_cols and len(shuffled_cols) <= 16
        assert not {"claim_id", "provider_id", "row_hash"} & shuffled_cols
    assert "Sort" not in get_final_plan(unchanged_df).split("Exchange ")[1]


def test_fact_rebuild_scales_shuffle_partitions_with_silver_row_count(
    site, set_conf, monkeypatch
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 1)
    shutil.rmtree(f"{site.lake.root}/gold/monthly_claims")
    (facts_df,) = capture_materialized_rollups(site.load)
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_final_plan(facts_df)
    ) == ["4"]
    assert site.payment() == Decimal("1067.50")
