"""Tests for the streaming jobs, which are restarted between batches. All records and files are synthetic."""

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimwright.claims.lines import union_claim_sources, clean_lines, row_hash
from claimwright.operators.frames import create_small_df
from claimwright.sources.store import Draft, Release, TableStore
from claimwright.streaming import deliveries, lines, queues
from claimwright.streaming.sink import start_store_sink
from tests.support import (
    to_multiset,
    make_carrier_record,
    get_final_plan,
    make_operation,
    make_operations_df,
    make_revisions_df,
    make_string_df,
    values,
)


class StreamHarness:
    """Write batches to a landing directory and restart the streaming query for each one."""

    def __init__(self, spark, base_dir: Path, start):
        self.spark, self.start = spark, start
        self.landing = str(base_dir / "landing")
        self.store = TableStore(spark, base_dir / "store")

    def deliver(self, batch_df) -> None:
        batch_df.write.mode("append").parquet(self.landing)
        self.stream = self.spark.readStream.schema(batch_df.schema).parquet(
            self.landing
        )
        self.run()

    def run(self) -> None:
        self.query = self.start(self.stream, self.store.root)
        self.query.awaitTermination()


def delivered_files(spark, *files: tuple[int, int, int, str]):
    """Build a DataFrame of files from (file ID, feed ID, day of month, single-letter claim IDs) tuples."""
    header = "BENE_ID|CLM_ID|CLM_FROM_DT|CLM_THRU_DT|CLM_PMT_AMT|LINE_NUM"
    rows = [
        (
            file_id,
            feed_id,
            "carrier.csv",
            datetime(2024, 1, day),
            "\n".join([header, *(f"|{c}||||" for c in claim_ids)]),
        )
        for file_id, feed_id, day, claim_ids in files
    ]
    schema = "file_id bigint, feed_id bigint, file_name string, modified_at timestamp, content string"
    return create_small_df(spark, rows, schema)


@pytest.mark.parametrize("commit_first", [False, True])
def test_valid_lines_are_written_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, commit_first
):
    def fail_commit(draft, original_commit=Draft.commit, **state):
        if commit_first:
            original_commit(draft, **state)
        raise RuntimeError("lost")

    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream, store_dir: lines.quarantine_lines(
            {"CARRIER": stream}, store_dir
        ),
    )
    invalid_record = make_carrier_record(line_num="x", bene_id=None)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", fail_commit)
        harness.deliver(make_string_df(spark, make_carrier_record(), invalid_record))
    harness.deliver(
        make_string_df(
            spark,
            make_carrier_record(bene_id=" 0007 "),
            invalid_record,
            make_carrier_record(line_num="2"),
        )
    )

    assert values(harness.store.read(lines.VALID_LINES), "line_number") == [1, 2]
    assert values(harness.store.read(lines.INVALID_LINES), "line_num") == ["x"]
    assert values(
        harness.store.read(lines.ERROR_COUNTS), "error_code", "line_count"
    ) == [
        ("invalid_line_number", 1),
        ("missing_beneficiary", 1),
        ("valid", 2),
    ]


def test_claim_is_retracted_from_totals_when_later_line_conflicts(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream, store_dir: lines.track_monthly_claims(
            {"CARRIER": stream}, store_dir
        ),
    )

    def run_batch(*records):
        harness.deliver(make_string_df(spark, *records))
        monthly_df = harness.store.read(lines.MONTHLY_CLAIMS)
        return values(monthly_df, *monthly_df.columns)

    february_record = make_carrier_record(clm_id="9", clm_from_dt="2021-02-01")
    assert run_batch(make_carrier_record(), february_record) == [
        ("2021-02", 1, 1, 80),
        ("2021-03", 1, 1, 80),
    ]
    assert run_batch(make_carrier_record(), make_carrier_record(line_num="2"))[1] == (
        "2021-03",
        1,
        2,
        80,
    )
    assert run_batch(february_record | {"hcpcs_cd": "resent"}) == [
        ("2021-03", 1, 2, 80)
    ]
    assert run_batch(february_record | {"line_num": "2"}) == [("2021-03", 1, 2, 80)]


def test_queue_board_applies_new_revisions_and_ignores_stale_ones(spark, tmp_path):
    operations_df = make_operations_df(
        spark,
        make_operation("a", queue_name="OLD"),
        make_operation("b", queue_name="STAYS"),
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream, store_dir: queues.track_queues(operations_df, stream, store_dir),
    )
    queue_change = (
        2,
        9,
        make_operation("a", queue_name=None, billed_amount=None, fraud_alert_flag=True),
    )
    harness.deliver(
        make_revisions_df(spark, queue_change, (3, 9, make_operation(None)))
    )
    stale_revision = (1, 9, make_operation("a", queue_name="LATE"))
    new_claim = (4, 1, make_operation("c", queue_name="STAYS"))
    harness.deliver(
        make_revisions_df(spark, queue_change, stale_revision, new_claim, new_claim)
    )
    assert values(
        harness.store.read(queues.QUEUE_BOARD),
        "queue_name",
        "claims",
        "fraud_alerts",
        "billed_amount",
    ) == [
        ("STAYS", 2, 0, Decimal(200)),
        ("UNKNOWN", 1, 1, 0),
    ]


def test_missing_checkpoint_fails_query_instead_of_skipping_batches(spark, tmp_path):
    def start(stream, store_dir):
        return start_store_sink(
            stream, store_dir, lambda draft, batch_df: draft.append("log", batch_df)
        )

    harness = StreamHarness(spark, tmp_path, start)
    harness.deliver(spark.range(1))
    harness.deliver(spark.range(1))
    shutil.rmtree(f"{harness.store.root}/_stream")
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        harness.run()


def test_only_newer_valid_file_replaces_feed_snapshot(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, deliveries.track_snapshots)

    def run_batch(*files: tuple[int, int, int, str]):
        harness.deliver(delivered_files(spark, *files))
        return values(
            deliveries.read_current_lines(harness.store.release()), "file_id", "clm_id"
        )

    assert run_batch((1, 1, 9, "")) == []
    assert run_batch((2, 1, 5, "ab"), (3, 2, 5, "z")) == [(2, "a"), (2, "b"), (3, "z")]
    stored_lines = harness.store.release().tables[deliveries.SNAPSHOT_LINES]
    assert run_batch((4, 1, 4, "c"), (5, 1, 6, ""), (3, 2, 5, "z")) == [
        (2, "a"),
        (2, "b"),
        (3, "z"),
    ]
    assert harness.store.release().tables[deliveries.SNAPSHOT_LINES] == stored_lines
    assert run_batch((6, 1, 5, "bb"), (6, 1, 5, "bb")) == [(3, "z"), (6, "b"), (6, "b")]
    assert values(
        harness.store.read(deliveries.REFUSED_FILES), "file_id", "verdict"
    ) == [(1, "EMPTY"), (5, "EMPTY")]
    assert values(harness.store.read(deliveries.SNAPSHOT_LINES), "file_id") == [
        2,
        2,
        3,
        6,
        6,
    ]

    deliveries.compact_snapshots(spark, harness.store.root)
    assert values(harness.store.read(deliveries.SNAPSHOT_LINES), "file_id") == [3, 6, 6]
    assert run_batch((2, 1, 5, "ab"), (7, 2, 6, "y")) == [(6, "b"), (6, "b"), (7, "y")]


@pytest.mark.parametrize("job", ["monthly", "queues", "snapshots"])
def test_micro_batch_does_not_read_unrelated_history(spark, tmp_path, monkeypatch, job):
    start, make_batch_df = {
        "monthly": (
            lambda stream, store_dir: lines.track_monthly_claims(
                {"CARRIER": stream}, store_dir
            ),
            lambda keys: make_string_df(
                spark, *(make_carrier_record(clm_id=str(key)) for key in keys)
            ),
        ),
        "queues": (
            lambda stream, store_dir: queues.track_queues(
                make_operations_df(spark, make_operation("a")), stream, store_dir
            ),
            lambda keys: make_revisions_df(
                spark, *((key, 1, make_operation(str(key))) for key in keys)
            ),
        ),
        "snapshots": (
            deliveries.track_snapshots,
            lambda keys: delivered_files(spark, *((key, key, 1, "ab") for key in keys)),
        ),
    }[job]
    harness = StreamHarness(spark, tmp_path, start)
    rows_read = []
    harness.deliver(make_batch_df(range(300)))

    def read_and_count(release, *args, original_read=Release.read):
        rows_read.append(original_read(release, *args).count())
        return original_read(release, *args)

    monkeypatch.setattr(Release, "read", read_and_count)
    harness.deliver(make_batch_df([1000] * 500))
    key_state, *line_states = harness.query.lastProgress.stateOperators
    assert (
        key_state.numRowsUpdated == 1
        and key_state.numRowsTotal > 300
        and sum(rows_read) <= 3
    )
    assert all(state.numRowsUpdated == 2 for state in line_states)


def test_lines_are_deduplicated_before_state_store(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream, store_dir: lines.quarantine_lines(
            {"CARRIER": stream}, store_dir
        ),
    )
    harness.deliver(
        make_string_df(spark, *[make_carrier_record()] * 2000).repartition(4)
    )
    (state,) = harness.query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.customMetrics["numDroppedDuplicateRows"] <= 3
    )


def test_queue_board_tracks_latest_revision_without_python_udf(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    operations_df = make_operations_df(spark, make_operation("a", queue_name="OLD"))
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream, store_dir: queues.track_queues(operations_df, stream, store_dir),
    )
    for revision_ids, expected_queue in [
        (range(100, 200), "Q199"),
        (range(200), "Q199"),
        (range(150, 300), "Q299"),
    ]:
        revisions = (
            (revision_id, 1, make_operation("a", queue_name=f"Q{revision_id}"))
            for revision_id in revision_ids
        )
        harness.deliver(make_revisions_df(spark, *revisions).repartition(3))
        assert values(
            harness.store.read(queues.QUEUE_BOARD),
            "queue_name",
            "claims",
            "billed_amount",
        ) == [(expected_queue, 1, 100)]
    assert [
        state.operatorName for state in harness.query.lastProgress.stateOperators
    ] == ["stateStoreSave"]


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(spark, tmp_path):
    provider_conf_key = "spark.sql.streaming.stateStore.providerClass"
    session = spark.newSession()
    session.conf.unset(provider_conf_key)
    operations_df = make_operations_df(session, make_operation("a"))
    harness = StreamHarness(
        session,
        tmp_path,
        lambda stream, store_dir: queues.track_queues(operations_df, stream, store_dir),
    )
    harness.deliver(make_revisions_df(session, (1, 1, make_operation("a"))))
    assert (
        "rocksdbPutCount" in harness.query.lastProgress.stateOperators[0].customMetrics
    )
    assert session.conf.get(provider_conf_key, None) is None


def test_native_aggregate_detects_conflicts_within_and_across_batches(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream, store_dir: lines.track_monthly_claims(
            {"CARRIER": stream}, store_dir
        ),
    )

    def run_batch(*claim_lines: tuple[str, str, str | None]):
        records = (
            make_carrier_record(clm_id=claim, line_num=line, clm_tot_chrg_amt=charge)
            for claim, line, charge in claim_lines
        )
        harness.deliver(make_string_df(spark, *records))
        return values(
            harness.store.read(lines.MONTHLY_CLAIMS),
            "claim_count",
            "line_count",
            "claim_payment_amount",
        )

    assert run_batch(
        ("a", "1", None), ("b", "1", "5"), ("c", "1", "5"), ("c", "2", "6")
    ) == [(2, 2, 160)]
    assert run_batch(
        ("a", "2", "5"), ("a", "3", "5.00"), ("b", "2", "6"), ("c", "3", "5")
    ) == [(1, 3, 80)]
    assert run_batch(("a", "4", "unreadable"), ("b", "3", "7")) == []
    assert [
        state.operatorName for state in harness.query.lastProgress.stateOperators
    ] == ["stateStoreSave", "dedupe"]


def test_line_stream_adds_row_hash_and_claim_key_after_shuffle(spark):
    sources = {
        "CARRIER": make_string_df(
            spark, *(make_carrier_record(clm_id=claim) for claim in ("41", " 41", "NA"))
        )
    }
    actual_df = lines.clean_line_stream(sources)
    expected_df = clean_lines(union_claim_sources(sources)).withColumn(
        "row_hash", row_hash(sources)
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        expected_df.select(actual_df.columns).collect()
    )
    assert "row_hash" not in get_final_plan(actual_df).split("Exchange ")[1]
