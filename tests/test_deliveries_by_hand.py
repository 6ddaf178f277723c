"""Tests for file deliveries, using synthetic files from a single feed. Expected results were calculated by hand."""

from datetime import datetime

from claimwright.claims import deliveries
from claimwright.operators.frames import create_small_df
from tests.support import collect_as_strings

HEADER = "CLM_ID|LINE_NUM|CLM_PMT_AMT|BENE_ID|CLM_FROM_DT|CLM_THRU_DT"


def series(spark, *contents: str):
    """Build a DataFrame of files with IDs from 1. Files 2 and 3, 4 and 5, etc. share a modification time."""
    rows = [
        (n, 1, "carrier.csv", datetime(2024, 1, 1 + n // 2), text)
        for n, text in enumerate(contents, 1)
    ]
    schema = "file_id long, feed_id long, file_name string, modified_at timestamp, content string"
    return create_small_df(spark, rows[::-1], schema)


def accepted(spark, *contents: str):
    return deliveries.filter_valid_files(
        deliveries.inspect_files(series(spark, *contents))
    )


def test_replay_detection_compares_only_with_previous_file(spark):
    replays_df = deliveries.detect_replays(
        series(spark, "abc", "abc", "abé", "abc")
    ).orderBy("file_id")
    assert collect_as_strings(
        replays_df, "size_bytes", "previous_file_id", "status"
    ) == [
        "3 None FIRST",
        "3 1 UNCHANGED",
        "4 2 CHANGED",
        "3 3 CHANGED",
    ]
    assert (
        replays_df.first().sha256
        == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    )


def test_breaking_change_does_not_update_stored_schema(spark):
    header_suffixes = ["|A", "|B", "|a", "|C|A|B", "|A|B|D", "|B|C|A"]
    files_df = accepted(
        spark, *(f"{HEADER}{suffix}\n{HEADER}{suffix}" for suffix in header_suffixes)
    )
    assert collect_as_strings(
        deliveries.detect_schema_drift(files_df).orderBy("file_id")
    ) == [
        "1 CREATED None None 7",
        "2 BREAKING B A 7",
        "3 SAME None None 7",
        "4 ADDITIVE B,C None 9",
        "5 BREAKING D C 9",
        "6 SAME None None 9",
    ]


def test_line_version_stays_current_until_missing_from_valid_snapshot(spark):
    snapshots = [
        ["a|1|5", "a|1|5", "b|1|"],
        ["a|1|5", "|1|9"],
        [],
        ["a|1|5", "b|1|"],
        ["a|1|6", "b|1|"],
    ]
    files_df = accepted(
        spark,
        *(
            "\n".join([HEADER, *(f"{line}|||" for line in lines)])
            for lines in snapshots
        ),
    )
    assert sorted(
        collect_as_strings(
            deliveries.build_line_history(files_df).drop("feed_id", "claim_type")
        )
    ) == [
        "a 1 5 1 4 3 5",
        "a 1 6 5 5 1 None",
        "b 1 None 1 1 1 2",
        "b 1 None 4 5 2 None",
    ]
