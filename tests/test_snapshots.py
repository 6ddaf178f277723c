"""Tests for reading pipe-delimited snapshots. The files are synthetic, and some are deliberately malformed."""

import gzip

import pytest
from pyspark.sql import functions as F

from claimwright.errors import SourceError
from claimwright.operators.frames import create_small_df
from claimwright.sources import snapshots
from claimwright.sources.snapshots import (
    ROW_NUMBER,
    SOURCE_FILE,
    open_snapshot,
    read_with_row_numbers,
    read_snapshot,
)
from tests.awkward_tables import BLANKS, EDGE_CASE_TEXTS
from tests.support import to_multiset, values, write_text


def read(spark, path, multi_line=False, **options):
    with snapshots.explaining_bad_rows(str(path)):
        return read_snapshot(
            spark, open_snapshot(spark, str(path), multi_line), **options
        ).collect()


@pytest.mark.parametrize("with_line_breaks", [False, True])
def test_round_trip_preserves_text(spark, tmp_path, with_line_breaks):
    rows = [
        (text, "x", text)
        for text in BLANKS + EDGE_CASE_TEXTS
        if with_line_breaks or "\n" not in str(text)
    ]
    path = str(tmp_path / "a.csv")
    assert (
        snapshots.write_snapshot(
            create_small_df(spark, rows, "a string, b string, c string"), path
        )
        == with_line_breaks
    )
    assert (
        open_snapshot(spark, path, multi_line=True).records_span_lines
        == with_line_breaks
    )
    assert to_multiset(read(spark, path, with_line_breaks)) == to_multiset(
        [field or None for field in row] for row in rows
    )


def test_stray_quotes_are_read_literally_with_one_record_per_line(spark, tmp_path):
    remarks = ['"see note', "plain", '"a"b', 'cut 5"', '"']
    lines = [f"{i}|{remark}|x" for i, remark in enumerate(remarks)]
    path = write_text(tmp_path / "a.csv", 'A|"B"|C', *lines, '5|"a|""b"""|', ' 6||""')
    expected = [(str(i), remark, "x") for i, remark in enumerate(remarks)]
    assert to_multiset(read(spark, path)) == to_multiset(
        [*expected, ("5", 'a|"b"', None), (" 6", None, None)]
    )


def test_large_file_with_stray_quotes_is_split_into_multiple_partitions(
    spark, tmp_path, set_conf
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    path = write_text(
        tmp_path / "a.csv", "A|B", *(f'{i}|"open' for i in range(2, 1000))
    )
    assert (
        read_snapshot(spark, open_snapshot(spark, path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    numbered_df = read_with_row_numbers(spark, {"a.csv": open_snapshot(spark, path)})
    assert values(numbered_df, ROW_NUMBER, "A", "B") == [
        (i, str(i), '"open') for i in range(2, 1000)
    ]


@pytest.mark.parametrize(
    "spanning", [('1|"two', 'lines"'), ('1|"', '"'), ('1|"a', 'b ""c""', 'd|"')]
)
def test_accepts_valid_multi_line_file_with_quote_in_unquoted_field(
    spark, tmp_path, spanning
):
    path = write_text(tmp_path / "a.csv", "A|B", '0|cut 5"', *spanning)
    remark = "\n".join(spanning)[3:-1].replace('""', '"')
    assert to_multiset(read(spark, path, multi_line=True)) == to_multiset(
        [("0", 'cut 5"'), ("1", remark)]
    )


def test_header_names_are_trimmed_and_upper_cased(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv",
        '\N{ZERO WIDTH NO-BREAK SPACE} bene_id |"Clm_Id"\r',
        "007|1\r",
    )
    assert [row.asDict() for row in read(spark, path)] == [
        {"BENE_ID": "007", "CLM_ID": "1"}
    ]


def test_compressed_snapshot(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"A|B\n1|2\n"))
    assert to_multiset(read(spark, tmp_path / "a.csv.gz")) == to_multiset([("1", "2")])


@pytest.mark.parametrize("header", ["", "A|a", "A|", "A|1B", "A|B C", "A|É"])
def test_rejects_invalid_headers(spark, tmp_path, header):
    with pytest.raises(SourceError, match="header"):
        open_snapshot(spark, write_text(tmp_path / "a.csv", header))


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="Missing"):
        open_snapshot(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize(
    ("row", "pad_short_rows"),
    [
        ("1", False),
        ("1|2|3", False),
        ("1|2|", True),
        ('"1"|2|3', True),
        ('"1', False),
        ('"1|2|3', True),
    ],
)
def test_rejects_malformed_rows(spark, tmp_path, row, pad_short_rows):
    with pytest.raises(SourceError, match="don't match the header"):
        read(
            spark,
            write_text(tmp_path / "a.csv", "A|B", "1|2", row),
            pad_short_rows=pad_short_rows,
        )


@pytest.mark.parametrize("later_row", ["2|plain", '2|a 5" cut'])
def test_unclosed_quote_raises_instead_of_consuming_later_rows(
    spark, tmp_path, later_row
):
    with pytest.raises(SourceError):
        read(
            spark,
            write_text(
                tmp_path / "a.csv", "A|B", '1|"never closed', later_row, "3|last"
            ),
            multi_line=True,
        )


def test_short_rows_can_be_padded(spark, tmp_path):
    path = write_text(tmp_path / "a.csv", "A|B", '"x|y|z"', "1|2")
    assert to_multiset(read(spark, path, pad_short_rows=True)) == to_multiset(
        [("x|y|z", None), ("1", "2")]
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv/part-0", "A|B", "1|2")
    write_text(tmp_path / "a.csv/part-1", "B|A", "2|1")
    with pytest.raises(SourceError, match="don't match the header"):
        read(spark, tmp_path / "a.csv")


def test_fingerprint_depends_on_content_not_row_order_or_partitioning(spark, tmp_path):
    def write_and_fingerprint(name, *parts):
        for i, lines in enumerate(parts):
            write_text(tmp_path / name / f"part-{i}", *lines)
        return open_snapshot(spark, str(tmp_path / name), multi_line=True).fingerprint

    original = write_and_fingerprint("original", ["A", "1", "2"])
    assert (
        write_and_fingerprint("reordered", ["A", "2", "1"])
        == write_and_fingerprint("split", ["A", "2"], ["A", "1"])
        == original
    )
    variants = [
        ["A", "1", "3"],
        ["B", "1", "2"],
        ["A", "1", "2", "2", "2"],
        ["A", "1", "2", "A"],
        ["A", '"1', 'x"', '"2', 'y"'],
        ["A", '"1', 'y"', '"2', 'x"'],
    ]
    assert (
        len(
            {
                original,
                *(
                    write_and_fingerprint(str(i), lines)
                    for i, lines in enumerate(variants)
                ),
            }
        )
        == 7
    )


def test_rows_are_numbered_across_splits_and_part_files(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    parts = {
        "part-9": range(2, 900),
        "part-10": range(900, 905),
        "part-11": [],
        "part-12": range(905, 1500),
    }
    for name, row_numbers in parts.items():
        write_text(tmp_path / "long.csv" / name, "ROW", *map(str, row_numbers))
    write_text(tmp_path / "short.csv", "OTHER|ROW", "x|2", "y|3")
    snapshots_by_name = {
        name: open_snapshot(spark, str(tmp_path / name))
        for name in ("long.csv", "short.csv")
    }
    expected = [("long.csv", row, str(row)) for row in range(2, 1500)]
    expected += [("short.csv", row, str(row)) for row in (2, 3)]
    assert (
        values(
            read_with_row_numbers(spark, snapshots_by_name),
            SOURCE_FILE,
            ROW_NUMBER,
            "ROW",
        )
        == expected
    )


@pytest.mark.parametrize("remark", ["a|b", "two\nlines"])
def test_gzipped_snapshot_matches_uncompressed(spark, tmp_path, remark):
    df = create_small_df(
        spark, [(str(i), remark) for i in range(50)], "a string, b string"
    )
    plain_path = str(tmp_path / "plain.csv")
    gzip_path = str(tmp_path / "packed.csv")
    multi_line = snapshots.write_snapshot(df, plain_path)
    assert snapshots.write_snapshot(df, gzip_path, compressed=True) == multi_line
    assert {part.suffix for part in tmp_path.glob("packed.csv/part-*")} == {".gz"}
    assert (
        open_snapshot(spark, gzip_path, multi_line).fingerprint
        == open_snapshot(spark, plain_path, multi_line).fingerprint
    )
    assert to_multiset(read(spark, gzip_path, multi_line)) == to_multiset(df.collect())
