import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from claimwright.llm.kd_shards import assign_shards, write_shards
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    collect_row_counts,
)

SCHEMA = "doc_id long, text string, source string, rating double"


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.orderBy("shard", "slot").collect():
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_balances_shard_bytes_with_skewed_source_and_text(spark, set_conf, capsys):
    rng = random.Random(1)
    rows = [(doc_id, "the same text", "hot", 1.0) for doc_id in range(1000)]
    for doc_id in range(1000, 3000):
        text = generate_text(doc_id, rng.randint(1, 9))
        source = rng.choice(["hot", "a", "b", None])
        rows.append((doc_id, text, source, rng.random()))
    assigned_df = assign_shards(
        table(spark, rows, SCHEMA), ["source", "rating"], shards=24
    )
    shards = group_by_shard(assigned_df)
    sizes = [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
    assert sorted(shards) == list(range(24))
    assigned_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out
    assert max(sizes) - min(sizes) <= 2 * max(len(row[1].encode()) + 8 for row in rows)
    assert sum(sizes) == sum(len(row[1].encode()) + 8 for row in rows)

    set_conf({"spark.sql.shuffle.partitions": "3"})
    assert (
        group_by_shard(
            assign_shards(
                table(spark, rows[::-1], SCHEMA), ["source", "rating"], shards=24
            )
        )
        == shards
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_distributes_heavily_duplicated_row_across_shards(spark, hot_id):
    rows = [(hot_id, "repeated", "hot", 1.0)] * 12_000
    rows += [
        (doc_id, f"{doc_id:08}", f"source {doc_id % 5}", doc_id / 9)
        for doc_id in range(24_000)
    ]
    docs_df = table(spark, rows, SCHEMA).select("doc_id", "text", "source", "rating")
    shards = group_by_shard(assign_shards(docs_df, ["source", "rating"], shards=8))
    assert [len(shard_rows) for shard_rows in shards.values()] == pytest.approx(
        [4500] * 8, rel=0.01
    )
    assert Counter(
        tuple(row.document) for shard_rows in shards.values() for row in shard_rows
    ) == Counter(rows)


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # The first split is on x. The lower half is then widest in y and the upper half in x. One row has twice the byte size.
    points = [(0, 0), (2, 10), (1, 90), (3, 100), (10, 51), (20, 49)]
    rows = [(doc_id, f"{doc_id:08}", x, y) for doc_id, (x, y) in enumerate(points)] + [
        (6, "w" * 24, 100, 50)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, x int, y int")
    shards = group_by_shard(assign_shards(docs_df, ["x", "y"], target_bytes=32))
    ids = [
        sorted(row.document.doc_id for row in shard_rows)
        for shard_rows in shards.values()
    ]
    assert ids == [[0, 1], [2, 3], [4, 5], [6]]


def test_equal_texts_share_a_shard(spark):
    rows = [
        (doc_id, f"text {doc_id % 8}", f"source {doc_id}", None) for doc_id in range(32)
    ]
    shards = group_by_shard(
        assign_shards(table(spark, rows, SCHEMA), ["source"], shards=4)
    )
    assert [
        len({row.document.text for row in shard_rows}) for shard_rows in shards.values()
    ] == [2, 2, 2, 2]


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    ratings = [None, math.nan, math.inf, -1.7e308, 1.7e308]
    days = [None, date(2020, 1, 1), date(2021, 5, 6)]
    rows = [
        (*row, None, ratings[i % 5], days[i % 3])
        for i, row in enumerate(make_edge_case_rows())
    ]
    docs_df = table(spark, rows, f"{SCHEMA}, day date")
    write_shards(
        assign_shards(docs_df, ["source", "rating", "day", "shard"], shards=5),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(group_by_shard(written_df)) <= set(range(5))
    assert collect_row_counts(
        written_df, "document.doc_id", "document.text", "document.slot"
    ) == collect_row_counts(docs_df, "doc_id", "text", "slot")
    assert {
        row.size for row in written_df.filter("document.text is null").collect()
    } == {8}


@pytest.mark.parametrize("size", [{"shards": 24}, {"target_bytes": 100}])
def test_empty_table(spark, size):
    assert assign_shards(table(spark, [], SCHEMA), ["source"], **size).count() == 0
