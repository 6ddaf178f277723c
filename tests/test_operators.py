"""Tests that compare the generic operators with brute-force reference results."""

import math
from collections import Counter
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from claimwright.errors import QualityError, SchemaError
from claimwright.operators import constraints, ordering
from claimwright.operators.changes import diff_snapshots
from claimwright.operators.components import component_roots
from claimwright.operators.frames import collect_aggregates, row_count, create_small_df
from claimwright.operators.groups import DistinctCount, SizedGroups
from claimwright.operators.keys import with_surrogate_key
from claimwright.operators.profiling import (
    estimate_cardinality,
    profile_columns,
    profile_rows,
)
from claimwright.operators.quantiles import exact_quantile, approx_percentiles
from claimwright.operators.sampling import distribution_audit, stratified_sample
from tests.support import to_multiset, values


@pytest.fixture
def skewed(spark):
    """Return 600 rows with a unique ``id``. About half share one hot ``key`` and some have a null key."""
    rng = Random(2)
    keys = ["hot"] * 120 + [None] * 40 + ["warm"] * 40 + list(map(str, range(40)))
    rows = [
        (rng.choice(keys), row_id, rng.randrange(9) or None)
        for row_id in rng.sample(range(10_000), 600)
    ]
    return create_small_df(spark, rows, "key string, id bigint, value int")


def collect_groups(df) -> list[list]:
    rows = sorted(df.collect(), key=lambda row: row.id)
    return [
        [row for row in rows if row.key == key] for key in {row.key for row in rows}
    ]


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request) -> bool:
    if request.param == "hot":
        request.getfixturevalue("small_groups_are_hot")
    return request.param == "hot"


def test_row_number_within_groups(skewed, either_path):
    assert ordering.has_skewed_group(skewed, ["key"]) == either_path
    expected = [
        (*row, row_number)
        for group in collect_groups(skewed)
        for row_number, row in enumerate(group, 1)
    ]
    assert to_multiset(
        ordering.with_row_number(skewed, ["key"], ["id"], "nth").collect()
    ) == to_multiset(expected)


def test_row_number_without_partition_keys(skewed, either_path):
    numbered_df = ordering.with_row_number(skewed, [], ["id"], "nth")
    assert [row_number for _, row_number in values(numbered_df, "id", "nth")] == list(
        range(1, 601)
    )


def test_previous_row_is_found_across_partition_boundaries(skewed, either_path):
    expected = [
        (*row, prev_row and (prev_row.id, prev_row.value))
        for group in collect_groups(skewed)
        for prev_row, row in pairwise([None, *group])
    ]
    assert to_multiset(
        ordering.with_previous_row(skewed, ["key"], ["id"], ["id", "value"]).collect()
    ) == to_multiset(expected)


def test_latest_and_top_rows(skewed):
    assert to_multiset(
        ordering.latest_rows(skewed, ["key"], ["id"]).collect()
    ) == to_multiset(g[-1] for g in collect_groups(skewed))
    top_df = ordering.top_rows(skewed, [F.desc("id")], 3)
    assert values(top_df, "position", "id") == list(
        enumerate(values(skewed, "id")[:-4:-1], 1)
    )


def test_sized_groups_aggregate_and_annotate_with_and_without_skew_handling(
    skewed, either_path
):
    sized_groups = SizedGroups.split(skewed, "key").gathered()
    assert (sized_groups.oversized is not None) == either_path
    expected = {
        g[0].key: (len(g), len({row.value for row in g} - {None}))
        for g in collect_groups(skewed)
    }
    aggs = {"rows": F.count("*"), "variants": DistinctCount("value")}
    assert to_multiset(sized_groups.aggregate(**aggs).collect()) == to_multiset(
        (key, *counts) for key, counts in expected.items()
    )
    assert to_multiset(sized_groups.annotate(**aggs).collect()) == to_multiset(
        (*row, *expected[row.key]) for row in skewed.collect()
    )


def test_surrogate_keys_are_unique_deterministic_and_above_lower_bound(spark):
    members_df = spark.range(200_000).select(F.col("id").cast("string"))
    keyed_df = with_surrogate_key(members_df, "id", "key", above=1000)
    assert tuple(keyed_df.agg(F.countDistinct("key"), F.min("key") > 1000).first()) == (
        200_000,
        True,
    )
    assert keyed_df.exceptAll(
        with_surrogate_key(members_df.repartition(3), "id", "key", above=1000)
    ).isEmpty()


@pytest.mark.parametrize(
    "fraction", [Decimal(0), Decimal("0.5"), Decimal("0.97"), Decimal(1)]
)
def test_exact_quantile_interpolates_across_buckets(spark, fraction):
    rng = Random(3)
    cents_by_key = {
        "one": [7],
        "tied": [5] * 9,
        "far apart": [-(10**18) + 1, 10**18 - 1],
        "dense": [10**8 + rng.randrange(900) for _ in range(301)],
        None: [int(rng.gauss(0, 1) * 10 ** rng.randrange(9)) for _ in range(200)],
    }
    rows = [
        (key, Decimal(cents) / 100, rng.randint(1, 3))
        for key in cents_by_key
        for cents in cents_by_key[key]
    ]
    expected = {}
    for key in cents_by_key:
        sorted_amounts = sorted(
            amount
            for row_key, amount, weight in rows
            if row_key == key
            for _ in range(weight)
        )
        rank = fraction * (len(sorted_amounts) - 1)
        low = sorted_amounts[math.floor(rank)]
        high = sorted_amounts[math.ceil(rank)]
        expected[key] = low + (high - low) * (rank % 1)
    df = create_small_df(
        spark, [*rows, ("one", None, 5)], "key string, amount decimal(18,2), copies int"
    )
    assert (
        dict(exact_quantile(df, ["key"], "amount", fraction, weight="copies").collect())
        == expected
    )


def test_approx_percentiles_return_input_values_within_rank_tolerance(spark):
    base_amount = Decimal("9999999999000000.01")
    num_rows = 400_000
    df = spark.range(num_rows).select(
        F.lit("a").alias("key"), (F.lit(base_amount) + F.col("id")).alias("amount")
    )
    estimates = approx_percentiles(df, ["key"], "amount", [50, 97]).collect()
    assert [(row.percentile, row.rows) for row in estimates] == [
        (50, num_rows),
        (97, num_rows),
    ]
    for row in estimates:
        rank = row.estimate - base_amount
        assert (
            rank % 1 == 0
            and abs(int(rank) - num_rows * row.percentile / 100) <= num_rows / 1000
        )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(4)
    edges = list(pairwise(range(300))) + list(
        pairwise(rng.sample(range(300, 500), 200))
    )
    edges += [(999, leaf) for leaf in range(500, 700)] + [(5000, 5000), (5001, None)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    component_by_node = {}
    for edge in edges:
        merged = {
            node
            for endpoint in edge
            if endpoint is not None
            for node in component_by_node.get(endpoint, [endpoint])
        }
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert to_multiset(
        component_roots(
            create_small_df(spark, edges, "a int, b int"), "a", "b"
        ).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [0, 1, 61, 600, 700])
def test_stratified_sample_has_exact_size_and_proportional_allocation(skewed, size):
    sample = stratified_sample(skewed, ["key"], "id", size, seed=1).collect()
    sample_counts, size = Counter(row.key for row in sample), min(size, 600)
    assert len({row.id for row in sample}) == len(sample) == size
    quotas = {group[0].key: len(group) * size / 600 for group in collect_groups(skewed)}
    rounded_quotas = {key: round(quota) for key, quota in quotas.items()}
    assert sum(abs(sample_counts[key] - rounded_quotas[key]) for key in quotas) == abs(
        size - sum(rounded_quotas.values())
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_position(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") % 2)

    def get_sample_ids(input_df, seed):
        return values(stratified_sample(input_df, ["key"], "id", 6000, seed), "id")

    sample_ids = get_sample_ids(df, 1)
    assert (
        sample_ids
        == get_sample_ids(df.repartition(5).sortWithinPartitions(F.desc("id")), 1)
        != get_sample_ids(df, 2)
    )
    assert all(
        500 < count < 700
        for count in Counter(row_id // 6000 for row_id in sample_ids).values()
    )


def test_distribution_audit_includes_strata_missing_from_sample(spark):
    population_df = create_small_df(spark, [("a",), ("a",), ("b",)], "key string")
    assert to_multiset(
        distribution_audit(
            population_df, population_df.filter("key = 'a'"), ["key"]
        ).collect()
    ) == to_multiset(
        [("a", 2, 2, Decimal("66.67"), 100), ("b", 1, 0, Decimal("33.33"), 0)]
    )


def test_profiles_of_empty_table_still_list_columns(spark):
    empty_df = create_small_df(spark, [], "a string, b date")
    assert tuple(profile_rows(empty_df).first()) == (0, 2, 0, 0)
    column_profiles = values(
        profile_columns({"t": empty_df}),
        "column_name",
        "row_count",
        "unique_count",
        "examples",
    )
    assert column_profiles == [("a", 0, 0, []), ("b", 0, 0, [])]


def test_cardinality_estimates_are_within_tolerance_and_exact_for_constant_columns(
    spark,
):
    df = spark.range(300_000).selectExpr(
        "id", "'x' as constant", "string(null) as blank"
    )
    estimates = {name: counts for name, *counts in estimate_cardinality(df).collect()}
    assert (estimates["constant"], estimates["blank"]) == ([300_000, 1], [0, 0])
    assert 291_000 < estimates["id"][1] <= 300_000


def test_snapshot_diff_treats_added_column_as_null_in_old_snapshot(spark):
    old_df = create_small_df(
        spark, [(1, "a"), (2, "b"), (3, None), (4, "d")], "id int, x string"
    )
    rows = [(2, None, "y"), (3, None, None), (4, "d", "y"), (5, "e", None)]
    new_df = create_small_df(spark, rows, "id int, x string, w string")
    assert values(
        diff_snapshots(old_df, new_df, ["id"], ["x", "w"]),
        "id",
        "change",
        "changed_columns",
    ) == [
        (1, "DELETE", None),
        (2, "UPDATE", "w,x"),
        (3, "UNCHANGED", None),
        (4, "UPDATE", "w"),
        (5, "INSERT", None),
    ]


def test_null_violates_only_not_null_constraint(spark):
    rules = (
        constraints.not_null(["a"])
        + constraints.non_negative(["a", "b"])
        + constraints.non_increasing(["a", "b"])
    )
    df = create_small_df(spark, [(None, 1), (-1, 0), (2, None), (2, 2)], "a int, b int")
    violations_df = constraints.find_invalid_rows(df, rules).select(
        "a", F.inline("broken_rules")
    )
    assert to_multiset(violations_df.collect()) == to_multiset(
        [(None, "NOT_NULL", "a"), (-1, "NON_NEGATIVE", "a"), (-1, "HIERARCHY", "b")]
    )


def test_key_constraints(spark):
    child_df = create_small_df(
        spark, [(1,), (1,), (2,), (3,), (None,)], "parent_id int"
    )
    parent_df = create_small_df(spark, [(1,), (2,), (2,), (None,)], "id int")
    matched_count_df = constraints.linked_rows(child_df, "parent_id", parent_df, "id")
    totals = collect_aggregates(
        {"linked": matched_count_df, "all": row_count(child_df)}
    )
    assert (totals["linked"].rows, totals["all"].rows) == (2, 5)
    with pytest.raises(QualityError, match="repeated keys"):
        constraints.require_unique(parent_df, ["id"], "The parent")
    with pytest.raises(SchemaError, match="lacks required columns: name"):
        constraints.conform_to_schema(parent_df, "id bigint, name string", "The parent")
