"""Tests for approximate queries: sketches and samples against exact results, and models on held-out claims."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from claimwright.models.anomalies import anomaly_scores
from claimwright.models.forecast import forecast_volume
from claimwright.models.review_risk import Scorecard
from claimwright.operators.frames import create_small_df
from claimwright.queries import (
    book,
    gold_sql,
    models,
    profiling,
    profiling_sql,
    reports,
)
from claimwright.queries.common import read_operations
from claimwright.sources.store import TableStore
from tests.support import (
    to_multiset,
    make_operation,
    make_operations_df,
    run_sql,
    values,
)


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    _, exact_profile = run_sql(data_dir, profiling_sql.RAW_COLUMN_PROFILE)
    estimates = {
        (row[0], row[1]): row
        for row in profiling.approx_column_cardinality(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_profile)
    for (
        dataset,
        column,
        row_count,
        missing_count,
        _,
        distinct_count,
        _,
    ) in exact_profile:
        estimate = estimates[dataset, column]
        assert estimate.present_count == row_count - missing_count
        assert abs(estimate.distinct_estimate - distinct_count) <= 0.05 * distinct_count


def test_percentile_estimates_are_within_rank_error_tolerance(spark, data_dir):
    query = "SELECT claim_type, year(submission_date), list(billed_amount) FROM claim_operations GROUP BY ALL"
    groups = {
        (claim_type, year): amounts
        for claim_type, year, amounts in run_sql(data_dir, query)[1]
    }
    estimates = reports.approx_high_cost_thresholds(spark, data_dir).collect()
    assert len(estimates) == 4 * len(groups)
    for claim_type, year, percentile, count, threshold in estimates:
        amounts, rank, tolerance = (
            groups[claim_type, year],
            count * percentile / 100,
            count / 1000 + 1,
        )
        assert count == len(amounts) and threshold in amounts
        assert sum(amount < threshold for amount in amounts) <= rank + tolerance
        assert sum(amount <= threshold for amount in amounts) >= rank - tolerance


def test_operations_column_profile_matches_exact_counts(spark, awkward_dir):
    names, rows = run_sql(awkward_dir, "FROM claim_operations")
    non_nulls = {
        name: [value for value in column if value is not None]
        for name, column in zip(names, zip(*rows))
    }
    profile_df = profiling.operations_column_profile(spark, awkward_dir)
    assert to_multiset(
        profile_df.drop("data_type", "sample_value").collect()
    ) == to_multiset(
        (name, len(rows), len(vals), len(rows) - len(vals), len(set(vals)))
        for name, vals in non_nulls.items()
    )
    for name, sample in values(profile_df, "column_name", "sample_value"):
        assert sample.lower() in {str(value).lower() for value in non_nulls[name]}


def test_stratified_sample_is_ten_percent_and_matches_audit(spark, awkward_dir):
    sample = book.stratified_extract_sample(spark, awkward_dir)
    assert (
        sample.intersect(
            read_operations(spark, awkward_dir).select(*sample.columns)
        ).count()
        == sample.count()
        == 24
    )
    audit = book.sample_distribution_audit(spark, awkward_dir)
    strata = audit.where("sample_rows > 0").select(
        "claim_type", "claim_status", "sample_rows"
    )
    assert to_multiset(strata.collect()) == to_multiset(
        sample.groupBy("claim_type", "claim_status").count().collect()
    )
    assert all(
        abs(sampled - total / 10) < 1
        for total, sampled in values(audit, "full_rows", "sample_rows")
    )


def test_review_risk_auc_and_calibration_on_held_out_claims(spark, data_dir):
    scored = models.review_risk_model(spark, data_dir).toPandas()
    n_positive = scored.manual_review_flag.sum()
    n_negative = (~scored.manual_review_flag).sum()
    rank_sum = scored.risk_score.rank()[scored.manual_review_flag].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.75
    assert scored.risk_score.between(0, 1).all()
    assert scored.risk_score.mean() == pytest.approx(
        scored.manual_review_flag.mean(), abs=0.01
    )


def test_scorecard_identifies_predictive_feature_after_save_and_load(spark, tmp_path):
    claims = [
        make_operation(str(n), plan_id="AB"[n % 5 == 0], manual_review_flag=n % 5 == 0)
        for n in range(300)
    ]
    store = TableStore(spark, tmp_path)
    Scorecard.train(make_operations_df(spark, *claims)).save(store)
    test_df = make_operations_df(
        spark, *(make_operation(plan, plan_id=plan, claim_type="NEW") for plan in "ABC")
    )
    low, high, unknown = (
        Scorecard.load(store)
        .score(test_df.drop("manual_review_flag"))
        .orderBy("plan_id")
        .collect()
    )
    assert low.risk_score < 0.05 < unknown.risk_score < 0.9 < high.risk_score
    assert low.main_factor == high.main_factor == "plan_id"


def test_rare_plan_that_is_always_reviewed_scores_high(spark):
    base_df = make_operations_df(spark, make_operation("a"))
    row_num = F.col("number")
    plan = F.when(row_num <= 400, "RARE").otherwise("X")
    is_reviewed = (row_num <= 400) | (row_num % 14 == 0)
    claims = base_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    )
    claims = claims.withColumns({"plan_id": plan, "manual_review_flag": is_reviewed})
    scored = Scorecard.train(claims).score(
        make_operations_df(
            spark, make_operation("a", plan_id="RARE"), make_operation("b")
        )
    )
    rare, common = scored.orderBy("claim_key").collect()
    assert rare.risk_score > 0.9 and rare.main_factor == "plan_id"
    assert common.risk_score == pytest.approx(1 / 14, abs=0.002)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([False], 0), ([True, True], 1)]
)
def test_scorecard_returns_base_rate_with_fewer_than_two_classes(spark, labels, score):
    claims = make_operations_df(
        spark, *(make_operation("a", manual_review_flag=label) for label in labels)
    )
    assert values(
        Scorecard.train(claims).score(make_operations_df(spark, make_operation("b"))),
        "risk_score",
    ) == [score]


def test_forecast_errors_are_within_noise_tolerance(spark, data_dir):
    rows_by_type = defaultdict(list)
    for row in models.claim_volume_forecast(spark, data_dir).collect():
        rows_by_type[row.claim_type].append(row)
    assert len(rows_by_type) == 3
    for rows in rows_by_type.values():
        total_claims = sum(row.actual_claims for row in rows)
        total_paid = float(sum(row.actual_paid for row in rows))
        claims_abs_error = sum(
            abs(row.forecast_claims - row.actual_claims) for row in rows
        )
        paid_abs_error = sum(
            abs(row.forecast_paid - float(row.actual_paid)) for row in rows
        )
        assert len(rows) == 12
        assert claims_abs_error / total_claims <= 0.08 + 5 / math.sqrt(total_claims)
        assert paid_abs_error / total_paid <= 0.10 + 10 / math.sqrt(total_claims)


def test_forecasts_do_not_leak_future_data_and_are_non_negative(spark):
    def make_submissions(claim_type, *days, **overrides):
        return [
            make_operation("a", claim_type=claim_type, submission_date=day, **overrides)
            for day in days
        ]

    past = make_submissions("FADED", *[date(2019, 1, 1)] * 9) + make_submissions(
        "NEW", date(2022, 12, 31), paid_amount=Decimal(-5)
    )
    future = make_submissions(
        "NEW", date(2023, 1, 1), date(2024, 1, 1)
    ) + make_submissions("LATER", date(2023, 5, 1))
    without_future, with_future = (
        values(
            forecast_volume(make_operations_df(spark, *rows), date(2023, 1, 1)),
            "forecast_claims",
            "forecast_paid",
        )
        for rows in (past, past + future)
    )
    assert (
        to_multiset(without_future) == to_multiset(with_future)
        and len(without_future) == 24
    )
    assert all(0 <= value < 10 for row in without_future for value in row)


def test_forecast_uses_full_history_and_is_robust_to_date_outlier(spark):
    def collect_forecast(*monthly_rows):
        history = create_small_df(
            spark, monthly_rows, "submission_date date, claims int, paid_amount int"
        )
        claims = history.withColumns(
            {"claim_type": F.lit("A"), "nth": F.explode(F.sequence(F.lit(1), "claims"))}
        )
        return forecast_volume(claims, date(2023, 1, 1)).orderBy("year_month").collect()

    linear_history = [
        (date(2018 + month // 12, month % 12 + 1, 1), 100 + 2 * month, 10)
        for month in range(60)
    ]
    expected = [100 + 2 * month for month in range(60, 72)]
    assert [
        row.forecast_claims for row in collect_forecast(*linear_history)
    ] == pytest.approx(expected)
    # The other 9,540 claims pay 10 each, so the outlier raises the mean payment to 11.
    with_outlier = collect_forecast((date(1970, 1, 1), 1, 9551), *linear_history)
    assert [row.forecast_claims for row in with_outlier] == pytest.approx(
        expected, rel=0.03
    )
    assert [
        row.forecast_paid / row.forecast_claims for row in with_outlier
    ] == pytest.approx([11] * 12)
    # Early low-volume months still count as history: 1, 0, 0 and 3,999 claims average to 1,000.
    sparse_history = [(date(2022, 9, 1), 1, 10), (date(2022, 12, 1), 3999, 10)]
    assert collect_forecast(*sparse_history)[0].forecast_claims == pytest.approx(1000)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = Random(6)

    def make_jittered_claim(key, procedure, charge, lines=4, procedures=4):
        return (
            key,
            "CARRIER",
            procedure,
            "NPI:1",
            charge and charge * rng.uniform(0.9, 1.1),
            lines,
            procedures,
        )

    inliers = [
        make_jittered_claim(f"{code}{n}", code, charge)
        for code, charge in (("cheap", 100), ("dear", 900))
        for n in range(200)
    ]
    outliers = [
        make_jittered_claim("overcharged", "cheap", 900),
        make_jittered_claim("negative", "dear", -900),
        make_jittered_claim("padded", "dear", 900, lines=60, procedures=60),
        make_jittered_claim("rare", None, None, procedures=0),
        make_jittered_claim("repeated", "dear", 900, procedures=1),
    ]
    schema = """claim_key string, claim_type string, primary_procedure_code string, primary_provider_key string,
        claim_total_charge_amount double, line_count int, unique_procedure_count int"""
    scores = anomaly_scores(create_small_df(spark, inliers + outliers, schema))
    assert values(
        scores.where(F.col("anomaly_rank") <= 5), "claim_key", "main_reason"
    ) == [
        ("negative", "charge"),
        ("overcharged", "charge"),
        ("padded", "lines"),
        ("rare", "rarity"),
        ("repeated", "repetition"),
    ]


def test_every_validated_claim_gets_one_anomaly_rank(spark, awkward_dir):
    ranked = values(
        models.claim_anomaly_scores(spark, awkward_dir),
        "anomaly_rank",
        "anomaly_score",
        "claim_key",
    )
    ranks, scores, keys = zip(*ranked)
    assert sorted(keys) == sorted(
        row[0] for row in run_sql(awkward_dir, gold_sql.GOLD_FACT_CLAIM)[1]
    )
    assert list(ranks) == list(range(1, len(keys) + 1))
    assert list(scores) == sorted(scores, reverse=True) and all(
        map(math.isfinite, scores)
    )
