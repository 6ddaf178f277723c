"""A scorecard model that estimates the probability that a new claim needs manual review.

Each feature available at submission is binned. A bin's weight of evidence (WoE) is its log odds of review
minus the overall log odds, and a logistic regression learns a weight for each feature.
A claim's score is based on the sum of its bins' points, so it can be explained feature by feature.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.expressions import decode
from claimwright.operators.frames import (
    compact_partitions,
    alias_columns,
    create_small_df,
)
from claimwright.sources.scratch import materialize
from claimwright.sources.store import TableStore

LABEL = "manual_review_flag"

# Lower bin edges: quantiles within the claim type for the billed amount, fixed values for the rest.
BILLED_QUANTILES = [0.5, 0.8, 0.9, 0.95, 0.97, 0.99]
RISK_SCORE_EDGES = [0.5, 0.8, 0.9, 0.95, 0.97]
SERVICE_DAY_EDGES = [1, 4, 14]
SUBMISSION_LAG_EDGES = [7, 30, 90]

# Pseudo-count that shrinks each bin's review rate towards the base rate, limiting the influence of small bins.
PRIOR_CLAIMS = 20
# L2 penalty on the total loss rather than the mean, so more training data never suppresses a rare bin.
RIDGE_PENALTY = 0.3

_POINTS = "scorecard"
_BILLED_EDGES = "billed_edges"


@dataclass(frozen=True)
class Scorecard:
    """An ``intercept`` plus a table of ``points`` by factor and bin.

    If ``base_rate`` is 0 or 1, every claim receives that score.
    """

    billed_edges: DataFrame
    base_rate: float
    intercept: float
    points: DataFrame

    @classmethod
    def train(cls, claims: DataFrame) -> Self:
        """Train on labelled claims, scanning them twice. The regression uses only counts per bin combination."""
        edges = F.percentile_approx(
            F.col("billed_amount").cast("double"), BILLED_QUANTILES
        )
        billed_edges = materialize(
            claims.groupBy("claim_type").agg(edges.alias(_BILLED_EDGES)), "bin-edges"
        )
        bins = _bins()
        binned = claims.join(billed_edges, "claim_type", "left").select(
            *alias_columns(**bins), LABEL
        )
        pattern_counts = materialize(
            binned.groupBy(*binned.columns).count(), "risk-patterns"
        )

        count_exprs = alias_columns(
            claims=F.sum("count"),
            reviewed=F.sum(F.col("count") * F.col(LABEL).cast("int")),
        )
        n_claims, n_reviewed = pattern_counts.agg(*count_exprs).fillna(0).first()
        base_rate = n_reviewed / max(n_claims, 1)
        if base_rate in (0, 1):
            empty_points = create_small_df(
                claims.sparkSession, [], "factor string, bin string, points double"
            )
            return cls(billed_edges, base_rate, 0.0, empty_points)

        per_bin = pattern_counts.unpivot(
            [LABEL, "count"], list(bins), "factor", "bin"
        ).groupBy("factor", "bin")
        smoothed_rate = (F.col("reviewed") + PRIOR_CLAIMS * base_rate) / (
            F.col("claims") + PRIOR_CLAIMS
        )
        woe = (_log_odds(smoothed_rate) - _log_odds(F.lit(base_rate))).alias("points")
        woe_table = materialize(
            per_bin.agg(*count_exprs).select("factor", "bin", woe), "risk-evidence"
        )

        examples = _map_bins_to_points(pattern_counts, woe_table).select(
            *alias_columns(
                features=array_to_vector(F.array(*bins)),
                label=F.col(LABEL).cast("double"),
            ),
            "count",
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=RIDGE_PENALTY / n_claims,
            tol=1e-3 / n_claims,
            standardization=False,
        )
        model = regression.fit(materialize(examples, "risk-examples"))
        weight = decode(
            "factor", dict(zip(bins, model.coefficients.toArray().tolist()))
        )
        return cls(
            billed_edges,
            base_rate,
            model.intercept,
            woe_table.withColumn("points", F.col("points") * weight),
        )

    def save(self, store: TableStore) -> None:
        """Commit the model as two human-readable tables: points and bin edges."""
        with store.draft() as draft:
            draft.write(_POINTS, compact_partitions(self.points))
            draft.write(_BILLED_EDGES, self.billed_edges)
            draft.commit(base_rate=self.base_rate, intercept=self.intercept)

    @classmethod
    def load(cls, store: TableStore) -> Self:
        """Load the most recently saved model from the store."""
        release = store.release()
        params = release.state["base_rate"], release.state["intercept"]
        return cls(release.read(_BILLED_EDGES), *params, release.read(_POINTS))

    def score(self, claims: DataFrame) -> DataFrame:
        """Add ``risk_score``, a probability, and ``main_factor``, the feature with the largest absolute points."""
        bins = _bins()
        binned = claims.join(self.billed_edges, "claim_type", "left")
        binned = binned.select(
            F.struct(*claims.columns).alias("_claim"), *alias_columns(**bins)
        )
        log_odds = sum(map(F.col, bins), F.lit(self.intercept))
        contributions = (
            F.struct(*alias_columns(size=F.abs(factor), factor=F.lit(factor)))
            for factor in bins
        )
        return _map_bins_to_points(binned, self.points).select(
            "_claim.*",
            *alias_columns(
                risk_score=(
                    F.lit(self.base_rate)
                    if self.base_rate in (0, 1)
                    else 1 / (1 + F.exp(-log_odds))
                ),
                main_factor=F.greatest(*contributions)["factor"],
            ),
        )


def _bins() -> dict[str, Column]:
    """Return each feature's bin as a string column. Dates are binned by quarter or by days since the prior date."""

    def bucketize(value: Column, edges: Iterable[Column | float]) -> Column:
        return sum((value >= edge).cast("int") for edge in edges)

    billed_edges = (
        F.get(_BILLED_EDGES, index) for index in range(len(BILLED_QUANTILES))
    )
    bins = {
        "claim_type": F.col("claim_type"),
        "plan_id": F.col("plan_id"),
        "billed_amount": bucketize(F.col("billed_amount"), billed_edges),
        "provider_risk_score": bucketize(
            F.col("provider_risk_score"), RISK_SCORE_EDGES
        ),
        "preauth_required_flag": F.col("preauth_required_flag"),
        "documents_complete_flag": F.col("documents_complete_flag"),
        "claim_from_date": F.quarter("claim_from_date"),
        "claim_thru_date": bucketize(
            F.datediff("claim_thru_date", "claim_from_date"), SERVICE_DAY_EDGES
        ),
        "submission_date": bucketize(
            F.datediff("submission_date", "claim_thru_date"), SUBMISSION_LAG_EDGES
        ),
    }
    return {name: value.cast("string") for name, value in bins.items()}


def _map_bins_to_points(binned: DataFrame, points: DataFrame) -> DataFrame:
    """Replace each factor's bin with its points. Unseen bins get zero points."""
    for factor in _bins():
        factor_points = points.filter(F.col("factor") == factor).selectExpr(
            f"bin as {factor}", "points"
        )
        binned = (
            binned.join(factor_points, factor, "left")
            .withColumn(factor, F.zeroifnull("points"))
            .drop("points")
        )
    return binned


def _log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))
