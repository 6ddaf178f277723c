"""Anomaly scores for claims relative to their peer group: claims with the same type and primary procedure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.frames import alias_columns
from claimwright.operators.joins import join_lookup
from claimwright.operators.ordering import with_row_number
from claimwright.sources.scratch import materialize

PEER_GROUP = ["claim_type", "primary_procedure_code"]

# Pseudo-count that shrinks peer group statistics towards the claim type's, since small groups are unreliable.
PRIOR_PEER_COUNT = 10
# Minimum log-scale standard deviation, so that low-variance groups don't inflate small differences.
MIN_SPREAD = 0.1


def anomaly_scores(facts: DataFrame) -> DataFrame:
    """Return each claim with its ``anomaly_score``, ``anomaly_rank`` (1 is most anomalous) and ``main_reason``.

    Total charge, line count and lines per distinct procedure are log-transformed and converted to z-scores
    within the peer group. Procedure rarity is standardized within the claim type. The score is the Euclidean
    norm of these four z-scores.
    """
    features = {
        "charge": _signed_log(F.col("claim_total_charge_amount")),
        "lines": _signed_log(F.col("line_count")),
        "repetition": _signed_log(F.try_divide("line_count", "unique_procedure_count")),
    }
    output_cols = [
        "claim_key",
        *PEER_GROUP,
        "primary_provider_key",
        "claim_total_charge_amount",
        "line_count",
    ]
    claims = materialize(
        facts.select(*output_cols, *alias_columns(**features)), "claim-traits"
    )
    peer_stats = materialize(_compute_peer_stats(claims, list(features)), "peer-norms")

    z_scores = {
        name: (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")
        for name in features
    }
    z_scores["rarity"] = F.greatest("rarity", F.lit(0.0))
    standardized = join_lookup(claims, peer_stats, PEER_GROUP).select(
        *output_cols,
        "peer_claims",
        *(
            F.round(F.zeroifnull(z), 4).alias(f"{name}_z")
            for name, z in z_scores.items()
        ),
    )
    score = F.round(F.sqrt(sum(F.col(f"{name}_z") ** 2 for name in z_scores)), 4)
    reasons = (
        F.struct(*alias_columns(size=F.abs(f"{name}_z"), reason=F.lit(name)))
        for name in z_scores
    )
    scored = standardized.withColumns(
        {
            "anomaly_score": score,
            "main_reason": F.greatest(*reasons)["reason"],
            "_descending": -score,
        }
    )
    return with_row_number(
        scored, [], ["_descending", "claim_key"], "anomaly_rank"
    ).drop("_descending")


def _compute_peer_stats(claims: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Compute each peer group's size, ``rarity`` z-score, and per-feature mean and standard deviation.

    The columns ``<feature>_0``, ``<feature>_1`` and ``<feature>_2`` hold the count, sum and sum of squares.
    They roll up from peer groups to claim types, so the claims are scanned only once.
    """
    moments = {
        f"{name}_{power}": F.col(name) ** power
        for name in feature_cols
        for power in (0, 1, 2)
    }
    peer_totals = claims.groupBy(*PEER_GROUP).agg(
        F.count("*").alias("peer_claims"),
        *(F.zeroifnull(F.sum(term)).alias(name) for name, term in moments.items()),
    )
    peer_count = F.col("peer_claims")
    log_count = F.log("peer_claims")
    type_moments = peer_totals.groupBy("claim_type").agg(
        *(
            F.try_divide(F.sum(f"{name}_{power}"), F.sum(f"{name}_0")).alias(
                f"type_{name}_{power}"
            )
            for name in feature_cols
            for power in (1, 2)
        ),
        *(
            (F.sum(peer_count * log_count**power) / F.sum(peer_count)).alias(
                f"commonness_{power}"
            )
            for power in (1, 2)
        ),
    )

    def smoothed_moment(name: str, power: int) -> Column:
        prior = PRIOR_PEER_COUNT * F.col(f"type_{name}_{power}")
        return (F.col(f"{name}_{power}") + prior) / (
            F.col(f"{name}_0") + PRIOR_PEER_COUNT
        )

    mean_log_count = F.col("commonness_1")
    return join_lookup(peer_totals, type_moments, ["claim_type"]).select(
        *PEER_GROUP,
        peer_count,
        (
            (mean_log_count - log_count)
            / _spread(mean_log_count, F.col("commonness_2"))
        ).alias("rarity"),
        *(smoothed_moment(name, 1).alias(f"{name}_mean") for name in feature_cols),
        *(
            _spread(smoothed_moment(name, 1), smoothed_moment(name, 2)).alias(
                f"{name}_spread"
            )
            for name in feature_cols
        ),
    )


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value.cast("double")))


def _spread(mean: Column, mean_square: Column) -> Column:
    return F.sqrt(F.greatest(mean_square - mean**2, F.lit(MIN_SPREAD**2)))
