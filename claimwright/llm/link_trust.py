"""Filter web pages by propagating trust and distrust scores over the host link graph.

Trust is personalized PageRank from trusted seeds: it propagates along links, since good hosts rarely link to
bad ones. Distrust is computed the same way from blocked seeds on the reversed graph, so it propagates to hosts
that link to bad ones. See Gyöngyi et al., "Combating Web Spam with TrustRank" (2004), and Krishnan and Raj,
"Web Spam Detection with Anti-Trust Rank" (2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    lower_ascii,
    url_host,
    url_path,
)
from claimwright.operators.frames import alias_columns, union_by_name
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import IterationCheckpoint, materialize

# Captures the host of an anchor's absolute or scheme-relative URL. Relative links stay on the same host and are skipped.
_LINKED_HOST_PATTERN = (
    r"""<[aA](?=\s)[^<>]*?\s(?i:href\s*+=\s*+["']?\s*+(?:https?:)?)//([^/?#\s"'<>]++)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation parameters and blocking thresholds.

    Each iteration propagates the previous score increments scaled by ``damping``, until no increment exceeds
    ``tolerance``. A host is blocked if its distrust is at least ``min_distrust`` and more than
    ``distrust_ratio`` times its trust. A seed of weight 1 has an initial score of ``1 - damping``.
    """

    damping: float = 0.85
    tolerance: float = 1e-5
    min_distrust: float = 0.001
    distrust_ratio: float = 2.0

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "The scores only settle with a damping from 0 to below 1 and a positive tolerance"
            )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its host's scores.

    ``pages`` must have ``page_id``, ``url`` and ``html``. A host's trust and distrust seed weights are the
    fractions of its pages that the rules allow and block, respectively. ``seeds`` (``host``, ``trust``,
    ``distrust``) adds weights from host lists of any size.

    Returns one row per input row with ``page_id``, ``host``, ``path``, ``rule`` (null if none matches),
    ``verdict``, and the host's ``trust`` and ``distrust``. Hosts without a score are allowed.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    Null HTML has no links, and HTML is never truncated. Null ids and duplicate rows are classified normally.
    Other columns are ignored. Empty input produces an empty result.
    """
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    parsed_df = pages.select(
        "page_id",
        *alias_columns(
            host=url_host(url), path=url_path(url), targets=extract_linked_hosts(html)
        )
    )
    matched_df = parsed_df.withColumn(
        "ruling", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    materialized_df = materialize(
        matched_df.select(*parsed_df.columns, "ruling.*"), "pages"
    )

    pages_with_host = materialized_df.filter("host != ''")
    allow_rate, block_rate = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    seed_weights = pages_with_host.groupBy("host").agg(
        *alias_columns(trust=allow_rate, distrust=block_rate)
    )
    if seeds is not None:
        seed_weights = union_by_name(
            [
                seed_weights,
                seeds.select(
                    lower_ascii(F.col("host")).alias("host"), "trust", "distrust"
                ),
            ]
        )
    links = pages_with_host.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    )

    scored_df = join_lookup(
        materialized_df.drop("targets"),
        compute_host_scores(links, seed_weights, config),
        ["host"],
    )
    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    is_distrusted = (distrust >= config.min_distrust) & (
        distrust > config.distrust_ratio * trust
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        *alias_columns(verdict=verdict, trust=trust, distrust=distrust)
    )


def extract_linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts linked from a page's anchor tags."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINKED_HOST_PATTERN), 1), lower_ascii
        )
    )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate seed weights over ``links`` and return the ``trust`` and ``distrust`` of each ``host`` reached.

    ``links`` must have ``source`` and ``target``. Edges are deduplicated and self-loops are dropped. Scores of
    dangling hosts (no outgoing edges) are not redistributed. Only finite, positive seed weights are used.
    """
    transitions = _compute_transition_weights(links)
    unpivot_expr = (
        "stack(2, true, double(trust), false, double(distrust)) as (trusting, weight)"
    )
    seed_weights = seeds.selectExpr("host", unpivot_expr).filter(
        "weight > 0 and weight < double('infinity')"
    )
    initial_score = F.sum("weight") * (1 - config.damping)
    checkpoint = IterationCheckpoint(links.sparkSession, "scores")
    scores = checkpoint.replace(
        seed_weights.groupBy("host", "trusting").agg(
            *alias_columns(score=initial_score, gain=initial_score)
        )
    )

    while not scores.filter(F.col("gain") > config.tolerance).isEmpty():
        active_edges = join_lookup(
            transitions, scores.filter("gain > 0"), ["host", "trusting"], "inner"
        )
        delta = F.col("gain") * F.col("share") * config.damping
        contributions = active_edges.select(
            F.col("receiver").alias("host"),
            "trusting",
            *alias_columns(score=delta, gain=delta)
        )
        grouped_scores = union_by_name(
            [scores.withColumn("gain", F.lit(0.0)), contributions]
        ).groupBy("host", "trusting")
        scores = checkpoint.replace(
            grouped_scores.agg(*alias_columns(score=F.sum("score"), gain=F.sum("gain")))
        )

    return scores.groupBy("host").agg(
        F.expr("sum(if(trusting, score, 0)) as trust"),
        F.expr("sum(if(trusting, 0, score)) as distrust"),
    )


def _compute_transition_weights(links: DataFrame) -> DataFrame:
    """Compute the fraction (``share``) of a ``host``'s trust or distrust that propagates to each ``receiver``."""
    edges = links.filter("source != target").select("source", "target").distinct()
    directed_edges = edges.selectExpr(
        "stack(2, source, true, target, target, false, source) as (host, trusting, receiver)"
    )
    weights = directed_edges.groupBy("host", "trusting").agg(
        (1 / F.count("*")).alias("share")
    )
    return materialize(
        join_lookup(directed_edges, weights, ["host", "trusting"]), "flows"
    )
