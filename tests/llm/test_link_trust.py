import random

import numpy as np
import pytest

from claimwright.llm.link_trust import (
    PropagationConfig,
    compute_host_scores,
    classify_pages,
)
from claimwright.llm.queries import URL_RULES
from claimwright.llm.url_rules import ALLOW, BLOCK, UrlRule
from claimwright.operators.frames import create_small_df
from tests.llm.corpora import table, collect_row_counts

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://a.org?x=/es/": ("a.org", "", None, ALLOW),
        "http://b.org:80/": ("b.org:80", "/", None, ALLOW),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", BLOCK),
        "http://É.com/fr/\n#/de/": ("É.com", "/fr/\n", "com/fr/", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "file:///de/": ("", "/de/", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    classified_df = classify_pages(table(spark, rows, PAGES_SCHEMA), URL_RULES).orderBy(
        "page_id"
    )
    assert [row[1:5] for row in classified_df.collect()] == list(cases.values())


def test_verdicts_propagate_through_links_to_hosts_without_rules(spark):
    # Synthetic link graph: feeder.test is two hops from a blocked host. news.test also links to it but has a trusted inbound link.
    padding = "<p>text</p>" * 50_000
    rows = [
        (1, "http://spam.test/", '<a href="http://victim.test/">x</a>'),
        (
            2,
            "http://farm.test/",
            f"{padding}<A class=x HREF = 'HTTPS://Spam.test/buy'>x</A>",
        ),
        (3, "http://feeder.test/", '<a href=//farm.test>x</a><a href="/local">y</a>'),
        (4, "http://good.test/", '<a href="https://news.test?from=good">x</a>'),
        (5, "http://news.test/", '<a href="http://spam.test/">x</a>'),
        (
            6,
            "http://victim.test/",
            '<img src="http://spam.test/x.png"><a href="http://victim.test/">x</a>',
        ),
        (7, "http://fan.test/", '<a href="http://listed.test/">x</a>'),
        (None, "http://farm.test/other", ""),
        (None, "http://farm.test/other", ""),
    ]
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "good.test")]
    seeds_df = create_small_df(spark, [("Listed.test", None, 1.0)], SEEDS_SCHEMA)
    verdicts = collect_row_counts(
        classify_pages(table(spark, rows, PAGES_SCHEMA), rules, seeds_df),
        "page_id",
        "verdict",
    )
    expected = {
        (page_id, BLOCK if page_id in (1, 2, 3, 7) else ALLOW): 1
        for page_id in range(1, 8)
    }
    assert verdicts == expected | {(None, BLOCK): 2}


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(1)
    links = [
        (rng.randrange(30), rng.choice([0, rng.randrange(30), rng.randrange(30)]))
        for _ in range(120)
    ]
    seeds = np.array(
        [[rng.choice([0, 0, 0.5, 1]) for _ in range(2)] for _ in range(30)], float
    )
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)

    scores_df = compute_host_scores(
        create_small_df(
            spark,
            [*(map(str, link) for link in links), ("1", None)],
            "source string, target string",
        ),
        create_small_df(
            spark,
            [(str(host), *weights) for host, weights in enumerate(seeds.tolist())],
            SEEDS_SCHEMA,
        ),
        PropagationConfig(damping=0.4, tolerance=1e-5),
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in scores_df.collect():
        actual[int(host)] = host_scores
    for score_index, edges in enumerate((adjacency, adjacency.T)):
        transition_matrix = (edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)).T
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix, 0.6 * seeds[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=5e-5)


def test_distrust_propagates_along_long_chain(spark):
    chain_df = create_small_df(
        spark,
        [(str(hop + 1), str(hop)) for hop in range(23)],
        "source string, target string",
    )
    seeds_df = create_small_df(
        spark, [("0", None, 1.0), ("5", np.inf, np.nan)], SEEDS_SCHEMA
    )
    distrust = dict(
        compute_host_scores(chain_df, seeds_df).select("host", "distrust").collect()
    )
    assert distrust == pytest.approx({str(hop): 0.15 * 0.85**hop for hop in range(24)})
    assert distrust["23"] > PropagationConfig().min_distrust


@pytest.mark.parametrize("settings", [{"damping": 1}, {"tolerance": 0}])
def test_rejects_non_convergent_settings(settings):
    with pytest.raises(ValueError):
        PropagationConfig(**settings)


def test_empty_table_and_no_rules(spark):
    assert classify_pages(table(spark, [], PAGES_SCHEMA), URL_RULES).count() == 0
    assert (
        classify_pages(table(spark, [(1, "http://a.test/", "")], PAGES_SCHEMA), [])
        .first()
        .verdict
        == ALLOW
    )
