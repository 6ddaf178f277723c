"""Test toxicity model fitting, scoring and filtering. All toxic examples are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest

from claimwright.errors import QualityError
from claimwright.llm.abuse_evidence import LexiconHits, Lexicon
from claimwright.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from claimwright.llm.toxicity import (
    FitSettings,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    generate_words,
    make_edge_case_rows,
    table,
    collect_row_counts,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(("dolt", "nincompoop"), (1.0, 1.0), frozenset({"bolt"}))
INSULTS = ["grozzak", "fimbrel", "wuxtapod"]


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        distance(one[1:], other) + 1, distance(one, other[1:]) + 1, substitution_cost
    )


@pytest.mark.parametrize("max_transitions", [50, 100_000])
def test_automaton_matches_edit_distance(max_transitions):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 10))) for _ in range(830)]
    terms = words[:30]
    lexicon = FuzzyLexicon(terms, max_transitions)
    for word in words:
        distances = ((distance(word, term), i) for i, term in enumerate(terms))
        candidates = [
            (edits, i) for edits, i in distances if edits <= allowed_edits(terms[i])
        ]
        assert lexicon.match(word) == min(candidates, default=None)
    assert {match.edits for match in map(lexicon.match, words) if match} == {0, 1, 2}


@pytest.mark.parametrize(
    "text, evidence",
    [
        ("What a DOLT, a dolt…", 2),
        ("a d0lt and a d*lt", 1.2),
        ("a ninkompop", 0.15),
        ("a bolt and a doll house", 0.6),
        ("you dolt", 2),
        ('The sign read "what a dolt" in red', 0.2),
        ("Il lit « quel dolt » ici", 0.2),
        ("They said “you dolt!” and left", 0.08),
        ("the word dolt is old", 0.4),
        ('"Fine" is one thing, dolt, and "good" another', 1),
        ('"' + "far " * 30 + 'dolt"', 1),
    ],
)
def test_hits_are_weighted_by_spelling_and_context(text, evidence):
    assert LexiconHits(
        LEXICON, pa.array(['you said "', text, '" you'])
    ).totals.tolist() == pytest.approx([0, evidence, 0])


def make_labelled_corpus():
    rng, rows = random.Random(2), []
    for doc_id in range(400):
        words = generate_words(doc_id, rng.randint(20, 300))
        for _ in range(2 + len(words) // 60 if doc_id % 8 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words + ["timbrel"] * (doc_id % 8 == 1))))
    duplicates = [
        (400 + 8 * i, "a harmless grozzak tale of a fimbrel") for i in range(50)
    ]
    return rows + duplicates


def test_learns_terms_and_classifies_unseen_documents(spark):
    rows = make_labelled_corpus()
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if doc_id % 5] + [
        (None, 1),
        (3, None),
        (8, 0),
    ]
    model = fit_toxicity(
        table(spark, rows + make_edge_case_rows()), table(spark, labels, LABELS_SCHEMA)
    )
    assert set(model.lexicon.terms) == set(
        INSULTS
    ) and model.lexicon.ordinary_words == {"timbrel"}
    retained_ids = {
        row.doc_id for row in drop_toxic(table(spark, rows), model).collect()
    }
    assert retained_ids == {doc_id for doc_id, _ in rows if doc_id % 8}

    filler = " ".join(generate_words(0, 30))
    suffixes = [
        "grozak, f1mbrel, wuxtapodd",
        'they wrote "grozzak, fimbrel, wuxtapod"',
        "timbrel " * 9,
    ]
    texts = [f"{filler} {suffix}" for suffix in suffixes]
    scores = (
        score_toxicity(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True, False, False]
    assert scores[0].hits[1][:4] == (31, "f1mbrel", "fimbrel", 1)


def test_large_lexicon_is_not_truncated_and_raises_over_size_limit(spark):
    rng = random.Random(4)
    # Use one CJK character per term so that terms never share a stem or fuzzy-match each other.
    insults = [chr(0x4E00 + i) for i in range(2500)]
    rows = [
        (doc_id, " ".join(rng.sample(insults, len(insults)))) for doc_id in range(15)
    ]
    rows += [
        (doc_id, " ".join(generate_words(doc_id, 2500))) for doc_id in range(15, 45)
    ]
    docs_df = table(spark, rows)
    labels_df = table(
        spark, [(doc_id, int(doc_id < 15)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    assert sorted(fit_toxicity(docs_df, labels_df).lexicon.terms) == insults
    with pytest.raises(QualityError, match="terms take 7500 bytes"):
        fit_toxicity(docs_df, labels_df, FitSettings(max_term_bytes=7499))


def test_handles_edge_case_rows(spark):
    docs_df = table(
        spark,
        [*make_edge_case_rows(), (1, make_edge_case_rows()[-2][1] + " you dolt" * 300)],
    )
    scored_df = score_toxicity(docs_df, ToxicityModel(LEXICON))
    assert collect_row_counts(scored_df, "doc_id") == collect_row_counts(
        docs_df, "doc_id"
    )
    assert all(
        0 < row.score < 0.01 for row in scored_df.filter("not doc_id <=> 1").collect()
    )
    assert collect_row_counts(
        drop_toxic(docs_df, ToxicityModel(LEXICON))
    ) == collect_row_counts(table(spark, make_edge_case_rows()))


def test_falls_back_to_known_terms_without_labels(spark):
    model = fit_toxicity(
        table(spark, []),
        table(spark, [], LABELS_SCHEMA),
        FitSettings(known_terms=["Dolt"]),
    )
    assert [
        row.doc_id
        for row in drop_toxic(
            table(spark, [(1, "you dolt"), (2, "hello")]), model
        ).collect()
    ] == [2]
    assert score_toxicity(table(spark, []), model).count() == 0


def test_learns_no_terms_from_null_or_empty_text(spark):
    docs_df = table(spark, [(1, None), (2, ""), (3, "fine"), (4, "good")])
    model = fit_toxicity(
        docs_df, table(spark, [(1, 1), (2, 0), (3, 0), (4, 0)], LABELS_SCHEMA)
    )
    assert model.lexicon.terms == () and drop_toxic(docs_df, model).count() == 4
