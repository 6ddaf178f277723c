"""Test the five pipeline stages on a synthetic corpus with one injected case per stage. The toxic term is fictional."""

import pytest

import corpus_pipeline
from claimwright.operators.frames import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    collect_row_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(2000, 60)
ITEM = generate_text(2001, 20)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(40)]
TOXIC_DOCS = [
    (doc_id, generate_text(doc_id, 150).replace(" ka", " grozzak ka"))
    for doc_id in range(40, 50)
]
INJECTED_DOCS = [
    (50, CLEAN_DOCS[0][1]),
    (51, generate_text(51, 3000)),
    (52, generate_text(51, 3000) + " Added."),
    (53, f"{generate_text(53, 150)} {PASSAGE}"),
    (54, f"{PASSAGE} {generate_text(54, 150)}"),
    (55, PASSAGE),
    (56, f"{generate_text(56, 150)} {ITEM} {generate_text(57, 150)}"),
]


def documents(spark, rows):
    return table(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(48)]
    documents(spark, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def run_stages(spark, docs_df, corpus_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{output_dir}/{name}")
        yield (docs_df := spark.read.parquet(f"{output_dir}/{name}"))


def test_each_stage_removes_only_its_injected_cases(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = [docs_df, *run_stages(spark, docs_df, corpus_dir, tmp_path)]
    ids = [{row.doc_id for row in result.collect()} for result in results]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(40, 50)),
        {50, 52},
        {55},
        {56},
        set(),
    ]
    assert collect_row_counts(results[-2]) == collect_row_counts(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                INJECTED_DOCS[1],
                INJECTED_DOCS[3],
                (54, generate_text(54, 150)),
            ],
        )
    )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert collect_row_counts(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_row_counts(results[-1])


def test_edge_case_rows_are_deduplicated_and_packed_once(spark, corpus_dir, tmp_path):
    *_, filtered_df, packed_df = run_stages(
        spark, documents(spark, make_edge_case_rows()), corpus_dir, tmp_path
    )
    expected_rows = {
        row for row in make_edge_case_rows() if row[0] == 900 or (row[1] or "").strip()
    }
    assert collect_row_counts(filtered_df) == collect_row_counts(
        documents(spark, expected_rows)
    )
    assert collect_row_counts(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(filtered_df, "doc_id")


def test_empty_input_produces_empty_output(spark, corpus_dir, tmp_path):
    assert all(
        result.isEmpty()
        for result in run_stages(spark, documents(spark, []), corpus_dir, tmp_path)
    )
