import random
import re
from itertools import pairwise

import pytest

from claimwright.llm.span_dedup import SpanRule, remove_duplicate_spans
from tests.llm.corpora import (
    generate_words,
    make_edge_case_rows,
    generate_text,
    table,
    collect_row_counts,
)

PASSAGE = generate_text(1, 70)


def split_sentences(text, window_size):
    """Return (words, start, end) for each sentence. The character range includes trailing whitespace."""
    words = list(re.finditer(r"([^ \t-\r]+)([ \t-\r]*)", text))
    boundaries = {
        i + 1
        for i, word in enumerate(words)
        if re.search(r"[.!?][\"')\]]?$", word[1]) or "\n" in word[2]
    }
    boundaries |= {0, len(words)}
    hashes = [sum(word[1].encode()) * 2654435761 % 2**32 for word in words]
    windows = [range(start, start + window_size) for start in range(len(words))]
    boundaries |= {
        min(window, key=hashes.__getitem__) + 1
        for window in windows
        if not any(i + 1 in boundaries for i in window)
    }
    sentences = (words[start:end] for start, end in pairwise(sorted(boundaries)))
    return [
        (tuple(word[1] for word in sentence), sentence[0].start(), sentence[-1].end())
        for sentence in sentences
    ]


def brute_force_span_dedup(rows, min_sentences, min_words, window_size):
    """Remove duplicate spans by checking every contiguous sequence of sentences."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        sentences, duplicate_indices = split_sentences(text, window_size), set()
        for start in range(len(sentences)):
            for end in range(start + min_sentences, len(sentences) + 1):
                span = tuple(words for words, _, _ in sentences[start:end])
                if sum(map(len, span)) >= min_words:
                    duplicate_indices |= (
                        set(range(start, end)) if span in seen else set()
                    )
                    seen.add(span)
        for i in sorted(duplicate_indices, reverse=True):
            text = text[: sentences[i][1]] + text[sentences[i][2] :]
        results[doc_id] = (text, len(sentences), len(duplicate_indices))
    return results


@pytest.mark.parametrize("rule", [(2, 20, 16), (3, 0, 1000), (1, 9, 4)])
def test_span_dedup_matches_brute_force(spark, rule):
    rng = random.Random(3)
    sentences = [
        generate_text(seed, size, 1e9) for seed, size in enumerate((1, 2, 6, 11, 24))
    ] + ['"Quoted!"', "no end"]
    separators = [" ", "  ", "\n", " \n\t"]
    fragments = [
        sentence + separator for sentence in sentences for separator in separators
    ] + [" "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 14)))
        for doc_id in range(120)
    ]
    actual = remove_duplicate_spans(table(spark, rows), SpanRule(*rule)).collect()
    assert {
        row.doc_id: (row.text, row.n_sentences, row.n_removed) for row in actual
    } == brute_force_span_dedup(rows, *rule)
    assert any(0 < row.n_removed < row.n_sentences for row in actual)
    for row in actual:
        content = bytearray(row.document.text.encode())
        for start, end in reversed(row.removed_ranges):
            del content[start:end]
        assert content.decode() == row.text


def test_keeps_first_occurrence_of_frequent_passage(spark):
    unique_parts = {
        doc_id: (
            f"{generate_text(100 + doc_id, 30)} Before {doc_id}.",
            f"After {doc_id}.",
        )
        for doc_id in range(300)
    }
    rows = [
        (doc_id, (f" {PASSAGE} " if doc_id % 3 == 1 else " ").join(parts))
        for doc_id, parts in unique_parts.items()
    ]
    texts = dict(
        remove_duplicate_spans(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts == {
        doc_id: " ".join(parts) for doc_id, parts in unique_parts.items()
    } | {1: rows[1][1]}


def test_detects_unpunctuated_duplicate_within_sentence(spark):
    def make_text_with_shared_passage(doc_id):
        filler_words = generate_words(1000 + doc_id, 60)
        return " ".join(
            filler_words[:30] + generate_words(doc_id // 2, 51) + filler_words[30:]
        )

    deduped_df = remove_duplicate_spans(
        table(
            spark,
            [(doc_id, make_text_with_shared_passage(doc_id)) for doc_id in range(400)],
        )
    )
    assert {row.doc_id for row in deduped_df.filter("n_removed > 0").collect()} == set(
        range(1, 400, 2)
    )


def test_edge_case_rows_are_unchanged(spark):
    docs_df = table(spark, make_edge_case_rows())
    deduped_df = remove_duplicate_spans(docs_df)
    assert collect_row_counts(deduped_df, "doc_id", "text") == collect_row_counts(
        docs_df, "doc_id", "text"
    )
    assert collect_row_counts(deduped_df, "document.*") == collect_row_counts(docs_df)


def test_null_ids_sort_last_and_duplicate_ids_keep_one_occurrence(spark):
    rows = [(None, PASSAGE), (7, f"First. {PASSAGE}"), (7, f"Second. {PASSAGE}")]
    texts = sorted(
        (row.text for row in remove_duplicate_spans(table(spark, rows)).collect()),
        key=len,
    )
    assert texts in (
        ["", "First. ", f"Second. {PASSAGE}"],
        ["", "Second. ", f"First. {PASSAGE}"],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert (
        list(
            collect_row_counts(
                remove_duplicate_spans(table(spark, rows)), "doc_id", "text"
            )
        )
        == rows
    )
