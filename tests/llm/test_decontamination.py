import random
from collections import Counter
from fractions import Fraction

import pytest
import regex

from claimwright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    shingle_items,
    sketch_items,
)
from claimwright.operators import joins
from claimwright.sources.scratch import materialize
from tests.llm.corpora import (
    generate_words,
    make_edge_case_rows,
    generate_text,
    table,
    collect_row_counts,
)

ITEMS_SCHEMA = "item_id long, text string"
TEMPLATE = " ".join(generate_words(77, 30))


def shingles(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_contamination(docs, items, threshold):
    expected = Counter()
    for doc_id, text in set(docs):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        doc_shingles = {width: shingles(words, width) for width in range(1, 6)}
        for item_id, item_text in set(items):
            if item_words := regex.findall(
                r"[\p{L}\p{M}\p{N}]+", (item_text or "").lower()
            ):
                item_shingles = shingles(item_words, min(5, len(item_words)))
                overlap = len(item_shingles & doc_shingles[min(5, len(item_words))])
                if Fraction(overlap, len(item_shingles)) >= Fraction(str(threshold)):
                    expected[
                        doc_id,
                        item_id,
                        len(item_shingles),
                        overlap,
                        overlap / len(item_shingles),
                    ] += 1
    return expected


def make_contaminated_corpus():
    rng = random.Random(1)
    items = [
        (size, " ".join(generate_words(size, size)))
        for size in (3, 5, 6, 9, 14, 20, 21, 37, 70, 150)
    ]
    docs = []
    for doc_id in range(250):
        words = rng.choice(items)[1].split()
        words = words[rng.randint(0, len(words) // 4) :]
        words.insert(rng.randint(0, len(words)), rng.choice(["", "other"]))
        leaked_text = rng.choice([" ", ",\n"]).join(words)
        padding = [generate_text(1000 + doc_id, rng.choice([1, 400]))] * rng.randint(
            0, 1
        )
        docs.append(
            (
                doc_id,
                " ".join(
                    [*padding, rng.choice([leaked_text, leaked_text.upper()]), *padding]
                ),
            )
        )
    return docs, items


@pytest.mark.parametrize(
    "threshold, broadcast_bytes", [(0.8, 1 << 20), (0.7, 0), (1.0, 1 << 20)]
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, set_conf, threshold, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs, items = make_contaminated_corpus()
    expected = brute_force_contamination(docs, items, threshold)
    assert 20 < len(expected) < 240
    assert (
        collect_row_counts(
            find_contamination(
                table(spark, docs),
                table(spark, items, ITEMS_SCHEMA),
                threshold=threshold,
            )
        )
        == expected
    )


def make_templated_item(item_id, suffix_word_count):
    return item_id, " ".join(
        [TEMPLATE, f"q{item_id}", *generate_words(item_id, suffix_word_count - 1)]
    )


def test_sketches_exclude_shared_template(spark):
    benchmark_df = table(
        spark,
        [make_templated_item(item_id, 12) for item_id in range(300)],
        ITEMS_SCHEMA,
    )
    sketches_df = sketch_items(
        materialize(shingle_items(benchmark_df, 5, 0.8), "items"), 0.8
    )
    assert (
        max(collect_row_counts(sketches_df, "hash").values()) == 1
        and len(collect_row_counts(sketches_df, "item")) == 300
    )


def test_detects_items_regardless_of_template_fraction(spark):
    items = [make_templated_item(item_id, 1 + item_id % 15) for item_id in range(45)]
    items += [(100 + i, items[14][1]) for i in range(12)]
    docs = [
        (4 * item_id + trim_step, text.rsplit(" ", 3 * trim_step)[0])
        for item_id, text in items[:30]
        for trim_step in range(4)
    ]
    docs += [
        (1000 + item_id, text.split(" ", 4 + item_id % 7)[-1])
        for item_id, text in items
    ]
    expected = brute_force_contamination(docs, items, 0.8)
    assert len(docs) < len(expected) < len(docs) * len(items) / 2
    assert (
        collect_row_counts(
            find_contamination(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = make_edge_case_rows()[-2][1]
    items = [(1, None), (2, "?!"), (3, long_text[-90:].partition(" ")[2])]
    items += [
        (None, generate_text(909, 35)),
        (5, generate_text(906, 40)),
        (5, generate_text(906, 40)),
    ]
    items += [(6, "two words"), (7, generate_text(908, 30))]
    docs_df = table(spark, make_edge_case_rows())
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    expected = brute_force_contamination(make_edge_case_rows(), items, 0.8)
    assert (
        collect_row_counts(find_contamination(docs_df, benchmark_df)) == expected
        and len(expected) == 5
    )
    contaminated_texts = {long_text, "Two WORDS", *(text for _, text in items[3:])}
    clean_df = table(
        spark,
        [row for row in make_edge_case_rows() if row[1] not in contaminated_texts],
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(clean_df)


def test_empty_tables(spark):
    docs_df = table(spark, [(1, generate_text(1, 20))])
    benchmark_df = table(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert (
        find_contamination(docs_df.limit(0), benchmark_df).count()
        == find_contamination(docs_df, benchmark_df.limit(0)).count()
        == 0
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
