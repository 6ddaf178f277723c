"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from claimwright.operators.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id_rank text_hash document node root score size shard slot x0 bytes copies word words count row piece length"
    " offset edit found hash item chunk host path verdict digest vector component_id n_removed training _lane"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(seed, count):
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra te vo bü ché ña".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, word_count, words_per_sentence=9):
    """Generate ``word_count`` synthetic words in sentences of about ``words_per_sentence`` words."""
    rng = random.Random(seed)
    terminators = [". ", "! ", ".\n", "\n"]
    separators = [
        rng.choice(terminators) if rng.random() * words_per_sentence < 1 else " "
        for _ in range(word_count)
    ]
    return "".join(
        word + separator
        for word, separator in zip(
            generate_words(seed, word_count), [*separators[:-1], "."], strict=True
        )
    )


def make_edge_case_rows():
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, short, non-ASCII or very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "One"),
        (904, "Two WORDS"),
        (
            905,
            "ÉCOLE\u00a0İstanbul 漢字のテキスト 🙂\x00 ΟΔΟΣ e\u0301 \u0301x\x1c\u2028y",
        ),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 30)),
        (907, generate_text(908, 30)),
        (None, generate_text(909, 35)),
        (None, generate_text(910, 35)),
        (None, None),
        (-5, generate_text(911, 60_000)),
        (912, "z" * 40_000),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_small_df(spark, rows, schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def find_connected_components(node_count, has_edge):
    """Return each node's connected component as a set, using a brute-force pairwise search with ``has_edge``."""
    components = [{node} for node in range(node_count)]
    for i in range(node_count):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def smallest_id(ids):
    return min((value for value in ids if value is not None), default=None)
