"""Bin-pack document pieces into training sequences without splitting them further.

Only the histogram of piece lengths is collected to the driver, where ``bin_plan`` computes the sequence
layouts and their counts. Spark numbers the pieces of each length, and that number determines each piece's
sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.errors import QualityError
from claimwright.functions.expressions import sql_name
from claimwright.llm.bin_plan import BinGroup, plan_bins
from claimwright.llm.documents import document_id
from claimwright.llm.numbering import salt_skewed_ids, with_exclusive_prefix_sum
from claimwright.operators.frames import alias_columns, create_small_df
from claimwright.sources.scratch import materialize

_RUN_SCHEMA = "length long, first_number long, end_number long, first_sequence long, per_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0, in sequences of up to ``capacity`` tokens.

    ``pieces`` is the output of ``tokenize_pieces`` and must have ``doc_id``, ``piece`` and ``length``.
    Combinations guaranteed to appear in some optimal packing are fixed first; the rest are packed by best fit.

    Pieces of equal length are assigned in hash order, so the result is deterministic. Every row gets its own
    position, including duplicates and rows with null ids; rows with a skewed id are placed by input order.
    Raises ``QualityError`` if a length is null or not between 1 and ``capacity``. Other columns are preserved,
    except that an existing ``sequence_id`` or ``offset`` is replaced. Empty input produces an empty result.
    """
    row = F.struct(
        *(
            sql_name(name)
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        )
    )
    projected_df = pieces.select(
        document_id(),
        "piece",
        *alias_columns(length=F.col("length").cast("long"), row=row),
    )
    materialized_df = materialize(projected_df, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise QualityError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # The plan has a few runs per length, so its size is bounded by the capacity.
    runs = create_small_df(
        pieces.sparkSession,
        _iter_assignment_runs(plan_bins(histogram, capacity)),
        _RUN_SCHEMA,
    )
    numbered_df = with_exclusive_prefix_sum(
        salt_skewed_ids(materialized_df, "doc_id"),
        "length",
        ["doc_id", "piece"],
        F.lit(1),
        "number",
    )
    assigned_df = numbered_df.join(F.broadcast(runs), "length").filter(
        "number >= first_number and number < end_number"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div per_sequence as sequence_id",
        "first_offset + (number - first_number) % per_sequence * length as offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the piece ``layout`` for attention masks."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        *alias_columns(length=F.sum("length"), parts=parts)
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids))
    layout = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", *alias_columns(ids=ids, layout=layout)
    )


def _iter_assignment_runs(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield ``_RUN_SCHEMA`` rows that map ranges of piece numbers to sequences, for each piece length."""
    next_number, first_sequence = Counter(), 0
    for layout, num_sequences in plan:
        offset = 0
        for length, per_sequence in layout:
            yield length, next_number[length], next_number[
                length
            ] + per_sequence * num_sequences, first_sequence, per_sequence, offset
            next_number[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
