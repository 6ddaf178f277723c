"""Exact token counting with a compiled tokenizer, parallelized both across and within documents.

Texts are split into fixed-length chunks regardless of token boundaries. Each chunk is converted to a state
map from every possible transducer entry state to the exit state and the number of tokens emitted. State map
composition is associative, so a parallel prefix scan gives the cumulative token count at each chunk.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    key_columns,
    text_or_empty,
)
from claimwright.llm.tasks import get_worker_cached, map_batches, slice_batches
from claimwright.llm.transducer import TokenTransducer
from claimwright.llm.vocabularies import read_tokenizer_file
from claimwright.operators.frames import alias_columns, union_by_name
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import IterationCheckpoint, materialize

CHUNK_CHARS = 16384
CONTEXT_CHARS = 256

_CHUNK_COLUMNS = ["doc_id", *DOCUMENT_KEY, "n_bytes", "chunk", "chunks"]
_STATE_MAP_SCHEMA = (
    "doc_id long, id_rank long, text_hash long, n_bytes long, chunk int, chunks int, "
    "states map<int, struct<exit int, tokens long>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    context_chars: int = CONTEXT_CHARS,
) -> DataFrame:
    """Count the tokens in each text, matching the tokenizers library for a byte-level BPE ``tokenizer_file``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_tokens``, and ``running_tokens``, the
    cumulative token count at the end of each chunk. No special tokens are added, and a special token already
    in the text counts as one token.

    The ``context_chars`` characters before a chunk narrow down its possible entry states. If that context is
    insufficient, the text is reprocessed as a single chunk, so neither setting affects the total count.

    Null and empty texts have zero bytes and tokens, and no text is truncated. Duplicate rows and rows with
    null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_file(spark, tokenizer_file)
    # Validate on the driver so that an unsupported tokenizer file fails before any task starts.
    TokenTransducer(definition)
    build_state_maps = partial(
        map_batches,
        work=partial(_compute_state_maps, spark.sparkContext.broadcast(definition)),
        schema=_STATE_MAP_SCHEMA,
    )

    texts = docs.select(document_id(), *key_columns(), text_or_empty()).withColumn(
        "n_bytes", F.octet_length("text")
    )
    unsplit = texts.withColumns(
        {"chunk": F.lit(0), "chunks": F.lit(1), "context": F.lit(None).cast("string")}
    )
    is_long = F.col("n_bytes") > chunk_chars
    chunks = union_by_name(
        [
            unsplit.filter(~is_long),
            _split_and_repartition(texts.filter(is_long), chunk_chars, context_chars),
        ]
    )
    state_maps = materialize(build_state_maps(chunks), "state-maps")

    counts = _single_chunk_counts(state_maps.filter("chunks = 1"))
    if (max_chunks := state_maps.agg(F.max("chunks")).first()[0] or 0) > 1:
        prefix_maps = prefix_scan(
            state_maps.filter("chunks > 1").dropDuplicates([*DOCUMENT_KEY, "chunk"]),
            max_chunks,
        )
        # collect_list is bounded here: a document's list has one count per chunk.
        running_tokens = F.sort_array(
            F.collect_list(F.struct("chunk", _tokens_from_start().alias("tokens")))
        ).tokens
        totals = prefix_maps.groupBy(*DOCUMENT_KEY).agg(
            running_tokens.alias("running_tokens")
        )
        totals = materialize(
            totals.withColumn("n_tokens", F.element_at("running_tokens", -1)), "totals"
        )
        multi_chunk_docs = state_maps.filter("chunk = 0 and chunks > 1").drop("states")
        counts = union_by_name(
            [
                counts,
                join_lookup(
                    multi_chunk_docs,
                    totals.filter("n_tokens is not null"),
                    DOCUMENT_KEY,
                    "inner",
                ),
            ]
        )
        if not (unresolved := totals.filter("n_tokens is null")).isEmpty():
            counts = union_by_name(
                [
                    counts,
                    _single_chunk_counts(
                        build_state_maps(
                            unsplit.join(unresolved, DOCUMENT_KEY, "left_semi")
                        )
                    ),
                ]
            )
    return counts.select("doc_id", "n_bytes", "n_tokens", "running_tokens")


def prefix_scan(state_maps: DataFrame, max_chunks: int) -> DataFrame:
    """Replace each chunk's ``states`` with the composition of its document's maps up to and including that chunk.

    Uses the Hillis-Steele scan, in which each step doubles the number of chunks that a map covers.
    """
    state_maps, checkpoint = state_maps.select(
        *DOCUMENT_KEY, "chunk", "states"
    ), IterationCheckpoint(state_maps.sparkSession, "scan")
    for step in range((max_chunks - 1).bit_length()):
        shifted = state_maps.select(
            *DOCUMENT_KEY,
            *alias_columns(chunk=F.col("chunk") + (1 << step), earlier=F.col("states")),
        )
        composed = F.coalesce(
            _compose_state_maps(F.col("earlier"), F.col("states")), "states"
        )
        joined = state_maps.join(shifted, [*DOCUMENT_KEY, "chunk"], "left")
        state_maps = checkpoint.replace(
            joined.select(*DOCUMENT_KEY, "chunk", composed.alias("states"))
        )
    return state_maps


def _compose_state_maps(first: Column, second: Column) -> Column:
    def compose_transition(_: Column, transition: Column) -> Column:
        next_transition = F.try_element_at(second, transition.exit)
        return F.struct(
            *alias_columns(
                exit=next_transition.exit,
                tokens=transition.tokens + next_transition.tokens,
            )
        )

    return F.transform_values(first, compose_transition)


def _tokens_from_start() -> Column:
    return F.try_element_at("states", F.lit(0)).tokens


def _single_chunk_counts(state_maps: DataFrame) -> DataFrame:
    n_tokens = _tokens_from_start()
    return state_maps.select(
        "doc_id",
        "n_bytes",
        *alias_columns(n_tokens=n_tokens, running_tokens=F.array(n_tokens)),
    )


def _split_and_repartition(
    texts: DataFrame, chunk_chars: int, context_chars: int
) -> DataFrame:
    """Split texts into one row per chunk, with the previous chunk's suffix as ``context``, and repartition by chunk."""
    chunks = F.col("parts")
    chunked = texts.withColumn(
        "parts", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    ).drop("text")

    def build_chunk_struct(text: Column, index: Column) -> Column:
        context = F.right(F.get(chunks, index - 1), F.lit(context_chars))
        return F.struct(
            *alias_columns(
                chunk=index, chunks=F.size(chunks), context=context, text=text
            )
        )

    return (
        chunked.select("*", F.inline(F.transform(chunks, build_chunk_struct)))
        .drop("parts")
        .repartition(*DOCUMENT_KEY, "chunk")
    )


def _compute_state_maps(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    transducer = get_worker_cached(TokenTransducer, definition.value)
    for batch in slice_batches(batches):
        chunks = batch.select(["context", "text", "chunk", "chunks"]).to_pylist()
        state_maps = [
            transducer.state_map(
                row["context"], row["text"], row["chunk"] + 1 == row["chunks"]
            )
            for row in chunks
        ]
        yield [*batch.select(_CHUNK_COLUMNS).columns, state_maps]
