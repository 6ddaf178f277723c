"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the source table directory. All but the last
preserve their input columns, including extra columns of any name. Null and empty texts are treated as
duplicates of each other, so one of them reaches the packing stage. Long texts are not truncated, null IDs sort
last, and the second stage removes duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.decontamination import drop_contaminated
from claimwright.llm.packing import pack_pieces
from claimwright.llm.queries import SEQUENCE_LENGTH, split_token_chunks, toxicity_model
from claimwright.llm.simhash import drop_near_duplicates
from claimwright.llm.span_dedup import remove_duplicate_spans
from claimwright.llm.toxicity import drop_toxic
from claimwright.sources.scratch import IterationCheckpoint, scratch_scope
from claimwright.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def trim_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate text spans and recompute ``n_chars``. Drop documents that contain only duplicate spans."""
    deduped_df = remove_duplicate_spans(docs)
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    n_removed = F.col("n_removed")
    output_doc = F.when(n_removed == 0, F.col("document")).when(
        n_removed < F.col("n_sentences"), updated_doc
    )
    return deduped_df.select(F.inline(F.array_compact(F.array(output_doc))))


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a training sequence."""
    packed_df = pack_pieces(split_token_chunks(docs), SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", filter_near_duplicates),
    ("substring_dedup", trim_repeated_passages),
    ("benchmark_decontamination", filter_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark, "stage")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
