"""Corpus operators configured with production settings, run on a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.decontamination import find_contamination
from claimwright.llm.embedding_dedup import cluster_embeddings
from claimwright.llm.kd_shards import assign_shards
from claimwright.llm.lattice_scores import score_documents
from claimwright.llm.link_trust import classify_pages
from claimwright.llm.packing import pack_pieces
from claimwright.llm.pieces import tokenize_pieces
from claimwright.llm.simhash import simhash_groups
from claimwright.llm.span_dedup import remove_duplicate_spans
from claimwright.llm.token_counts import count_tokens
from claimwright.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from claimwright.llm.url_rules import ALLOW, BLOCK, UrlRule
from claimwright.llm.vocabularies import tokenizer_path
from claimwright.operators.frames import alias_columns
from claimwright.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
LIKELIHOOD_FOLDS = 10
TOXICITY_FOLDS = 5
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate spans removed, plus the removal counts and ranges."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules or its host's position in the link graph."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether to keep it."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of byte-balanced shards with each document's size, checksum, shard and slot.

    ``grown_shard`` is null because adding a shard would require rebuilding the tree.
    """
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, SHARDS
    )
    checksum = F.crc32(F.coalesce("document.text", F.lit("")))
    return assigned.select(
        "document.doc_id",
        "size",
        *alias_columns(text_crc32=checksum, law=F.lit("bytes")),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token chunk's position in the packed training sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        split_token_chunks(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the fraction of it that matches."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def subword_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and subword lattice models, with a 10% holdout."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(
        docs, ~is_holdout(LIKELIHOOD_FOLDS), tokenizer_path(SUBWORD_VOCABULARY)
    )
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of the 20% holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_holdout(TOXICITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def is_holdout(folds: int) -> Column:
    """Return a predicate that selects about one in ``folds`` documents by the CRC32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_holdout(TOXICITY_FOLDS)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def split_token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit in one sequence and add a checksum of each chunk's token ids."""
    chunks = tokenize_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
