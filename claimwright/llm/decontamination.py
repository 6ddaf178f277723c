"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A fixed-length signature of a whole document would almost always miss a short item in a long text. Items
are therefore partitioned by shingle count, and MinHash sketches are sized per partition:

* An item's sketch is its ``k`` smallest shingle hashes, where ``k`` is about twice the number of shingles
  that can be missing from a match for an item of the partition's maximum size.
* A document's sketch for a partition contains all its hashes up to the maximum hash in the item sketches.
  A document too short to contain any of the partition's items has no sketch for it.
* Boilerplate, such as a template shared by many items, would pair each of those items with every document
  that uses it. A sketch includes boilerplate shingles, rarest first, only if its item has too few others.

The fraction of an item's sketch found in a document's sketch estimates containment. A pair is pruned only
if more hashes are missing than the whole item allows, so there are no false negatives. Candidates are
then verified against the actual shingles. The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimwright.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    key_columns,
    wrap_with_key,
)
from claimwright.operators.frames import alias_columns
from claimwright.operators.joins import broadcast_if_small, join_lookup
from claimwright.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Shingles shared by more items than this are treated as boilerplate.
MAX_ITEMS_PER_HASH = 8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Match documents to benchmark items (``item_id``, ``text``) by shingle containment.

    Returns ``doc_id``, ``item_id``, ``item_shingles`` (the item's distinct shingle count), ``shared_shingles``
    and ``containment`` (``shared_shingles / item_shingles``), which is at least ``threshold``.

    Words are lowercased runs of letters and digits, and texts are never truncated. An item shorter than
    ``shingle_words`` words matches if all its words occur consecutively. Null texts and texts without words
    match nothing. Null ids are reported as null, and rows with the same id and text are deduplicated.
    Other columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, shingle_words, threshold).drop(*DOCUMENT_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    contaminated = materialize(
        _find_matches(docs, benchmark, shingle_words, threshold)
        .select(*DOCUMENT_KEY)
        .distinct(),
        "contaminated",
    )
    return (
        wrap_with_key(docs)
        .join(broadcast_if_small(contaminated, 32), DOCUMENT_KEY, "left_anti")
        .select("document.*")
    )


def shingle_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each item's surrogate key (``item``), ``shingles``, minimum overlap (``needed``) and partition."""
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    tokenized = distinct_items.select(
        "item_id", _words(F.col("text")).alias("words")
    ).filter("size(words) > 0")
    shingled = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    ).select(
        "item_id",
        "width",
        F.array_distinct(_shingles(F.col("words"), F.col("width"))).alias("shingles"),
    )
    size = F.size("shingles")
    size_cols = alias_columns(
        needed=_min_shared_shingles(size, threshold),
        size_class=F.ceil(F.log2(size)).cast("int"),
    )
    return shingled.select(
        F.monotonically_increasing_id().alias("item"), "*", *size_cols
    )


def sketch_items(items: DataFrame, threshold: float) -> DataFrame:
    """Build item sketches, one row per ``hash``, from the materialized output of ``shingle_items``.

    A document containing an item matches at least ``least_hits`` of its hashes. ``least_hits`` is always positive.
    """
    max_size = F.pow(F.lit(2), "size_class")
    length_cols = alias_columns(
        may_lack=F.size("shingles") - F.col("needed"),
        full_length=2 * (max_size - _min_shared_shingles(max_size, threshold) + 1),
    )
    hash_col = F.explode(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    hashes = (
        items.select("*", *length_cols).withColumn("hash", hash_col).drop("shingles")
    )
    boilerplate = (
        hashes.groupBy("hash")
        .agg(F.count("*").alias("sharing"))
        .filter(F.col("sharing") > MAX_ITEMS_PER_HASH)
    )

    item_window = Window.partitionBy("item")
    rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("sharing"), "hash")
    )
    ranked = join_lookup(hashes, boilerplate, ["hash"]).withColumn("rank", rank)
    min_hits = (F.count("*").over(item_window) - F.col("may_lack")).alias("least_hits")
    sketch_hashes = ranked.filter(
        "rank <= if(sharing is null, full_length, may_lack + 1)"
    )
    return sketch_hashes.select(
        "item", "width", "size_class", "needed", min_hits, "hash"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    items = materialize(shingle_items(benchmark, shingle_words, threshold), "items")
    sketches = materialize(sketch_items(items, threshold), "sketches")
    # Small enough to collect: one partition per power of two, plus one per item length below the shingle width.
    partitions = sketches.groupBy("width", "size_class").agg(
        *alias_columns(ceiling=F.max("hash"), least_needed=F.min("needed"))
    )
    texts = docs.select(document_id(), *key_columns(), F.col("text").cast("string"))
    candidates = materialize(
        _find_candidates(texts, sketches, partitions.collect()), "candidates"
    )
    return _verify_candidates(texts, candidates, items)


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, partitions: list[Row]
) -> DataFrame:
    """Return each document's candidate items: those sharing at least ``least_hits`` sketch hashes with it."""
    index = broadcast_if_small(sketches.drop("needed"), 48)
    hits = (
        _sketch_documents(texts, partitions)
        .join(index, "hash")
        .filter("size_class <= top_class")
    )
    hit_counts = hits.groupBy(*DOCUMENT_KEY, "width", "item", "least_hits").agg(
        F.count_distinct("hash").alias("hits")
    )
    # Each collected list is bounded by the number of benchmark items.
    return (
        hit_counts.filter("hits >= least_hits")
        .groupBy(*DOCUMENT_KEY, "width")
        .agg(F.collect_list("item").alias("items"))
    )


def _sketch_documents(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """Return one row per sketch ``hash``, with ``top_class``, the largest size class the document can contain.

    Sketches with the same shingle width are prefixes of each other, so only the longest is computed.
    """
    words = F.col("words")

    def can_contain(partition: Row) -> Column:
        return F.size(words) - partition.width + 1 >= partition.least_needed

    def build_sketch(width: int) -> Column:
        max_hashes = [
            F.when(can_contain(part), F.lit(part.ceiling).cast("long"))
            for part in partitions
            if part.width == width
        ]
        max_hash = F.greatest(*max_hashes, F.lit(None))
        return F.filter(_shingle_hashes(words, width), lambda value: value <= max_hash)

    sketches = F.concat(
        F.array().cast("array<long>"),
        *map(build_sketch, sorted({part.width for part in partitions}))
    )
    top_class = F.greatest(
        F.lit(0),
        F.lit(None),
        *(F.when(can_contain(part), part.size_class) for part in partitions)
    )
    tokenized = texts.select(*DOCUMENT_KEY, _words(F.col("text")).alias("words"))
    return tokenized.select(
        *DOCUMENT_KEY, top_class.alias("top_class"), sketches.alias("sketch")
    ).select(*DOCUMENT_KEY, "top_class", F.explode_outer("sketch").alias("hash"))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    candidate_docs = join_lookup(
        texts,
        broadcast_if_small(candidates, 48 + 8 * F.size("items")),
        DOCUMENT_KEY,
        "inner",
    )
    tokenized = candidate_docs.withColumn("words", _words(F.col("text")))
    shingled = tokenized.select(
        "doc_id",
        *DOCUMENT_KEY,
        "items",
        _shingles(F.col("words"), F.col("width")).alias("held")
    )
    pairs = shingled.withColumn("item", F.explode_outer("items")).drop("items")
    item_bytes = 48 + F.aggregate(
        "shingles", F.lit(0), lambda acc, shingle: acc + F.octet_length(shingle) + 16
    )
    joined = pairs.join(
        broadcast_if_small(
            items.select("item", "item_id", "needed", "shingles"), item_bytes
        ),
        "item",
    )
    num_shared = F.size(F.array_intersect("held", "shingles"))
    overlap_counts = joined.groupBy(
        "doc_id", *DOCUMENT_KEY, "item", "item_id", "needed"
    ).agg(
        *alias_columns(
            item_shingles=F.max(F.size("shingles")), shared_shingles=F.max(num_shared)
        )
    )
    matches = overlap_counts.filter("shared_shingles >= needed").drop("item", "needed")
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def _min_shared_shingles(size: Column, threshold: float) -> Column:
    """Return the minimum overlap that meets the threshold. Decimal arithmetic keeps 0.7 * 10 from exceeding 7."""
    return F.ceil(size.cast("int") * F.lit(str(threshold)).cast("decimal(10,9)")).cast(
        "int"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _shingles(words: Column, width: Column) -> Column:
    """Return all shingles of ``width`` consecutive words. Requires at least ``width`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )


def _shingle_hashes(words: Column, width: int) -> Column:
    """Return the hashes of ``_shingles``, or an empty array if there are fewer than ``width`` words."""
    starts = F.when(
        F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
    ).otherwise(F.array())
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", *(words[start + i] for i in range(width)))
        ),
    )
