"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

import hashlib
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_sort,
    arrow_udf,
    asc_nulls_last,
    col,
    crc32,
    get,
    length,
    sha2,
    size,
    when,
)

from reelwise.llm import (
    bpe,
    classifier,
    exact_search,
    licences,
    mixing,
    near_duplicates,
    pre_tokens,
    quality_rules,
    token_counts,
    url_filter,
    warc,
)
from reelwise.llm.url_filter import ALLOW, BLOCK, Rule
from reelwise.sources import tables, workspace

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.Settings(scale=1.5, most_epochs=2)

VECTOR_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5

QUALITY_THRESHOLD = 0.3
N_FOLDS = 5

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hostname keywords that indicate advertising, adult content, gambling, drug sales or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(tables.path(data_dir, table_name))


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer_path = pre_tokens.resolve_tokenizer_path(
        COUNTING_TOKENIZER, tokenizer_dir
    )
    counts = token_counts.count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_weights(documents: DataFrame) -> mixing.Weights:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .collect()
    )
    return {source: weight for (source,), weight in zip(sources, cycle(SOURCE_WEIGHTS))}


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    documents = read(spark, data_dir, "documents")
    mixed = mixing.compute_mix(documents, source_weights(documents), MIX_SETTINGS)
    return mixed.withColumn("first_shard", array_min("spans.shard")).drop("spans")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the one to keep per group."""
    return near_duplicates.find_groups(read(spark, data_dir, "documents"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match, its line range, and the names of all detected licences."""
    best_match = get("matches", 0)
    return licences.scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        "licence",
        "dice",
        best_match["first_line"].alias("first_line"),
        best_match["last_line"].alias("last_line"),
        array_join(array_sort(array_distinct("matches.licence")), " ").alias(
            "all_licences"
        ),
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    quantized = exact_search.quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", quantized)
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return exact_search.top_k(
        exact_search.build_index(vectors), query_vectors, N_NEIGHBOURS
    )


def is_held_out() -> Column:
    """Return whether doc_id is in the fold excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS).eqNullSafe(0)


def train_quality_model(spark: SparkSession, data_dir: str) -> classifier.Model:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = (
        read(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    return classifier.train(read(spark, data_dir, "documents"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    scored = classifier.classify(
        read(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
        QUALITY_THRESHOLD,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return metadata for each record."""
    output_dir = workspace.resolve_output_folder(spark, output, "archives")
    warc.write(read(spark, data_dir, "pages"), output_dir)
    records = warc.read(spark, output_dir).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "error",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    # Rebalance to avoid small files: these narrow rows would otherwise produce one tiny file per archive.
    records = workspace.materialize(records.hint("rebalance"), "records")
    resolved = warc.resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == warc.REVISIT, col("original.page_id")).alias(
            "refers_to"
        ),
        "error",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each page's URL is allowed, using the rules and falling back to the link graph."""
    return url_filter.evaluate_urls(
        read(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base and boilerplate rules."""
    results = quality_rules.evaluate_documents(read(spark, data_dir, "documents"))
    return results.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids (as little-endian uint32) and of the decoded text."""

    @arrow_udf("string")
    def ids_sha256(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )

    tokenizer_path = pre_tokens.resolve_tokenizer_path(
        ENCODING_TOKENIZER, tokenizer_dir
    )
    return bpe.encode(read(spark, data_dir, "documents"), tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2(bpe.decode(spark, "ids", tokenizer_path), 256).alias("decoded_sha256"),
    )
