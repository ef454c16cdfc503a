"""Corpus pipeline that filters, deduplicates, samples and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, regardless of name. Empty input produces empty output at every stage, and texts are
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reelwise.llm import (
    bpe,
    classifier,
    mixing,
    near_duplicates,
    pre_tokens,
    quality_rules,
    queries,
)
from reelwise.sources import files, workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop texts that are null, empty, short, repetitive or lose too much in cleaning.

    Duplicate rows and rows with a null id or source get no special handling.
    """
    return quality_rules.clean_documents(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows scoring below the quality threshold, using a model trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty text. The score depends only on the text, so duplicates are all kept or all dropped.
    """
    return classifier.filter_by_score(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest doc_id (nulls last) in each group.

    Identical rows are reduced to one. Null and empty texts are never treated as duplicates.
    """
    return near_duplicates.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to its source weight.

    Null is treated as a separate source, duplicate rows count individually, and null and empty texts are excluded.
    """
    return mixing.sample_documents(
        docs, queries.source_weights(docs), queries.MIX_SETTINGS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into (doc_id, ids, n_tokens). Null or empty text yields no ids."""
    encoded_df = bpe.encode(
        docs, pre_tokens.resolve_tokenizer_path(queries.ENCODING_TOKENIZER)
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch folder. Only the final output is retained.
    """
    docs = queries.read(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        stage_path = workspace.new_scratch_path(spark, name)
        with workspace.scratch_cleanup_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            files.remove_owned_folder(spark, previous_path)
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs
