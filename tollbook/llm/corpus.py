"""Readers for corpus tables, and helpers for filtering documents and joining annotations to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.operators.joins import broadcast_if_small
from tollbook.sources.tables import location
from tollbook.workspace import stage


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(location(data_dir, "documents"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings to deduplicate: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(location(data_dir, "embeddings"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(location(data_dir, "benchmark"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``excluded_docs``, preserving the input schema."""
    excluded_ids = broadcast_if_small(stage(excluded_docs.select("doc_id").distinct()))
    return drop_null_ids(docs).join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def join_annotations(corpus: DataFrame, annotations: DataFrame) -> DataFrame:
    """Inner join documents to materialised ``annotations`` on ``doc_id``, dropping unmatched rows before the shuffle."""
    matched_docs = corpus.join(
        broadcast_if_small(annotations.select("doc_id")), "doc_id", "left_semi"
    )
    # A shuffle hash join avoids sorting the documents and gives the same plan regardless of input size.
    return matched_docs.join(annotations.hint("shuffle_hash"), "doc_id")


def left_join_annotations(corpus: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join variant of :func:`join_annotations` in which unmatched documents bypass the shuffle."""
    unmatched_docs = corpus.join(
        broadcast_if_small(annotations.select("doc_id")), "doc_id", "left_anti"
    )
    return join_annotations(corpus, annotations).unionByName(
        unmatched_docs, allowMissingColumns=True
    )
