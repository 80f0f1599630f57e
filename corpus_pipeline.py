"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its output is
written to Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns. Each stage drops rows with a null ``doc_id``, handles
duplicate rows identically, and returns an empty DataFrame for empty input.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm import corpus
from tollbook.llm.decontamination import find_contamination, add_long_line_items
from tollbook.llm.jaccard import drop_near_duplicates
from tollbook.llm.language import fit_dictionaries, filter_by_language_confidence
from tollbook.llm.lines import drop_duplicate_lines
from tollbook.llm.packing import chunk_documents, pack_chunks
from tollbook.operators.partitioning import ensure_min_partitions
from tollbook.workspace import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low-confidence language prediction, including all null and empty texts.

    The dictionaries are fitted on the labels in ``lang``. Without labels, languages cannot be classified,
    so only texts that contain no letters are dropped.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return corpus.drop_null_ids(docs).filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_confidence(docs, dictionaries)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first; drop documents that become empty and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per cluster (Jaccard >= 0.8 on five-word shingles); null and empty texts are kept."""
    return drop_near_duplicates(docs)


def _load_original_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Load the raw documents, or return an empty DataFrame if the directory contains only a benchmark."""
    try:
        return ensure_min_partitions(corpus.documents(spark, sf_dir), "doc_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return docs.limit(0)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its long lines; null and empty texts never match.

    Line deduplication may have split a leaked item into fragments of any size, so a document is also dropped
    if its original text in ``sf_dir`` contained an item, regardless of how much of the item remains.
    """
    benchmark_df = corpus.benchmark(spark, sf_dir)
    original_matches_df = find_contamination(
        _load_original_documents(spark, docs, sf_dir), benchmark_df
    )
    return corpus.exclude_documents(
        docs,
        find_contamination(docs, add_long_line_items(benchmark_df)).unionByName(
            original_matches_df
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk of ``ids`` with its position in a 2,048-token sequence; null or empty text yields only EOS."""
    return pack_chunks(chunk_documents(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("jaccard_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a new ``<output>/<stage name>`` directory."""
    docs = corpus.documents(spark, sf_dir)
    output = output or new_scratch_path(spark, "corpus")
    for name, stage_fn in STAGES:
        result = stage_fn(spark, ensure_min_partitions(docs, "doc_id"), sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
