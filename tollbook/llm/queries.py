"""Queries that run each operator on a corpus directory and reduce the results to counts and digests for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm import corpus
from tollbook.llm.decontamination import find_contamination
from tollbook.llm.jaccard import find_jaccard_groups
from tollbook.llm.language import fit_dictionaries, identify_languages
from tollbook.llm.licences import scan_licences
from tollbook.llm.lines import dedup_lines
from tollbook.llm.packing import chunk_documents, pack_chunks
from tollbook.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from tollbook.llm.repeats import remove_repeats
from tollbook.llm.token_files import read_token_files, write_token_files
from tollbook.llm.vectors import near_duplicate_vectors
from tollbook.operators.partitioning import ensure_min_partitions
from tollbook.workspace import new_scratch_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(corpus.documents(spark, data_dir), "doc_id")


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(_documents(spark, data_dir), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted without the 25% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = fit_dictionaries(
        corpus.documents(spark, data_dir).filter(~is_held_out)
    )
    return identify_languages(_documents(spark, data_dir), dictionaries).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("margin").alias("score"),
        "accepted",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and their reuse terms."""
    return scan_licences(corpus.documents(spark, data_dir))


def personal_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of email addresses, IP addresses, cards and phone numbers, plus all span offsets."""
    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    chunks = chunk_documents(_documents(spark, data_dir))
    return pack_chunks(
        chunks.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of at least 400 bytes, plus a digest of the remaining bytes."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "emptied",
        "text",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return near_duplicate_vectors(corpus.embeddings(spark, data_dir))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word edit distance."""
    matches = find_contamination(
        _documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    doc_ids = corpus.select_texts(corpus.documents(spark, data_dir)).select("doc_id")
    return doc_ids.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("edits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "edits",
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity of four-word shingles, using a threshold of 0.85."""
    return find_jaccard_groups(
        _documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
