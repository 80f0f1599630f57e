"""Detect and repair expired, corrupt or modified releases in the lake, which would make the report incorrect."""

import pyarrow as pa
from pyarrow.parquet import read_metadata
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.files import resolve_arrow_path
from tollbook.functions.events import or_zero
from tollbook.operators.versions import get_latest_records
from tollbook.plans.ingest.releases import FILE_KEYS, ReleaseLake
from tollbook.schema import DOWNLOAD_ORDER
from tollbook.sinks.folders import list_files, read_partitions
from tollbook.sinks.lake import BATCH_NAME, is_lake
from tollbook.workspace import stage


def _read_footer_row_counts(uris: pa.Array) -> pa.Array:
    """Return the row count from each Parquet file's footer, or null if the footer is unreadable."""

    def read_row_count(uri: str) -> int | None:
        file_system, path = resolve_arrow_path(uri)
        try:
            return read_metadata(path, filesystem=file_system).num_rows
        except (pa.ArrowInvalid, OSError):
            return None

    return pa.array(map(read_row_count, uris.to_pylist()), pa.int64())


def _compute_batch_checksums(
    df: DataFrame, lake: ReleaseLake, output_column: str
) -> DataFrame:
    """Compute the row ``count`` and an order-independent ``checksum`` for each batch."""
    row_json = F.to_json(F.struct(*lake.stored_schema.names))
    checksum = F.sum(F.xxhash64(row_json).cast("decimal(20)")).alias("checksum")
    return df.groupBy(BATCH_NAME).agg(
        F.struct(F.count("*").alias("count"), checksum).alias(output_column)
    )


def check_lake(lake: ReleaseLake, downloads: DataFrame) -> DataFrame:
    """Return each file's latest download with a validation ``finding`` for its stored batch, ignoring the ledger.

    The finding is the first match among ``unreadable``, ``missing``, ``wrong_count``, ``wrong_values`` and ``sound``.
    """
    latest = stage(
        get_latest_records(
            downloads.select(*FILE_KEYS, *DOWNLOAD_ORDER), FILE_KEYS, DOWNLOAD_ORDER
        )
    )
    expected = (
        lake.parse(downloads, latest)
        .filter(F.isnull("rejected"))
        .withColumn(BATCH_NAME, lake.name)
    )
    stored = read_partitions(
        lake.spark, lake.root, lake.stored_schema, skip_damaged=True
    )
    uri = F.col("uri")
    footer_stats = (
        list_files(lake.spark, lake.root)
        .select(
            F.regexp_extract(uri, f"/{BATCH_NAME}=([^/]*)/[^/]*$", 1).alias(BATCH_NAME),
            F.arrow_udf(_read_footer_row_counts, "long")(uri).alias("rows"),
        )
        .groupBy(BATCH_NAME)
        .agg(
            F.bool_or(F.isnull("rows")).alias("broken"), F.sum("rows").alias("promised")
        )
    )
    stored_count = or_zero("stored.count")
    expected_count = or_zero("expected.count")
    finding = (
        F.when(F.col("broken") | (stored_count < F.col("promised")), "unreadable")
        .when(F.isnull("broken") & (expected_count > 0), "missing")
        .when(stored_count != expected_count, "wrong_count")
        .when(F.col("stored.checksum") != F.col("expected.checksum"), "wrong_values")
        .otherwise("sound")
    )
    return stage(
        latest.withColumn(BATCH_NAME, lake.name)
        .join(footer_stats, BATCH_NAME, "left")
        .join(_compute_batch_checksums(stored, lake, "stored"), BATCH_NAME, "left")
        .join(_compute_batch_checksums(expected, lake, "expected"), BATCH_NAME, "left")
        .select(*latest.columns, finding.alias("finding"))
    )


def repair_lake(root: str, downloads: DataFrame) -> DataFrame:
    """Reload invalid batches at ``root``; return each file's ``finding`` and post-repair ``records`` and ``deaths``."""
    if not is_lake(downloads.sparkSession, root):
        raise ValueError(f"there is no lake at {root}")
    lake = ReleaseLake(downloads.sparkSession, root)
    findings = check_lake(lake, downloads)
    invalid_batches = findings.filter(F.col("finding") != "sound")
    if not invalid_batches.isEmpty():
        lake.reland(downloads, invalid_batches)
    return (
        findings.join(lake.summary(), FILE_KEYS, "left")
        .select(*FILE_KEYS, "finding", "records", "deaths")
        .fillna(0)
    )
