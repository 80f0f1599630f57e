"""Name, locate and download the CSV releases of provisional events."""

import re
from collections.abc import Callable, Iterator, Sequence
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.files import resolve_arrow_path
from tollbook.schema import DOWNLOAD_SCHEMA
from tollbook.sources.paged_api import FetchError
from tollbook.workspace import stage

FILE_PREFIX = "events"


def release_batches(
    year: int, months: Sequence[int] | None = None, prefix: str = FILE_PREFIX
) -> dict[str, str]:
    """Map file names to batch labels for the given months of a two-digit year, defaulting to the full-year release."""
    if not months:
        return {f"{prefix}_v{year}_01_{year}_12.csv": f"{year}_full"}
    return {f"{prefix}_v{year}_0_{month}.csv": f"{year}_{month}" for month in months}


def full_year_batch(year: int) -> str:
    """Return the batch label of a full-year release."""
    (label,) = release_batches(year).values()
    return label


def monthly_batches(year: int) -> list[str]:
    """Return the batch labels of a year's twelve monthly releases."""
    return list(release_batches(year, range(1, 13)).values())


def batch_label(file_name: Column, prefix: str = FILE_PREFIX) -> Column:
    """Parse the batch label from a file name, returning null if it matches no release pattern."""
    monthly_regex = rf"\A{re.escape(prefix)}_v(\d+)_0_(\d+)\.csv\z"
    full_year_regex = rf"\A{re.escape(prefix)}_v(\d+)_01_\1_12\.csv\z"
    return F.coalesce(
        F.when(
            file_name.rlike(monthly_regex),
            F.regexp_replace(file_name, monthly_regex, "$1_$2"),
        ),
        F.when(
            file_name.rlike(full_year_regex),
            F.regexp_replace(file_name, full_year_regex, "$1_full"),
        ),
    )


def _to_download_log(files: DataFrame, fetched_at: Column) -> DataFrame:
    fetched_at_utc = F.convert_timezone(
        None, F.lit("UTC"), fetched_at.cast("timestamp_ntz")
    )
    metadata_columns = {
        "file_id": F.xxhash64("path", fetched_at),
        "folder": F.regexp_replace("path", "/[^/]*$", ""),
        "file_name": F.substring_index("path", "/", -1),
        "fetched_at": fetched_at_utc,
    }
    return files.withColumns(metadata_columns).select(DOWNLOAD_SCHEMA.names)


def read_stored_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read stored CSV files as a download log, using each file's modification time as ``fetched_at``."""
    files = spark.read.format("binaryFile").load(list(patterns))
    decoded_files = files.withColumn("content", F.col("content").cast("string"))
    return _to_download_log(decoded_files, F.col("modificationTime"))


def fetch_file(address: str, timeout_seconds: float = 120) -> bytes:
    """Fetch a file's contents from a URL, or from a storage path or URI."""
    if re.match("(?:https?|ftp|file):", address):
        with urlopen(address, timeout=timeout_seconds) as response:
            return response.read()
    file_system, path = resolve_arrow_path(address)
    with file_system.open_input_file(path) as file:
        return file.read()


def download_files(
    spark: SparkSession,
    addresses: DataFrame | Sequence[str],
    max_concurrency: int = 4,
    retries: int = 1,
    fetch: Callable[[str], bytes] = fetch_file,
) -> DataFrame:
    """Download CSV files on the executors, given a list or an ``address`` column, and return a download log."""

    def download_with_retries(address: str) -> str:
        for _ in range(retries + 1):
            try:
                return fetch(address).decode("utf-8")
            except Exception as error:
                last_error = error
        raise FetchError(
            f"{address} failed {retries + 1} times: {last_error!r}"
        ) from last_error

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch["address"].to_pylist():
                yield pa.record_batch(
                    {"path": [address], "content": [download_with_retries(address)]}
                )

    if not isinstance(addresses, DataFrame):
        addresses = spark.createDataFrame(
            pa.table({"address": pa.array(addresses, pa.string())})
        )
    # Each task makes one request at a time, so the partition count caps concurrent requests to the source.
    requests = (
        addresses.select("address").repartition(max_concurrency, "address").distinct()
    )
    return stage(
        _to_download_log(
            requests.mapInArrow(download_partition, "path string, content string"),
            F.current_timestamp(),
        )
    )
