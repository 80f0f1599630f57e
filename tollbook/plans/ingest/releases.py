"""Ingest downloaded CSV releases as typed provisional events, with one Parquet partition per release.

A release spans many source folders, and each folder's file is replaced independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tollbook.functions.events import deaths
from tollbook.operators.joins import broadcast_if_small
from tollbook.operators.partitioning import ensure_min_partitions
from tollbook.operators.versions import get_earliest_records
from tollbook.schema import (
    DEATH_COLUMNS,
    DOWNLOAD_ORDER,
    DOWNLOAD_SCHEMA,
    LONG,
    RELEASE_RECORD_SCHEMA,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from tollbook.sinks.lake import Lake
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources import tables
from tollbook.sources.csv_text import parse_records, filter_valid_records
from tollbook.sources.csv_types import infer_schema
from tollbook.sources.releases import (
    FILE_PREFIX,
    batch_label,
    download_files,
    release_batches,
)
from tollbook.workspace import new_scratch_path

# Maps two-digit years to the months to load; a year with no months selects its full release.
Releases = Mapping[int, Sequence[int]]

# The releases that follow the historical feed: all of 2022, and January and February 2023.
CURRENT_RELEASES: Releases = {22: (), 23: (1, 2)}

FILE_KEYS = ["folder", "file_name"]

_DELIVERY_SCHEMA = build_schema(
    select_fields(DOWNLOAD_SCHEMA, *FILE_KEYS, *DOWNLOAD_ORDER),
    batch=STRING,
    malformed=LONG,
)
_PROVENANCE_SCHEMA = build_schema(
    select_fields(DOWNLOAD_SCHEMA, *FILE_KEYS, "file_id"),
    batch=STRING,
    landed_at=TIMESTAMP,
    record_number=IntegerType(),
)


class ReleaseLake(Lake):
    """A lake of provisional events with the given ``schema``, for release files whose names start with ``prefix``.

    Each file is stored in a partition such as ``batch=23_1/batch_name=desk-<digest>``. ``batch`` is null if the
    file name does not identify a release.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = FILE_PREFIX,
        schema: StructType = RELEASE_RECORD_SCHEMA,
    ) -> None:
        # Source folder names are arbitrary text, so use a path-safe slug and append a digest for uniqueness.
        folder_slug = F.right(
            F.regexp_replace("folder", "[^A-Za-z0-9]+", "-"), F.lit(40)
        )
        batch_name = F.concat(
            folder_slug, F.lit("-"), F.md5(F.to_json(F.array(*FILE_KEYS)))
        )
        row_schema = build_schema(schema, _PROVENANCE_SCHEMA)
        super().__init__(
            spark,
            root,
            "batch",
            batch_name,
            FILE_KEYS,
            DOWNLOAD_ORDER,
            _DELIVERY_SCHEMA,
            row_schema,
        )
        self.schema = schema
        self.prefix = prefix
        quarantine_schema = build_schema(
            select_fields(_PROVENANCE_SCHEMA, "file_id", "record_number"), record=STRING
        )
        self._quarantine = VersionedTable(
            spark,
            f"{self.books}/quarantine",
            quarantine_schema,
            lambda df: df.distinct(),
        )

    def ingest(
        self, downloads: DataFrame, year: int, months: Sequence[int] | None = None
    ) -> None:
        """Ingest the given monthly releases of a two-digit year, or its full release if no months are given."""
        self.ingest_releases(downloads, {year: months or ()})

    def ingest_releases(self, downloads: DataFrame, releases: Releases) -> None:
        """Ingest the releases of several years in one run."""
        file_names = [
            name
            for year in releases
            for name in release_batches(year, releases[year], self.prefix)
        ]
        self.land_files(downloads.filter(F.col("file_name").isin(file_names)))

    def land_files(self, downloads: DataFrame, chosen: DataFrame | None = None) -> None:
        """Load the latest download of each file, considering only the ``chosen`` subset of ``downloads`` if given.

        Each file is parsed once to produce both its events and its malformed records.
        """
        pending = self.due(
            (downloads if chosen is None else chosen).select(
                *FILE_KEYS, *DOWNLOAD_ORDER
            )
        )
        if not pending.isEmpty():
            self.reland(downloads, pending)

    def parse(self, downloads: DataFrame, chosen: DataFrame) -> DataFrame:
        """Parse the ``chosen`` downloads into rows, with the raw text of malformed records in ``rejected``."""
        files = ensure_min_partitions(downloads, "file_id").join(
            broadcast_if_small(chosen.select("file_id")), "file_id", "left_semi"
        )
        labelled = files.select(
            *FILE_KEYS,
            "file_id",
            self._label(),
            F.col("fetched_at").alias("landed_at"),
            "content",
        )
        return parse_records(labelled, self.schema)

    def reland(self, downloads: DataFrame, chosen: DataFrame) -> None:
        """Load the ``chosen`` downloads (one per file), regardless of their batches' state in the ledger."""
        parsed = self.keep(self.parse(downloads, chosen), "parsed")
        is_valid = F.isnull("rejected")
        malformed = parsed.filter(~is_valid).withColumnRenamed("rejected", "record")
        self._quarantine.append(malformed, self._quarantine.version() + 1)
        counts = parsed.groupBy("file_id").agg(
            F.count_if(is_valid).alias("records"),
            F.count_if(~is_valid).alias("malformed"),
        )
        deliveries = chosen.select(*FILE_KEYS, *DOWNLOAD_ORDER, self._label()).join(
            counts, "file_id", "left"
        )
        self.replace(deliveries.fillna(0), parsed.filter(is_valid))

    def quarantine(self) -> DataFrame:
        """Return every malformed ``record`` from all loads to date, with its ``file_id`` and ``record_number``."""
        return self._quarantine.read()

    def summary(self) -> DataFrame:
        """Return each file's ``malformed`` count and its stored ``records``, ``deaths`` and ``headline_chars``."""
        stored_totals = (
            self.scan(*FILE_KEYS, *DEATH_COLUMNS, "source_headline")
            .groupBy(FILE_KEYS)
            .agg(
                F.count("*").alias("records"),
                F.sum(deaths()).alias("deaths"),
                F.sum(F.length("source_headline")).alias("headline_chars"),
            )
        )
        file_stats = (
            self.deliveries()
            .select(*FILE_KEYS, "malformed")
            .join(stored_totals, FILE_KEYS, "left")
        )
        return file_stats.select(
            *FILE_KEYS, "records", "malformed", "deaths", "headline_chars"
        ).fillna(0)

    def _label(self) -> Column:
        return batch_label(F.col("file_name"), self.prefix).alias("batch")


def download_releases(addresses: DataFrame, root: str) -> DataFrame:
    """Download the CSV at each ``address``, load it as a batch at ``root``, and return the lake summary."""
    lake = ReleaseLake(addresses.sparkSession, root)
    lake.land_files(download_files(addresses.sparkSession, addresses))
    return lake.summary()


def inferred_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of every download, with all columns and types inferred from the files."""
    downloads = ensure_min_partitions(tables.downloads(spark, data_dir), "file_id")
    return filter_valid_records(
        parse_records(downloads.select("content"), infer_schema(downloads))
    )


def release_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of every download, with its ``file_id`` and the ``batch`` derived from its name."""
    downloads = ensure_min_partitions(tables.downloads(spark, data_dir), "file_id")
    files = downloads.select(
        "file_id", batch_label(F.col("file_name")).alias("batch"), "content"
    )
    return filter_valid_records(parse_records(files, RELEASE_RECORD_SCHEMA))


def candidate_ingest(
    spark: SparkSession,
    data_dir: str,
    releases: Releases = CURRENT_RELEASES,
    root: str | None = None,
) -> DataFrame:
    """Ingest each year's releases in a separate run and return the events in the lake at ``root``."""
    downloads = tables.downloads(spark, data_dir)
    lake = ReleaseLake(spark, root or new_scratch_path(spark, "candidates"))
    for year, months in releases.items():
        lake.ingest(downloads, year, months)
    return lake.scan("folder", "batch", *RELEASE_RECORD_SCHEMA.names)


def candidate_batch_reload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the earliest download of every release, apply its corrections, and return totals per batch."""
    downloads = tables.downloads(spark, data_dir).filter(
        batch_label(F.col("file_name")).isNotNull()
    )
    lake = ReleaseLake(spark, root or new_scratch_path(spark, "candidates"))
    lake.land_files(
        downloads, chosen=get_earliest_records(downloads, FILE_KEYS, DOWNLOAD_ORDER)
    )
    lake.land_files(downloads)
    return (
        lake.scan("folder", "batch", "file_id", "deaths_b")
        .groupBy("folder", "batch", "file_id")
        .agg(F.count("*").alias("records"), F.sum("deaths_b").alias("deaths_b"))
    )
