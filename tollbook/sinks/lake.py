"""The landing lake: a plain Parquet table with one partition per batch.

A delivery is one version of a batch, such as a page response or a file download. Ingesting it overwrites
``<root>/<partition_column>=<value>/batch_name=<name>``, so any Parquet reader sees exactly the current rows
and can prune partitions on either column. Metadata is stored in ``_books``, which readers ignore:

- the ``ledger`` has one entry per batch, marked unfinished before its partition is modified and finished
  afterwards, so a partially written batch never counts as ingested and is retried;
- the ``journal`` is a write-ahead copy of rows being moved between files, used to recover an interrupted move.

Only one writer may run at a time. Concurrent readers may miss batches that are being replaced.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tollbook.files import (
    check_safe_to_overwrite,
    exists,
    listing_in_bulk,
    get_partition_dir_name,
)
from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import running_total
from tollbook.operators.versions import get_latest_records
from tollbook.schema import BOOLEAN, LONG, STRING, select_fields, build_schema
from tollbook.sinks.folders import (
    ALL_PARTITIONS,
    is_arrow_accessible,
    truncate_partitions,
    read_partitions,
    write_partitions,
)
from tollbook.sinks.publish import write_parquet
from tollbook.sinks.versioned import UpsertTable, VersionedTable, empty_frame

METADATA_FOLDER = "_books"
BATCH_NAME = "batch_name"


def is_lake(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is the root of a lake."""
    return exists(spark, f"{location}/{METADATA_FOLDER}/layout")


def read_lake(
    spark: SparkSession, root: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Read the lake at ``root``, which may be empty, with its partition columns as strings.

    If ``columns`` is given, read only those, with the same low per-batch overhead as :meth:`Lake.scan`.
    """
    schema = VersionedTable(spark, f"{root}/{METADATA_FOLDER}/layout").read().schema
    if columns:
        return read_partitions(
            spark,
            root,
            StructType([field for field in schema if field.name in columns]),
        )
    with listing_in_bulk(spark):
        return spark.read.schema(schema).parquet(root).select(schema.names)


class Lake:
    """A lake under ``root`` whose batches are identified by ``keys``.

    ``order_by`` orders a batch's deliveries. ``delivery_schema`` describes the delivery metadata in the
    ledger, and ``row_schema`` the rows in a batch. Both include the keys and ``partition_column``, which defines
    the top-level partitions (``shelves``). ``name`` derives a batch's directory name from its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_column: str,
        name: Column,
        keys: Sequence[str],
        order_by: Sequence[str],
        delivery_schema: StructType,
        row_schema: StructType,
    ) -> None:
        self.spark = spark
        self.root = root
        self.books = f"{root}/{METADATA_FOLDER}"
        self.keys = list(keys)
        self.order = list(order_by)
        self.name = name
        self._shelf = partition_column
        self._folder = [partition_column, BATCH_NAME]
        self.stored_schema = build_schema(row_schema, batch_name=STRING)
        ledger_schema = build_schema(
            delivery_schema,
            records=LONG,
            batch_name=STRING,
            landed_by=IntegerType(),
            finished=BOOLEAN,
        )
        # Each run commits twice, so an odd version means a run is in progress or was interrupted.
        self._ledger = UpsertTable(spark, f"{self.books}/ledger", ledger_schema, keys)

    def edition(self) -> int:
        """Return the ledger version, which increases whenever the lake changes."""
        return self._ledger.version()

    def events(self, **options: str) -> DataFrame:
        """Read the rows of all batches with the given Spark Parquet ``options``."""
        if not exists(self.spark, self.root):
            return empty_frame(self.spark, self.stored_schema)
        with listing_in_bulk(self.spark):
            df = (
                self.spark.read.schema(self.stored_schema)
                .options(**options)
                .parquet(self.root)
            )
        return df.select(self.stored_schema.names)

    def scan(self, *columns: str, shelves: Sequence[str] | None = None) -> DataFrame:
        """Read the same rows as :meth:`events` with much lower per-batch overhead.

        Optionally restrict the read to ``columns`` and to the top-level partition values in ``shelves``.
        """
        partition_dirs = [
            get_partition_dir_name(self.spark, self._shelf, value)
            for value in shelves or ()
        ]
        schema = (
            select_fields(self.stored_schema, *columns)
            if columns
            else self.stored_schema
        )
        return read_partitions(
            self.spark,
            self.root,
            schema,
            [ALL_PARTITIONS] if shelves is None else partition_dirs,
        )

    def deliveries(self) -> DataFrame:
        """Return each finished batch's delivery, row count (``records``) and ingestion run (``landed_by``)."""
        return self._ledger.read().filter("finished").drop("finished")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` for this run in a scratch directory that the next run overwrites."""
        return write_parquet(df, f"{self.books}/scratch/{name}")

    def due(self, deliveries: DataFrame) -> DataFrame:
        """Return each batch's latest delivery, unless it is already ingested or a newer one has been started."""
        self._open()
        latest_df = get_latest_records(deliveries, self.keys, self.order)
        sort_key = F.struct(*self.order)
        ledger_df = self._ledger.read(only=latest_df.select(self.keys)).select(
            *self.keys, sort_key.alias("_held"), "finished"
        )
        is_pending = (
            F.isnull("_held")
            | (sort_key > F.col("_held"))
            | ((sort_key == F.col("_held")) & ~F.col("finished"))
        )
        pending_df = (
            latest_df.join(ledger_df, self.keys, "left")
            .filter(is_pending)
            .select(deliveries.columns)
        )
        return (
            pending_df.limit(0)
            if self.edition() and pending_df.isEmpty()
            else self.keep(pending_df, "due")
        )

    def replace(self, deliveries: DataFrame, df: DataFrame) -> None:
        """Overwrite the batches in ``deliveries`` with ``df``. Each delivery gives its row count in ``records``."""
        self._open()
        version = self.edition()
        entries = deliveries.withColumn(BATCH_NAME, self.name)
        previous_entries = self._begin(entries)
        df = self._named(df)
        target_partitions = entries.filter("records > 0").select(self._folder)
        if version:
            compacted_partitions = previous_entries.filter(
                F.col(BATCH_NAME) != self.name
            ).select(self._folder)
            if not compacted_partitions.isEmpty():
                retained_df = (
                    self.events()
                    .join(compacted_partitions, self._folder, "left_semi")
                    .join(entries, self.keys, "left_anti")
                )
                self._journal().replace(retained_df)
                df = df.unionByName(self._journal().read())
                target_partitions = target_partitions.unionByName(
                    self._journal().read().select(self._folder).distinct()
                )
            existing_partitions = (
                previous_entries.filter("records > 0 OR NOT finished")
                .select(self._folder)
                .distinct()
            )
            self._empty_folders(
                join_lookup(
                    existing_partitions, target_partitions, self._folder, "left_anti"
                )
            )
        self._overwrite_folders(df)
        self._commit(
            entries.withColumns(
                {"landed_by": F.lit(version // 2 + 1), "finished": F.lit(True)}
            ),
            version + 2,
        )

    def retire(self, condition: Column) -> None:
        """Truncate batches whose ledger entries match ``condition``. Only a newer delivery repopulates them."""
        self._open()
        entries = (
            self._ledger.read().filter(condition).filter("records > 0 OR NOT finished")
        )
        if not entries.isEmpty():
            truncated_entries = entries.withColumn("records", F.lit(0).cast(LONG))
            self.replace(truncated_entries, empty_frame(self.spark, self.stored_schema))

    def retire_shelves(self, condition: Column) -> None:
        """Like :meth:`retire`, but with one write per top-level partition instead of one per batch.

        ``condition`` must reference only the top-level partition column.
        """
        self._open()
        version = self.edition()
        entries = self._ledger.read().filter("records > 0 OR NOT finished")
        if (
            partitions := entries.groupBy(self._shelf)
            .count()
            .filter(condition)
            .collect()
        ):
            self._begin(entries.filter(condition))
            empty_df = empty_frame(self.spark, self.stored_schema).drop(self._shelf)
            for partition_value, _ in partitions:
                write_parquet(
                    empty_df, self._path(partition_value), partition_by=[BATCH_NAME]
                )
            updates = {
                "records": F.lit(0).cast(LONG),
                BATCH_NAME: self.name,
                "finished": F.lit(True),
            }
            self._commit(entries.filter(condition).withColumns(updates), version + 2)

    def compact(self, rows_per_file: int) -> None:
        """Compact small batches into files of up to ``rows_per_file`` rows that are at least half full.

        Batches are never split. Each top-level partition is rewritten from its existing files unless it is
        already compacted. A compacted batch can still be replaced individually, which rewrites its file without it.
        """
        self._open()
        plan_df = self.keep(self._plan_files(rows_per_file), "plan")
        partitions_to_compact = (
            plan_df.filter(F.col(BATCH_NAME) != F.col("_file"))
            .select(self._shelf)
            .distinct()
        )
        if not partitions_to_compact.isEmpty():
            file_assignments = join_lookup(
                plan_df, partitions_to_compact, [self._shelf]
            ).select(*self.keys, F.col("_file").alias(BATCH_NAME))
            self._journal().replace(
                self.scan().drop(BATCH_NAME).join(file_assignments, self.keys)
            )
            self._finish_compaction()

    def _plan_files(self, rows_per_file: int) -> DataFrame:
        """Assign each stored batch a target ``_file``. Small batches start a new file every ``step`` rows."""
        batch_columns = list(dict.fromkeys([*self._folder, *self.keys]))
        batch_sizes = self.keep(
            self.scan(*batch_columns).groupBy(batch_columns).count(), "sizes"
        )
        is_small = 2 * F.col("count") <= rows_per_file
        step = (
            rows_per_file
            + 1
            - (batch_sizes.filter(is_small).agg(F.max("count")).first()[0] or 1)
        )
        small_batches = batch_sizes.filter(is_small).withColumn(
            "_key", F.struct(*self.keys)
        )
        merged_batches = running_total(
            small_batches, [self._shelf], "_key", "count", "_end"
        ).select(
            *batch_sizes.columns,
            F.expr(f"concat('merged-', (_end - count) div {step})").alias("_file"),
        )
        return merged_batches.unionByName(
            batch_sizes.filter(~is_small).withColumn("_file", self.name)
        )

    def _finish_compaction(self) -> None:
        journal_df = self._journal().read()
        for (partition_value,) in journal_df.select(self._shelf).distinct().collect():
            partition_df = journal_df.filter(
                F.col(self._shelf).eqNullSafe(partition_value)
            ).drop(self._shelf)
            write_parquet(
                partition_df.repartition(BATCH_NAME),
                self._path(partition_value),
                partition_by=[BATCH_NAME],
            )
        updated_entries = (
            self._ledger.read()
            .drop(BATCH_NAME)
            .join(journal_df.select(*self.keys, BATCH_NAME).distinct(), self.keys)
        )
        self._commit(updated_entries, self.edition() + 2)

    def _open(self) -> None:
        """Initialize a new lake, or replay the journal to recover from an interrupted run."""
        layout_table = VersionedTable(self.spark, f"{self.books}/layout")
        version = self.edition()
        if not layout_table.version():
            check_safe_to_overwrite(self.spark, self.root)
            layout_table.replace(empty_frame(self.spark, self.stored_schema))
        if version % 2:
            self._overwrite_folders(self._journal().read())
            self._commit(self._ledger.read().limit(0), version + 1)
        elif self._journal().version():
            self._finish_compaction()

    def _begin(self, entries: DataFrame) -> DataFrame:
        """Mark batches as unfinished, preserving their current locations, and return their previous entries."""
        version = self.edition()
        previous_entries = self._ledger.read(only=entries.select(self.keys))
        locations_df = previous_entries.select(
            *self.keys, F.col(BATCH_NAME).alias("_place")
        )
        updates = {
            BATCH_NAME: F.coalesce("_place", BATCH_NAME),
            "landed_by": F.lit(0),
            "finished": F.lit(False),
        }
        self._ledger.upsert(
            entries.join(locations_df, self.keys, "left").withColumns(updates),
            version + 1,
        )
        return previous_entries

    def _commit(self, entries: DataFrame, version: int) -> None:
        journal = self._journal()
        self._ledger.upsert(entries, version)
        if journal.version():
            journal.replace(
                empty_frame(self.spark, self.stored_schema), journal.version()
            )

    def _journal(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.books}/journal/{self.edition()}", self.stored_schema
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BATCH_NAME, self.name).select(self.stored_schema.names)

    def _path(self, *values: str | None) -> str:
        return "/".join(
            [
                self.root,
                *(
                    get_partition_dir_name(self.spark, *pair)
                    for pair in zip(self._folder, values)
                ),
            ]
        )

    def _empty(self, partition_value: str | None, name: str) -> None:
        write_parquet(
            empty_frame(self.spark, self.stored_schema).drop(*self._folder),
            self._path(partition_value, name),
        )

    def _empty_folders(self, partitions: DataFrame) -> None:
        """Truncate ``partitions`` in one job, plus one per Spark fallback (see :meth:`_overwrite_folders`)."""
        if is_arrow_accessible(self.spark, self.root):
            partitions = self.keep(
                truncate_partitions(partitions, self.root, self.stored_schema),
                "unwritten",
            )
        for partition in partitions.toLocalIterator():
            self._empty(*partition)

    def _overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite partitions with Arrow, falling back to Spark to replace any with files from another writer."""
        if is_arrow_accessible(self.spark, self.root):
            skipped_partitions = self.keep(
                write_partitions(df, self.root, self._folder), "unwritten"
            )
            if skipped_partitions.isEmpty():
                return
            normalized_df = df.withColumns(
                {key: F.nullif(key, F.lit("")) for key in self._folder}
            )
            df = join_lookup(
                normalized_df, skipped_partitions, self._folder, "left_semi"
            )
        writer = df.repartition(
            2 * self.spark.sparkContext.defaultParallelism, *self._folder
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, "overwrite", self._folder
        )
