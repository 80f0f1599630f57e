"""Read and write Parquet tables with a large number of small partitions.

For small files, Spark's per-file overhead far exceeds the cost of processing the rows, and all partition
directories are moved or listed on the driver. Here Spark distributes the partitions across tasks, and each
task does its own I/O with Arrow. The directory layout matches Spark's, so the two are interoperable.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tollbook.files import resolve_arrow_path, listing_in_bulk, glob_paths, qualified
from tollbook.sinks.versioned import empty_frame

ALL_PARTITIONS = "*=*"

_PART_FILE_NAME = "part-00000.parquet"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_BATCH_ROWS = 4096

Batches = Iterator[pa.RecordBatch]


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can access ``folder``. It lacks some of Spark's file systems and Hadoop's credentials."""
    try:
        file_system, path = resolve_arrow_path(qualified(spark, folder))
        return file_system.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _format_partition_folder(key: str, value: str | None) -> str:
    return f"{key}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION_VALUE
    )


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = (
        segment.split("=", 1) for segment in path.split("/")[:-1] if "=" in segment
    )
    return {
        key: None if value == _NULL_PARTITION_VALUE else unquote(value)
        for key, value in pairs
    }


def _iter_key_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Yield the key values and non-key columns for each run of consecutive rows with equal ``keys``."""
    for batch in filter(len, batches):
        codes = [
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        data = batch.drop_columns(keys)
        for values, (start, end) in zip(
            batch.select(keys).take(starts).to_pylist(), pairwise([*starts, len(batch)])
        ):
            yield values, data.slice(start, end - start)


def _write(
    batches: Batches, root: str, keys: Sequence[str], empty_as: pa.Schema | None
) -> Batches:
    file_system, base_path = resolve_arrow_path(root)
    for partition_values, chunks in groupby(
        _iter_key_groups(batches, keys), itemgetter(0)
    ):
        folder = "/".join(
            [
                base_path,
                *(_format_partition_folder(*pair) for pair in partition_values.items()),
            ]
        )
        existing_entries = file_system.get_file_info(
            FileSelector(folder, allow_not_found=True)
        )
        if any(entry.base_name != _PART_FILE_NAME for entry in existing_entries):
            yield pa.record_batch(
                {
                    key: pa.array([value], pa.string())
                    for key, value in partition_values.items()
                }
            )
            continue
        file_system.create_dir(folder)
        # Readers ignore the underscore-prefixed temporary file, so they never see a partial write.
        temp_path, (_, first_batch) = f"{folder}/_draft-{uuid.uuid4().hex}", next(
            chunks
        )
        schema = first_batch.schema if empty_as is None else empty_as
        with pq.ParquetWriter(
            temp_path, schema, file_system, store_schema=False, write_page_checksum=True
        ) as writer:
            if empty_as is None:
                writer.write_batch(first_batch)
                for _, batch in chunks:
                    writer.write_batch(batch)
        file_system.move(temp_path, f"{folder}/{_PART_FILE_NAME}")


def _write_partition_files(
    df: DataFrame, root: str, keys: Sequence[str], empty_as: pa.Schema | None = None
) -> DataFrame:
    # Nulls and empty strings map to the same partition directory, so they must go to the same task.
    normalized_df = df.withColumns({key: F.nullif(key, F.lit("")) for key in keys})
    write_fn = partial(
        _write,
        root=qualified(df.sparkSession, root),
        keys=list(keys),
        empty_as=empty_as,
    )
    partitioned_df = normalized_df.repartition(*keys).sortWithinPartitions(
        F.xxhash64(*keys), *keys
    )
    return partitioned_df.mapInArrow(write_fn, normalized_df.select(*keys).schema)


def write_partitions(df: DataFrame, root: str, keys: Sequence[str]) -> DataFrame:
    """Lazily write ``df`` partitioned by the string columns ``keys``, with one fixed-name file per partition.

    Partitions that contain any other file are skipped. Evaluating the returned DataFrame runs the write
    and produces the keys of the skipped partitions.
    """
    return _write_partition_files(df, root, keys)


def truncate_partitions(folders: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Like :func:`write_partitions`, but write a zero-row file to each partition whose keys are in ``folders``."""
    data_schema = StructType(
        [field for field in schema if field.name not in folders.columns]
    )
    return _write_partition_files(
        folders, root, folders.columns, to_arrow_schema(data_schema)
    )


def _list_entries(
    file_system: FileSystem, base_path: str, folder: str
) -> Iterator[str]:
    """Yield the entries visible to a Parquet reader, relative to ``base_path``. Directory paths end in a slash."""
    for entry in file_system.get_file_info(FileSelector(f"{base_path}/{folder}")):
        if not entry.base_name.startswith(("_", ".")) and not (
            entry.is_file and entry.size == 0
        ):
            yield folder + entry.base_name + ("" if entry.is_file else "/")


def _walk_files(
    file_system: FileSystem, base_path: str, paths: Iterable[str]
) -> Iterator[str]:
    for path in paths:
        yield from (
            _walk_files(
                file_system, base_path, _list_entries(file_system, base_path, path)
            )
            if path.endswith("/")
            else [path]
        )


def _iter_paths(batches: Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_folder_batches(batches: Batches, root: str) -> Batches:
    file_system, base_path = resolve_arrow_path(root)
    for folder in _iter_paths(batches):
        yield pa.record_batch(
            {
                "path": pa.array(
                    _list_entries(file_system, base_path, folder), pa.string()
                )
            }
        )


def _list_folder_contents(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """List each entry's ``path`` in the top-level ``folders`` of the URI ``root``, distributed across all cores."""
    dir_names = pa.array(
        [folder.rpartition("/")[2] + "/" for folder in folders], pa.string()
    )
    paths_df = spark.createDataFrame(pa.table({"path": dir_names})).mapInArrow(
        partial(_list_folder_batches, root=root), "path string"
    )
    return paths_df.repartition(2 * spark.sparkContext.defaultParallelism, "path")


def _list_file_uris(batches: Batches, root: str) -> Batches:
    paths = _walk_files(*resolve_arrow_path(root), _iter_paths(batches))
    while chunk := list(islice(paths, _BATCH_ROWS)):
        yield pa.record_batch(
            {"uri": [f"{root}/{quote(path, safe='/=')}" for path in chunk]}
        )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``uri`` of every data file in the partitions of ``root``, which must be accessible to Arrow."""
    uri = qualified(spark, root)
    folders = glob_paths(spark, f"{root}/{ALL_PARTITIONS}")
    return _list_folder_contents(spark, uri, folders).mapInArrow(
        partial(_list_file_uris, root=uri), "uri string"
    )


def _read_parquet_file(
    file_system: FileSystem, base_path: str, path: str, schema: pa.Schema
) -> Batches:
    partition_values = _parse_partition_values(path)
    column_names = schema.names
    with file_system.open_input_file(f"{base_path}/{path}") as source:
        parquet_file = pq.ParquetFile(
            source, pre_buffer=False, page_checksum_verification=True
        )
        for batch in parquet_file.iter_batches(
            _BATCH_ROWS, columns=column_names, use_threads=False
        ):
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in column_names:
                if name in partition_values or name not in columns:
                    columns[name] = pa.repeat(
                        pa.scalar(partition_values.get(name), schema.field(name).type),
                        len(batch),
                    )
            output_batch = pa.RecordBatch.from_arrays(
                [columns[name] for name in column_names], column_names
            )
            if output_batch.schema == schema:
                yield output_batch
            elif (
                from_arrow_schema(output_batch.schema).simpleString()
                == from_arrow_schema(schema).simpleString()
            ):
                yield output_batch.cast(schema)
            else:
                raise pa.ArrowTypeError("its columns have other types than the table's")


def _read_file_batches(
    batches: Batches, root: str, schema: pa.Schema, skip_damaged: bool
) -> Batches:
    file_system, base_path = resolve_arrow_path(root)
    buffer, row_count = [], 0
    for path in _walk_files(file_system, base_path, _iter_paths(batches)):
        try:
            for batch in _read_parquet_file(file_system, base_path, path, schema):
                buffer.append(batch)
                if (row_count := row_count + len(batch)) >= _BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        except (pa.ArrowException, OSError) as error:
            if not skip_damaged:
                raise OSError(f"cannot read {base_path}/{path}: {error}") from error
    if buffer:
        yield pa.concat_batches(buffer)


def read_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    patterns: Sequence[str] = (ALL_PARTITIONS,),
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from the top-level Parquet partitions of ``root`` that match ``patterns``.

    Downstream operations get no column or partition pruning. Falls back to Spark's reader if Arrow cannot
    access ``root``. With ``skip_damaged``, a corrupt file contributes the rows read before the error.
    """
    folders = sorted(
        {
            folder
            for pattern in patterns
            for folder in glob_paths(spark, f"{root}/{pattern}")
        }
    )
    if not folders:
        return empty_frame(spark, schema)
    if not is_arrow_accessible(spark, root):
        with listing_in_bulk(spark):
            df = spark.read.load(
                folders,
                "parquet",
                schema,
                basePath=root,
                ignoreCorruptFiles=skip_damaged,
            )
        return df.select(schema.names)
    uri = qualified(spark, root)
    read_fn = partial(
        _read_file_batches,
        root=uri,
        schema=to_arrow_schema(schema),
        skip_damaged=skip_damaged,
    )
    return _list_folder_contents(spark, uri, folders).mapInArrow(read_fn, schema)
