"""Exact substring deduplication using a suffix array sharded by content.

Each sliding window of ``min_length`` bytes has an *anchor* (its minimizer, the position with the smallest
hash) and a *core*, the fixed-length substring starting there. Adjacent windows that share an anchor form
a *segment*. Identical windows have identical cores, so grouping segments by core co-locates all
occurrences of a repeat, and the content of segments with a unique core is never shuffled. An enhanced
suffix array is built over each group's deduplicated segments. Groups that are still too large are split
by extending their cores.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.arrays import (
    split_batches_by_bytes,
    get_bytes_and_offsets,
    find_run_offsets,
    unaligned_view,
    rebatch_by_group,
)
from tollbook.llm.corpus import select_texts, join_annotations, left_join_annotations
from tollbook.llm.suffix_intervals import Repeat, find_maximal_repeats
from tollbook.operators.joins import join_lookup
from tollbook.workspace import release_shuffle_files, stage

MIN_LENGTH = 400
MAX_SEGMENTS = 10_000

_SEGMENT_KEYS = ["core", "segment"]
_HALF_SEGMENT_KEYS = ["half.core", "half.segment"]
_MATCH_SCHEMA = pa.schema(
    {
        "core": "int64",
        "segment": "int64",
        "repeat": "int32",
        "offset": "int32",
        "length": "int32",
    }
)

# Maps a group's repeats to (member index, repeat ID within the group, bytes before the anchor, length) tuples.
_RepeatReporter = Callable[[Iterator[Repeat]], Iterator[tuple[int, int, int, int]]]


def _locate_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, anchoring each window at one of its first ``choices`` (a power of two) positions."""
    for batch in split_batches_by_bytes(batches, size=1 << 17):
        data, offsets = get_bytes_and_offsets(batch["text"])
        hashes = unaligned_view(data, "<u8") * np.uint64(0x9E3779B97F4A7C15)
        minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(data), dtype=np.uint64
        )
        for power in range(choices.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << power)], minimizers[1 << power :]
            )

        last_window_starts = offsets[1:] - min_length
        bounds = np.unique(
            np.concatenate(
                [
                    find_run_offsets(minimizers),
                    offsets,
                    np.maximum(last_window_starts + 1, offsets[:-1]),
                ]
            )
        )
        rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] <= last_window_starts[rows]
        rows = rows[is_valid]
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid] - 1 + min_length
        anchors, content = (
            minimizers[starts].astype(np.uint32).astype(np.int64),
            data.tobytes(),
        )

        def hash_slices(slice_starts: np.ndarray, slice_ends: np.ndarray) -> np.ndarray:
            digests = [
                xxhash.xxh3_64_intdigest(content[a:b])
                for a, b in zip(slice_starts.tolist(), slice_ends.tolist())
            ]
            return np.array(digests, dtype=np.uint64).view(np.int64)

        yield pa.record_batch(
            {
                "core": hash_slices(anchors, anchors + min_length - choices + 1),
                "segment": hash_slices(starts, ends),
                "doc_id": batch["doc_id"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
            }
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        (data, offsets), requested = get_bytes_and_offsets(
            batch["text"]
        ), pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["wanted"].value_lengths())
            + requested["start"].to_numpy()
        )
        content = [
            data[start : start + size].tobytes()
            for start, size in zip(starts.tolist(), requested["size"].to_pylist())
        ]
        # Verify the hash: if different texts share a doc_id, only one of them contains the segment.
        digests = np.array(
            list(map(xxhash.xxh3_64_intdigest, content)), dtype=np.uint64
        ).view(np.int64)
        extracted = requested.drop_columns(["start", "size"]).append_column(
            "content", pa.array(content, pa.binary())
        )
        yield extracted.filter(digests == requested["segment"].to_numpy())


def _deduplicate_segments(places: DataFrame) -> DataFrame:
    """Return, per document, the distinct segments that first occur in it (``wanted``) and their counts (``copies``)."""
    distinct_df = places.groupBy(*_SEGMENT_KEYS, "anchor", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")
    )
    segment_list = F.collect_list(
        F.struct(*_SEGMENT_KEYS, "anchor", "copies", "first.start", "size")
    ).alias("wanted")
    return stage(distinct_df.groupBy("first.doc_id").agg(segment_list))


def _report_occurrences(
    repeats: Iterator[Repeat],
) -> Iterator[tuple[int, int, int, int]]:
    for repeat_id, (left_extent, length, members) in enumerate(repeats):
        yield from ((member, repeat_id, left_extent, length) for member in members)


def _report_covered_spans(
    repeats: Iterator[Repeat],
) -> Iterator[tuple[int, int, int, int]]:
    """Merge each segment's repeats into one span. They all contain its anchor, so their union is contiguous."""
    left_extents: dict[int, int] = {}
    right_extents: dict[int, int] = {}
    for left_extent, length, members in repeats:
        for member in members:
            if left_extent > left_extents.get(member, -1):
                left_extents[member] = left_extent
            if length - left_extent > right_extents.get(member, 0):
                right_extents[member] = length - left_extent
    return (
        (member, 0, left_extent, left_extent + right_extents[member])
        for member, left_extent in left_extents.items()
    )


def _scan_repeats(
    batches: Iterator[pa.RecordBatch], min_length: int, report: _RepeatReporter
) -> Iterator[pa.RecordBatch]:
    for batch, groups in rebatch_by_group(batches, "core"):
        core, segment, anchor, copies, content = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in (*_SEGMENT_KEYS, "anchor", "copies", "content")
        )
        matches = set()
        for start, end in groups:
            # Two copies of a segment are enough to find all of its repeats.
            rows = [
                row for row in range(start, end) for _ in range(min(copies[row], 2))
            ]
            repeats = find_maximal_repeats(
                [content[row] for row in rows],
                [anchor[row] for row in rows],
                min_length,
            )
            for member, repeat_id, left_extent, length in report(repeats):
                matches.add(
                    (
                        core[start],
                        segment[rows[member]],
                        repeat_id,
                        anchor[rows[member]] - left_extent,
                        length,
                    )
                )
            if matches and (len(matches) > len(batch) or end == len(batch)):
                yield pa.record_batch(list(zip(*matches)), schema=_MATCH_SCHEMA)
                matches = set()


def _bisect_segments(
    segments_df: DataFrame, min_length: int, choices: int
) -> DataFrame:
    """Split each segment's windows by which half of the candidate positions contains their anchor.

    The core is extended on the side with more room in the window.
    """
    half = choices // 2
    anchor = F.col("anchor")
    last_window = F.length("content") - min_length

    def build_subsegment(first: Column, last: Column, core_start: Column) -> Column:
        content = F.substr("content", first + 1, last - first + min_length)
        return F.struct(
            (first <= last).alias("exists"),
            F.xxhash64(
                F.substr("content", core_start + 1, F.lit(min_length - half + 1))
            ).alias("core"),
            F.xxhash64(content, core_start - first).alias("segment"),
            (core_start - first).alias("anchor"),
            content.alias("content"),
            first.alias("shift"),
        )

    left = build_subsegment(
        F.lit(0), F.least(last_window, anchor - half), anchor - half
    )
    right = build_subsegment(
        F.greatest(F.lit(0), anchor - half + 1), last_window, anchor
    )
    return segments_df.select(
        *_SEGMENT_KEYS, "copies", F.explode(F.array(left, right)).alias("half")
    ).filter("half.exists")


def _matches(
    docs: DataFrame, min_length: int, max_segments: int, report: _RepeatReporter
) -> DataFrame:
    """Locate every occurrence of the matches from ``report``: ``core``, ``repeat``, ``doc_id``, ``start`` and ``end``."""
    if min_length < 24 or max_segments < 1:
        raise ValueError(
            "repeats must be at least 24 bytes long, and a group must hold a segment"
        )

    def search(
        places: DataFrame, segments_df: DataFrame, cores_df: DataFrame, choices: int
    ) -> DataFrame:
        is_hot = (F.col("count") > max_segments) & F.lit(choices > 1)
        hot_keys_df = stage(
            cores_df.groupBy("core").count().filter(is_hot).select("core")
        )
        release_shuffle_files(docs.sparkSession)
        matches_df = (
            segments_df.join(hot_keys_df, "core", "left_anti")
            .repartition("core")
            .sortWithinPartitions(*_SEGMENT_KEYS)
            .mapInArrow(
                partial(_scan_repeats, min_length=min_length, report=report),
                "core long, segment long, repeat int, offset int, length int",
            )
        )
        occurrences_df = places.join(matches_df, _SEGMENT_KEYS).selectExpr(
            "core",
            "repeat",
            "doc_id",
            "start + offset AS start",
            "start + offset + length AS end",
        )
        if hot_keys_df.isEmpty():
            return occurrences_df
        halves_df = stage(
            _bisect_segments(
                segments_df.join(hot_keys_df, "core", "left_semi"), min_length, choices
            )
        )
        rekeyed_df = places.join(halves_df, _SEGMENT_KEYS).selectExpr(
            *_HALF_SEGMENT_KEYS, "doc_id", "start + half.shift AS start"
        )
        merged_df = halves_df.groupBy(
            *_HALF_SEGMENT_KEYS, "half.anchor", "half.content"
        ).agg(F.sum("copies").alias("copies"))
        return occurrences_df.unionByName(
            search(stage(rekeyed_df), merged_df, merged_df.select("core"), choices // 2)
        )

    corpus_df = select_texts(docs)
    choices = 1 << (2 * min_length // 3).bit_length() - 1
    locations_df = stage(
        corpus_df.mapInArrow(
            partial(_locate_segments, min_length=min_length, choices=choices),
            "core long, segment long, doc_id long, start int, size int, anchor int",
        )
    )
    places = stage(
        join_lookup(
            locations_df,
            locations_df.groupBy("core").count().filter("count > 1").drop("count"),
            ["core"],
        )
    )
    deduplicated_df = _deduplicate_segments(places)
    segments_df = join_annotations(corpus_df, deduplicated_df).mapInArrow(
        _extract_segments,
        "core long, segment long, anchor int, copies long, content binary",
    )
    return search(
        places,
        segments_df,
        deduplicated_df.select(F.explode("wanted.core").alias("core")),
        choices,
    )


def _assign_run_ids(
    spans_df: DataFrame, keys: list[str], min_overlap: int
) -> DataFrame:
    """Add a ``run`` ID shared by consecutive spans that overlap by at least ``min_overlap`` bytes (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn(
        "run",
        F.coalesce(F.col("start") + min_overlap > prev_max_end, F.lit(True)).cast(
            "int"
        ),
    )
    return flagged_df.withColumn("run", F.sum("run").over(window))


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``group_id``, ``doc_id``, ``start`` and ``end`` in bytes.

    Repeats that continue across segments with the same occurrences are merged. If the middle of a repeat
    has additional occurrences, it forms its own group and may split the longer repeat in two.
    """
    fragments_df = stage(_matches(docs, min_length, max_segments, _report_occurrences))
    fragment_keys = ["core", "repeat"]
    first_occurrences_df = fragments_df.groupBy(*fragment_keys).agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first")
    )
    layouts_df = (
        join_lookup(fragments_df, first_occurrences_df, fragment_keys)
        .groupBy(*fragment_keys, "first")
        .agg(
            F.sum(
                F.xxhash64("doc_id", F.col("start") - F.col("first.start")).cast(
                    "decimal(20)"
                )
            ).alias("layout")
        )
    )
    runs_df = _assign_run_ids(
        layouts_df.select(*fragment_keys, "layout", "first.*"),
        ["doc_id", "layout"],
        min_length - 1,
    )
    group_ids_df = runs_df.select(
        *fragment_keys,
        F.xxhash64("layout", "run").alias("group_id"),
        F.col("start").alias("at"),
    )
    return (
        join_lookup(fragments_df, group_ids_df, fragment_keys)
        .groupBy("group_id", "doc_id", (F.col("start") - F.col("at")).alias("shift"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("shift")
    )


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    contents = text.cast(pa.binary()).to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        gaps = pairwise([{"end": 0}, *row_spans, {"start": None}])
        contents[row] = b"".join(
            contents[row][prev_span["end"] : next_span["start"]]
            for prev_span, next_span in gaps
        )
    return pa.array(contents, pa.binary())


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``end``) and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it belongs to a substring of ``min_length`` bytes that also occurs
    elsewhere, including in the same text or overlapping itself. All occurrences are removed, so no
    tie-breaking is needed, and duplicate rows are treated like any other copy. Null text is treated as empty.
    A span boundary can split a multi-byte character; apply ``make_valid_utf8`` to ``kept`` to get valid text.
    Each suffix array holds at most ``max_segments`` distinct segments.
    """
    runs_df = _assign_run_ids(
        _matches(docs, min_length, max_segments, _report_covered_spans), ["doc_id"], 0
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    sorted_spans = F.sort_array(F.collect_list("span")).alias("spans")
    spans_df = stage(
        runs_df.groupBy("doc_id", "run").agg(span).groupBy("doc_id").agg(sorted_spans)
    )
    release_shuffle_files(docs.sparkSession)
    annotated_df = left_join_annotations(select_texts(docs), spans_df).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    remaining = F.arrow_udf(_remove_spans, "binary")("text", "spans")
    return annotated_df.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        remaining.alias("kept"),
    )
