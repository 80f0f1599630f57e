"""Near-duplicate embedding detection using binary quantisation with error bounds (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and stored as sign bits plus a correction factor. The dot product of the
signs with another rotated vector, divided by that factor, is an unbiased estimate of their cosine similarity
with a known error bound. Exact similarity is only computed for pairs whose upper bound reaches the threshold.

Vectors are only compared within LSH *buckets*, where one band of their codes matches. A pair is counted in its first
matching band, so no global edge list is materialised. Large buckets are split into tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tollbook.llm.arrays import to_binary_array, get_bytes_and_offsets, rebatch_by_group
from tollbook.llm.linking import compute_components
from tollbook.operators.components import label_components
from tollbook.operators.joins import join_lookup
from tollbook.schema import build_schema
from tollbook.workspace import stage

COSINE_THRESHOLD = 0.98
BANDS = 20
BAND_BYTES = 2
CONFIDENCE_Z_SCORE = 5.0
TILE_ROWS = 512

_BUCKET_KEYS = ["label", "dimensions", "band", "bits"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


def rotation(dimensions: int, least_bits: int) -> np.ndarray:
    """Return a seeded random isometry into at least ``least_bits`` dimensions, equal to zero-padding then rotating."""
    num_bits = max(least_bits, -(-dimensions // 8) * 8)
    q, r = np.linalg.qr(
        np.random.RandomState(0).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def quantise(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits of rotated unit vectors and each vector's cosine similarity to its sign vector."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
        axis=1, dtype=float
    ) / np.sqrt(rotated.shape[1])


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine similarity estimates between each quantised vector and each rotated unit vector."""
    signs = np.unpackbits(codes, axis=1) * np.float32(2) - 1
    return signs @ rotated.T / (factors[:, None] * np.sqrt(rotated.shape[1]))


def standard_errors(factors: np.ndarray, cosine: float, num_bits: int) -> np.ndarray:
    """Return each estimate's standard error at a true similarity of ``cosine``. It decreases as ``cosine`` grows."""
    return np.sqrt(np.maximum(1 / factors**2 - 1, 0) * (1 - cosine**2) / (num_bits - 1))


def _normalise_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], least_bits: int
) -> Iterator[pa.RecordBatch]:
    get_rotation = cache(partial(rotation, least_bits=least_bits))
    for batch in batches:
        sizes = batch["dimensions"].to_numpy()
        for dimensions in np.unique(sizes).tolist():
            group = batch.filter(sizes == dimensions)
            unit_vectors = _normalise_rows(group["embedding"])
            codes, factors = quantise(
                unit_vectors.astype(np.float32) @ get_rotation(dimensions)
            )
            group = group.append_column(
                "digest",
                pa.array(
                    [
                        xxhash.xxh3_128_digest(vector.tobytes())
                        for vector in unit_vectors
                    ]
                ),
            )
            group = group.append_column(
                "code",
                to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                ),
            )
            yield group.append_column("factor", pa.array(factors))


def encode_vectors(
    vectors_df: DataFrame, least_bits: int = 8 * BANDS * BAND_BYTES
) -> DataFrame:
    """Filter to valid vectors and add their ``dimensions``, ``digest``, binary ``code`` and correction ``factor``."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors_df.filter(
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    valid_df = valid_df.select(
        "vec_id", "label", "embedding", F.size("embedding").alias("dimensions")
    )
    schema = build_schema(
        valid_df.schema, digest=BinaryType(), code=BinaryType(), factor=DoubleType()
    )
    return valid_df.mapInArrow(partial(_encode_batches, least_bits=least_bits), schema)


def _assign_tiles(
    nodes_df: DataFrame, bands: int, band_bytes: int, tile_rows: int
) -> DataFrame:
    """Return one row per node and assigned tile. Singleton buckets are dropped before the vectors are shuffled."""
    band_keys = F.array(
        *[
            F.substring("code", band * band_bytes + 1, band_bytes)
            for band in range(bands)
        ]
    )
    buckets_df = nodes_df.select(
        "node", "label", "dimensions", F.posexplode(band_keys).alias("band", "bits")
    )
    num_chunks = F.ceil(F.col("count") / tile_rows)
    chunk_pairs_df = join_lookup(
        buckets_df,
        buckets_df.groupBy(*_BUCKET_KEYS).count().filter("count > 1"),
        _BUCKET_KEYS,
    ).select(
        "node",
        "band",
        "bits",
        F.pmod(F.xxhash64("node"), num_chunks).alias("chunk"),
        F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("other"),
    )
    tiles_df = chunk_pairs_df.withColumns(
        {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
    )
    # Include node in the sort key so task retries produce identical rows.
    return (
        tiles_df.join(nodes_df, "node")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .select(
            "node",
            "copies",
            "embedding",
            "code",
            "factor",
            "band",
            F.xxhash64(*_TILE_KEYS).alias("tile"),
            (F.col("chunk") == F.col("low")).alias("is_left"),
            (F.col("chunk") == F.col("high")).alias("is_right"),
        )
    )


def _find_tile_edges(
    tile: pa.RecordBatch,
    get_rotation: Callable[[int], np.ndarray],
    threshold: float,
    band_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoint row indices of this tile's edges, excluding pairs that match in an earlier band."""
    unit_vectors = _normalise_rows(tile["embedding"])
    factors = tile["factor"].to_numpy()
    codes = get_bytes_and_offsets(tile["code"])[0].reshape(len(tile), -1)
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    rotated = unit_vectors[right].astype(np.float32) @ get_rotation(
        unit_vectors.shape[1]
    )
    # The epsilon allows for float32 rounding error.
    error_margin = (
        CONFIDENCE_Z_SCORE * standard_errors(factors[left], threshold, rotated.shape[1])
        + 1e-4
    )
    is_candidate = (
        estimate_cosines(codes[left], factors[left], rotated)
        >= threshold - error_margin[:, None]
    )
    if len(left) + len(right) > len(tile):
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[row_mask][:, col_mask]
    if is_candidate.size:
        earlier_bands = codes[:, : tile["band"][0].as_py() * band_bytes].reshape(
            len(tile), -1, band_bytes
        )
        for band_keys in (earlier_bands @ 256 ** np.arange(band_bytes)).T:
            is_candidate &= band_keys[left, None] != band_keys[right]
        is_candidate &= unit_vectors[left] @ unit_vectors[right].T >= threshold
    i, j = np.nonzero(is_candidate)
    return left[i], right[j]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, bands: int, band_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield every linked node ``a``, its degree ``links`` and its local component root ``b``."""
    get_rotation = cache(partial(rotation, least_bits=8 * bands * band_bytes))
    for batch, tile_ranges in rebatch_by_group(batches, "tile"):
        nodes = batch["node"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        degrees = np.zeros(len(batch), dtype=np.int64)
        roots = np.arange(len(batch))
        for start, end in tile_ranges:
            left, right = _find_tile_edges(
                batch.slice(start, end - start), get_rotation, threshold, band_bytes
            )
            if len(left):
                edge_weights = copy_counts[start + np.concatenate([right, left])]
                degrees[start:end] = np.bincount(
                    np.concatenate([left, right]), edge_weights, end - start
                )
                roots[start:end] = start + label_components(left, right, end - start)
        yield pa.record_batch({"a": nodes, "b": nodes[roots], "links": degrees}).filter(
            degrees > 0
        )


def near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    bands: int = BANDS,
    band_bytes: int = BAND_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the connected component's minimum id) and a ``kept`` flag per ``vec_id``.

    Vectors are linked if they have the same ``label`` and dimensions and their double-precision cosine similarity is
    at least ``threshold``. There are no false positives. The defaults miss one in 5,000 pairs exactly at the threshold
    and far fewer above it. Use more ``bands`` for a lower threshold, and wider bands for billions of vectors.
    A vector is never linked if its label is null or it is null, empty, zero, or has a null or non-finite element.
    Rows with a null ``vec_id`` are dropped, duplicate rows count once, and other columns are not read.
    """
    input_df = vectors_df.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    ).filter(F.col("vec_id").isNotNull())
    encoded_df = stage(encode_vectors(input_df, 8 * bands * band_bytes))
    dedup_keys = ["label", "digest"]
    members_df = (
        encoded_df.groupBy("vec_id")
        .agg(F.min(F.struct(*dedup_keys)).alias("copy"))
        .select("vec_id", "copy.*")
    )
    exact_groups_df = stage(
        members_df.groupBy(*dedup_keys).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    nodes_df = stage(
        encoded_df.drop("vec_id")
        .dropDuplicates(dedup_keys)
        .join(exact_groups_df, dedup_keys)
    )

    compare = partial(
        _compare_tiles, threshold=threshold, bands=bands, band_bytes=band_bytes
    )
    edges_df = _assign_tiles(nodes_df, bands, band_bytes, tile_rows).mapInArrow(
        compare, "a long, b long, links long"
    )
    edges_df = stage(edges_df.groupBy("a", "b").agg(F.sum("links").alias("links")))
    components_df = compute_components(edges_df)
    min_ids_df = join_lookup(
        components_df,
        components_df.groupBy("component").agg(F.min("node").alias("least")),
        ["component"],
    )
    degrees_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )

    linked_df = join_lookup(
        members_df,
        exact_groups_df.join(min_ids_df, "node", "left").join(
            degrees_df, "node", "left"
        ),
        dedup_keys,
    )
    component_id = F.coalesce("least", "node", "vec_id")
    return (
        input_df.select("vec_id")
        .distinct()
        .join(linked_df, "vec_id", "left")
        .select(
            "vec_id",
            (
                F.coalesce(F.col("copies") - 1, F.lit(0))
                + F.coalesce("links", F.lit(0))
            ).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )
