"""Penalised softmax regression on very many rows of sparse binary features, in few passes over them.

MLlib scales each feature by its spread alone. Under a penalty on the unscaled weights, a rare feature then
bends the loss far more than a common one, and the passes needed grow with the rows. Here the scale takes in
the penalty too, and how the commonest features occur together. Tasks sum the loss and its gradient over
packed blocks of rows; the driver holds only weights.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

ROWS_PER_TASK = 5_000_000

_LBFGS_HISTORY_SIZE = 20
_NUM_FREQUENT_FEATURES = 256


def build_feature_layers(
    slots: pa.Array, intercept: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows' order by falling length, and in it a layer of the ``intercept``, of their first slots, and so on."""
    lengths = slots.value_lengths().to_numpy()
    flat = slots.flatten().to_numpy()
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longer = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return order, [
        np.full(len(lengths), intercept),
        *(flat[starts[:n] + place] for place, n in enumerate(longer)),
    ]


def compute_probabilities(weights: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """Per class the probability of each row, from the ``weights`` of the later classes less those of the first."""
    margins = np.zeros((len(weights) + 1, len(layers[0])))
    for total, own in zip(margins[1:], weights):
        for layer in layers:
            total[: len(layer)] += own.take(layer)
    odds = np.exp(margins - margins.max(axis=0))
    return odds / odds.sum(axis=0)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], intercept: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        order, layers = build_feature_layers(batch["slots"], intercept)
        yield pa.record_batch(
            {
                "slots": [np.concatenate(layers).astype(np.int32).tobytes()],
                "bounds": [np.cumsum([0, *map(len, layers)], dtype=np.int32).tobytes()],
                "labels": [batch["label"].to_numpy()[order].astype(np.int32).tobytes()],
                "counts": [batch["count"].to_numpy()[order].astype(float).tobytes()],
            }
        )


def _unpack_block(block: Row) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    slots, bounds, labels = (np.frombuffer(part, np.int32) for part in block[:3])
    return (
        [slots[first:end].astype(np.intp) for first, end in pairwise(bounds)],
        labels,
        np.frombuffer(block.counts),
    )


def _count_features(block: Row, size: int) -> np.ndarray:
    layers, _, counts = _unpack_block(block)
    return np.bincount(
        np.concatenate(layers),
        np.concatenate([counts[: len(layer)] for layer in layers]),
        size,
    )


def _count_cooccurrences(block: Row, common: np.ndarray, size: int) -> np.ndarray:
    layers, _, counts = _unpack_block(block)
    columns = np.full(size, len(common))
    held = np.zeros((len(counts), len(common) + 1))
    columns[common] = np.arange(len(common))
    for layer in layers:
        held[np.arange(len(layer)), columns[layer]] = np.sqrt(counts[: len(layer)])
    return (held.T @ held)[:-1, :-1]


def _gradient_and_loss(
    blocks: Iterator[Row], weights: np.ndarray
) -> Iterator[np.ndarray]:
    gradient, loss = np.zeros(weights.shape), 0.0
    for layers, labels, counts in map(_unpack_block, blocks):
        errors = compute_probabilities(weights, layers)
        actual = (labels, np.arange(len(labels)))
        loss -= (
            counts * np.log(np.maximum(errors[actual], np.finfo(float).tiny))
        ).sum()
        errors[actual] -= 1
        for total, own in zip(gradient, errors[1:] * counts):
            for layer in layers:
                np.add.at(total, layer, own[: len(layer)])
    yield np.append(gradient, loss)


def _dot(first: np.ndarray, second: np.ndarray) -> float:
    # The threads of a BLAS product would compete with the tasks.
    return np.einsum("i,i", first, second)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int]:
    """The minimum of a convex function by L-BFGS from zero, and the iterations that it took."""
    point = np.zeros(size)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for iteration in range(max_iterations):
        if _dot(gradient, gradient) <= max(tolerance * value, 1e-8) ** 2:
            return point, iteration
        step, shares = -gradient, []
        for moved, turned, curvature in reversed(history):
            shares.append(_dot(moved, step) / curvature)
            step -= shares[-1] * turned
        if history:
            _, turned, curvature = history[-1]
            step *= curvature / _dot(turned, turned)
        for (moved, turned, curvature), share in zip(history, reversed(shares)):
            step += (share - _dot(turned, step) / curvature) * moved
        while (reached := objective(point + step))[0] > value * (
            1 + 1e-12
        ) + 1e-4 * _dot(gradient, step):
            step /= 2
        turned = reached[1] - gradient
        if (curvature := _dot(step, turned)) > 0:
            history.append((step, turned, curvature))
        point, (value, gradient) = point + step, reached
    return point, max_iterations


def fit_softmax(
    rows: DataFrame,
    classes: int,
    slots: int,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int]:
    """Per class a weight for each slot and then an intercept, and the iterations that it took to find them.

    The stored ``rows`` have an array of ``slots``, a ``label`` and a ``count``. The weights minimise their mean
    log loss plus ``penalty`` times half the sum of squared weights, intercepts aside.
    """
    context = rows.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, rows.count() // ROWS_PER_TASK)
    schema = "slots binary, lengths binary, labels binary, counts binary"
    blocks = (
        rows.coalesce(tasks)
        .mapInArrow(partial(_pack_blocks, intercept=slots), schema)
        .rdd
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frequencies = blocks.map(partial(_count_features, size=slots + 1)).treeReduce(
            add
        )
        total = frequencies[-1]
        penalties = np.append(np.full(slots, penalty), 0)
        scale = (frequencies / total / classes + penalties + 1e-9) ** -0.5
        common = np.argsort(-frequencies, kind="stable")[:_NUM_FREQUENT_FEATURES]
        joint = blocks.map(
            partial(_count_cooccurrences, common=common, size=slots + 1)
        ).treeReduce(add)
        bends, axes = np.linalg.eigh(
            joint / total / classes + np.diag(penalties[common] + 1e-9)
        )
        joint_scale = axes / np.sqrt(bends) @ axes.T

        def scaled(values: np.ndarray) -> np.ndarray:
            by_class = values.reshape(classes, -1)
            result = by_class * scale
            result[:, common] = by_class[:, common] @ joint_scale
            return result

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            weights = scaled(point)
            sent = context.broadcast(weights[1:] - weights[0])
            parts = blocks.mapPartitions(
                lambda own: _gradient_and_loss(own, sent.value)
            )
            means = parts.treeReduce(add, depth=1 if tasks <= 32 else 2) / total
            sent.destroy()
            # A row's errors add up to zero over the classes.
            later = means[:-1].reshape(classes - 1, -1)
            gradient = np.vstack([-later.sum(axis=0), later]) + penalties * weights
            return (
                means[-1] + (penalties * weights**2).sum() / 2,
                scaled(gradient).ravel(),
            )

        point, iterations = _minimise_lbfgs(
            objective, classes * (slots + 1), tolerance, max_iterations
        )
        return scaled(point), iterations
    finally:
        blocks.unpersist()
