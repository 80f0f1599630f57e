"""Tests for the shared-token prefilter against a brute-force count of all tokens."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_sorted_rows
from tollbook.llm.sharing import BUNDLE_SIZE, TOKENS_PER_PARTITION, count_shared_tokens


@pytest.mark.parametrize("n_ranges", [1, 255, 256])
def test_per_item_counts_are_exact_across_bundles_and_ranges(spark, n_ranges):
    def generate_values(item: int) -> np.ndarray:
        random_values = np.random.default_rng(item).integers(
            0, 10 * BUNDLE_SIZE, item % 4 * BUNDLE_SIZE // 5
        )
        return np.concatenate(
            [random_values, np.zeros(item % 2 * 1000, dtype=np.int64)]
        )

    def tokenise(batches):
        for item in (item for batch in batches for item in batch["id"].to_pylist()):
            # An odd multiplier avoids collisions when the tokens are truncated, so the counts must be exact.
            tokens = generate_values(item).view(np.uint64) * np.uint64(
                0x9E3779B97F4A7C15
            )
            yield pa.record_batch({"item": [item]}), tokens, np.array([len(tokens)])

    values = [generate_values(item) for item in range(21)]
    is_shared = np.bincount(np.concatenate(values)) > 1
    counts_df = count_shared_tokens(
        spark.range(len(values), numPartitions=3),
        tokenise,
        n_ranges * TOKENS_PER_PARTITION,
    )
    assert sorted(collect_sorted_rows(counts_df, "item", "shared")) == [
        (item, is_shared[item_values].sum()) for item, item_values in enumerate(values)
    ]
